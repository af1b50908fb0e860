"""Tests for silhouette and cluster agreement scores against brute-force reference implementations."""

from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_pandas_by_member,
    feature_matrix,
    collect_rows,
)
from tillmark.frames import create_small_df
from tillmark.names import CLUSTERINGS, SCALED_FEATURES
from tillmark.operators.agreement import compute_pairwise_agreement
from tillmark.operators.silhouette import rank_methods, with_silhouettes
from tillmark.plans import evaluation
from tillmark.plans.prediction import labelled_members
from tillmark.sources.tables import read_raw_table


def make_labelled_points_df(spark, points, **labels):
    rows = [
        (i, *map(float, point), *point_labels)
        for i, (point, *point_labels) in enumerate(
            zip(points, *labels.values(), strict=True)
        )
    ]
    columns = [
        "member_number bigint",
        *(f"{feature} double" for feature in SCALED_FEATURES),
        *(f"{name} int" for name in labels),
    ]
    return create_small_df(spark, rows, ", ".join(columns))


@pytest.fixture(scope="module")
def members(spark, shop_dir):
    return labelled_members(spark, shop_dir)


@pytest.fixture(scope="module")
def points(members):
    return brute_force.standardise(feature_matrix(members))


def test_pairwise_agreement_matches_reference_including_trivial_clusterings(spark):
    labels = {
        "halves": [0, 0, 1, 1],
        "renamed": [7, 7, 2, 2],
        "finer": [0, 0, 1, 2],
        "across": [0, 1, 0, 1],
        "one": [3] * 4,
        "same": [0] * 4,
        "apart": [0, 1, 2, 3],
    }
    actual = collect_rows(
        compute_pairwise_agreement(
            make_labelled_points_df(spark, np.zeros((4, 4)), **labels),
            {name: name for name in labels},
        )
    )
    expected = [
        (a, b, *brute_force.agreement(labels[a], labels[b]), 4)
        for a, b in combinations(labels, 2)
    ]
    assert_same_rows(actual, expected)
    assert ("halves", "finer", 0.5714, 0.8, 4) in actual and (
        "halves",
        "across",
        -0.5,
        0.0,
        4,
    ) in actual


def test_rank_methods_uses_euclidean_distance_and_never_marks_null_score_as_best(spark):
    labels = {"one": [0] * 4, "apart": [0, 1, 2, 3], "pairs": [0, 0, 1, 1]}
    labels |= {"renamed": [2, 2, 1, 1], "lone": [0, 0, 0, 1]}
    df = make_labelled_points_df(spark, [(x, 0, 0, 0) for x in (0, 1, 4, 6)], **labels)
    expected = [
        ("one", None, 1, False),
        ("apart", None, 4, False),
        ("pairs", 0.6537, 2, True),
        ("renamed", 0.6537, 2, False),
        ("lone", 0.1887, 2, False),
    ]
    assert_same_rows(rank_methods(df, {name: name for name in labels}), expected)


@pytest.mark.parametrize("shape", ["cloud", "long tail", "tight pair", "lattice"])
def test_large_input_silhouettes_are_within_tolerance_and_exact_for_squared_distance(
    spark, shape
):
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(3000, 4))
    points = {
        "cloud": samples,
        "long tail": np.exp(2 * samples),
        "tight pair": 40 + samples / 1e4,
        "lattice": samples.round() * [1, 1, 0, 0],
    }[shape]
    labels = (samples[:, 0].round() > 0) + 2 * (samples[:, 1].round() > 1)
    points[0], labels[0] = 300, 9
    df = make_labelled_points_df(spark, points, label=labels.tolist())

    errors = to_pandas_by_member(
        with_silhouettes(df, {"label": "s"})
    ).s.values - brute_force.silhouettes(points, labels)
    assert np.abs(errors).max() < 0.03 and abs(errors.mean()) < 0.004
    squared_distance_scores = to_pandas_by_member(
        with_silhouettes(df, {"label": "s"}, squared=True)
    ).s.values
    assert squared_distance_scores == pytest.approx(
        brute_force.silhouettes(points, labels, power=2), abs=1e-8
    )


def test_silhouettes_are_within_tolerance_when_most_points_share_one_grid_cell(spark):
    rng = np.random.default_rng(1)
    points = 0.08 + rng.uniform(-0.06, 0.06, size=(12_000, 1)) * [1, 1, 1, 1]
    points[:400] = rng.normal(scale=0.3, size=(400, 4))
    labels = (points[:, 0] > 0.08).astype(int)
    actual_pdf = to_pandas_by_member(
        with_silhouettes(
            make_labelled_points_df(spark, points, label=labels.tolist()),
            {"label": "s"},
        )
    )
    assert (
        np.abs(actual_pdf.s.values - brute_force.silhouettes(points, labels)).max()
        < 0.03
    )


@pytest.mark.parametrize("max_error", [0.05, 0.004])
def test_groups_are_split_until_all_silhouettes_are_within_max_error(
    spark, monkeypatch, max_error
):
    monkeypatch.setattr("tillmark.operators.silhouette.FIRST_GROUPS", 8)
    rng = np.random.default_rng(2)
    points = rng.standard_t(2, size=(5000, 4)) * [1, 1, 0.01, 0]
    labels = (np.linalg.norm(points, axis=1) > 1).astype(int)
    df = make_labelled_points_df(spark, points, label=labels.tolist())
    actual_pdf = to_pandas_by_member(
        with_silhouettes(df, {"label": "s"}, max_error=max_error)
    )
    assert (
        np.abs(actual_pdf.s.values - brute_force.silhouettes(points, labels)).max()
        <= max_error
    )


def test_member_silhouettes_match_reference(spark, shop_dir, members, points):
    actual_pdf = to_pandas_by_member(evaluation.member_silhouettes(spark, shop_dir))
    assert list(actual_pdf.cluster) == list(to_pandas_by_member(members).cluster_kmeans)
    assert actual_pdf.silhouette.values == pytest.approx(
        brute_force.silhouettes(points, actual_pdf.cluster.values), abs=0.01
    )


def test_method_performance_matches_reference(spark, shop_dir, members, points):
    actual = {
        row.method: row
        for row in evaluation.method_performance(spark, shop_dir).collect()
    }
    labels_pdf = to_pandas_by_member(members)
    expected = {
        method: brute_force.silhouettes(points, labels_pdf[column]).mean()
        for method, column in CLUSTERINGS.items()
    }
    assert {method: actual[method].silhouette for method in expected} == pytest.approx(
        expected, abs=0.002
    )
    assert [method for method, row in actual.items() if row.is_best] == [
        max(expected, key=expected.get)
    ]
    assert (actual["RFM"].silhouette, actual["RFM"].clusters) == (None, 4)


def test_k_sweep_metrics_match_saved_labels(spark, shop_dir, points, tmp_path):
    sweep_pdf = (
        evaluation.kmeans_k_sweep(spark, shop_dir, output=tmp_path)
        .orderBy("k")
        .toPandas()
    )
    labels_pdf = to_pandas_by_member(read_raw_table(spark, tmp_path, "member_labels"))
    assert (
        list(sweep_pdf.k) == list(range(2, 9))
        and sweep_pdf.cost.is_monotonic_decreasing
    )
    assert list(sweep_pdf.index[sweep_pdf.is_best]) == [sweep_pdf.silhouette.idxmax()]
    for fit in sweep_pdf.itertuples():
        labels = labels_pdf[labels_pdf.k == fit.k].cluster.values
        assert (fit.members, fit.smallest_cluster) == (
            len(points),
            np.bincount(labels).min(),
        )
        assert fit.cost == pytest.approx(brute_force.cost(points, labels))
        assert fit.cost <= 1.1 * brute_force.best_kmeans_cost(points, fit.k)
        assert fit.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=0.002
        )
        assert brute_force.nearest_centroid_agreement(points, labels) >= 0.95


def test_seed_stability_metrics_match_saved_labels(spark, shop_dir, members, tmp_path):
    actual_df = evaluation.kmeans_seed_stability(spark, shop_dir, output=tmp_path)
    points = brute_force.standardise(feature_matrix(members), ddof=1)
    labels_pdf = to_pandas_by_member(read_raw_table(spark, tmp_path, "member_labels"))
    labels = {
        seed: labels_pdf[labels_pdf.seed == seed].cluster.values
        for seed in range(42, 47)
    }
    costs = {
        seed: float(brute_force.cost(points, seed_labels))
        for seed, seed_labels in labels.items()
    }
    expected = [
        (
            a,
            b,
            len(points),
            *brute_force.agreement(labels[a], labels[b]),
            costs[a],
            costs[b],
        )
        for a, b in combinations(labels, 2)
    ]
    assert_same_rows(actual_df, expected)
