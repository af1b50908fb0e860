"""Tests that the side outputs of end-to-end jobs are consistent with the rows they return."""

from itertools import combinations

import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_pandas_by_member,
    feature_matrix,
    collect_rows,
)
from tillmark.models.segmenter import Segmenter
from tillmark.names import CLUSTERINGS, FEATURES, MEAN_COLUMNS, METHODS
from tillmark.operators.agreement import get_labelings_by_short_name
from tillmark.plans import features, prediction, scores, studies
from tillmark.sources.tables import read_raw_table, read_table

pytestmark = pytest.mark.filterwarnings("ignore:.*invalid date")


def read_export(output_dir, name):
    return pd.concat(
        map(pd.read_csv, output_dir.glob(f"{name}.csv/part-*")), ignore_index=True
    )


def test_failed_study_keeps_running_status_and_rerun_writes_consistent_outputs(
    spark, shop_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(studies.profiles, "profile_file", None)
        studies.six_method_study(spark, shop_dir, output=tmp_path, clusters=3, seed=7)
    assert read_raw_table(spark, tmp_path, "study_status").first().status == "running"

    with pytest.warns(UserWarning, match="24 lines have an invalid date"):
        result = studies.six_method_study(spark, shop_dir, output=tmp_path)
    assert read_raw_table(spark, tmp_path, "study_status").first().status == "complete"
    members = to_pandas_by_member(result)
    values = feature_matrix(result)
    expected = scores.scored_members(spark, shop_dir).drop("tier")
    assert_same_rows(result.select(expected.columns), expected)
    assert_same_rows(
        Segmenter.load(spark, tmp_path).predict(result).select(result.columns), result
    )
    for method, column in METHODS.items():
        assert set(members[column]) == (
            {1, 2, 3, 4} if method == "Hierarchical" else {0, 1, 2, 3}
        )

    for name in ("members", "assignments"):
        exported = read_export(tmp_path, name).sort_values("member_number")
        assert (
            exported[list(METHODS.values())].values.tolist()
            == members[list(METHODS.values())].values.tolist()
        )
    labels = {
        name: members[column]
        for name, column in get_labelings_by_short_name(CLUSTERINGS).items()
    }
    agreement = [
        (a, b, *brute_force.agreement(labels[a], labels[b]))
        for a, b in combinations(labels, 2)
    ]
    assert_same_rows(read_export(tmp_path, "agreement").values.tolist(), agreement)

    profiles = read_export(tmp_path, "profiles")
    spend = (
        read_raw_table(spark, tmp_path, "monthly_spend")
        .toPandas()
        .groupby(["method", "cluster"])
        .amount.sum()
    )
    silhouettes = dict(
        collect_rows(
            read_raw_table(spark, tmp_path, "performance").select(
                "method", "silhouette"
            )
        )
    )
    for method, column in METHODS.items():
        method_labels = members[column].values
        means = (
            profiles[profiles.method == method]
            .sort_values(column)[list(MEAN_COLUMNS)]
            .values
        )
        assert means == pytest.approx(brute_force.cluster_means(values, method_labels))
        assert list(spend[method]) == list(members.groupby(column).monetary.sum())
        expected_silhouette = brute_force.silhouettes(
            brute_force.standardise(values), method_labels
        ).mean()
        assert silhouettes[method] == (
            None if method == "RFM" else pytest.approx(expected_silhouette, abs=0.002)
        )


def test_comparison_report_uses_uploaded_catalogue_and_matches_saved_labels(
    spark, shop_dir, tmp_path
):
    report = studies.model_comparison_report(spark, shop_dir, output=tmp_path).collect()
    saved_labels = read_raw_table(spark, tmp_path, "member_labels")
    expected = features.features_uploaded_catalogue(spark, shop_dir).drop(
        "unmatched_lines"
    )
    assert_same_rows(saved_labels.select(expected.columns), expected)

    members = to_pandas_by_member(saved_labels)
    points = brute_force.standardise(feature_matrix(saved_labels))
    labels = {
        name: members[f"cluster_{name.lower()}"].values
        for name in ("Kmeans", "Gmm", "Agg", "Hier")
    }
    assert {row[:2] for row in report} == set(combinations(labels, 2))
    matrix = {
        row.method_a: row
        for row in read_raw_table(spark, tmp_path, "ari_matrix").collect()
    }
    for a, b, ari, nmi, *silhouettes, count in report:
        assert (ari, nmi, count) == (
            *brute_force.agreement(labels[a], labels[b]),
            len(members),
        )
        expected_silhouettes = [
            brute_force.silhouettes(points, labels[name]).mean() for name in (a, b)
        ]
        assert silhouettes == pytest.approx(expected_silhouettes, abs=0.002)
        assert matrix[a][b.lower()] == ari
    assert matrix["Agg"].hier == 1 and matrix["Agg"].gmm is None
    assert read_raw_table(spark, tmp_path, "silhouettes").count() == 4


def test_reloaded_models_match_in_memory_models_for_batch_and_single_predictions(
    spark, shop_dir, tmp_path
):
    predictions = studies.fit_save_predict(spark, shop_dir, output=tmp_path)
    in_memory = Segmenter.fit(features.customer_features(spark, shop_dir))
    customers = in_memory.predict(read_table(spark, shop_dir, "new_customers"))
    assert_same_rows(predictions, customers.select(predictions.columns))
    rfm_predictions = prediction.predict_rfm(spark, shop_dir).select(
        "prospect_id", "cluster_rfm"
    )
    assert_same_rows(predictions.select(rfm_predictions.columns), rfm_predictions)
    is_valid = "coalesce(abs(recency + frequency + monetary + category_diversity) < 1e300, false)"
    assert customers.where(
        " OR ".join(
            f"({column} IS NULL) = {is_valid}" for column in CLUSTERINGS.values()
        )
    ).isEmpty()

    reloaded = Segmenter.load(spark, tmp_path)
    customer = customers.dropna().first().asDict()
    for column in METHODS.values():
        assert (
            reloaded.predict_one(spark, customer, column.removeprefix("cluster_"))
            == customer[column]
        )
    assert reloaded.predict_one(spark, dict.fromkeys(FEATURES), "GMM") is None
    with pytest.raises(ValueError, match="unknown method 'dbscan'"):
        reloaded.predict_one(spark, customer, "dbscan")
