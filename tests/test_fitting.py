"""Test the clustering algorithms against brute-force reference implementations."""

import numpy as np
import pytest

from tests import brute_force, shop
from tests.support import (
    to_pandas_by_member,
    feature_matrix,
    make_members_df,
    collect_rows,
)
from tillmark.models.clusterings import with_labels
from tillmark.models.kmeans import fit_kmeans, fit_single_runs
from tillmark.models.mixture import fit_mixture, refresh_mixture
from tillmark.models.points import PointSet
from tillmark.models.store import load_clustering
from tillmark.models.ward import fit_ward
from tillmark.names import MEAN_COLUMNS, SCALED_FEATURES
from tillmark.plans import fitting
from tillmark.plans.features import customer_features
from tillmark.sources.tables import read_raw_table


@pytest.fixture(scope="module")
def features(spark, shop_dir):
    return feature_matrix(customer_features(spark, shop_dir))


@pytest.fixture(scope="module")
def points(features):
    return brute_force.standardise(features)


def fit_all(members_df):
    """Fit each clustering method and return member labels, with one column per method."""
    point_set = PointSet.standardised(members_df)
    models = {
        "kmeans": fit_kmeans(point_set),
        "mixture": fit_mixture(point_set),
        "ward": fit_ward(point_set).cut(4),
        "single_run": fit_single_runs(point_set)[0],
    }
    return to_pandas_by_member(with_labels(members_df, models))[list(models)]


def test_all_methods_recover_synthetic_clusters_ordered_by_spend(spark):
    true_labels = np.repeat(np.arange(4), 500)
    centres = np.array([[0, 0, 0, 0], [30, 0, 10, 0], [0, 30, 20, 0], [0, 0, 30, 30]])
    labels = fit_all(
        make_members_df(
            spark,
            centres[true_labels] + np.random.default_rng(0).normal(size=(2000, 4)),
        )
    )
    assert all(list(labels[method]) == list(true_labels) for method in labels)


def test_fits_do_not_depend_on_partitioning(spark, features, monkeypatch):
    baseline = fit_all(make_members_df(spark, features, partitions=1))
    monkeypatch.setattr("tillmark.models.points.MAX_FETCHED_PARTIALS", 2)
    assert baseline.equals(fit_all(make_members_df(spark, features, partitions=7)))


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    distinct_points = [[1, 1, 0, 2], [1, 1, 0.01, 2], [1, 1, 0.02, 2], [1, 1, 9000, 2]][
        :distinct
    ]
    labels = fit_all(
        make_members_df(spark, distinct_points + distinct_points[:1] * 300)
    )
    for method in ("kmeans", "ward", "single_run"):
        assert list(labels[method]) == [*range(distinct)] + [0] * 300
    assert labels.mixture.notna().all()


def test_single_member_yields_single_cluster(spark):
    assert fit_all(make_members_df(spark, [[1, 2, 3, 4]])).values.tolist() == [
        [0, 0, 0, 0]
    ]


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no members"):
        fit_all(make_members_df(spark, []))


def test_summary_is_bounded_and_preserves_count_and_sum_of_squares(spark):
    values = np.random.default_rng(0).lognormal(size=(4000, 4))
    summary = PointSet.standardised(make_members_df(spark, values)).in_groups(300)
    assert len(summary.sizes) == 300
    for groups in (summary, summary.condensed(16)):
        assert groups.sizes.sum() == 4000
        assert groups.sizes @ (
            np.square(groups.means).sum(axis=1) + groups.variances
        ) == pytest.approx(4 * 4000)


def test_extreme_outlier_does_not_collapse_summary_groups(spark):
    values = np.vstack([np.random.default_rng(0).normal(size=(2000, 4)), [1e7] * 4])
    summary = PointSet.standardised(make_members_df(spark, values)).in_groups(100)
    assert len(summary.sizes) == 100 and summary.sizes.max() < 100


@pytest.mark.parametrize("shape", ["shoppers", "cloud"])
def test_fits_on_large_input_approximate_exact_algorithms(spark, shape):
    values = np.random.default_rng(3).normal(size=(5000, 4))
    if shape == "shoppers":
        line_counts = np.ceil(np.exp(2 + values[:, 1]))
        spend = line_counts * np.exp(values[:, 2] / 2)
        values = np.column_stack(
            [
                np.abs(200 * values[:, 0]).round(),
                line_counts,
                spend,
                np.minimum(line_counts, 14),
            ]
        )
    point_set = PointSet.standardised(make_members_df(spark, values))
    points = brute_force.standardise(values)
    tree = fit_ward(point_set)
    exact_costs = brute_force.ward_costs(points)
    models = {f"cut_{k}": tree.cut(k) for k in (*range(2, 9), 30, 5000)} | {
        "kmeans": fit_kmeans(point_set)
    }
    labels = to_pandas_by_member(with_labels(point_set.rows, models, scaled=True))
    costs = {name: brute_force.cost(points, labels[name].values) for name in models}
    assert 64 <= len(tree.anchors) < 2500 and costs["cut_5000"] <= 0.1 * exact_costs[1]
    assert (
        all(costs[f"cut_{k}"] <= 1.25 * exact_costs[k] for k in range(2, 9))
        and costs["cut_30"] <= 1.5 * exact_costs[30]
    )
    assert costs["kmeans"] <= 1.05 * brute_force.best_kmeans_cost(points, 4)
    assert brute_force.nearest_centroid_agreement(points, labels.kmeans.values) >= 0.99


def test_single_run_is_independent_of_other_seeds(spark, features):
    point_set = PointSet.standardised(make_members_df(spark, features), sample=True)
    single_seed_model = fit_single_runs(point_set, seeds=[2])[0]
    assert fit_single_runs(point_set, seeds=[1, 2, 3])[1].centres == pytest.approx(
        single_seed_model.centres
    )


def test_best_of_ten_selects_and_records_lowest_cost_run(
    spark, shop_dir, points, tmp_path
):
    labels = to_pandas_by_member(
        fitting.kmeans_best_of_ten(spark, shop_dir, output=tmp_path)
    ).cluster.values
    assert set(labels) == {0, 1, 2, 3}
    assert brute_force.nearest_centroid_agreement(points, labels) >= 0.99
    assert brute_force.cost(points, labels) <= 1.05 * brute_force.best_kmeans_cost(
        points, 4
    )
    runs = read_raw_table(spark, tmp_path, "start_costs").collect()
    [selected_cost] = [run.cost for run in runs if run.kept]
    assert len(runs) == 10 and selected_cost == min(run.cost for run in runs)
    assert selected_cost == pytest.approx(brute_force.cost(points, labels))
    saved_model = load_clustering(spark, tmp_path, "KMeans")
    assert list(
        brute_force.pairwise_distances(points, saved_model.centres).argmin(axis=1)
    ) == list(labels)


def test_single_run_reports_distances_to_saved_centres(
    spark, shop_dir, features, tmp_path
):
    result = to_pandas_by_member(
        fitting.kmeans_single_run(spark, shop_dir, output=tmp_path)
    )
    points = brute_force.standardise(features, ddof=1)
    distances = brute_force.pairwise_distances(
        points, load_clustering(spark, tmp_path, "SparkKMeans").centres
    )
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert result.distance.values == pytest.approx(distances.min(axis=1))
    assert brute_force.nearest_centroid_agreement(points, result.cluster.values) >= 0.95


def test_advice_report_is_ordered_by_spend_and_matches_saved_labels(
    spark, shop_dir, features, tmp_path
):
    report = (
        fitting.kmeans_advice_report(spark, shop_dir, output=tmp_path)
        .orderBy("cluster")
        .toPandas()
    )
    labels = to_pandas_by_member(
        read_raw_table(spark, tmp_path, "member_clusters")
    ).cluster.values
    assert list(report.advice) == ["Wait", "Write", None, "Call"]
    assert report.monetary_mean.is_monotonic_increasing
    assert list(report.members) == list(np.bincount(labels))
    assert report[list(MEAN_COLUMNS)].values == pytest.approx(
        brute_force.cluster_means(features, labels)
    )


def test_personas_match_purchase_behaviour(spark, tmp_path):
    purchase_patterns = [
        ("2023-01", 1),
        ("2024-12", 3),
        ("2024-12", 12),
        ("2024-12", 30),
    ]
    lines = [
        (10 * group + member, f"{month}-1{member}", product_id, 1, shop.NOON)
        for group, (month, num_products) in enumerate(purchase_patterns)
        for member in range(8)
        for product_id in range(num_products)
    ]
    catalogue = [
        (product_id, None, 5, f"aisle {product_id}") for product_id in range(30)
    ]
    lines.append((None, "junk", None, None, shop.NOON))
    data_dir = shop.write_tables(tmp_path, purchase_lines=lines, products=catalogue)
    result = fitting.cluster_personas(spark, data_dir).orderBy("cluster").toPandas()
    assert list(result.persona) == [
        "Fading customers",
        "Bargain seekers",
        "Growth prospects",
        "Loyal high spenders",
    ]
    assert list(result.members) == [
        8
    ] * 4 and result.spend_share.sum() == pytest.approx(1)


def test_gmm_matches_saved_parameters_and_converges(spark, shop_dir, points, tmp_path):
    result = to_pandas_by_member(fitting.gmm_clusters(spark, shop_dir, output=tmp_path))
    saved_model = load_clustering(spark, tmp_path, "GMM")
    gmm_params = saved_model.weights, saved_model.centres, saved_model.covariances
    weighted_log_densities = brute_force.weighted_log_densities(points, *gmm_params)
    log_density = np.logaddexp.reduce(weighted_log_densities, axis=1)
    assert list(result.cluster) == list(weighted_log_densities.argmax(axis=1))
    assert result.log_density.values == pytest.approx(log_density)
    assert result.probability.values == pytest.approx(
        np.exp(weighted_log_densities.max(axis=1) - log_density)
    )
    assert (
        log_density.mean()
        > brute_force.weighted_log_densities(
            points, [1], [np.zeros(4)], [np.cov(points.T, ddof=0)]
        ).mean()
    )
    next_log_densities = brute_force.weighted_log_densities(
        points, *brute_force.run_em_step(points, *gmm_params)
    )
    assert (
        np.logaddexp.reduce(next_log_densities, axis=1).mean() - log_density.mean()
        < 0.001
    )


def test_ward_is_exact_when_every_distinct_point_is_a_leaf(spark, shop_dir, points):
    nodes = fitting.ward_linkage(spark, shop_dir).orderBy("node").toPandas()
    heights, _ = brute_force.ward(points)
    assert list(nodes.dropna().height) == pytest.approx(
        [height for height in heights if height > 1e-12]
    )


def test_ward_linkage_is_exact_over_aggregated_leaves(spark):
    values = np.random.default_rng(1).lognormal(size=(400, 2)) @ [
        [1, 0, 1, 2],
        [0, 1, 1, -1],
    ]
    point_set = PointSet.standardised(make_members_df(spark, values))
    points = brute_force.standardise(values)
    tree = fit_ward(point_set, leaves=100)
    leaf_ids = (
        to_pandas_by_member(tree.cut(1).assign(point_set.rows)).leaf_no.values - 1
    )
    nodes = tree.linkage(spark).toPandas()
    leaves = nodes[nodes.left_node.isna()]
    merges = nodes.dropna()
    assert list(leaves.members) == list(np.bincount(leaf_ids))
    assert leaves[list(SCALED_FEATURES)].values == pytest.approx(
        brute_force.cluster_means(points, leaf_ids)
    )
    assert brute_force.cost(points, leaf_ids) <= 0.1 * np.square(points).sum()
    assert list(merges.height) == pytest.approx(
        brute_force.ward(leaves[list(SCALED_FEATURES)].values, leaves.members.values)[0]
    )
    assert sorted([*merges.left_node, *merges.right_node]) == list(nodes.node[:-1])
    assert all(merges.left_node < merges.right_node) and nodes.members.iloc[-1] == 400


def test_cuts_are_nested_and_match_exact_ward(spark, shop_dir, points):
    result = to_pandas_by_member(fitting.hierarchy_cuts(spark, shop_dir))
    _, expected_labels = brute_force.ward(points)
    for k in range(2, 9):
        labels = result[result.k == k].cluster
        assert set(labels) == set(range(1, k + 1))
        assert brute_force.agreement(list(labels), list(expected_labels[k])) == (1, 1)


def test_ward_label_columns_differ_by_one_and_match_saved_model(
    spark, shop_dir, points, tmp_path
):
    result = to_pandas_by_member(
        fitting.ward_clusters(spark, shop_dir, output=tmp_path)
    )
    assert list(result.cluster_hier) == list(result.cluster_agg + 1)
    saved_model = load_clustering(spark, tmp_path, "Agglomerative")
    leaf_ids = brute_force.pairwise_distances(points, saved_model.centres).argmin(
        axis=1
    )
    assert [saved_model.labels[leaf_id] for leaf_id in leaf_ids] == list(
        result.cluster_agg
    )


def test_dendrogram_preserves_member_counts_and_sum_of_squares(
    spark, shop_dir, points, tmp_path
):
    nodes = (
        fitting.dendrogram_top(spark, shop_dir, output=tmp_path)
        .orderBy("node")
        .toPandas()
    )
    branch_ids = to_pandas_by_member(
        read_raw_table(spark, tmp_path, "member_branches")
    ).node.values
    assert list(nodes.members[:30]) == list(np.bincount(branch_ids))
    assert list(nodes.groupby("parent_node").members.sum()) == list(nodes.members[30:])
    assert nodes.height.is_monotonic_increasing and not nodes.height[:30].any()
    between_branch_sum_squares = np.square(points).sum() - brute_force.cost(
        points, branch_ids
    )
    assert np.square(nodes.height).sum() / 2 == pytest.approx(
        between_branch_sum_squares
    )


def test_pca_projection_matches_svd(spark, shop_dir, points, tmp_path):
    result = to_pandas_by_member(
        fitting.pca_projection(spark, shop_dir, output=tmp_path)
    )
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    assert result[["pc1", "pc2"]].values == pytest.approx(points @ axes.T)
    explained_variance_ratios = [
        ratio
        for _, ratio, *_ in collect_rows(
            read_raw_table(spark, tmp_path, "principal_axes")
        )
    ]
    assert explained_variance_ratios == pytest.approx(
        singular_values[:2] ** 2 / np.square(singular_values).sum()
    )


@pytest.mark.parametrize("iterations", [2, 20])
def test_kmeans_warm_start_matches_reference_from_saved_centres(
    spark, shop_dir, features, tmp_path, iterations
):
    actual = np.array(
        collect_rows(
            fitting.kmeans_warm_start(
                spark, shop_dir, output=tmp_path, iterations=iterations
            )
        )
    )
    saved_model = load_clustering(spark, shop_dir, "KMeans")
    means = saved_model.scaler.means
    stddevs = saved_model.scaler.deviations
    labels, centres = brute_force.kmeans(
        (features - means) / stddevs, saved_model.centres, iterations
    )
    sizes = np.bincount(labels, minlength=4)
    assert actual == pytest.approx(
        np.column_stack([range(4), sizes, centres * stddevs + means])
    )
    assert load_clustering(spark, tmp_path, "KMeans").centres == pytest.approx(centres)


def test_gmm_warm_start_matches_ten_reference_em_steps(spark, shop_dir, features):
    actual = np.array(
        [row[2:] for row in collect_rows(fitting.gmm_warm_start(spark, shop_dir))]
    )
    saved_model = load_clustering(spark, shop_dir, "GMM")
    gmm_params = saved_model.weights, saved_model.centres, saved_model.covariances
    for _ in range(10):
        gmm_params = brute_force.run_em_step(
            (features - saved_model.scaler.means) / saved_model.scaler.deviations,
            *gmm_params,
        )
    weights, centres, covariances = gmm_params
    expected = np.column_stack(
        [weights.repeat(4), centres.ravel(), covariances.reshape(16, 4)]
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=1e-10)


@pytest.mark.parametrize("size", [1e6, 1e8, 1e10])
def test_gmm_refresh_isolates_extreme_outliers_and_stays_finite(
    spark, shop_dir, features, size
):
    outliers = [[1, size, 70 * size, 9], [2, 3 * size, 190 * size, 9]]
    inliers = features[features[:, 1] < 100]
    members_df = make_members_df(spark, [*inliers, *outliers])
    model = refresh_mixture(load_clustering(spark, shop_dir, "GMM"), members_df)
    predictions = to_pandas_by_member(model.predict(members_df))
    assert np.isfinite(predictions[["probability", "log_density"]].values).all()
    outlier_cluster_members = predictions.index[
        predictions.cluster == predictions.cluster.iloc[-1]
    ]
    assert list(outlier_cluster_members) == [len(inliers), len(inliers) + 1]


def test_warm_start_rejects_overwriting_source_model(spark, shop_dir):
    with pytest.raises(ValueError, match="must differ"):
        fitting.kmeans_warm_start(spark, shop_dir, output=f"file://{shop_dir}/")
