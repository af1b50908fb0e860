"""Jobs that fit a single clustering model to all members. Clusters are numbered in ascending order of spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.frames import create_small_df
from tillmark.models import kmeans
from tillmark.models.clusterings import with_labels
from tillmark.models.mixture import fit_mixture, refresh_mixture
from tillmark.models.pca import Projection
from tillmark.models.points import PointSet
from tillmark.models.segmenter import key_by_label_column
from tillmark.models.store import load_clustering, save_clusterings
from tillmark.models.ward import fit_ward
from tillmark.names import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    FEATURES,
    MEAN_COLUMNS,
    MEASURES,
    MEMBER_KEY,
)
from tillmark.operators.profiles import personas, profiles
from tillmark.operators.segments import with_advice
from tillmark.plans.features import customer_features
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_table


def _load_points(spark: SparkSession, data_dir: str, sample: bool = False) -> PointSet:
    return PointSet.standardised(customer_features(spark, data_dir), sample)


def kmeans_best_of_ten(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all members with k-means, selecting the lowest-cost run out of ten initialisations.

    Writes the best model to `saved_models` and the cost of each run to `start_costs`.
    """
    points = _load_points(spark, data_dir)
    runs = kmeans.fit_restarts(points, clusters, seed)
    best_run = kmeans.select_best_run(runs)
    model = best_run.model(points.scaler)
    costs = [
        (run_index, run.cost, run.iterations, run is best_run)
        for run_index, run in enumerate(runs)
    ]
    writer = Output(spark, output, "kmeans")
    writer.table(
        "start_costs",
        create_small_df(
            spark, costs, "start int, cost double, iterations int, kept boolean"
        ),
    )
    save_clusterings(writer, {"KMeans": model})
    return model.assign(points.rows).select(MEMBER_KEY, "cluster")


def kmeans_single_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all members with a single k-means run, and write the model to `saved_models`."""
    points = _load_points(spark, data_dir, sample=True)
    [model] = kmeans.fit_single_runs(points, clusters, [seed])
    save_clusterings(Output(spark, output, "single-kmeans"), {"SparkKMeans": model})
    return model.assign(points.rows).select(MEMBER_KEY, "cluster", "distance")


def kmeans_advice_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means and return each cluster's size, feature means and playbook advice.

    Each member's features and cluster label are written to `member_clusters`.
    """
    playbook_df = read_table(spark, data_dir, "cluster_playbook")
    points = _load_points(spark, data_dir)
    model = kmeans.fit_kmeans(points, clusters, seed)
    labelled_df = model.assign(points.rows).select(MEMBER_KEY, *FEATURES, "cluster")
    member_clusters_df = Output(spark, output, "kmeans-advice").table(
        "member_clusters", labelled_df
    )
    report_df = profiles(member_clusters_df, {"KMeans": "cluster"}).select(
        "cluster", "members", *MEAN_COLUMNS
    )
    return with_advice(report_df, playbook_df, model.labels)


def cluster_personas(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means and assign each cluster a persona, with supporting metrics and a strategy.

    Each member's features and cluster label are written to `member_clusters`.
    """
    points = _load_points(spark, data_dir)
    labelled_df = (
        kmeans.fit_kmeans(points, clusters, seed)
        .assign(points.rows)
        .select(MEMBER_KEY, *FEATURES, "cluster")
    )
    return personas(
        Output(spark, output, "personas").table("member_clusters", labelled_df)
    )


def gmm_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all members with a Gaussian mixture, and write the model to `saved_models`."""
    points = _load_points(spark, data_dir)
    model = fit_mixture(points, clusters, seed)
    save_clusterings(Output(spark, output, "mixture"), {"GMM": model})
    return model.assign(points.rows).select(
        MEMBER_KEY, "cluster", "probability", "log_density"
    )


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
) -> DataFrame:
    """Run agglomerative clustering with Ward linkage and return each member's 0-based and 1-based labels.

    The scaler and the labelled leaves are written to `saved_models`.
    """
    points = _load_points(spark, data_dir)
    tree = fit_ward(points)
    models = {
        "Agglomerative": tree.cut(clusters),
        "Hierarchical": tree.cut(clusters, first_label=1),
    }
    save_clusterings(Output(spark, output, "ward"), models)
    return with_labels(points.rows, key_by_label_column(models), scaled=True).select(
        MEMBER_KEY, "cluster_agg", "cluster_hier"
    )


def ward_linkage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the Ward linkage over all members, and write each member's leaf node to `member_leaves`."""
    points = _load_points(spark, data_dir)
    tree = fit_ward(points)
    leaves_df = (
        tree.cut(1).assign(points.rows).selectExpr(MEMBER_KEY, "leaf_no - 1L AS node")
    )
    Output(spark, output, "ward-linkage").table("member_leaves", leaves_df)
    return tree.linkage(spark)


def hierarchy_cuts(
    spark: SparkSession, data_dir: str, *, fewest: int = 2, most: int = 8
) -> DataFrame:
    """Cut one Ward tree at each cluster count from `fewest` to `most`, to explore different levels of granularity."""
    points = _load_points(spark, data_dir)
    return fit_ward(points).nested_cuts(points.rows, range(fewest, most + 1))


def dendrogram_top(
    spark: SparkSession, data_dir: str, *, output: str | None = None, branches: int = 30
) -> DataFrame:
    """Return a truncated Ward dendrogram for plotting, and write each member's branch to `member_branches`."""
    points = _load_points(spark, data_dir)
    tree = fit_ward(points)
    branches_df = (
        tree.cut(branches)
        .assign(points.rows)
        .select(MEMBER_KEY, col("cluster").alias("node"))
    )
    Output(spark, output, "dendrogram").table("member_branches", branches_df)
    return tree.top(spark, branches)


def pca_projection(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Project members onto the first two principal components, and write the components to `principal_axes`."""
    points_df = _load_points(spark, data_dir).rows
    projection = Projection.fit(points_df)
    Output(spark, output, "projection").table("principal_axes", projection.table(spark))
    return projection.transform(points_df).select(MEMBER_KEY, "pc1", "pc2")


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    iterations: int = 20,
) -> DataFrame:
    """Warm-start k-means from the saved centroids on the current members, keeping cluster labels stable.

    Returns the new centroids in unscaled units, and writes the new model to `saved_models` in `output`.
    """
    writer = Output(spark, output, "kmeans-refresh").apart_from(data_dir)
    saved_model = load_clustering(spark, data_dir, "KMeans")
    model, sizes = kmeans.refresh_kmeans(
        saved_model, customer_features(spark, data_dir), iterations
    )
    save_clusterings(writer, {"KMeans": model})
    rows = [
        (label, int(size), *model.scaler.unscale(centroid))
        for label, size, centroid in zip(
            model.labels, sizes, model.centres, strict=True
        )
    ]
    return create_small_df(
        spark,
        rows,
        f"cluster int, members bigint, {', '.join(f'{name} double' for name in FEATURES)}",
    )


def gmm_warm_start(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start the saved Gaussian mixture on the current members, keeping component labels stable.

    Returns a row of scaled parameters per component and feature, and writes the new model to
    `saved_models` in `output`.
    """
    writer = Output(spark, output, "mixture-refresh").apart_from(data_dir)
    model = refresh_mixture(
        load_clustering(spark, data_dir, "GMM"),
        customer_features(spark, data_dir),
        iterations,
    )
    save_clusterings(writer, {"GMM": model})
    rows = [
        (
            label,
            feature,
            model.weights[i],
            model.centres[i, j],
            *model.covariances[i, j],
        )
        for i, label in enumerate(model.labels)
        for j, feature in enumerate(FEATURES)
    ]
    cov_schema = ", ".join(f"cov_{name} double" for name in (*MEASURES, "diversity"))
    return create_small_df(
        spark,
        rows,
        f"cluster int, feature string, weight double, mean double, {cov_schema}",
    )
