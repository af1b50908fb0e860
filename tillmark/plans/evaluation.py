"""Jobs that evaluate clustering quality, agreement and stability."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.points import PointSet
from tillmark.models.selection import compare_cluster_counts, compare_seeds
from tillmark.names import (
    CLUSTERINGS,
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    MEMBER_KEY,
    METHODS,
    SCALED_FEATURES,
)
from tillmark.operators import silhouette
from tillmark.operators.agreement import (
    build_ari_matrix,
    get_labelings_by_short_name,
    compute_pairwise_agreement,
)
from tillmark.operators.labels import Labelings
from tillmark.plans.features import customer_features
from tillmark.plans.prediction import (
    NOTHING_STORED,
    Stored,
    clustered_members,
    labelled_members,
)
from tillmark.sources.storage import Output, materialize


def _materialize_points(members: DataFrame, labelings: Labelings) -> DataFrame:
    return materialize(
        PointSet.standardised(members).rows.select(
            MEMBER_KEY, *SCALED_FEATURES, *labelings.values()
        )
    )


def method_performance(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Score the saved models by their mean Euclidean silhouette, and flag the best."""
    points = _materialize_points(
        labelled_members(spark, data_dir, stored=stored), METHODS
    )
    return silhouette.rank_methods(
        points, CLUSTERINGS, unscored={"RFM": METHODS["RFM"]}
    )


def squared_silhouettes(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Compute the exact squared Euclidean silhouette for each cluster of the saved models."""
    points = _materialize_points(
        clustered_members(spark, data_dir, stored=stored), CLUSTERINGS
    )
    return silhouette.compute_cluster_silhouettes(points, CLUSTERINGS, squared=True)


def member_silhouettes(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Compute each member's silhouette for the saved k-means model; values near 0 indicate borderline members."""
    model = stored.clustering(spark, data_dir, "KMeans")
    points = model.predict(PointSet.standardised(stored.members(spark, data_dir)).rows)
    return silhouette.with_silhouettes(points, {"cluster": "silhouette"}).select(
        MEMBER_KEY, "cluster", "silhouette"
    )


def method_agreement(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Compute the adjusted Rand index and normalised mutual information for each pair of saved models."""
    return compute_pairwise_agreement(
        clustered_members(spark, data_dir, stored=stored),
        get_labelings_by_short_name(CLUSTERINGS),
    ).drop("members")


def ari_matrix(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Pivot the adjusted Rand indices into a matrix for the agreement heat map."""
    return build_ari_matrix(
        method_agreement(spark, data_dir, stored=stored),
        list(get_labelings_by_short_name(CLUSTERINGS)),
    )


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    fewest: int = 2,
    most: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means for each k from `fewest` to `most` inclusive, and compare cost and silhouette.

    Every member's label for each k is written to `member_labels`.
    """
    points = PointSet.standardised(customer_features(spark, data_dir))
    comparison = compare_cluster_counts(points, range(fewest, most + 1), seed)
    Output(spark, output, "k-sweep").table("member_labels", comparison.labels)
    return comparison.report


def kmeans_seed_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    runs: int = 5,
) -> DataFrame:
    """Evaluate k-means stability by pairwise comparison of single runs with consecutive seeds.

    Every member's label for each seed is written to `member_labels`.
    """
    points = PointSet.standardised(customer_features(spark, data_dir), sample=True)
    comparison = compare_seeds(points, clusters, range(seed, seed + runs))
    Output(spark, output, "seed-stability").table("member_labels", comparison.labels)
    return comparison.report
