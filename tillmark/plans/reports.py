"""Jobs that report on the clusters of the saved models alongside the RFM clusters."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.names import CLUSTERINGS, METHODS
from tillmark.operators import labels, profiles
from tillmark.plans.prediction import (
    NOTHING_STORED,
    Stored,
    clustered_members,
    labelled_members,
)
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_purchases


def method_summaries(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return the member count and percentage for each method's non-empty clusters."""
    return profiles.build_method_summaries(
        labelled_members(spark, data_dir, stored=stored)
    )


def method_share_matrix(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Pivot cluster shares by method to compare how evenly the six methods divide the members."""
    return profiles.build_share_table(labelled_members(spark, data_dir, stored=stored))


def cluster_profiles(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Profile each cluster of the five models by size, share and mean recency, frequency and spend."""
    return profiles.build_model_profiles(
        clustered_members(spark, data_dir, stored=stored)
    )


def stacked_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Combine the per-cluster feature means of all six methods, and export them to `profiles.csv`."""
    profiles_df = profiles.profile_file(
        labelled_members(spark, data_dir, stored=stored), METHODS
    )
    return Output(spark, output, "profiles").csv("profiles", profiles_df)


def export_assignments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Export each member's six labels, tier and cluster shares to `assignments.csv`, and read it back."""
    assignments_df = labels.build_assignment_table(
        labelled_members(spark, data_dir, stored=stored)
    )
    return Output(spark, output, "assignments").csv("assignments", assignments_df)


def profile_bubbles(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return bubble chart data comparing tiers and clusters by recency, spend and frequency."""
    return profiles.bubbles(
        labelled_members(spark, data_dir, stored=stored), CLUSTERINGS
    )


def profile_captions(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return the tile sizes and captions for the tier and cluster treemaps."""
    return profiles.captions(
        labelled_members(spark, data_dir, stored=stored), CLUSTERINGS
    )


def cluster_tier_overlap(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Return the distribution of RFM tiers within each method's clusters."""
    return profiles.compute_tier_overlap(
        labelled_members(spark, data_dir, stored=stored), METHODS
    )


def monthly_spend_trend(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Aggregate spend by cluster and purchase month for all six methods."""
    labelled_df = labelled_members(spark, data_dir, stored=stored)
    return labels.compute_spend_trend(
        *read_purchases(spark, data_dir), labelled_df, METHODS
    )


def cluster_category_spend(
    spark: SparkSession, data_dir: str, *, stored: Stored = NOTHING_STORED
) -> DataFrame:
    """Aggregate spend by product category for each saved k-means cluster, to help target offers."""
    predictions_df = stored.clustering(spark, data_dir, "KMeans").predict(
        stored.members(spark, data_dir)
    )
    return labels.aggregate_spend_by_category(
        *read_purchases(spark, data_dir), predictions_df
    )
