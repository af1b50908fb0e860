"""Jobs that compute quartile-based RFM scores and tier reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillmark.models.rfm import score_members
from tillmark.names import FEATURES, MEASURES, MEMBER_KEY, SCORE_COLUMNS
from tillmark.operators import history, scoring
from tillmark.operators.features import member_features
from tillmark.operators.labels import with_tier_shares
from tillmark.operators.lines import convert_orders_to_lines
from tillmark.operators.profiles import build_tier_profiles
from tillmark.operators.quartiles import (
    compute_approx_quartiles,
    compute_exact_quartiles,
)
from tillmark.operators.segments import count_scores
from tillmark.plans.features import customer_features
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_purchases, read_raw_table

DEFAULT_RANK_ERROR = 0.001


def scored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's features, quartile scores, RFM cluster and tier."""
    return score_members(customer_features(spark, data_dir))


def rfm_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count and feature means for each RFM tier."""
    return build_tier_profiles(scored_members(spark, data_dir))


def order_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tier report on the normalised tables `lineitem`, `orders` and `part`."""
    tables = (
        read_raw_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    return build_tier_profiles(
        score_members(member_features(*convert_orders_to_lines(*tables)))
    )


def quartile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's exact minimum, quartiles and maximum, and whether they define four distinct bins."""
    edges = compute_exact_quartiles(customer_features(spark, data_dir), MEASURES)
    return scoring.build_edge_table(spark, edges).drop("exact_edges")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's R, F and M scores (1 to 4), total score, total score quartile and tier.

    Raises an error naming the measure if ties leave it with fewer than four bins.
    """
    return scored_members(spark, data_dir).select(
        MEMBER_KEY, *SCORE_COLUMNS, "rfm_score", "cluster_rfm", "tier"
    )


def member_preview(spark: SparkSession, data_dir: str, *, rows: int = 10) -> DataFrame:
    """Return the first `rows` scored members by member number, for spot-checking a run."""
    preview_df = scored_members(spark, data_dir).orderBy(MEMBER_KEY).limit(rows)
    position = row_number().over(Window.orderBy(MEMBER_KEY))
    return preview_df.select(
        position.alias("position"), MEMBER_KEY, *FEATURES, "rfm_score", "tier"
    )


def rfm_score_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-based quartile codes per member; warn and fall back to zeros if the quartiles are degenerate."""
    return scoring.with_codes_or_zeros(customer_features(spark, data_dir)).select(
        MEMBER_KEY, *scoring.CODE_COLUMNS
    )


def rfm_codes_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartile codes per first-purchase-month cohort, so only members of similar tenure are compared."""
    return scoring.compute_codes_by_cohort(*read_purchases(spark, data_dir))


def rfm_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members within each category they buy from, for category-level campaigns."""
    return scoring.compute_scores_by_category(*read_purchases(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members per R, F and M score value to show how much ties skew the bin sizes."""
    return count_scores(scored_members(spark, data_dir))


def tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member with their tier's member count and percentage share."""
    return with_tier_shares(scored_members(spark, data_dir)).select(
        MEMBER_KEY, "tier", "tier_members", "percent"
    )


def tier_migration(spark: SparkSession, data_dir: str, *, days: int = 90) -> DataFrame:
    """Count member transitions between tiers over the last `days` days."""
    return history.count_tier_transitions(*read_purchases(spark, data_dir), days)


def monthly_tier_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of member count and spend per tier.

    The `tier_history` table is partitioned by month. A rerun overwrites the whole table, which also
    removes stale partitions for months left empty by a date correction.
    """
    monthly_tiers_df = history.aggregate_monthly_tiers(*read_purchases(spark, data_dir))
    return Output(spark, output, "tier-history").table(
        "tier_history", monthly_tiers_df, partition_by="year_month"
    )


def approx_quartile_edges(
    spark: SparkSession, data_dir: str, *, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Estimate the inner quartile edges in one pass, each within `rank_error` of its true rank."""
    members = customer_features(spark, data_dir)
    return scoring.build_inner_edge_table(
        members, compute_approx_quartiles(members, MEASURES, rank_error)
    )


def approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Assign scores and tiers using approximate quartile edges, and write the edges to `estimated_edges`."""
    members = customer_features(spark, data_dir)
    edges = compute_approx_quartiles(members, MEASURES, rank_error)
    Output(spark, output, "estimated-scores").table(
        "estimated_edges", scoring.build_edge_table(spark, edges)
    )
    scored_df = scoring.with_scores(
        members, scoring.quartile_code_exprs(members, edges)
    )
    return scored_df.select(MEMBER_KEY, *MEASURES, *SCORE_COLUMNS, "tier")
