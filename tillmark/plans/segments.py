"""Jobs that assign customers to rule-based marketing segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.dates import ISO_DATE_FORMAT
from tillmark.functions.money import MONEY, round_to_cents
from tillmark.functions.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    detailed_segment,
    score_segment,
)
from tillmark.names import MEASURES, MEMBER_KEY, SCORE_COLUMNS
from tillmark.operators import segments
from tillmark.operators.features import with_next_day_recency, build_rfm_snapshot
from tillmark.operators.scoring import segment_snapshot, segment_without_prices
from tillmark.plans.features import customer_features
from tillmark.plans.scores import scored_members
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_lines, read_raw_table, read_table


def segments_by_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to one of four marketing segments based on their R, F and M quartile scores."""
    return scored_members(spark, data_dir).select(
        MEMBER_KEY, *SCORE_COLUMNS, score_segment().alias("segment")
    )


def segments_by_thresholds(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each member to one of four marketing segments based on raw recency, frequency and spend."""
    members = with_next_day_recency(customer_features(spark, data_dir))
    return members.select(MEMBER_KEY, *MEASURES, thresholds.segment().alias("segment"))


def seven_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's R, F and M scores using the detailed seven-segment scheme."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests_df.select(
        "request_id", *SCORE_COLUMNS, "note", detailed_segment().alias("segment")
    )


def seven_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count and spend per segment under the detailed seven-segment scheme."""
    return segments.aggregate_size_and_spend(
        scored_members(spark, data_dir).withColumn("segment", detailed_segment()),
        "segment",
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the marketing segments by member count."""
    return segments.rank_segments(segments_by_scores(spark, data_dir))


def segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign list by joining each member to the playbook actions for their segment."""
    playbook_df = read_table(spark, data_dir, "segment_playbook")
    return segments.with_actions(
        segments_by_scores(spark, data_dir).select(MEMBER_KEY, "segment"), playbook_df
    )


def rule_crosstab(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Cross-tabulate member count and spend by tier, score segment and threshold segment."""
    members = with_next_day_recency(scored_members(spark, data_dir))
    segment_exprs = {
        "score_segment": score_segment(),
        "threshold_segment": thresholds.segment(),
    }
    return segments.aggregate_size_and_spend(
        members.withColumns(segment_exprs), "tier", *segment_exprs
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return segment sizes and spend for each candidate threshold setting.

    Settings with a threshold that is missing or below 1 are rejected and written to `refused_settings`.
    """
    settings_df = read_table(spark, data_dir, "threshold_settings")
    Output(spark, output, "threshold-sweep").table(
        "refused_settings", segments.refused_settings(settings_df)
    )
    return segments.sweep_thresholds(
        with_next_day_recency(customer_features(spark, data_dir)), settings_df
    )


def rule_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return measures, quartile codes and both rule-based segments per member, without using a catalogue.

    The counts for the dashboard charts are written to `score_counts` and `segment_counts`.
    """
    members = segment_without_prices(read_lines(spark, data_dir), thresholds)
    Output(spark, output, "rule-dashboard").tables(
        {
            "score_counts": segments.count_scores(members),
            "segment_counts": segments.rank_segments(members),
        }
    )
    return members


def scored_order_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "orders",
    customer: str = "o_custkey",
    time: str = "o_orderdate",
    counted: str = "o_orderkey",
    amount: str | None = "o_totalprice",
    date_layout: str = ISO_DATE_FORMAT,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return measures, quartile codes and both rule-based segments per customer from any transaction table.

    Amounts are rounded to cents and then summed exactly. Without an amount column, frequency is used as a proxy
    for spend. Warns and returns no rows if ties leave a measure with fewer than four bins.
    """
    transactions_df = read_raw_table(spark, data_dir, table)
    if amount in transactions_df.columns:
        transactions_df = transactions_df.withColumn("_cents", round_to_cents(amount))
        amount = "_cents"
    snapshot_df = build_rfm_snapshot(
        transactions_df, customer, time, counted, amount, date_layout
    ).toDF("customer_id", *MEASURES)
    return segment_snapshot(
        snapshot_df.withColumn("monetary", col("monetary").cast(MONEY)), thresholds
    )


def answer_value_requests(
    spark: SparkSession, data_dir: str, *, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Deduplicate the raw RFM value requests and return each with its segment and actions.

    Use `operators.segments.classify_request` to classify a single request.
    """
    requests_df = read_table(
        spark, data_dir, "value_requests", without=("requested_at",)
    ).distinct()
    return segments.classify_requests(
        requests_df, read_table(spark, data_dir, "segment_playbook"), thresholds
    )
