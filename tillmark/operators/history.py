"""Point-in-time tiers, computed from a single aggregation of the purchase lines.

Changing the reference date shifts all recency values and edges equally, so historical scores need only
each member's last purchase as of that time, not the historical reference date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    isnotnull,
    lead,
    when,
)

from tillmark.frames import collect_bounded
from tillmark.functions.dates import CALENDAR_MONTHS, year_month
from tillmark.functions.literals import array
from tillmark.functions.money import spend
from tillmark.names import MEASURES, MEMBER_KEY
from tillmark.operators.features import member_features
from tillmark.operators.lines import price_lines, with_parsed_dates
from tillmark.operators.quartiles import compute_exact_quartiles
from tillmark.operators.scoring import (
    quartile_code_exprs,
    with_group_scores,
    with_scores,
)
from tillmark.sources.storage import materialize

_PREVIOUS_MEASURES = tuple(f"earlier_{measure}" for measure in MEASURES)


def count_tier_transitions(
    lines: DataFrame, catalogue: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Count members by their previous tier, as of `lookback_days` before the last sale, and their current tier.

    Members with no dated purchase on or before the cutoff have a `from_tier` of 'New'.
    """
    last_day = (
        with_parsed_dates(lines).selectExpr("unix_date(max(purchase_date))").first()[0]
    )
    cutoff = f"date_from_unix_date({'NULL' if last_day is None else last_day - lookback_days})"
    cutoff_filter = f"purchase_date <= {cutoff}"
    last_date_at_cutoff = f"max(if({cutoff_filter}, purchase_date, NULL))"
    has_prior_purchase = expr(f"{last_date_at_cutoff} IS NOT NULL")
    members = member_features(
        lines,
        catalogue,
        earlier_recency=expr(f"datediff({cutoff}, {last_date_at_cutoff})"),
        earlier_frequency=when(
            has_prior_purchase,
            expr(f"count_if({cutoff_filter} AND product_id IS NOT NULL)"),
        ),
        earlier_monetary=when(
            has_prior_purchase, spend(f"if({cutoff_filter}, item_count, NULL)")
        ),
    )
    edges = compute_exact_quartiles(members, [*_PREVIOUS_MEASURES, *MEASURES])
    previous = with_scores(
        members, quartile_code_exprs(members, edges, _PREVIOUS_MEASURES)
    )
    previous = previous.selectExpr(*MEASURES, "coalesce(tier, 'New') AS from_tier")
    current = with_scores(previous, quartile_code_exprs(previous, edges))
    return current.groupBy("from_tier", col("tier").alias("to_tier")).agg(
        count("*").alias("members")
    )


def aggregate_monthly_tiers(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the member count and cumulative spend per tier at the end of each month with a dated sale.

    Each month uses its own exact quartiles, so later purchases never change its results.
    """
    running_totals = _compute_running_totals(lines, catalogue)
    month_rows = collect_bounded(
        running_totals.select("month").distinct(), CALENDAR_MONTHS, "months"
    )
    months = sorted(row.month for row in month_rows)
    months_sql = f"cast({array(months)} AS array<int>)"
    start = f"array_position({months_sql}, month)"
    stop = f"coalesce(array_position({months_sql}, next_month), {len(months) + 1})"
    monthly_snapshots = (
        running_totals.where(isnotnull(MEMBER_KEY))
        .withColumn(
            "month", expr(f"explode(slice({months_sql}, {start}, {stop} - {start}))")
        )
        .selectExpr("month", "month - last_day AS recency", "frequency", "monetary")
    )
    return (
        with_group_scores(monthly_snapshots, "month")
        .groupBy("month", "tier")
        .agg(count("*").alias("members"), F.sum("monetary").alias("monetary"))
        .select(
            year_month(date_from_unix_date("month")).alias("year_month"),
            "tier",
            "members",
            "monetary",
        )
    )


def _compute_running_totals(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each member's running totals for every month with a purchase, valid until `next_month`.

    Each month is represented by its last day, in days since the epoch. Every pass forward-fills inactive
    months on the fly, so the full member-by-month table is never materialized or shuffled.
    """
    member_window = Window.partitionBy(MEMBER_KEY).orderBy("month")
    return materialize(
        price_lines(lines, catalogue)
        .groupBy(MEMBER_KEY, expr("unix_date(last_day(purchase_date)) AS month"))
        .agg(
            expr("unix_date(max(purchase_date)) AS last_day"),
            count("product_id").alias("frequency"),
            spend().alias("monetary"),
        )
        .where("last_day IS NOT NULL")
        .withColumns(
            {
                "frequency": F.sum("frequency").over(member_window),
                "monetary": F.sum("monetary").over(member_window),
                "next_month": lead("month").over(member_window),
            }
        )
    )
