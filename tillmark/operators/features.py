"""Aggregate purchase lines into recency, frequency, monetary value and diversity per member.

This is the only step that reads the full purchase line table, so it uses one scan and one shuffle of
fixed-width partial sums. Even a skewed member with a third of all lines shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, isnotnull, lit, when

from tillmark.frames import require_columns
from tillmark.functions.dates import MICROS_PER_DAY, epoch_micros, parse_date
from tillmark.functions.numbers import without_nan
from tillmark.names import FEATURES, MEASURES, MEMBER_KEY
from tillmark.operators.catalogue import FoldedCatalogue
from tillmark.operators.joins import HotKeys
from tillmark.operators.lines import LINE_COLUMNS
from tillmark.sources.storage import materialize


def member_features(
    lines: DataFrame,
    catalogue: DataFrame,
    hot_keys: HotKeys | None = None,
    **extra: Column,
) -> DataFrame:
    """Compute four features per member, materialized so that downstream steps do not rescan the lines.

    - recency: days from the member's latest valid date to the latest valid date across all lines
    - frequency: count of lines with a product, including products missing from the catalogue;
      a line that matches duplicate catalogue entries counts once per match
    - monetary: exact sum of count * price, negative if returns exceed purchases
    - category_diversity: number of distinct categories, compared by exact match

    Lines are not deduplicated. `extra` adds named aggregates over each member's lines, with dates and
    prices attached. Pass `hot_keys` when the lines are expensive to scan, such as the output of a join.
    """
    require_columns(lines, LINE_COLUMNS, "purchase lines")
    catalogue_lookup = FoldedCatalogue.of(catalogue)
    aggregates = {"category_diversity": catalogue_lookup.diversity(), **extra}
    totals = catalogue_lookup.totals(
        lines,
        [],
        [aggregate.alias(name) for name, aggregate in aggregates.items()],
        hot_keys,
    )
    return with_recency(totals, MEMBER_KEY, "last_date").select(
        MEMBER_KEY, *FEATURES, *extra
    )


def unmatched_lines() -> Column:
    """Return an `extra` aggregate for `member_features` that counts lines whose product is not in the catalogue."""
    return expr("count_if(product_id IS NOT NULL AND matches IS NULL)")


def with_recency(
    totals: DataFrame, customer_col: str, last_seen_col: str, days_after: int = 0
) -> DataFrame:
    """Materialize per-customer totals and derive `recency` from the date or timestamp in `last_seen_col`.

    Recency is the number of whole days to a reference time, `days_after` days after the maximum of
    `last_seen_col`. The row with a null customer key contributes to that maximum and is then dropped.
    Customers without a valid timestamp get the recency of the longest-inactive customer. Both time
    bounds are collected as observed metrics during the write, which avoids an extra scan.
    """
    last_seen_micros = epoch_micros(
        last_seen_col, totals.schema[last_seen_col].dataType
    )
    has_customer = isnotnull(customer_col)
    observation = Observation()
    materialized_df = materialize(
        totals.observe(
            observation,
            F.max(last_seen_micros).alias("last"),
            F.min(when(has_customer, last_seen_micros)).alias("first"),
        )
    )
    time_bounds = observation.get
    recency_micros = lit(time_bounds["last"]).cast("bigint") - coalesce(
        last_seen_micros, lit(time_bounds["first"])
    )
    return (
        materialized_df.where(has_customer)
        .withColumn("recency", recency_micros)
        .withColumn(
            "recency", expr(f"int(recency div {MICROS_PER_DAY}) + {days_after}")
        )
    )


def compute_recovered_recency(lines: DataFrame) -> DataFrame:
    """Compute each member's latest date and recency from `date_read`, with counts of recovered and undated lines."""
    totals = lines.groupBy(MEMBER_KEY).agg(
        expr("max(date_read) AS last_date"),
        count_if(isnotnull("date_read") & parse_date("purchase_date").isNull()).alias(
            "recovered_lines"
        ),
        expr("count_if(date_read IS NULL) AS undated_lines"),
    )
    members = with_recency(totals, MEMBER_KEY, "last_date")
    return members.select(
        MEMBER_KEY, "last_date", "recency", "recovered_lines", "undated_lines"
    )


def build_rfm_snapshot(
    log: DataFrame,
    customer_col: str,
    time_col: str,
    count_col: str,
    amount: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Compute recency, frequency and monetary value from any timestamped log, without a catalogue.

    The snapshot time is 24 hours after the log's latest timestamp, so recency is at least 1. Frequency
    counts the rows where `count_col` is not null. If `amount` is omitted or is not a column of the log,
    monetary value falls back to frequency. `time_col` holds dates, timestamps, or strings in
    `date_format` (yyyy-MM-dd by default); unparseable strings are treated as null.
    """
    require_columns(log, (customer_col, time_col, count_col), "log")
    column_types = dict(log.dtypes)
    frequency = monetary = count(count_col)
    if amount in column_types:
        monetary = coalesce(
            F.sum(
                without_nan(amount)
                if column_types[amount] in ("float", "double")
                else amount
            ),
            lit(0),
        )
    totals = log.groupBy(customer_col).agg(
        F.max(
            parse_date(time_col, date_format)
            if column_types[time_col] == "string"
            else time_col
        ).alias("last_seen"),
        frequency.alias("frequency"),
        monetary.alias("monetary"),
    )
    return with_recency(totals, customer_col, "last_seen", days_after=1).select(
        customer_col, *MEASURES
    )


def with_next_day_recency(members: DataFrame) -> DataFrame:
    """Shift the recency reference date to the day after the last sale, as the threshold rule expects."""
    return members.withColumn("recency", expr("recency + 1"))
