"""Streaming aggregations over purchase lines.

Each micro-batch is pre-aggregated by member to limit skew from high-volume members. The totals are
then merged into a persisted table, so no other streaming state is needed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from tillmark.functions.dates import year_month
from tillmark.functions.money import MONEY
from tillmark.names import MEMBER_KEY
from tillmark.operators.catalogue import FoldedCatalogue
from tillmark.operators.incremental import MemberTotals
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.sources.running_table import RunningTable
from tillmark.sources.storage import Output, stage_scope
from tillmark.streaming.service import Service


def maintain_member_totals(
    lines: DataFrame, catalogue: DataFrame, output: Output
) -> Service:
    """Upsert each member's last purchase date, frequency, spend and category diversity into `member_totals`."""
    totals = MemberTotals(output.spark, output.path("member_totals"))
    prices = totals.adopt(catalogue)
    writer = lines.writeStream.foreachBatch(
        lambda batch_df, batch_id: totals.upsert(batch_id, batch_df, prices)
    )
    return Service("member_totals", output, writer, totals.read)


def maintain_monthly_spend(
    lines: DataFrame,
    catalogue: DataFrame,
    score_members: Callable[[], DataFrame],
    output: Output,
) -> Service:
    """Maintain line counts and spend per purchase month and tier in `monthly_spend`, including late data.

    `score_members` returns each member's `tier`. It is called on the first start only, so a restart cannot
    reassign tiers partway through the aggregation. Members missing from its result get a null tier.
    """
    tiers = RunningTable(
        output.spark, output.path("member_tiers"), f"{MEMBER_KEY} bigint, tier string"
    )
    if not tiers.has(0):
        tiers.replace(0, score_members().select(MEMBER_KEY, "tier"))
    schema = f"year_month string, tier string, lines bigint, amount {MONEY}"
    table = RunningTable(
        output.spark, output.path("monthly_spend"), schema, _merge_monthly_totals
    )
    prices = FoldedCatalogue.of(catalogue).stored()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            with stage_scope():
                table.replace(
                    batch_id,
                    table.merged_with(
                        aggregate_batch_spend(batch_df, prices, tiers.read())
                    ),
                )

    return Service(
        "monthly_spend", output, lines.writeStream.foreachBatch(merge_batch), table.read
    )


def aggregate_batch_spend(
    lines: DataFrame, prices: FoldedCatalogue, tiers: DataFrame
) -> DataFrame:
    """Aggregate a micro-batch's `lines` and `amount` per member and month, replacing the member key with its tier.

    The tier table is first filtered to the batch's members, so a small batch scans it but does not shuffle it.
    """
    month = year_month("purchase_date").alias("year_month")
    line_count = expr("sum(coalesce(matches, 1)) AS lines")
    totals = prices.totals(lines.where(isnotnull(MEMBER_KEY)), [month], [line_count])
    totals, size = materialize_lookup(
        totals.selectExpr(MEMBER_KEY, "year_month", "lines", "monetary AS amount")
    )
    batch_tiers = lookup_join(
        tiers, totals.select(MEMBER_KEY).distinct(), MEMBER_KEY, "inner", size
    )
    return totals.join(batch_tiers, MEMBER_KEY, "left").drop(MEMBER_KEY)


def _merge_monthly_totals(months: DataFrame) -> DataFrame:
    return months.groupBy("year_month", "tier").agg(
        expr("sum(lines) AS lines"), expr("sum(amount) AS amount")
    )
