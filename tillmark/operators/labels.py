"""Aggregations and joins over multiple labelings of the same members.

Labels are stored in wide format, one column per method. Reports first group by all label columns, which
leaves a few hundred rows, and then unpivot the methods, so all six methods need only one pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnotnull

from tillmark.frames import collect_bounded
from tillmark.functions.dates import year_month
from tillmark.functions.literals import number
from tillmark.functions.money import spend
from tillmark.functions.numbers import percent
from tillmark.names import MEMBER_KEY, METHODS, get_short_name
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.operators.lines import (
    LINE_COLUMNS,
    price_lines,
    with_amounts,
    with_parsed_dates,
)

# Maps each labeling's display name to its label column.
Labelings = Mapping[str, str]

MAX_CLUSTERS = 1024


def unpivot_labels(
    df: DataFrame,
    labelings: Labelings,
    id_cols: Sequence[str],
    name_col: str = "method",
    label_col: str = "cluster",
) -> DataFrame:
    """Unpivot to one row per input row and labeling, with `id_cols`, the labeling's name and the label."""
    aliased = df.selectExpr(
        *id_cols, *(f"`{column}` AS `{method}`" for method, column in labelings.items())
    )
    return aliased.unpivot(list(id_cols), None, name_col, label_col)


def aggregate_cluster_totals(
    members: DataFrame, labelings: Labelings, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the member count, the sums of `sum_cols` and the overall `population` per method and cluster."""
    sum_exprs = [expr(f"sum({column}) AS {column}") for column in sum_cols]
    combinations = members.groupBy(*dict.fromkeys(labelings.values())).agg(
        expr("count(*) AS members"), *sum_exprs
    )
    return (
        unpivot_labels(combinations, labelings, ["members", *sum_cols])
        .repartition("method")
        .groupBy("method", "cluster")
        .agg(expr("sum(members) AS members"), *sum_exprs)
        .withColumn("population", F.sum("members").over(Window.partitionBy("method")))
        .sortWithinPartitions("method", "cluster")
    )


def with_tier_shares(scored: DataFrame) -> DataFrame:
    """Add the size and unrounded percentage share of each member's tier.

    The four tier counts are broadcast-joined because a window partitioned by tier would run each tier in one task.
    """
    tier_shares = aggregate_cluster_totals(scored, {"Tiers": "tier"}).selectExpr(
        "cluster AS tier",
        "members AS tier_members",
        "100 * members / population AS percent",
    )
    return scored.join(broadcast(tier_shares), "tier", "left")


def build_assignment_table(labelled: DataFrame) -> DataFrame:
    """Return each member's six labels, RFM score and tier, with the percentage of members sharing each label."""
    cluster_shares = aggregate_cluster_totals(labelled, METHODS).select(
        "method", "cluster", percent("members", "population")
    )
    map_entries = {method: [] for method in METHODS}
    for method, cluster, share in collect_bounded(
        cluster_shares.where("cluster IS NOT NULL"), MAX_CLUSTERS, "clusters"
    ):
        map_entries[method].append(f"{cluster}, {number(share)}")
    percent_exprs = [
        f"cast(map({', '.join(map_entries[method])}) AS map<int, double>)[{column}] AS {get_short_name(method).lower()}_percent"
        for method, column in METHODS.items()
    ]
    return labelled.selectExpr(
        MEMBER_KEY, *METHODS.values(), "rfm_score", "tier", *percent_exprs
    )


def join_labels_to_lines(
    lines: DataFrame, catalogue: DataFrame, labelled: DataFrame, labelings: Labelings
) -> DataFrame:
    """Return the purchase lines of labelled members, each with its date, amount and the member's labels."""
    labels, lookup_bytes = materialize_lookup(
        labelled.select(MEMBER_KEY, *labelings.values())
    )
    member_lines = (
        with_parsed_dates(lines).select(*LINE_COLUMNS).where(isnotnull(MEMBER_KEY))
    )
    labelled_lines = with_amounts(
        lookup_join(member_lines, labels, MEMBER_KEY, "inner", lookup_bytes),
        catalogue.select("product_id", "price"),
    )
    return labelled_lines.select(
        MEMBER_KEY, "purchase_date", "product_id", "amount", *labelings.values()
    )


def aggregate_member_spend(
    lines: DataFrame, catalogue: DataFrame, group_col: Column | str
) -> DataFrame:
    """Aggregate line count and `amount` by member and `group_col`, excluding lines with a null member key.

    Joining labels to these totals instead of the raw lines shuffles less data and avoids skew on the member key.
    """
    priced_lines = price_lines(lines, catalogue).where(isnotnull(MEMBER_KEY))
    return priced_lines.groupBy(MEMBER_KEY, group_col).agg(
        expr("count(*) AS lines"), spend().alias("amount")
    )


def aggregate_spend_by_month(
    lines: DataFrame,
    catalogue: DataFrame,
    labelled: DataFrame,
    label_cols: Sequence[str],
) -> DataFrame:
    """Aggregate line count and `amount` by purchase month and label combination. Undated lines have a null month."""
    return (
        aggregate_member_spend(
            lines, catalogue, expr("trunc(purchase_date, 'month') AS month")
        )
        .join(labelled.select(MEMBER_KEY, *label_cols), MEMBER_KEY, "left")
        .groupBy("month", *label_cols)
        .agg(expr("sum(lines) AS lines"), expr("sum(amount) AS amount"))
        .select(year_month("month").alias("year_month"), *label_cols, "lines", "amount")
    )


def compute_spend_trend(
    lines: DataFrame, catalogue: DataFrame, labelled: DataFrame, labelings: Labelings
) -> DataFrame:
    """Return total spend per method, purchase month and cluster."""
    monthly_spend = aggregate_spend_by_month(
        lines, catalogue, labelled, list(labelings.values())
    )
    unpivoted = unpivot_labels(monthly_spend, labelings, ["year_month", "amount"])
    return unpivoted.groupBy("method", "year_month", "cluster").agg(
        F.sum("amount").alias("amount")
    )


def aggregate_spend_by_category(
    lines: DataFrame, catalogue: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Aggregate line count, distinct buyers and spend by `cluster` and category (null for uncategorised lines)."""
    return (
        aggregate_member_spend(lines, catalogue, "category")
        .join(labelled.select(MEMBER_KEY, "cluster"), MEMBER_KEY)
        .groupBy("cluster", "category")
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("buyers"),
            F.sum("amount").alias("amount"),
        )
    )
