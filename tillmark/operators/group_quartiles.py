"""Exact per-group quartile codes, for any number of groups of any size.

This uses the same search as `quartiles`, but entirely in DataFrames: count rows per bucket, keep the
buckets containing a target rank, and rank their distinct values. Each window partition holds at most
one group's buckets or one bucket's distinct values, so even a skewed group with a third of all rows
is not a bottleneck.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillmark.functions.literals import array
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.operators.quartiles import bucket_index_sql

# Target ranks: the lower neighbours of the five quartile edges, followed by their upper neighbours.
_NUM_EDGES = 5
_NUM_RANKS = 2 * _NUM_EDGES
_TARGET_RANKS = array(
    f"((total - 1) * {edge} + {offset}) div 4"
    for offset in (0, 3)
    for edge in range(_NUM_EDGES)
)
_RANK_IN_BUCKET = "rank >= start AND rank < start + rows"


def with_group_codes(
    df: DataFrame,
    group_col: str,
    code_cols: Mapping[str, str],
    flag_col: str = "all_distinct",
) -> DataFrame:
    """Add each measure's per-group quartile code. `code_cols` maps measures to output column names.

    `flag_col` indicates whether every measure has five distinct edges in the group. `group_col` must
    not contain nulls, and measures must be integers or monetary amounts. `df` is scanned three times.

    No interpolation is needed: no value in the group lies between an edge and its lower neighbour, and
    two edges differ if and only if the first's lower neighbour is less than the second's upper neighbour.
    """
    dtypes = dict(df.dtypes)
    bounds, gap_checks, new_cols = [], [], {}
    for index, (measure, code_col) in enumerate(code_cols.items()):
        neighbour_exprs = [
            f"neighbours[{index * _NUM_RANKS + slot}]" for slot in range(_NUM_RANKS)
        ]
        lower, upper = neighbour_exprs[:_NUM_EDGES], neighbour_exprs[_NUM_EDGES:]
        bounds += [
            f"cast({lower[edge]} AS {dtypes[measure]}) AS _{code_col}_{edge}"
            for edge in (1, 2, 3)
        ]
        gap_checks += [
            f"{lower[edge]} < {upper[edge + 1]}" for edge in range(_NUM_EDGES - 1)
        ]
        new_cols[code_col] = expr(
            " + ".join(f"int(`{measure}` > _{code_col}_{edge})" for edge in (1, 2, 3))
        )
    new_cols[flag_col] = expr("coalesce(_distinct, false)")

    neighbours = _find_edge_neighbours(df, group_col, list(code_cols))
    edges, size_bytes = materialize_lookup(
        neighbours.selectExpr(
            group_col, *bounds, f"{' AND '.join(gap_checks)} AS _distinct"
        )
    )
    return (
        lookup_join(df, edges, group_col, size=size_bytes)
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def _find_edge_neighbours(
    df: DataFrame, group_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return one row per group, with a `neighbours` map of the values at each measure's ten target ranks."""
    stack_args = ", ".join(
        f"{index}, {bucket_index_sql(measure)}"
        for index, measure in enumerate(measures)
    )
    bucketed = (
        df.select(group_col, *measures)
        .selectExpr("*", f"stack({len(measures)}, {stack_args}) AS (measure, bucket)")
        .where("bucket IS NOT NULL")
    )
    bucket_keys = [group_col, "measure", "bucket"]
    target_buckets, size_bytes = materialize_lookup(
        _find_target_buckets(bucketed, group_col)
    )

    value_sql = f"CASE measure {' '.join(f'WHEN {i} THEN `{measure}`' for i, measure in enumerate(measures))} END"
    running_count = F.sum("rows").over(Window.partitionBy(bucket_keys).orderBy("value"))
    return (
        lookup_join(bucketed, target_buckets, bucket_keys, "inner", size_bytes)
        .groupBy(*bucket_keys, "total", "start", expr(f"{value_sql} AS value"))
        .agg(expr("count(*) AS rows"))
        .withColumn("start", expr("start - rows") + running_count)
        .selectExpr("*", f"posexplode({_TARGET_RANKS}) AS (slot, rank)")
        .where(_RANK_IN_BUCKET)
        .groupBy(group_col)
        .agg(
            expr(
                f"map_from_entries(collect_list((measure * {_NUM_RANKS} + slot, value))) AS neighbours"
            )
        )
    )


def _find_target_buckets(bucketed: DataFrame, group_col: str) -> DataFrame:
    """Return the buckets containing a target rank, with their `start` rank and the measure's `total` row count."""
    measure_window = Window.partitionBy(group_col, "measure")
    return (
        bucketed.groupBy(group_col, "measure", "bucket")
        .agg(expr("count(*) AS rows"))
        .withColumn("total", F.sum("rows").over(measure_window))
        .withColumn(
            "start", F.sum("rows").over(measure_window.orderBy("bucket")) - col("rows")
        )
        .where(f"exists({_TARGET_RANKS}, rank -> {_RANK_IN_BUCKET})")
        .drop("rows")
    )
