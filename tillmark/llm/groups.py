"""Skew-tolerant window functions for groups that may be too large for one task.

Each group is salted into shards by hashing the `salt_cols` of its rows. The group-wide window sees only one
partial aggregate per shard, and its result is joined back on group key and shard. Both functions scan `rows`
twice, so pass a materialized DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, xxhash64

_MIN_SHARDS = 256


def _with_shard(rows: DataFrame, salt_cols: list[str]) -> DataFrame:
    num_shards = max(
        _MIN_SHARDS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.withColumn("_shard", pmod(xxhash64(*salt_cols), num_shards))


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_cols: list[str],
    **aggs: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add aggregates over each `key`, which must be non-null. Each aggregate is `(F.min, F.max or F.sum, value)`."""
    sharded = _with_shard(rows, salt_cols)
    partials = sharded.groupBy(key, "_shard").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(key)
    totals = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return sharded.join(totals, [key, "_shard"]).drop("_shard")


def with_group_row_number(
    rows: DataFrame,
    key: str,
    salt_cols: list[str],
    tiebreakers: list[str],
    output_col: str,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each `key`, which must be non-null.

    The numbering is determined by the `salt_cols` and `tiebreakers` columns, so it is stable across task retries.
    """
    sharded = _with_shard(rows, salt_cols)
    running_window = Window.partitionBy(key).orderBy("_shard")
    offsets = sharded.groupBy(key, "_shard").count()
    offsets = offsets.select(
        key,
        "_shard",
        (F.sum("count").over(running_window) - col("count")).alias("_first"),
    )
    shard_row_number = row_number().over(
        Window.partitionBy(key, "_shard").orderBy(*salt_cols, *tiebreakers)
    )
    numbered = sharded.withColumn(output_col, shard_row_number - 1).join(
        offsets, [key, "_shard"]
    )
    return numbered.withColumn(output_col, col(output_col) + col("_first")).drop(
        "_shard", "_first"
    )
