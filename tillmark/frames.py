"""DataFrame helpers for column validation, repartitioning, and safely moving small datasets to and from the driver."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Fail fast if any required column is missing. Names are case-sensitive."""
    actual_columns = df.columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{description}: missing column(s) {', '.join(missing)}; found {', '.join(actual_columns)}"
        )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of model parameters without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def repartition_if_skewed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition skewed or under-partitioned data so expensive per-row work uses all cores; otherwise skip the shuffle.

    Detecting skew may trigger a row count, so `df` should be read from a materialized table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions < parallelism:
        return df.repartition(parallelism, *keys)
    return (
        df.repartition(parallelism * math.ceil(num_partitions / parallelism), *keys)
        if _is_skewed(df, parallelism)
        else df
    )


def _is_skewed(df: DataFrame, parallelism: int) -> bool:
    """Return whether any partition has more than twice the average number of rows per core.

    Spark splits files by byte range but assigns each Parquet row group to a single split, which can leave others empty.
    """
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return bool(
        partition_counts_df.selectExpr(
            f"max(count) * {parallelism} > 2 * sum(count)"
        ).first()[0]
    )
