"""Shared helpers for projecting document tables and joining operator results back to the original rows."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tillmark.frames import require_columns
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.session import session_defaults
from tillmark.sources.storage import materialize


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid name collisions with an operator's own columns."""
    require_columns(docs, ("doc_id", "text"), "documents")
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *aliased_cols
    )


def select_unicode_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Like `select_texts`, but replace invalid UTF-8 with U+FFFD for character-level operators."""
    return select_texts(docs, **extra_cols).withColumn("text", make_valid_utf8("text"))


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize `df` with small Arrow batches. By default, Spark sends texts to Python 64 MB at a time."""
    with session_defaults(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}
    ):
        return materialize(df)


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null row key from `doc_id` and a hash of `text` and `extra_cols`."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty(), *extra_cols))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches none of the lower-cased column names in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def anti_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the single-column DataFrame `keys`, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    match_col = unique_column_name(docs, "listed")
    keys, size = materialize_lookup(
        keys.toDF(key_col).distinct().withColumn(match_col, lit(True))
    )
    joined = lookup_join(docs.withColumn(key_col, key), keys, key_col, size=size)
    return joined.where(isnull(match_col)).drop(key_col, match_col)


def select_one_row_per_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return one row for each `key` in the single-column DataFrame `keys`, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    keys, size = materialize_lookup(keys.toDF(key_col).distinct())
    return (
        lookup_join(docs.withColumn(key_col, key), keys, key_col, "inner", size)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
