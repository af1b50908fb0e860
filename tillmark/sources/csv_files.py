"""UTF-8 CSV directories with headers, used for input shop exports and output reports."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    when,
    xxhash64,
)

from tillmark.frames import require_columns
from tillmark.functions.dates import parse_date
from tillmark.sources.tables import TABLE_SCHEMAS, to_ddl

_log = logging.getLogger(__name__)

_CASE_SENSITIVE = "spark.sql.caseSensitive"

# RFC 4180 quoting, with whitespace preserved and nulls as empty fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Mappings from source CSV headers to table column names.
LINE_HEADERS = {
    "Member_number": "member_number",
    "Date": "purchase_date",
    "productId": "product_id",
    "items": "item_count",
}
CATALOGUE_HEADERS = {
    "productId": "product_id",
    "productName": "product_name",
    "price": "price",
    "Category": "category",
}


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _group_files_by_layout(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> list[tuple[list[str], bool]]:
    """Group files by header and by whether they have multiline fields, using one splittable scan."""
    line = col("value")
    is_header = reduce(
        and_,
        (line.contains(name) for name in columns),
        col("_metadata.file_block_start") == 0,
    )
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    has_open_quote = line.contains('"') & (quote_count % 2 == 1)
    lines_df = spark.read.text(path).select(
        "_metadata.file_path",
        when(is_header, xxhash64(line)).alias("header"),
        when(is_header, monotonically_increasing_id()).alias("place"),
        has_open_quote.alias("spans"),
    )
    groups = defaultdict(list)
    for row in (
        lines_df.groupBy("file_path")
        .agg(min_by("header", "place"), bool_or("spans"))
        .collect()
    ):
        groups[row[1:]].append(escape_glob(unquote(row.file_path)))
    return sorted(
        (sorted(files), multiline) for (_, multiline), files in groups.items()
    ) or [([path], False)]


def _build_strict_reader(spark: SparkSession, **options: bool) -> DataFrameReader:
    return spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST", **options
    )


def _read_typed_rows(
    reader: DataFrameReader,
    files: list[str],
    header: list[str],
    schema: Mapping[str, str],
) -> DataFrame:
    df = reader.schema(
        to_ddl({name: schema.get(name, "string") for name in header})
    ).csv(files)
    return df.select(
        *schema, col("_metadata.file_modification_time").alias("modified_at")
    )


def _try_read_uniform(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame | None:
    """Read all files using the first file's header, or return None if a layout mismatch could go undetected."""
    text_df = spark.read.text(path)
    first_row = text_df.first()
    header = first_row.value.replace('"', "").split(",") if first_row else []
    # A split multiline record lacks fields or ends in a quote, which only a trailing string column would accept.
    if sorted(header) != sorted(schema) or schema[header[-1]] == "string":
        return None
    # Spark's header validation skips blank files, and ignores case if the session is explicitly case-insensitive.
    undersized_df = text_df.where(col("_metadata.file_size") < len(first_row.value))
    if not undersized_df.isEmpty() or spark.conf.get(_CASE_SENSITIVE, "true") != "true":
        return None
    files = sorted(escape_glob(unquote(file)) for file in text_df.inputFiles())
    return _read_typed_rows(
        _build_strict_reader(spark, columnPruning=False, ignoreCorruptFiles=False),
        files,
        header,
        schema,
    )


def run_with_csv_fallback(
    spark: SparkSession, job: Callable[[bool], DataFrame]
) -> DataFrame:
    """Run a job assuming a uniform CSV layout, and retry without that assumption if the read fails.

    The job must pass its argument to `read_csv` as `uniform` and read all rows, unfiltered, before returning.
    """
    sc = spark.sparkContext
    previous_setting = sc.getLocalProperty(_CASE_SENSITIVE)
    # A thread-local property makes header validation case-sensitive without affecting the session's other threads.
    sc.setLocalProperty(_CASE_SENSITIVE, "true")
    try:
        return job(True)
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    finally:
        sc.setLocalProperty(_CASE_SENSITIVE, previous_setting)
    _log.warning(
        "the CSV files could not be read as uniform; grouping them by header and line breaks"
    )
    return job(False)


def read_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str], uniform: bool = False
) -> DataFrame:
    """Read the `schema` columns from a CSV file or directory, adding the file modification time as `modified_at`.

    Columns are matched by header name, so files may differ in column order or have extra columns. A missing
    column fails immediately; a value of the wrong type fails when it is read. Files are split across
    tasks unless they contain multiline fields.

    Detecting file layouts takes an extra scan. With `uniform`, intended for `run_with_csv_fallback`, the scan
    is skipped when a different header or a multiline field would fail the read anyway. In that case, an
    unclosed quote before a line's last number goes unreported and the number is parsed.
    """
    if uniform and (df := _try_read_uniform(spark, path, schema)) is not None:
        return df
    dfs = []
    for files, multiline in _group_files_by_layout(spark, path, schema):
        reader = _build_strict_reader(spark, multiLine=multiline)
        header_df = reader.csv(files[0])
        require_columns(header_df, schema, files[0])
        dfs.append(_read_typed_rows(reader, files, header_df.columns, schema))
    return reduce(DataFrame.union, dfs)


def read_lines_csv(
    spark: SparkSession,
    path: str,
    date_format: str | None = None,
    uniform: bool = False,
) -> DataFrame:
    """Read purchase lines from CSV, using the file modification time as `received_at`.

    Dates matching `date_format` are normalized to yyyy-MM-dd. Unparseable values are left unchanged
    so that date validation can report them.
    """
    lines_df = _read_with_table_schema(
        spark, path, LINE_HEADERS, TABLE_SCHEMAS["purchase_lines"], uniform
    )
    if date_format:
        normalized_date = parse_date("purchase_date", date_format).cast("string")
        lines_df = lines_df.withColumn(
            "purchase_date", coalesce(normalized_date, "purchase_date")
        )
    return lines_df.withColumn(
        "received_at", col("modified_at").cast("timestamp_ntz")
    ).drop("modified_at")


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a product catalogue from CSV."""
    return _read_with_table_schema(
        spark, path, CATALOGUE_HEADERS, TABLE_SCHEMAS["products"]
    ).drop("modified_at")


def _read_with_table_schema(
    spark: SparkSession,
    path: str,
    column_map: Mapping[str, str],
    schema: Mapping[str, str],
    uniform: bool = False,
) -> DataFrame:
    df = read_csv(
        spark,
        path,
        {header: schema[column] for header, column in column_map.items()},
        uniform,
    )
    return df.toDF(*column_map.values(), "modified_at")
