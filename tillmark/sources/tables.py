"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import require_columns

_CATALOGUE_SCHEMA = {
    "product_id": "bigint",
    "product_name": "string",
    "price": "decimal(18,2)",
    "category": "string",
}

TABLE_SCHEMAS = {
    "purchase_lines": {
        "member_number": "bigint",
        "purchase_date": "string",
        "product_id": "bigint",
        "item_count": "int",
        "received_at": "timestamp_ntz",
    },
    "products": _CATALOGUE_SCHEMA,
    "uploaded_products": _CATALOGUE_SCHEMA,
    "upload_files": {
        "file_id": "bigint",
        "slot": "string",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "score_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "r": "int",
        "f": "int",
        "m": "int",
        "note": "string",
    },
    "value_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "recency": "int",
        "frequency": "int",
        "monetary": "double",
        "note": "string",
    },
    "new_customers": {
        "prospect_id": "bigint",
        "received_at": "timestamp_ntz",
        "recency": "int",
        "frequency": "int",
        "monetary": "double",
        "category_diversity": "int",
    },
    "saved_models": {
        "method_name": "string",
        "means": "array<double>",
        "deviations": "array<double>",
        "components": "array<struct<cluster_label:bigint,weight:double,centre:array<double>,covariance:array<double>>>",
    },
    "segment_playbook": {
        "segment": "string",
        "action_no": "int",
        "action_text": "string",
    },
    "cluster_playbook": {"cluster_label": "bigint", "advice": "string"},
    "threshold_settings": {
        "setting_id": "bigint",
        "r_thresh": "int",
        "f_thresh": "int",
        "m_thresh": "int",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its stored schema, without validation or casting."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, without: tuple[str, ...] = ()
) -> DataFrame:
    """Read a table and cast it to its declared schema. Columns in `without` are excluded; the rest are required."""
    schema = {
        column: dtype
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if column not in without
    }
    raw_df = read_raw_table(spark, data_dir, table_name)
    require_columns(raw_df, schema, table_name)
    return raw_df.selectExpr(
        *(f"cast({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read purchase lines without `received_at`, for jobs that do not need the ingestion time."""
    return read_table(spark, data_dir, "purchase_lines", without=("received_at",))


def read_purchases(
    spark: SparkSession, data_dir: str, catalogue: str = "products"
) -> tuple[DataFrame, DataFrame]:
    """Read purchase lines and the product catalogue, validating the required columns of both up front."""
    return read_lines(spark, data_dir), read_table(spark, data_dir, catalogue)


@dataclass(frozen=True)
class Inbox:
    """Parquet stream settings: the input directory (by default the table's own) and the file limit per micro-batch."""

    folder: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        # By default the file source skips files over a week older than the newest one, even if they are unprocessed.
        reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the table path can also be a single file.
        return reader.parquet(self.folder or f"{data_dir}/{{{table_name}.parquet}}")


DEFAULT_STREAM_SOURCE = Inbox()
