"""Jobs that process uploaded files. Invalid files are quarantined with a reason and never block valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.functions.dates import ISO_DATE_FORMAT
from tillmark.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tillmark.names import MEASURES, SCORE_COLUMNS
from tillmark.operators import records
from tillmark.operators.scoring import segment_without_prices
from tillmark.session import run_concurrently
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_table
from tillmark.sources.uploads import Uploads

_REJECTED = "rejected_files"


def _read_slot_uploads(spark: SparkSession, data_dir: str, slot: str) -> Uploads:
    return Uploads(
        read_table(spark, data_dir, "upload_files").where(col("slot") == slot)
    )


def validate_uploads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate that each upload is readable and has its slot's required columns, and report its shape.

    Rejected files are quarantined in `rejected_files` with their raw bytes and the rejection reason.
    """
    uploads = Uploads(read_table(spark, data_dir, "upload_files"))
    Output(spark, output, "validation").table(_REJECTED, uploads.rejected())
    return uploads.shapes()


def ingest_purchase_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    date_layout: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Load all uploaded purchase files into the typed table `ingested_lines`, and write `rejected_files`."""
    uploads = _read_slot_uploads(spark, data_dir, "purchases")
    tables = {
        "ingested_lines": records.parse_lines(uploads.records(), date_layout),
        _REJECTED: uploads.rejected(),
    }
    return Output(spark, output, "purchase-ingest").tables(tables)[0]


def uploaded_member_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    date_layout: str = ISO_DATE_FORMAT,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return measures, quartile codes and both rule-based segments per member in the uploaded purchase files.

    This is the rule dashboard for user-supplied sales data. It runs `ingest_purchase_files` first.
    """
    lines = ingest_purchase_files(
        spark, data_dir, output=output, date_layout=date_layout
    )
    return segment_without_prices(lines, thresholds)


def ingest_catalogue_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all uploaded catalogues into the typed table `ingested_products`, and write `rejected_files`."""
    uploads = _read_slot_uploads(spark, data_dir, "products")
    tables = {
        "ingested_products": records.parse_products(uploads.records()),
        _REJECTED: uploads.rejected(),
    }
    return Output(spark, output, "catalogue-ingest").tables(tables)[0]


def ingest_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Read the first sheet of every uploaded workbook into one table of cells, and write `broken_workbooks`."""
    workbooks = Uploads(
        read_table(spark, data_dir, "upload_files").where(
            ~col("file_name").endswith(".csv")
        )
    )
    Output(spark, output, "workbook-ingest").table(
        "broken_workbooks", workbooks.broken()
    )
    return workbooks.cells()


def _write_upload_results(
    uploads: Uploads, segmented_df: DataFrame, writer: Output
) -> None:
    run_concurrently(
        writer.spark,
        lambda: records.write_segmented_files(
            uploads, segmented_df, writer, "scored_files"
        ),
        lambda: writer.table(_REJECTED, uploads.rejected()),
    )


def bulk_score_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign a segment to each record in the uploaded R, F and M score files.

    Each accepted file is written as CSV with a header to `scored_files/file_id=<id>/part-*.csv`, preserving its
    columns and row order and adding or replacing the Segment column. Large files are split into part files,
    ordered by name, each with its own header. Rejected files are listed in `rejected_files`.
    """
    uploads = _read_slot_uploads(spark, data_dir, "scores")
    segmented_df = records.segment_scores(uploads.records())
    _write_upload_results(uploads, segmented_df, Output(spark, output, "bulk-scores"))
    return segmented_df.select("file_id", "row_no", *SCORE_COLUMNS, "segment")


def bulk_value_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Assign a threshold-based segment to each uploaded record of raw recency, frequency and spend.

    Writes `scored_files` and `rejected_files` in the same format as `bulk_score_files`.
    """
    uploads = _read_slot_uploads(spark, data_dir, "raw_values")
    segmented_df = records.segment_values(uploads.records(), thresholds)
    _write_upload_results(uploads, segmented_df, Output(spark, output, "bulk-values"))
    return segmented_df.select("file_id", "row_no", *MEASURES, "segment")
