"""Parse and classify records from uploaded files. Invalid fields become null and their records are kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from tillmark.functions.dates import parse_date
from tillmark.functions.numbers import parse_number, parse_price, parse_integer
from tillmark.functions.rules import (
    DEFAULT_THRESHOLDS,
    SEGMENTS,
    Thresholds,
    score_segment,
)
from tillmark.functions.text import to_csv_record
from tillmark.names import MEASURES, SCORE_COLUMNS
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.sources.csv_files import CATALOGUE_HEADERS, LINE_HEADERS
from tillmark.sources.storage import Output
from tillmark.sources.uploads import REQUIRED_HEADERS, Uploads, dense_fields, field

RECORDS_PER_PART = 50_000

_LEDGER_COLUMNS = dict(
    zip(SEGMENTS, ("vip", "loyal", "at_risk", "regular"), strict=True)
)
LEDGER_SCHEMA = ", ".join(
    [
        "file_id bigint, status string",
        *(f"{name} bigint" for name in _LEDGER_COLUMNS.values()),
    ]
)


def parse_lines(records: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse records into purchase lines. `bad_fields` counts the non-null fields that failed to parse."""
    raw = records.withColumns(
        {f"{column}_text": field(header) for header, column in LINE_HEADERS.items()}
    )
    parsed = raw.withColumns(
        {
            "member_number": parse_integer("member_number_text"),
            "purchase_date": parse_date("purchase_date_text", date_format),
            "product_id": parse_integer("product_id_text"),
            "item_count": parse_integer("item_count_text", "int"),
        }
    )
    bad_fields = " + ".join(
        f"int({column}_text IS NOT NULL AND {column} IS NULL)"
        for column in LINE_HEADERS.values()
    )
    return parsed.selectExpr(
        "file_id", "row_no", *LINE_HEADERS.values(), f"{bad_fields} AS bad_fields"
    )


def parse_products(records: DataFrame) -> DataFrame:
    """Parse records into catalogue rows, leaving names and categories unchanged."""
    raw_columns = (
        field(header).alias(column) for header, column in CATALOGUE_HEADERS.items()
    )
    numeric_columns = {
        "product_id": parse_integer("product_id"),
        "price": parse_price("price"),
    }
    return records.select("file_id", "row_no", *raw_columns).withColumns(
        numeric_columns
    )


def _parse_numeric_fields(slot: str, columns: tuple[str, ...]) -> dict[str, Column]:
    return {
        column: parse_number(field(name))
        for column, name in zip(columns, REQUIRED_HEADERS[slot], strict=True)
    }


def segment_scores(records: DataFrame) -> DataFrame:
    """Add r, f, m and their `segment` to records with the headers R, F and M."""
    return records.withColumns(
        _parse_numeric_fields("scores", SCORE_COLUMNS)
    ).withColumn("segment", score_segment())


def segment_values(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the three measures and their `segment` to records with the headers Recency, Frequency and Monetary."""
    return records.withColumns(
        _parse_numeric_fields("raw_values", MEASURES)
    ).withColumn("segment", thresholds.segment())


def segment_by_slot(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `segment` to a mix of score and raw-value records, using `slot` to select the rule."""
    segmented = segment_values(
        segment_scores(records).withColumnRenamed("segment", "by_scores"), thresholds
    )
    return segmented.selectExpr(
        *records.columns, "if(slot = 'scores', by_scores, segment) AS segment"
    )


def build_segment_ledger(uploads: Uploads, segmented: DataFrame) -> DataFrame:
    """Return each file's status and record count per segment. Counts are 0 for files without records."""
    files = uploads.files().select("file_id", "status")
    entries = segmented.select("file_id", "segment").unionByName(
        files, allowMissingColumns=True
    )
    counts = (
        count_if(col("segment") == segment).alias(name)
        for segment, name in _LEDGER_COLUMNS.items()
    )
    return entries.fillna({"status": "ok"}).groupBy("file_id", "status").agg(*counts)


def write_segmented_files(
    uploads: Uploads, segmented: DataFrame, output: Output, name: str
) -> None:
    """Write each accepted file as CSV with the Segment column added or replaced.

    Each part file has a header and up to RECORDS_PER_PART records.
    """
    headers = uploads.files().where("status = 'ok'")
    headers = headers.selectExpr(
        "file_id",
        f"explode(sequence(0, (data_rows - 1) div {RECORDS_PER_PART})) AS part",
        "0L AS row_no",
        "header",
        "width",
        "header AS fields",
        "cast(NULL AS array<int>) AS positions",
        "'Segment' AS segment",
    )
    records = segmented.withColumn(
        "part", expr(f"(row_no - 1) div {RECORDS_PER_PART}")
    ).select(headers.columns)
    segment_index = expr(
        "int(coalesce(nullif(array_position(header, 'Segment'), 0) - 1, width))"
    )
    rows = headers.union(records).withColumns(
        {"place": segment_index, "fields": dense_fields()}
    )
    fields = expr(
        "concat(slice(fields, 1, place), array(segment), slice(fields, place + 2, width))"
    )
    lines = rows.withColumn("fields", fields).select(
        "file_id", "part", "row_no", to_csv_record("fields").alias("line")
    )
    output.csv_parts(
        name,
        lines,
        "file_id",
        "row_no",
        most_parts=uploads.most_rows // RECORDS_PER_PART + 1,
    )


def get_latest_products(products: DataFrame, files: DataFrame) -> DataFrame:
    """Merge catalogues, keeping each product's rows from the most recently uploaded file that contains it."""
    timestamped = lookup_join(
        products.where("product_id IS NOT NULL"),
        files.select("file_id", "uploaded_at"),
        "file_id",
    )
    latest = timestamped.groupBy("product_id").agg(
        expr("max_by(file_id, (uploaded_at, file_id)) AS file_id")
    )
    latest, size = materialize_lookup(latest)
    return lookup_join(
        products, latest, ["product_id", "file_id"], "inner", size
    ).select(*CATALOGUE_HEADERS.values())
