"""Parse uploaded CSV files and workbooks into DataFrames of files, records and cells.

Spark's CSV source requires one schema for all files and fails the whole read on error, but uploads have
their own headers and must fail independently. Files are therefore decoded in parallel into record chunks.
Each chunk carries its file's header and validation status, which avoids joining or grouping by file
and lets the records of a very large file be distributed across tasks.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, get, lit, nullif
from pyspark.sql.pandas.types import from_arrow_schema

from tillmark.frames import require_columns, repartition_if_skewed
from tillmark.functions.literals import array
from tillmark.sources.csv_files import CATALOGUE_HEADERS, LINE_HEADERS
from tillmark.sources.decoding import UnreadableFileError, decode
from tillmark.sources.storage import StagedTable

# The header names that each upload slot requires.
REQUIRED_HEADERS = {
    "purchases": tuple(LINE_HEADERS),
    "products": tuple(CATALOGUE_HEADERS),
    "scores": ("R", "F", "M"),
    "raw_values": ("Recency", "Frequency", "Monetary"),
}

RECORDS_PER_CHUNK = 2000

_CHUNKS_PER_BATCH = 16
_UPLOAD_COLUMNS = ("file_id", "slot", "file_name", "file_bytes")
_COLUMN_INDICES_TYPE = pa.list_(pa.int32())
_RECORD_TYPE = pa.struct(
    {
        "row_no": pa.int64(),
        "fields": pa.list_(pa.string()),
        "positions": _COLUMN_INDICES_TYPE,
        "numeric": _COLUMN_INDICES_TYPE,
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "slot": pa.string(),
        "file_name": pa.string(),
        "file_bytes": pa.binary(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "width": pa.int32(),
        "data_rows": pa.int64(),
        "chunk_no": pa.int32(),
        "records": pa.list_(_RECORD_TYPE),
    }
)


def read_upload_folder(spark: SparkSession, path: str, slot: str) -> DataFrame:
    """Read a directory's files as uploads to one slot, using a hash of each path as `file_id`."""
    if slot not in REQUIRED_HEADERS:
        raise ValueError(
            f"unknown slot {slot!r}; choose from {', '.join(REQUIRED_HEADERS)}"
        )
    return spark.read.load(path, "binaryFile").selectExpr(
        "xxhash64(path) AS file_id",
        f"'{slot}' AS slot",
        "substring_index(path, '/', -1) AS file_name",
        "cast(modificationTime AS timestamp_ntz) AS uploaded_at",
        "content AS file_bytes",
    )


def field(name: str) -> Column:
    """Extract a field from `Uploads.records` by its first exact header match. Empty or missing values are null."""
    column_index = array_position("header", name).cast("int") - 1
    field_index = coalesce(
        array_position("positions", column_index).cast("int") - 1, column_index
    )
    return nullif(get("fields", field_index), lit(""))


def dense_fields() -> Column:
    """Expand `fields` in `Uploads.records` to one string per file column, with null for missing values."""
    cell_map = "map_from_arrays(positions, fields)"
    column_map = "map_from_arrays(sequence(0, width - 1), array_repeat('', width))"
    dense_expr = f"map_values(map_zip_with({column_map}, {cell_map}, (position, blank, cell) -> cell))"
    return F.expr(
        f"if(positions IS NULL, concat(fields, array_repeat(NULL, width - size(fields))), {dense_expr})"
    )


def iter_chunks(upload: dict) -> Iterator[dict]:
    """Yield one or more record chunks for a file. Only the first includes the raw bytes.

    A file is known to be valid only after its last record, so multi-chunk files are parsed twice.
    This takes longer but avoids buffering all records in memory.
    """
    file_name = upload["file_name"]
    data = upload["file_bytes"]
    header = []
    width = 0
    row_count = 0
    first_chunk = []
    parse_error = None
    try:
        for record in decode(file_name, data):
            width = max(width, record.width)
            if not record.row_no:
                header = record.dense()
            elif (row_count := row_count + 1) <= RECORDS_PER_CHUNK:
                first_chunk.append(record)
    except UnreadableFileError as error:
        header, width, row_count, first_chunk, parse_error = [], 0, 0, [], str(error)

    chunks = [first_chunk]
    if row_count > RECORDS_PER_CHUNK:
        chunks = batched(
            (record for record in decode(file_name, data) if record.row_no),
            RECORDS_PER_CHUNK,
        )
    file_info = upload | {
        "problem": parse_error,
        "header": header,
        "width": width,
        "data_rows": row_count,
    }
    for chunk_no, records in enumerate(chunks):
        yield file_info | {
            "file_bytes": None if chunk_no else data,
            "chunk_no": chunk_no,
            "records": records,
        }


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for upload in batch.to_pylist()
        for chunk in iter_chunks(upload)
    )
    for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk_batch, _CHUNK_SCHEMA)


def _with_validation_status(chunks_df: DataFrame) -> DataFrame:
    """Add `missing`, `status` and `reason`, and retain `file_bytes` only for rejected files."""
    cases = (
        f"WHEN {slot!r} THEN {array(map(repr, sorted(names)))}"
        for slot, names in REQUIRED_HEADERS.items()
    )
    missing = f"array_join(array_except(CASE slot {' '.join(cases)} END, header), ',')"
    error = "coalesce(problem, if(size(header) = 0, 'no header', NULL), if(missing IS NULL, 'unknown slot', NULL))"
    status = f"CASE WHEN {error} IS NOT NULL THEN 'unreadable' WHEN missing = '' THEN 'ok' ELSE 'missing_columns' END"
    reason = f"coalesce({error}, 'missing columns: ' || nullif(missing, ''))"
    return (
        chunks_df.withColumn("missing", F.expr(missing))
        .withColumns({"status": F.expr(status), "reason": F.expr(reason)})
        .withColumn("file_bytes", F.expr("if(status = 'ok', NULL, file_bytes)"))
    )


class Uploads:
    """Decoded uploads. The constructor reads each file once and materializes the result for all views.

    `most_rows` is the maximum record count per file. As a context manager, it deletes the staged data on exit.
    """

    def __init__(self, uploads_df: DataFrame) -> None:
        require_columns(uploads_df, _UPLOAD_COLUMNS, "uploads")
        files_df = repartition_if_skewed(uploads_df.select(*_UPLOAD_COLUMNS), "file_id")
        chunks_df = _with_validation_status(
            files_df.mapInArrow(_decode_batches, from_arrow_schema(_CHUNK_SCHEMA))
        )
        observation = Observation()
        self._stage = StagedTable(
            chunks_df.observe(
                observation, F.expr("coalesce(max(data_rows), 0) AS most_rows")
            )
        )
        self._chunks = self._stage.rows
        self.most_rows = observation.get["most_rows"]

    def __enter__(self) -> "Uploads":
        return self

    def __exit__(self, *_: object) -> None:
        self._stage.discard()

    def files(self) -> DataFrame:
        """Return one row per file with its `status`, `reason`, `header` and maximum record `width`."""
        return self._chunks.where("chunk_no = 0").drop("chunk_no", "records")

    def shapes(self) -> DataFrame:
        """Return each file's status and, if readable, its missing columns, data row count and header column count."""
        details = {
            "missing": "missing",
            "data_rows": "data_rows",
            "header_columns": "size(header)",
        }
        detail_exprs = (
            f"if(status = 'unreadable', NULL, {expr}) AS {name}"
            for name, expr in details.items()
        )
        return self.files().selectExpr("file_id", "status", *detail_exprs)

    def rejected(self) -> DataFrame:
        """Return files that are unreadable or lack a required column, with the reason and raw bytes."""
        return (
            self.files()
            .where("status != 'ok'")
            .select(*_UPLOAD_COLUMNS, "status", "reason")
        )

    def broken(self) -> DataFrame:
        """Return files that failed to decode, with the reason."""
        return (
            self.files()
            .where("problem IS NOT NULL")
            .select("file_id", "slot", "file_name", "reason")
        )

    def _balanced_chunks(self) -> DataFrame:
        """Repartition all but each file's first chunk to reduce skew without shuffling single-chunk files."""
        remaining_df = self._chunks.where("chunk_no > 0").repartition(
            "file_id", "chunk_no"
        )
        return self._chunks.where("chunk_no = 0").union(remaining_df)

    def records(self) -> DataFrame:
        """Return one row per data record of each valid file, with a one-based `row_no`, `header` and `fields`.

        Workbook fields are sparse, with column indices in `positions`. Read them with `field` or `dense_fields`.
        """
        records_df = (
            self._balanced_chunks()
            .where("status = 'ok'")
            .selectExpr("*", "inline(records)")
        )
        return records_df.select(
            "file_id", "row_no", "slot", "header", "width", "fields", "positions"
        )

    def cells(self) -> DataFrame:
        """Return one row per populated data cell of every decodable file, regardless of its header."""
        records_df = self._balanced_chunks().selectExpr(
            "file_id", "header", "inline(records)"
        )
        cells_df = records_df.selectExpr("*", "posexplode(fields) AS (index, value)")
        cells_df = cells_df.withColumn(
            "position", F.expr("coalesce(get(positions, index), index)")
        )
        number_value = F.expr(
            "if(array_contains(numeric, position), try_cast(value AS double), NULL)"
        )
        return cells_df.withColumn("number_value", number_value).selectExpr(
            "file_id",
            "row_no",
            "position + 1 AS column_no",
            "get(header, position) AS header",
            "number_value",
            "if(number_value IS NULL, value, NULL) AS text_value",
        )
