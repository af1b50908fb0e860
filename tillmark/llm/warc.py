"""Read and write indexed web archives (WARC).

Each task writes its own archive files and emits an index row with each record's file, offset, length, URL and
digest. To read, filter the index with any DataFrame operation. The selected byte ranges are sorted, and nearby
ranges are coalesced into a single request. The rest of each archive is not read.

File names are unique per task attempt, and Spark commits the index rows of only one attempt. A lost executor can
therefore leave an orphaned file, but the index never references it.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.frames import require_columns
from tillmark.llm.arrays import MIB, split_batches
from tillmark.llm.documents import text_or_empty
from tillmark.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.sources.storage import resolve_hadoop_path

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1024 * MIB
MAX_GAP = 64 * 1024
STRIPE_BYTES = 4 * MIB

_RECORDS_PER_FILE = 100_000
_METADATA_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, digest string"
)
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset bigint, length bigint"
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` as Spark does and return a URI that Arrow file systems accept."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _with_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Label each page as a response or a revisit. Duplicates are found by digest to avoid shuffling payloads."""
    require_columns(pages, ("page_id", "url", "html"), "pages")
    payload = text_or_empty("html").cast("binary")
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    digest = sha2(payload, 256).alias("digest")
    records = pages.select(
        col("page_id").cast("bigint"), url, payload.alias("payload"), digest
    )
    eligible = records.where(
        col("page_id").isNotNull() & (octet_length("payload") >= min_revisit_bytes)
    )
    first_page = F.min(struct("page_id", "url")).alias("first")
    stats = eligible.groupBy("digest").agg(first_page, count("*").alias("pages"))
    duplicates = stats.where("pages > 1").selectExpr(
        "digest", "first.page_id AS first_id", "first.url AS refers_to_url"
    )
    duplicates, size = materialize_lookup(duplicates)
    return lookup_join(records, duplicates, "digest", size=size).selectExpr(
        "* EXCEPT (first_id)",
        "if(page_id > first_id, 'revisit', 'response') AS record_type",
        "if(page_id > first_id, first_id, NULL) AS refers_to",
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` into a shared `folder`, and return the stored index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as a response and
    the others as revisits of it. Null html becomes an empty payload, and a null or empty URL becomes `about:blank`.
    Duplicate rows each get a record of the same type, and a page with a null id is always a response. Other columns
    are ignored, and empty input gives an empty index. Fails if the folder already contains an index.
    """
    spark = pages.sparkSession
    uri = _resolve_folder_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        page_iter = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, 4 * MIB, "payload")
        )
        for first_page in page_iter:
            name, entries = f"{uuid.uuid4().hex}.warc.gz", []
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=MIB
            ) as archive:
                offset = archive.write(build_warcinfo_record(name, date))
                for page in chain([first_page], page_iter):
                    length = archive.write(build_page_record(page, date))
                    entries.append(
                        {
                            **page,
                            "payload": None,
                            "file": name,
                            "offset": offset,
                            "length": length,
                        }
                    )
                    if (offset := offset + length) >= file_bytes or len(
                        entries
                    ) == _RECORDS_PER_FILE:
                        break
            yield pa.RecordBatch.from_pylist(entries, schema)

    _with_record_types(pages, min_revisit_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index.parquet")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index: `page_id`, `url`, `record_type`, `refers_to`, `digest`, `file`, `offset` and `length`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index.parquet")


def coalesce_ranges(
    entries: Iterable[Mapping], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group one file's index entries, sorted by offset, into lists of (start, end) ranges to fetch in one read."""
    ranges: list[tuple[int, int]] = []
    for entry in entries:
        start = entry["offset"]
        end = entry["offset"] + entry["length"]
        if ranges and (
            start - ranges[-1][1] > max_gap or end - ranges[0][0] > max_bytes
        ):
            yield ranges
            ranges = []
        ranges.append((start, end))
    if ranges:
        yield ranges


def read_records(
    index_df: DataFrame,
    folder: str,
    max_gap: int = MAX_GAP,
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Read the record for each `index_df` row: `page_id`, `url`, `record_type`, `refers_to`, `digest`, `payload`.

    All values come from the archives, and payloads are verified. Revisits have a null payload; see `read_pages`.
    Files are partitioned across tasks in stripes, and gaps of up to `max_gap` bytes are read rather than skipped.
    """
    spark = index_df.sparkSession
    uri = _resolve_folder_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for name, entries in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with file_system.open_input_file(f"{path}/{name}") as archive:
                for ranges in coalesce_ranges(entries, max_gap, stripe_bytes):
                    base = ranges[0][0]
                    data = archive.read_at(ranges[-1][1] - base, base)
                    records = [
                        parse_page_record(data[start - base : end - base])
                        for start, end in ranges
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    # Index rows are far smaller than their records, so fix the partition count to stop AQE from coalescing them.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stripe = expr(f"offset div {stripe_bytes}")
    stripes = index_df.select("file", "offset", "length").repartition(
        num_partitions, "file", stripe
    )
    return stripes.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read `page_id`, `url` and `html` for each `index_df` row. Revisits of the same payload share a single read."""
    responses = read_records(index_df.where("record_type = 'response'"), folder).select(
        "page_id", "url", "payload"
    )
    revisits = read_records(index_df.where("record_type = 'revisit'"), folder).select(
        "page_id", "url", "digest"
    )
    targets = (
        index_df.where("record_type = 'revisit'")
        .select(col("refers_to").alias("page_id"), "digest")
        .distinct()
    )
    originals = read_index(index_df.sparkSession, folder).join(
        targets, ["page_id", "digest"], "semi"
    )
    payloads = read_records(originals.dropDuplicates(["digest"]), folder)
    payloads, size = materialize_lookup(payloads.select("digest", "payload"))
    pages = responses.unionByName(
        lookup_join(revisits, payloads, "digest", size=size).drop("digest")
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))
