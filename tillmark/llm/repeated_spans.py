"""Exact substring deduplication with suffix arrays: remove every passage that occurred earlier in the corpus.

A window is a substring of `min_length` bytes, and its anchor (minimizer) is the minimum hash of its byte n-grams.
Equal windows have equal anchors, and adjacent windows usually share an anchor. Partitioning by anchor therefore
replaces one corpus-wide suffix array with many small ones:

1. List the runs of consecutive windows that share an anchor, without their text. Drop runs with a unique anchor,
   which cannot contain duplicates.
2. Partition the bytes of the remaining runs by anchor and sort the suffixes within each task. Adjacent suffixes
   with a common prefix of at least the window length are equal windows, and all but the earliest are duplicates.
3. Salt anchors that have too many runs for one sort, then compare each salt bucket's earliest windows by content.
4. Join the duplicate spans back to their documents and remove them.

Hashes are used only to group candidates. Equality is always decided by comparing bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    rank,
    struct,
    when,
    xxhash64,
)

from tillmark.frames import repartition_if_skewed
from tillmark.llm import arrays
from tillmark.llm.arrays import (
    GOLDEN_GAMMA,
    MIB,
    to_binary_array,
    run_start_mask,
    to_byte_buffer,
    mix64,
    numbers,
    lengths_to_offsets,
    concat_ranges,
)
from tillmark.llm.documents import select_texts
from tillmark.llm.suffix_sort import build_lcp_array, build_suffix_array
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.session import session_defaults
from tillmark.sources.storage import materialize

MIN_REPEAT_LENGTH = 100
RUNS_PER_SORT = 2048

_MAX_RUN = 128
_RUNS_PER_BATCH = 4096
_TEXT_BYTES_PER_SHARD = 16 * MIB
_DOCUMENT_KEY = ["place", "version"]
_RUN_FIELDS = {
    "anchor": "i8",
    "place": "i8",
    "version": "i4",
    "start": "i4",
    "windows": "i2",
    "shared": "?",
}
_RUN_SCHEMA = "anchor bigint, place bigint, version int, start int, windows smallint"
_SEGMENT_SCHEMA = (
    "place bigint, version int, group int, salted boolean, start int, content binary"
)
_SPAN_SCHEMA = "place bigint, version int, start int, end int, content binary"
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def window_anchors(
    data: np.ndarray, length: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors of the first `count` windows, and whether each is the hash of its window's last n-gram."""
    num_words = max(1, length // 32)
    word_hashes = mix64(arrays.sliding_uint64(data, beyond=length + 8))
    hashes = np.zeros(len(word_hashes) - 8 * num_words, np.uint64)
    for word_index in range(num_words):
        hashes += word_hashes[8 * word_index : 8 * word_index + len(hashes)]
        hashes *= GOLDEN_GAMMA
    anchors = hashes
    covered = 1
    num_ngrams = length - 8 * num_words + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    return anchors[:count], anchors[:count] == hashes[num_ngrams - 1 :][:count]


def _find_anchor_runs(batch: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Find the anchor runs in a batch. A run is marked `shared` if its anchor recurs within it, as in periodic text."""
    data, offsets = to_byte_buffer(batch["text"])
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    parts = [(np.zeros(0, np.uint64), *[np.zeros(0, int)] * 4)]
    for begin, end, slice_offsets in arrays.iter_slices(offsets, MIB // 8):
        anchors, anchor_recurs = window_anchors(
            data[begin : end + length], length, end - begin
        )
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[slice_offsets] = is_boundary[
            np.clip(start_limits, begin, end) - begin
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_counts = -(-np.diff(boundaries) // _MAX_RUN)
        starts = (
            np.repeat(boundaries[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * _MAX_RUN
        )
        anchor_recurs[starts] = False
        doc_idx = np.searchsorted(slice_offsets, starts, side="right") - 1
        windows, periodic = np.diff(starts, append=end - begin), np.logical_or.reduceat(
            anchor_recurs, starts
        )
        valid = begin + starts < start_limits[doc_idx]
        parts.append(
            [
                column[valid]
                for column in (
                    mix64(anchors[starts]),
                    doc_idx,
                    begin + starts,
                    windows,
                    periodic,
                )
            ]
        )
    anchors, doc_idx, starts, *rest = map(np.concatenate, zip(*parts))
    columns = (
        anchors,
        *(key[doc_idx] for key in numbers(batch, *_DOCUMENT_KEY)),
        starts - offsets[doc_idx],
        *rest,
    )
    return {
        name: column.astype(dtype)
        for (name, dtype), column in zip(_RUN_FIELDS.items(), columns)
    }


def _find_shared_runs(texts: DataFrame, total_bytes: int, length: int) -> DataFrame:
    """Return runs whose anchor occurs more than once. Runs are shuffled as one compressed blob per batch and shard."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(4 * num_partitions, total_bytes // _TEXT_BYTES_PER_SHARD)

    def shard_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 32 * MIB):
            runs = _find_anchor_runs(batch, length)
            anchor_codes = pd.factorize(runs["anchor"])[0]
            runs["shared"] |= np.bincount(anchor_codes)[anchor_codes] > 1
            # Shard only an anchor's first run in the batch by anchor. The rest are marked shared and can use any shard.
            is_first = run_start_mask(np.maximum.accumulate(anchor_codes))
            shard_ids = (
                np.where(
                    is_first,
                    runs["anchor"],
                    runs["anchor"] + np.arange(len(anchor_codes)),
                )
                % num_shards
            )
            order = np.argsort(shard_ids, kind="stable")
            shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
            indices_by_shard = np.split(order, shard_starts)[1:]
            blobs = (
                b"".join(runs[name][indices].tobytes() for name in _RUN_FIELDS)
                for indices in indices_by_shard
            )
            compressed = pa.array(
                [zstandard.compress(blob, 1) for blob in blobs], pa.binary()
            )
            yield pa.record_batch(
                {"shard": shard_ids[order[shard_starts]], "parcel": compressed}
            )

    def filter_shared_runs(table: pa.Table) -> pa.Table:
        field_offsets = lengths_to_offsets(
            [np.dtype(dtype).itemsize for dtype in _RUN_FIELDS.values()]
        )
        blobs = [zstandard.decompress(blob) for blob in table["parcel"].to_pylist()]
        counts = [len(blob) // field_offsets[-1] for blob in blobs]
        runs = {
            name: np.concatenate(
                [
                    np.frombuffer(blob, dtype, n, n * offset)
                    for blob, n in zip(blobs, counts)
                ]
            )
            for (name, dtype), offset in zip(_RUN_FIELDS.items(), field_offsets)
        }
        is_shared = runs.pop("shared") | pd.Index(runs["anchor"]).duplicated(keep=False)
        return pa.table(runs).filter(is_shared)

    sharded_runs = repartition_if_skewed(texts).mapInArrow(
        shard_runs, "shard bigint, parcel binary"
    )
    return sharded_runs.groupBy("shard").applyInArrow(filter_shared_runs, _RUN_SCHEMA)


def _extract_segments(
    texts: DataFrame, runs: DataFrame, length: int, runs_per_sort: int
) -> DataFrame:
    """Extract each run's bytes, with its sort `group` and whether its anchor is `salted` across several groups."""
    hot_keys = (
        runs.groupBy("anchor")
        .agg(ceil(F.count("*") / runs_per_sort).alias("parts"))
        .where("parts > 1")
    )
    hot_keys, size = materialize_lookup(hot_keys)
    group = F.hash(
        "anchor", pmod(xxhash64(*_DOCUMENT_KEY, "start"), col("parts"))
    ).alias("group")
    run = struct(group, isnotnull("parts").alias("salted"), "start", "windows")
    by_document = (
        lookup_join(runs, hot_keys, "anchor", size=size)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
    )

    def slice_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["text"])
            flat_runs = batch["runs"].flatten()
            doc_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
            # Sort by group so that duplicate passages are adjacent and compress well in the shuffle.
            order = np.argsort(flat_runs.field("group").to_numpy())
            for indices in np.array_split(order, len(order) // _RUNS_PER_BATCH + 1):
                chunk_doc_idx, chunk_runs = doc_idx[indices], flat_runs.take(indices)
                sizes = chunk_runs.field("windows").to_numpy().astype(int) + length - 1
                content = data[
                    concat_ranges(
                        offsets[chunk_doc_idx] + chunk_runs.field("start").to_numpy(),
                        sizes,
                    )
                ]
                columns = {
                    name: batch[name].take(chunk_doc_idx) for name in _DOCUMENT_KEY
                }
                columns |= {
                    name: chunk_runs.field(name)
                    for name in ("group", "salted", "start")
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "content": to_binary_array(content, lengths_to_offsets(sizes)),
                    }
                )

    with_runs = texts.join(
        by_document.agg(collect_set(run).alias("runs")), _DOCUMENT_KEY
    )
    return with_runs.mapInArrow(slice_segments, _SEGMENT_SCHEMA)


def _assign_window_classes(segments: pa.Array, length: int) -> np.ndarray:
    """Return a class id per window, in order, shared by equal windows. Duplicate segments are sorted only once."""
    encoded = segments.dictionary_encode()
    text, offsets = to_byte_buffer(
        pc.binary_replace_slice(encoded.dictionary, 0, 0, b"\xff")
    )
    segment_starts = offsets[:-1] + 1
    window_counts = np.diff(offsets) - length
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(segment_starts, window_counts)] = True
    suffixes = build_suffix_array(text, length)
    suffixes = suffixes[is_window[suffixes]]
    classes = np.zeros(len(text), int)
    classes[suffixes] = np.cumsum(build_lcp_array(text, suffixes, length) < length)
    segment_codes = encoded.indices.to_numpy()
    return classes[
        concat_ranges(segment_starts[segment_codes], window_counts[segment_codes])
    ]


def _find_duplicate_windows(
    batch: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a batch of complete groups, then the first occurrences in salted groups.

    First occurrences include their content so that they can be compared across salt buckets.
    """
    doc_ids, versions, starts, salted = numbers(
        batch, *_DOCUMENT_KEY, "start", "salted"
    )
    data, offsets = to_byte_buffer(batch["content"])
    window_counts = np.diff(offsets) - length + 1
    segment_idx = np.repeat(np.arange(len(batch)), window_counts)
    window_offsets = concat_ranges(0, window_counts)
    classes = _assign_window_classes(batch["content"], length)

    order = np.lexsort([starts, versions, doc_ids])
    segment_ranks = np.empty(len(batch), int)
    segment_ranks[order] = np.arange(len(batch))
    window_ranks = segment_ranks[segment_idx] * _MAX_RUN + window_offsets
    min_ranks = np.full(classes.max() + 1, np.iinfo(int).max)
    np.minimum.at(min_ranks, classes, window_ranks)
    is_duplicate = window_ranks > min_ranks[classes]

    def build_spans(
        first_windows: np.ndarray, counts: np.ndarray | int, content: pa.Array
    ) -> pa.RecordBatch:
        rows = segment_idx[first_windows]
        start = (starts[rows] + window_offsets[first_windows]).astype(np.int32)
        columns = (
            doc_ids[rows],
            versions[rows],
            start,
            (start + counts + length - 1).astype(np.int32),
            content,
        )
        return pa.record_batch(
            list(columns), [*_DOCUMENT_KEY, "start", "end", "content"]
        )

    bounds = np.flatnonzero(run_start_mask(is_duplicate) | (window_offsets == 0))
    mask = is_duplicate[bounds]
    yield build_spans(
        bounds[mask],
        np.diff(bounds, append=len(window_offsets))[mask],
        pa.nulls(mask.sum(), pa.binary()),
    )
    candidates = np.flatnonzero(salted[segment_idx] & ~is_duplicate)
    content = sliding_window_view(data, length)[
        offsets[segment_idx[candidates]] + window_offsets[candidates]
    ]
    yield build_spans(
        candidates,
        1,
        to_binary_array(content.ravel(), np.arange(len(candidates) + 1) * length),
    )


def _find_repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    """Return the duplicate `spans` of each document that has any. Spans may overlap."""

    def find_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "group", _RUNS_PER_BATCH):
            yield from _find_duplicate_windows(batch, length)

    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        segments.repartition(num_partitions, "group")
        .sortWithinPartitions("group")
        .mapInArrow(find_duplicates, _SPAN_SCHEMA)
    )
    confirmed = isnull("content")
    window = Window.partitionBy(
        "content", when(confirmed, F.hash(*_DOCUMENT_KEY))
    ).orderBy(*_DOCUMENT_KEY, "start")
    spans = spans.withColumn("nth", rank().over(window)).where(
        confirmed | (col("nth") > 1)
    )
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 4 * MIB):
        data, offsets = to_byte_buffer(batch["text"])
        spans, doc_idx = (
            batch["spans"].flatten(),
            pc.list_parent_indices(batch["spans"]).to_numpy(),
        )
        starts, ends = (
            offsets[doc_idx] + spans.field(name).to_numpy() for name in ("start", "end")
        )
        order = np.argsort(starts)
        doc_idx, starts, max_ends = (
            doc_idx[order],
            starts[order],
            np.maximum.accumulate(ends[order]),
        )
        is_new_span = run_start_mask(doc_idx) | (starts > np.roll(max_ends, 1))
        doc_idx, starts, ends = (
            doc_idx[is_new_span],
            starts[is_new_span],
            max_ends[np.roll(is_new_span, -1)],
        )

        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(batch)))
        merged = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(merged, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    runs_per_sort: int = RUNS_PER_SORT,
) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_length` bytes that also starts earlier in
    the input: in a document with a smaller id, or earlier in the same document. Substrings never cross documents,
    and a span may split a multi-byte character. `runs_per_sort` bounds the size of each suffix sort and does not
    affect the result.

    Null text is treated as empty, and text shorter than `min_length` is unchanged. Duplicate rows count as one
    document and get the same result. A null id sorts last, and different texts with the same id are ordered by hash.
    Other columns are ignored, and empty input gives an empty result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    texts = select_texts(docs).withColumn("place", coalesce("doc_id", lit(2**63 - 1)))
    id_stats = texts.groupBy("place").agg(
        F.count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    )
    total_bytes, has_duplicate_ids = id_stats.selectExpr(
        "coalesce(sum(bytes), 0)", "max(rows) > 1"
    ).first()
    # Every run and span carries the document key. A constant version adds almost nothing to a compressed shuffle.
    texts = texts.withColumn(
        "version", F.hash("text").bitwiseAND(-1 if has_duplicate_ids else 0)
    )
    distinct_texts = texts.dropDuplicates(_DOCUMENT_KEY) if has_duplicate_ids else texts
    # Enable shuffle file cleanup, or the shuffled anchors stay on disk until the JVM runs garbage collection.
    with session_defaults(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        runs = materialize(_find_shared_runs(distinct_texts, total_bytes, min_length))
    spans = _find_repeated_spans(
        _extract_segments(distinct_texts, runs, min_length, runs_per_sort), min_length
    )
    # Both joins with the texts use the same join keys and columns, so Spark shuffles once and reuses the exchange.
    return texts.join(spans, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )
