"""Pack tokenized documents into training sequences that fit a fixed context window.

`tokenize_and_split` splits documents into pieces, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates and pads them. Only the length histogram is collected to the driver, where
`packing_plan` turns it into a plan.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from tillmark.frames import (
    collect_bounded,
    require_columns,
    create_small_df,
    repartition_if_skewed,
)
from tillmark.llm.arrays import (
    MIB,
    to_binary_array,
    split_batches,
    distinct_words,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)
from tillmark.llm.documents import materialize_in_small_batches, select_unicode_texts
from tillmark.llm.groups import with_group_row_number
from tillmark.llm.packing_plan import BINS, DEPTH, PackingPattern, plan_patterns
from tillmark.llm.sharing import broadcast_model
from tillmark.operators.joins import lookup_join, estimate_row_bytes

CONTEXT_WINDOW = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 20 * MIB
_WORDS_PER_CALL = 256
_MARKER = "~"
_TEXTS_PER_BATCH = 256
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "length bigint, first_number bigint, pieces bigint, copies bigint, first_sequence bigint, first_offset bigint"


class _CachingWordEncoder:
    """Tokenizes each distinct word once per batch. Each worker caches results until its cache is full."""

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text("utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sample = f" One  {_MARKER} two,\n3\t"
        self._mark = self._ids(_MARKER)
        if self._ids(sample) != list(
            chain.from_iterable(map(self._ids, sample.split()))
        ):
            raise ValueError(
                f"{tokenizer_path}: packing needs a tokenizer that splits at white space and drops it"
            )
        self._kind = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._known = (
            pa.array([], pa.string()),
            np.zeros(0, np.int32),
            np.zeros(0, self._kind),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ask(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word token counts and the flattened ids. One delimited string encodes faster than separate words."""
        ids = np.array(self._ids(f" {_MARKER} ".join([*words, ""])), self._kind)
        marker_indices = np.flatnonzero(np.isin(ids, self._mark))
        if len(marker_indices) == len(words):
            return np.diff(marker_indices, prepend=-1).astype(np.int32) - 1, np.delete(
                ids, marker_indices
            )
        ids_per_word = list(map(self._ids, words))
        return np.fromiter(map(len, ids_per_word), np.int32), np.fromiter(
            chain.from_iterable(ids_per_word), self._kind
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and the start offset and token count of each of the distinct `words`."""
        cached_words, lengths, ids = self._known
        hits = pc.index_in(cached_words, words)
        indices = np.full(len(words), -1)
        indices[hits.drop_null()] = pc.indices_nonzero(hits.is_valid())
        new_words = words.filter(indices < 0).cast(cached_words.type)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        chunks = (
            new_words.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        lengths, ids = map(np.concatenate, zip((lengths, ids), *map(self._ask, chunks)))
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_arrays([cached_words, new_words]), lengths, ids
        return ids, lengths_to_offsets(lengths)[indices], lengths[indices]


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    start = concat_ranges(0, piece_counts) * window
    length = np.minimum(doc_tokens[doc_indices] - start, window)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_indices],
    }
    return pa.record_batch(
        {
            **columns,
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the token ids into full windows and a shorter remainder.

    Returns `doc_id`, `start` (the piece's token offset), `length`, `doc_tokens` and `ids`, encoded as little-endian
    uint32. A document that fits the window is never split. A null or empty text yields only `eos_id`. Each row is
    a separate document, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    encoder = broadcast_model(docs.sparkSession, _CachingWordEncoder(tokenizer_path))

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 6 * MIB):
            words, indices, offsets = distinct_words(batch["text"])
            ids, starts, lengths = encoder.value.encode(words)
            for first_row in range(0, len(batch), _TEXTS_PER_BATCH):
                bounds = offsets[first_row : first_row + _TEXTS_PER_BATCH + 1]
                word_indices = indices[bounds[0] : bounds[-1]]
                token_counts = segment_sums(lengths[word_indices], bounds - bounds[0])
                ids_with_eos = np.insert(
                    ids[
                        concat_ranges(starts[word_indices], lengths[word_indices])
                    ].astype(_TOKEN_ID_DTYPE),
                    np.cumsum(token_counts),
                    eos_id,
                )
                yield _build_piece_batch(
                    batch["doc_id"].slice(first_row, _TEXTS_PER_BATCH),
                    ids_with_eos,
                    token_counts + 1,
                    window,
                )

    return repartition_if_skewed(select_unicode_texts(docs)).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per length in each pattern, mapping a range of that length's pieces to sequences and offsets."""
    assigned_counts: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            first_number = assigned_counts.get(length, 0)
            n_pieces = copies * pattern.repeats
            yield length, first_number, n_pieces, copies, first_sequence, offset
            assigned_counts[length] = first_number + n_pieces
            offset += copies * length
        first_sequence += pattern.repeats


def pack_pieces(
    pieces: DataFrame,
    window: int = CONTEXT_WINDOW,
    depth: int = DEPTH,
    bins: int = BINS,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Raises an error unless every `length` is from 1 to `window`.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Existing columns with those two
    names are replaced and all others are kept. Duplicate rows are placed separately, and empty input returns an
    empty result. The rows are materialized once and shuffled once, so drop unneeded columns first.
    """
    require_columns(pieces, ["length"], "pieces")
    materialized = materialize_in_small_batches(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(
            materialized.groupBy(zeroifnull("length")).count(), window, "piece lengths"
        )
    )
    slots = list(_iter_slots(plan_patterns(histogram, window, depth, bins)))
    plan = create_small_df(pieces.sparkSession, slots, _SLOT_SCHEMA)

    integer_cols = [
        materialized[index]
        for index, (_, dtype) in enumerate(materialized.dtypes)
        if dtype in ("int", "bigint")
    ]
    hashed = materialized.select(
        "length", xxhash64(*integer_cols).alias("ticket"), struct("*").alias("piece")
    )
    numbered = with_group_row_number(hashed, "length", ["ticket"], ["piece"], "number")
    assigned = (
        lookup_join(
            numbered, plan, "length", "inner", len(slots) * estimate_row_bytes(plan)
        )
        .withColumn("nth", col("number") - col("first_number"))
        .where("nth >= 0 AND nth < pieces")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + nth div copies AS sequence_id",
        "first_offset + nth % copies * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, the `doc_ids` and `offsets` of its pieces, and `ids`.

    The token ids are padded to `window` with `pad_id`, unless the token count is a power of two.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = repeat(lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    ids = unhex(
        concat(
            array_join(transform("pieces.ids", lambda part: F.hex(part)), ""), padding
        )
    )
    piece_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "n_tokens", *piece_cols, ids.alias("ids"))
