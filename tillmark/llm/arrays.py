"""NumPy and Arrow helpers for executor-side code.

A batch of texts is represented as one flat array with `offsets`: text i is the segment `flat[offsets[i]:offsets[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIB = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniform floats in the open interval (0, 1)."""
    return ((hashes >> 12) + 0.5) * 2.0**-52


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_slices(
    offsets: np.ndarray, slice_size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Iterate over a flat array in slices of `slice_size` to bound memory use regardless of text length.

    Yields each slice's start and end, and all segment offsets clipped to the slice and relative to its start.
    """
    total = int(offsets[-1])
    for start in range(0, total, slice_size):
        end = min(start + slice_size, total)
        yield start, end, np.clip(offsets, start, end) - start


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    _, offsets_buffer, data = texts.buffers()
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(
    data: np.ndarray, beyond: int = 0, byte_order: str = "<"
) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a uint64, including `beyond` positions past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{byte_order}u8", padded, strides=(1,))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets. A word is a run of bytes other than space, tab, LF, VT, FF and CR."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return np.flatnonzero(is_word_byte[1:] & ~continues_word), np.flatnonzero(
        is_word_byte[:-1] & ~continues_word
    )


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and dictionary-encode them, returning the vocabulary, flat indices and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Arrow emits an empty token for empty strings and for leading or trailing whitespace.
    if (empty_index := pc.index(vocabulary, "").as_py()) >= 0:
        empty_positions = np.flatnonzero(indices == empty_index)
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_index], vocabulary[empty_index + 1 :]]
        )
        indices = np.delete(indices, empty_positions)
        offsets = offsets - np.searchsorted(empty_positions, offsets)
        indices -= indices > empty_index
    return vocabulary, indices, offsets


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, and Arrow and glibc would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `target_bytes` bytes of `column` each."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch[column])
        chunk_bytes = offsets[-1] // max(1, round(offsets[-1] / target_bytes)) + 1
        boundaries = [
            *np.flatnonzero(run_start_mask(offsets[:-1] // chunk_bytes)),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
        _release_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer `key` into batches of about `target_rows` rows without splitting any group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[1:]
        offset = 0
        for group_start in group_starts[run_start_mask(group_starts // target_rows)]:
            if pending or group_start >= target_rows:
                yield pa.concat_batches(
                    [*pending, batch.slice(offset, group_start - offset)]
                )
                pending, offset = [], group_start
        pending.append(batch.slice(offset))
    if pending:
        yield pa.concat_batches(pending)
    _release_memory()


def numbers(batch: pa.RecordBatch | pa.Table, *columns: str) -> list[np.ndarray]:
    """Convert numeric or boolean columns without nulls to NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]
