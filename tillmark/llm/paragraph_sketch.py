"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher 2011; Eppstein et al. 2011).

Each paragraph digest is added to one cell in each of three rows. Subtracting two sketches cancels all paragraphs
common to both versions. The difference is decoded by peeling: a pure cell (one holding a single digest) yields
its digest, and removing that digest from its other cells can make them pure too. A fixed-size sketch therefore
recovers a small set of changed paragraphs exactly. If decoding fails, the sketches are rebuilt with more cells.

A paragraph is a line stripped of surrounding whitespace. Blank lines and line order are ignored, but duplicate
lines are counted. Null is treated as empty text. The public functions return column expressions: they need no
shuffle, do not affect other columns, and give identical results for duplicate rows.
"""

import base64
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from tillmark.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64, lengths_to_offsets

SKETCH_ROWS = 3
SKETCH_WIDTH = 8
GROWTH_FACTOR = 4

_CHANGES_SCHEMA = (
    "struct<likeness: double, removed: array<bigint>, added: array<bigint>, cells: int>"
)
_COUNT_MASK = np.uint64(0xFFFFFFFF)


class _Digests(NamedTuple):
    """Paragraph digests (`values`) and the index of the text each belongs to (`owners`)."""

    owners: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Digests":
        counts, values = [], []
        for text in texts:
            seen: dict[bytes, int] = {}
            paragraphs = list(
                filter(None, map(bytes.strip, (text.as_py() or b"").split(b"\n")))
            )
            for paragraph in paragraphs:
                seen[paragraph] = occurrence = seen.get(paragraph, -1) + 1
                values.append(xxh3_64_intdigest(paragraph, occurrence))
            counts.append(len(paragraphs))
        return cls(
            np.repeat(np.arange(len(counts)), counts), np.array(values, np.uint64)
        )

    @classmethod
    def joined(cls, parts: Iterable["_Digests"]) -> "_Digests":
        return cls(
            *map(
                np.concatenate, zip((np.zeros(0, int), np.zeros(0, np.uint64)), *parts)
            )
        )

    def where(self, mask: np.ndarray) -> "_Digests":
        return _Digests(self.owners[mask], self.values[mask])

    def renumbered(self, text_mask: np.ndarray) -> "_Digests":
        """Filter to the texts selected by `text_mask` and reindex those texts from 0."""
        return _Digests((np.cumsum(text_mask) - 1)[self.owners], self.values).where(
            text_mask[self.owners]
        )

    def lists(self, num_texts: int) -> pa.Array:
        signed = self.values.view(np.int64)
        offsets = lengths_to_offsets(np.bincount(self.owners, minlength=num_texts))
        return to_list_array(signed[np.lexsort([signed, self.owners])], offsets)


def _checksum_tags(digests: np.ndarray) -> np.ndarray:
    """Pack a checksum into the upper 32 bits and a count of 1 into the lower 32, so one sum accumulates both."""
    return mix64(digests) << 32 | 1


def _update_sketches(
    sketches: np.ndarray, digests: _Digests, operation: np.ufunc = np.add
) -> None:
    """Add or subtract digests in place.

    Sketches are indexed by text, row and cell. Each cell holds the sums of its digests and tags, modulo 2**64.
    """
    width = sketches.shape[2]
    flat = sketches.reshape(-1)
    tags = _checksum_tags(digests.values)
    for row, salt in enumerate(
        GOLDEN_GAMMA * np.arange(width, width + SKETCH_ROWS, dtype=np.uint64)
    ):
        cells = (digests.owners * SKETCH_ROWS + row) * width + (
            mix64(digests.values + salt) % width
        ).astype(int)
        operation.at(flat, 2 * cells, digests.values)
        operation.at(flat, 2 * cells + 1, tags)


def _build_sketches(digests: _Digests, num_texts: int, width: int) -> np.ndarray:
    sketches = np.zeros((num_texts, SKETCH_ROWS, width, 2), "<u8")
    _update_sketches(sketches, digests)
    return sketches


def _peel(differences: np.ndarray) -> tuple[_Digests, _Digests, np.ndarray]:
    """Decode sketch differences (old minus new). Return the removed digests, added digests and a success mask."""
    removed, added = [], []
    text_indices = np.arange(len(differences))
    decoded = np.zeros(len(differences), bool)
    for _ in range(SKETCH_ROWS * differences.shape[2]):
        progressed = np.zeros(len(text_indices), bool)
        for row in range(SKETCH_ROWS):
            for recovered, sign, undo in (
                (removed, np.positive, np.subtract),
                (added, np.negative, np.add),
            ):
                sums = sign(differences[:, row, :, 0])
                tags = sign(differences[:, row, :, 1])
                singles = np.nonzero(tags & _COUNT_MASK == 1)
                pure = _Digests(singles[0], sums[singles]).where(
                    _checksum_tags(sums[singles]) == tags[singles]
                )
                _update_sketches(differences, pure, undo)
                recovered.append(_Digests(text_indices[pure.owners], pure.values))
                progressed[pure.owners] = True
        decoded[text_indices] = ~differences.any(axis=(1, 2, 3))
        if not (active := progressed & ~decoded[text_indices]).any():
            break
        text_indices = text_indices[active]
        differences = differences[active]
    removed, added = (
        digests.where(decoded[digests.owners])
        for digests in map(_Digests.joined, (removed, added))
    )
    return removed, added, decoded


def _build_changes_array(
    old_counts: np.ndarray, removed: _Digests, added: _Digests, cells: np.ndarray
) -> pa.Array:
    num_texts = len(old_counts)
    intersection_sizes = old_counts - np.bincount(removed.owners, minlength=num_texts)
    union_sizes = old_counts + np.bincount(added.owners, minlength=num_texts)
    similarity = np.divide(
        intersection_sizes, union_sizes, out=np.ones(num_texts), where=union_sizes > 0
    )
    columns = [
        similarity,
        removed.lists(num_texts),
        added.lists(num_texts),
        cells.astype(np.int32),
    ]
    return pa.StructArray.from_arrays(
        columns, ["likeness", "removed", "added", "cells"], mask=pa.array(cells == 0)
    )


def _as_bytes(text: Column | str) -> Column:
    return (col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def fingerprint(text: Column | str, width: int = SKETCH_WIDTH) -> Column:
    """Return a base64-encoded sketch of `SKETCH_ROWS * width` cells. Equal texts have equal fingerprints."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        sketches = _build_sketches(_Digests.of(texts), len(texts), width)
        return pa.array(
            [base64.b64encode(sketch.tobytes()).decode() for sketch in sketches],
            pa.string(),
        )

    return arrow_udf(compute_fingerprints, "string")(_as_bytes(text))


def fingerprint_changes(old: Column | str, new: Column | str) -> Column:
    """Compute the `paragraph_changes` struct from two stored fingerprints of equal width, without the texts.

    Returns null if either fingerprint is null, or if too many paragraphs differ to decode at that width.
    """

    def diff_fingerprints(old_fps: pa.Array, new_fps: pa.Array) -> pa.Array:
        valid = (old_fps.is_valid().to_numpy(False)) & (
            new_fps.is_valid().to_numpy(False)
        )
        buffers = (
            b"".join(map(base64.b64decode, fps.filter(valid).to_pylist()))
            for fps in (old_fps, new_fps)
        )
        shape = (valid.sum(), SKETCH_ROWS, -1 if valid.any() else 1, 2)
        old_sketches, new_sketches = (
            np.frombuffer(buffer, "<u8").reshape(shape) for buffer in buffers
        )
        removed, added, decoded = _peel(old_sketches - new_sketches)
        old_counts = (old_sketches[:, 0, :, 1] & _COUNT_MASK).sum(axis=1).astype(int)
        changes = _build_changes_array(
            old_counts, removed, added, decoded * SKETCH_ROWS * old_sketches.shape[2]
        )
        return changes.take(pa.array(np.cumsum(valid) - 1, mask=~valid))

    return arrow_udf(diff_fingerprints, _CHANGES_SCHEMA)(old, new)


def paragraph_changes(
    old: Column | str, new: Column | str, width: int = SKETCH_WIDTH
) -> Column:
    """Diff two texts by decoding the difference of their sketches, retrying with wider sketches on failure.

    Returns a struct with the sorted `removed` and `added` digests, the number of `cells` used, and `likeness`:
    the Jaccard similarity of the paragraphs, or 1 if neither text has any. The digest of a paragraph's n-th
    occurrence (zero-based) is its 64-bit XXH3 hash with seed n.
    """

    def diff_texts(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        old_digests = _Digests.of(old_texts)
        new_digests = _Digests.of(new_texts)
        removed = []
        added = []
        cells = np.zeros(len(old_texts), int)
        current_width = width
        while (pending := cells == 0).any():
            text_indices = np.flatnonzero(pending)
            differences = _build_sketches(
                old_digests.renumbered(pending), len(text_indices), current_width
            )
            _update_sketches(differences, new_digests.renumbered(pending), np.subtract)
            removed_digests, added_digests, decoded = _peel(differences)
            removed.append(
                _Digests(text_indices[removed_digests.owners], removed_digests.values)
            )
            added.append(
                _Digests(text_indices[added_digests.owners], added_digests.values)
            )
            cells[text_indices[decoded]] = SKETCH_ROWS * current_width
            current_width *= GROWTH_FACTOR
        old_counts = np.bincount(old_digests.owners, minlength=len(old_texts))
        return _build_changes_array(
            old_counts, _Digests.joined(removed), _Digests.joined(added), cells
        )

    return arrow_udf(diff_texts, _CHANGES_SCHEMA)(_as_bytes(old), _as_bytes(new))
