"""Word-shingle bags (multisets), BagMinHash signatures (Ertl 2018), and exact weighted Jaccard similarity.

A text's bag counts the occurrences of each sequence of `shingle_words` lower-cased words. A shorter or empty text
produces a single shingle. The weighted Jaccard similarity of two bags is the sum of the element-wise minimum
counts divided by the sum of the element-wise maximum counts.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillmark.llm import arrays
from tillmark.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

_LONG_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MATRIX_CELLS = 2**22


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(pc.utf8_lower(texts))
    starts, ends = arrays.word_bounds(data, offsets)
    windows = arrays.sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
        + GOLDEN_GAMMA * lengths.view(np.uint64)
    )
    active = np.arange(len(starts))
    for offset in range(8, _LONG_WORD_BYTES, 8):
        active = active[lengths[active] > offset]
        next_bytes = (
            windows[starts[active] + offset]
            & _LOW_BYTE_MASKS[(lengths[active] - offset).clip(max=8)]
        )
        hashes[active] = mix64(hashes[active] ^ next_bytes)
    for word_idx in active[lengths[active] > _LONG_WORD_BYTES]:
        hashes[word_idx] = xxh3_64_intdigest(data[starts[word_idx] : ends[word_idx]])
    return hashes, np.searchsorted(starts, offsets)


class Bags(NamedTuple):
    """Shingle bags as parallel arrays: the text index, hash and count of each distinct shingle in each text."""

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Bags":
        words, offsets = _hash_words(texts)
        words = np.insert(
            words, np.repeat(offsets[1:], (shingle_words - np.diff(offsets)).clip(0)), 0
        )
        counts = np.diff(offsets).clip(shingle_words)
        rolling_hashes = np.zeros(len(words) - shingle_words + 1, np.uint64)
        for position in range(shingle_words):
            rolling_hashes += words[position : position + len(rolling_hashes)]
            rolling_hashes *= GOLDEN_GAMMA
        shingles = mix64(
            rolling_hashes[
                concat_ranges(
                    lengths_to_offsets(counts)[:-1], counts - shingle_words + 1
                )
            ]
        )
        bag_ids = np.repeat(np.arange(len(texts)), counts - shingle_words + 1)
        entry_ids = pd.factorize(shingles + bag_ids.view(np.uint64))[0]
        is_first = arrays.run_start_mask(np.maximum.accumulate(entry_ids))
        return cls(bag_ids[is_first], shingles[is_first], np.bincount(entry_ids))

    def sizes(self) -> np.ndarray:
        """Return the total shingle count of each bag."""
        return np.bincount(self.owners, self.weights).astype(np.int64)

    def slice(self, start: int, end: int) -> "Bags":
        """Return the bags for text indices in `[start, end)`, reindexed from 0."""
        entries = slice(*np.searchsorted(self.owners, [start, end]))
        return Bags(
            self.owners[entries] - start, self.shingles[entries], self.weights[entries]
        )


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute `num_hashes` hashes per bag. The collision probability equals the weighted Jaccard similarity.

    Each combination of shingle and weight level (1, 2, 3...) has a rate-1 Poisson process whose points are assigned
    to random signature slots. A slot holds the earliest arrival among the levels covered by the bag's counts.
    Levels are never enumerated: one process represents a whole tier (1, 2, 3-4, 5-8...) at their combined rate, and
    each point selects a level using one random bit per halving. A process stops once its arrivals can no longer
    lower any slot's minimum, so a long text costs little more than one point per shingle.
    """
    num_tiers = np.frexp(bags.weights - 1)[1] + 1
    entries = np.repeat(np.arange(len(num_tiers)), num_tiers)
    tier = concat_ranges(0, num_tiers)
    tier_starts = (1 << tier) >> 1
    widths = tier_starts.clip(1).view(np.uint64)
    limits = (bags.weights[entries] - tier_starts).view(np.uint64)
    seeds = mix64(bags.shingles[entries] + tier.view(np.uint64))
    bag_ids = bags.owners[entries]
    min_times = np.full((bags.owners[-1] + 1, num_hashes), np.inf)
    times = np.zeros((1, len(seeds)))
    num_drawn = 0
    while len(seeds):
        batch_size = 1 + num_drawn // 3
        bits = mix64(
            seeds
            + GOLDEN_GAMMA
            * np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        times = times[-1] - np.cumsum(np.log(arrays.uniform(bits)), axis=0) / widths
        bits = mix64(bits)
        slots = bag_ids * num_hashes + ((bits >> 32) * num_hashes >> 32).view(np.int64)
        levels = bits & (widths - 1)
        np.minimum.at(
            min_times.reshape(-1),
            slots.ravel(),
            np.where(levels < limits, times, np.inf).ravel(),
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        seeds = seeds[active]
        bag_ids = bag_ids[active]
        widths = widths[active]
        limits = limits[active]
        times = times[-1:, active]
        num_drawn = num_drawn + batch_size
    # Drop the low bits of each arrival time, since they may vary with the platform's log implementation.
    return mix64(min_times.view(np.uint64) >> 16).astype("<u4")


def _count_pairwise_overlaps(
    rows: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the columns shared by each pair of rows in a sparse binary matrix. Entries must be sorted by column."""
    overlaps = np.zeros((num_rows, num_rows))
    block_width = _MATRIX_CELLS // num_rows
    for block_start in range(0, columns[-1] + 1, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        matrix = np.zeros(
            (num_rows, min(block_width, columns[-1] + 1 - block_start)), np.float32
        )
        matrix[rows[block], columns[block] - block_start] = 1
        overlaps += matrix @ matrix.T
    return overlaps


def cluster_by_similarity(bags: Bags, threshold: float) -> np.ndarray:
    """Link bags with exact similarity >= `threshold` and return the lowest index in each bag's connected component."""
    sizes = bags.sizes()
    threshold = threshold * (1 - 1e-12)
    cluster_ids = np.arange(len(sizes))
    # Number each shingle's occurrences to reduce multiset intersection to set intersection.
    items = np.repeat(bags.shingles, bags.weights) + GOLDEN_GAMMA * concat_ranges(
        0, bags.weights
    ).view(np.uint64)
    order = np.argsort(items)
    bag_ids = np.repeat(bags.owners, bags.weights)[order]
    is_first = arrays.run_start_mask(items[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    is_candidate = np.bincount(bag_ids, is_shared) >= threshold * sizes
    candidates = np.flatnonzero(is_candidate)
    item_mask = is_shared & is_candidate[bag_ids]
    if len(candidates) < 2:
        return cluster_ids

    columns = np.cumsum(arrays.run_start_mask(np.cumsum(is_first)[item_mask])) - 1
    overlaps = _count_pairwise_overlaps(
        (np.cumsum(is_candidate) - 1)[bag_ids[item_mask]], columns, len(candidates)
    )
    is_similar = overlaps >= threshold * (
        np.add.outer(sizes[candidates], sizes[candidates]) - overlaps
    )
    labels = np.arange(len(candidates))
    while (
        (min_labels := np.where(is_similar, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    cluster_ids[candidates] = candidates[labels]
    return cluster_ids
