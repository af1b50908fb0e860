"""Two-stage suffix sorting (Itoh and Tanaka 1999; Ko and Aluru 2003) within a single partition of a corpus."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillmark.llm.arrays import run_start_mask

_PAIRS_PER_BATCH = 65_536


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return one row per suffix containing its first `depth` bytes, zero-padded."""
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those smaller than the next suffix, as the next differing byte is greater."""
    run_starts = np.flatnonzero(run_start_mask(text))
    is_s_type = np.append(text[run_starts[1:]] > text[run_starts[:-1]], False)
    return np.repeat(is_s_type, np.diff(run_starts, append=len(text)))


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` bytes.

    Suffixes are bucketed by first byte. Only S-type suffixes (smaller than their successors) are sorted by
    comparison, and they go at the end of each bucket. L-type suffixes (greater than their successors) are placed
    by induced sorting: an ascending scan of the buckets visits the successor first, so each suffix can be
    appended to its own bucket in sorted order.
    """
    if not len(text):
        return np.zeros(0, int)
    s_suffixes = np.flatnonzero(smaller_than_successor(text))
    s_suffixes = s_suffixes[np.argsort(text[s_suffixes], kind="stable")]
    s_buckets = np.split(
        s_suffixes, np.cumsum(np.bincount(text[s_suffixes], minlength=256))
    )
    prefixes = _prefixes(text, depth)
    induced: list[list[np.ndarray]] = [[np.zeros(0, int)] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))

    buckets = []
    for byte in np.flatnonzero(np.bincount(text)):
        parts = []
        frontier = np.concatenate(induced[byte])
        while len(frontier):
            parts.append(frontier)
            frontier = frontier[(frontier > 0) & (text[frontier - 1] == byte)] - 1
        parts.append(
            s_buckets[byte][
                np.argsort(prefixes[s_buckets[byte]].view(f"S{depth}")[:, 0])
            ]
        )
        buckets.append(bucket := np.concatenate(parts))

        predecessors = bucket[(bucket > 0) & (text[bucket - 1] > byte)] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        boundaries = [
            *np.flatnonzero(run_start_mask(text[predecessors])).tolist(),
            len(predecessors),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            induced[text[predecessors[start]]].append(predecessors[start:end])
    return np.concatenate(buckets)


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at `depth`; 0 for the first."""
    prefixes = _prefixes(text, depth + 1)
    lengths = np.zeros(len(suffixes), int)
    for start in range(1, len(suffixes), _PAIRS_PER_BATCH):
        rows = prefixes[suffixes[start - 1 : start + _PAIRS_PER_BATCH]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lengths[start : start + _PAIRS_PER_BATCH] = mismatches.argmax(axis=1)
    return np.minimum(lengths, len(text) - np.maximum(suffixes, np.roll(suffixes, 1)))
