"""Build a packing plan from a histogram of piece lengths using non-negative least squares (Krell et al. 2021).

The plan gives a repeat count for each pattern of lengths. Its size depends on the window rather than the number
of pieces, so it is computed in a single process regardless of corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

DEPTH = 3
BINS = 512

_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences, each containing `copies[length]` pieces of each length."""

    copies: Mapping[int, int]
    repeats: int


def enumerate_combinations(capacity: int, depth: int) -> np.ndarray:
    """Return the integer partitions of `capacity` into at most `depth` parts: one per row, descending, zero-padded."""

    def iter_combinations(
        remaining: int, slots: int, max_size: int
    ) -> Iterator[tuple[int, ...]]:
        if slots == 1:
            yield (remaining,)
            return
        for size in range(-(-remaining // slots), min(remaining, max_size) + 1):
            yield from (
                (size, *rest)
                for rest in iter_combinations(remaining - size, slots - 1, size)
            )

    return np.array(list(iter_combinations(capacity, depth, capacity)))


class _ActiveSet:
    """The columns in use by the least-squares solver. Their inverse Gram matrix is updated incrementally."""

    def __init__(self, rows: int) -> None:
        self.members = np.zeros(0, int)
        self.columns = np.zeros((0, rows))
        self._inverse = np.zeros((0, 0))

    def add(self, member: int, column: np.ndarray) -> bool:
        """Add a column unless it is linearly dependent on the existing ones. Return whether it was added."""
        coefficients = self.solve(column)
        squared_residual = np.sum((column - coefficients @ self.columns) ** 2)
        if squared_residual < _TOLERANCE:
            return False
        border = np.append(coefficients, -1.0)
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            border, border / squared_residual
        )
        self.members, self.columns = np.append(self.members, member), np.vstack(
            [self.columns, column]
        )
        return True

    def remove(self, index: int) -> None:
        """Remove the column at `index`."""
        pivot = self._inverse[index]
        reduced = self._inverse - np.outer(pivot, pivot / pivot[index])
        self._inverse = np.delete(np.delete(reduced, index, 0), index, 1)
        self.members, self.columns = np.delete(self.members, index), np.delete(
            self.columns, index, 0
        )

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Return the unconstrained least-squares weights of the columns."""
        return self._inverse @ (self.columns @ target)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of the combinations that best fit `histogram[size]`.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are sizes, so rounding
    error stays small. Each squared error is weighted by its size, because short leftovers are easier to pack.
    """
    scale = np.sqrt(np.arange(len(histogram)) / len(histogram))
    total = max(histogram.sum(), 1)
    target = scale * histogram / total
    slots = np.ascontiguousarray(combinations.T)
    basis = _ActiveSet(len(histogram))
    weights = np.zeros(0)
    for _ in range(8 * len(histogram)):
        gains = (scale * (target - weights @ basis.columns))[slots].sum(axis=0)
        gains[basis.members] = 0
        best = int(gains.argmax())
        column = scale * np.bincount(combinations[best], minlength=len(histogram))
        if gains[best] < _TOLERANCE or not basis.add(best, column):
            break
        weights = np.append(weights, 0.0)
        while ((trial := basis.solve(target)) < 0).any():
            negative_indices = np.flatnonzero(trial < 0)
            steps = weights[negative_indices] / (
                weights[negative_indices] - trial[negative_indices]
            )
            blocking_index = negative_indices[steps.argmin()]
            weights = np.delete(
                weights + steps.min() * (trial - weights), blocking_index
            ).clip(0)
            basis.remove(blocking_index)
        weights = trial
    return np.bincount(basis.members, weights * total, len(combinations))


class _PieceInventory:
    """Counts of unassigned pieces by exact length."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self._counts)

    def longest(self, max_length: int, selected: Counter) -> int:
        """Return the longest available length up to `max_length`, excluding `selected` pieces, or 0 if there is none."""
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self._counts[length := self.lengths[index]] > selected[length]:
                return length
        return 0

    def take(self, selected: Counter, max_repeats: float = np.inf) -> PackingPattern:
        """Remove the `selected` pieces as many times as possible, up to `max_repeats`, and return the pattern."""
        repeats = min(
            max_repeats,
            *(self._counts[length] // copies for length, copies in selected.items()),
        )
        for length, copies in selected.items():
            self._counts[length] -= copies * repeats
            if not self._counts[length]:
                self.lengths.remove(length)
        return PackingPattern(dict(selected), repeats)


def _allocate_patterns(
    inventory: _PieceInventory, sizes: list[int], repeats: int, bin_width: int
) -> Iterator[PackingPattern]:
    """Yield exact-length patterns for one combination of bins, until `repeats` is reached or a bin is exhausted."""
    while repeats:
        selected = Counter()
        for size in filter(None, sizes):
            length = inventory.longest(size * bin_width, selected)
            if length <= (size - 1) * bin_width:
                return
            selected[length] += 1
        yield (pattern := inventory.take(selected, repeats))
        repeats -= pattern.repeats


def _pack_greedily(inventory: _PieceInventory, window: int) -> Iterator[PackingPattern]:
    """Fill each sequence by repeatedly adding the longest piece that still fits."""
    while inventory.lengths:
        selected, remaining = Counter(), window
        while length := inventory.longest(remaining, selected):
            selected[length] += 1
            remaining -= length
        yield inventory.take(selected)


def plan_patterns(
    histogram: Mapping[int, int], window: int, depth: int = DEPTH, bins: int = BINS
) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[length]` pieces of each length into sequences of at most `window`.

    The solver rounds lengths up into at most `bins` sizes and considers combinations of at most `depth` sizes
    that fill the window. Its repeat counts are rounded, and any leftover pieces are packed greedily.
    """
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"piece lengths must be between 1 and {window}")
    bin_width = -(-window // bins)
    capacity = window // bin_width
    bin_counts = np.zeros(capacity + 2)
    for length, count in histogram.items():
        bin_counts[-(-length // bin_width)] += count
    combinations = enumerate_combinations(capacity, depth)
    combinations = combinations[
        ((bin_counts[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    inventory = _PieceInventory(histogram)
    patterns = []
    if len(combinations):
        repeats = np.rint(
            solve_repeats(combinations, bin_counts[: capacity + 1])
        ).astype(np.int64)
        for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            patterns += _allocate_patterns(
                inventory, combinations[row].tolist(), int(repeats[row]), bin_width
            )
    return [*patterns, *_pack_greedily(inventory, window)]
