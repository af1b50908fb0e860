"""Summarise any number of points as a chosen number of groups, each with an exact count, mean and variance.

Every point contributes, so unlike a sample the summary never misses a rare outlier. It provides
initial values for model fitting, leaves for Ward's method and distances for silhouette scores,
similar to BIRCH (Zhang, Ramakrishnan and Livny, 1996).

The algorithm is the same at every data size. Spark aggregates the points into grid cells and merges
the cells into groups. If the grid is too coarse, the cells with the highest scatter are subdivided
and the points are aggregated again. Only groups are collected to the driver, never the full grid.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillmark.names import SCALED_FEATURES

# Maps points (one per row) and their weights to an array that is additive over any partitioning of the points.
Statistic = Callable[[np.ndarray, np.ndarray], np.ndarray]

NEGLIGIBLE_VARIANCE = 1e-22

# Cell width near the origin. Cells widen with distance from the origin, so long tails add few cells.
_CELL_WIDTH = 1 / 8

# Maximum ratio of within-cell scatter to within-group scatter before the grid is refined.
_MAX_CELL_SCATTER = 0.5


@dataclass(frozen=True)
class Summary:
    """Statistics for groups of points: size, mean and variance (mean squared distance to the group mean)."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Summary":
        """Build a summary from the `_size`, `_variance` and SCALED_FEATURES columns of an Arrow table."""
        means = np.column_stack([table[axis].to_numpy() for axis in SCALED_FEATURES])
        return cls(table["_size"].to_numpy(), means, table["_variance"].to_numpy())

    @property
    def scatter(self) -> float:
        """The sum of squared distances from each point to its group mean."""
        return float(self.sizes @ self.variances)

    def total(self, statistic: Statistic) -> np.ndarray:
        """Evaluate a statistic on the group means, weighted by group size."""
        return statistic(self.means, self.sizes)

    def condensed(self, max_groups: int) -> "Summary":
        """Return a summary of the same points with at most `max_groups` groups."""
        return next(self.condensations([max_groups]))

    def condensations(self, group_limits: Iterable[int]) -> Iterator["Summary"]:
        """Yield a summary for each ascending group limit by repeatedly bisecting the highest-scatter groups."""
        group_ids = np.zeros(len(self.sizes), int)
        num_groups = 1
        for max_groups in group_limits:
            while True:
                sizes = np.bincount(group_ids, self.sizes)
                means = np.column_stack(
                    [
                        np.bincount(group_ids, self.sizes * axis) / sizes
                        for axis in self.means.T
                    ]
                )
                offsets = self.means - means[group_ids]
                between_scatter = np.bincount(
                    group_ids, self.sizes * np.square(offsets).sum(axis=1)
                )
                split_scores = np.where(
                    between_scatter > NEGLIGIBLE_VARIANCE * sizes, between_scatter, 0
                )
                num_splits = min(
                    max_groups - num_groups,
                    np.count_nonzero(split_scores > split_scores.max() / 2),
                )
                if num_splits <= 0:
                    break
                self._halve(
                    group_ids,
                    offsets,
                    np.argsort(-split_scores.astype(np.float32), kind="stable")[
                        :num_splits
                    ],
                )
                num_groups += num_splits
            yield Summary(
                sizes,
                means,
                (between_scatter + np.bincount(group_ids, self.sizes * self.variances))
                / sizes,
            )

    def _halve(
        self, group_ids: np.ndarray, offsets: np.ndarray, groups_to_split: np.ndarray
    ) -> None:
        """Bisect groups on their principal axes, giving the positive halves new IDs in `group_ids` in place."""
        group_slots = np.full(group_ids.max() + 1, -1)
        group_slots[groups_to_split] = np.arange(len(groups_to_split))
        cells = np.flatnonzero(group_slots[group_ids] >= 0)
        cell_slots, offsets = group_slots[group_ids[cells]], offsets[cells]
        moments = [
            [np.bincount(cell_slots, self.sizes[cells] * a * b) for a in offsets.T]
            for b in offsets.T
        ]
        eigenvalues, axes = (
            part[..., -1] for part in np.linalg.eigh(np.transpose(moments))
        )
        # Floating-point error must not determine an axis's sign or the side of a cell on the split boundary.
        axes *= np.where(axes @ np.exp(np.arange(len(SCALED_FEATURES))) < 0, -1, 1)[
            :, None
        ]
        tolerances = (
            1e-6
            * np.sqrt(eigenvalues)
            / np.bincount(cell_slots, self.sizes[cells]) ** 1.5
        )
        is_positive_side = (offsets * axes[cell_slots]).sum(axis=1) > tolerances[
            cell_slots
        ]
        group_ids[cells[is_positive_side]] = (
            len(group_slots) + cell_slots[is_positive_side]
        )


def summarise(
    points: DataFrame, keys: Sequence[str], max_groups: int
) -> dict[tuple, Summary]:
    """Summarise SCALED_FEATURES per key into `max_groups` groups, or one group per distinct point if fewer."""
    grid_coords = (
        expr(f"floor(asinh({axis}) / {_CELL_WIDTH!r}D)") for axis in SCALED_FEATURES
    )
    points = points.select(
        *keys, *SCALED_FEATURES, xxhash64(*keys, *grid_coords).alias("_cell")
    )
    while True:
        stats = _aggregate_coarse_cells(points, keys, max_groups).toArrow()
        coarse_cells = stats.filter(pc.is_valid(stats["_cell"]))
        if not len(coarse_cells):
            break
        points = _refine_cells(points, coarse_cells)
    indices_by_key: dict[tuple, list[int]] = {}
    for row_index, *key_values in zip(
        range(len(stats)), *(stats[key].to_pylist() for key in keys)
    ):
        indices_by_key.setdefault(tuple(key_values), []).append(row_index)
    return {
        key_values: Summary.from_table(stats.take(indices))
        for key_values, indices in indices_by_key.items()
    }


def _aggregate_coarse_cells(
    points: DataFrame, keys: Sequence[str], max_groups: int
) -> DataFrame:
    """Return at most `max_groups` rows per key: either the final groups (null `_cell`) or the cells to refine."""
    cells = points.groupBy(*keys, "_cell").agg(
        expr("double(count(*)) AS _size"),
        expr(
            f"{' + '.join(f'var_pop({axis})' for axis in SCALED_FEATURES)} AS _variance"
        ),
        *(
            expr(f"least(greatest(avg({axis}), min({axis})), max({axis})) AS {axis}")
            for axis in SCALED_FEATURES
        ),
    )

    def merge_cells(table: pa.Table) -> pa.Table:
        table = table.sort_by("_cell")
        grid = Summary.from_table(table)
        summary = grid.condensed(max_groups)
        refinable = np.flatnonzero(grid.variances > NEGLIGIBLE_VARIANCE)
        is_coarse = (
            len(grid.sizes) < max_groups
            or grid.scatter > _MAX_CELL_SCATTER * summary.scatter
        )
        if is_coarse and len(refinable) and max_groups > 1:
            return table.take(
                refinable[
                    np.argsort(
                        -(grid.sizes * grid.variances)[refinable], kind="stable"
                    )[:max_groups]
                ]
            )
        num_groups = len(summary.sizes)
        stat_columns = (
            pa.nulls(num_groups, pa.int64()),
            summary.sizes,
            summary.variances,
            *summary.means.T,
        )
        return pa.table(
            [*table.select(keys)[:num_groups].columns, *stat_columns],
            table.column_names,
        )

    return cells.groupBy(*keys).applyInArrow(merge_cells, cells.schema.toNullable())


def _refine_cells(points: DataFrame, coarse_cells: pa.Table) -> DataFrame:
    """Reassign points in coarse cells to a subgrid of five bins per axis, each half the cell's radius wide."""
    cell_stats = {
        "_cell": coarse_cells["_cell"],
        "_radius": pc.sqrt(coarse_cells["_variance"]),
    }
    cell_stats |= {f"_{axis}": coarse_cells[axis] for axis in SCALED_FEATURES}
    # The 0.437 offset keeps bin edges away from the cell mean, where rounding error would determine a point's bin.
    bins = (
        f"least(greatest(floor(2 * ({axis} - _{axis}) / _radius + 0.437), -2), 2)"
        for axis in SCALED_FEATURES
    )
    refined_cell_id = expr(
        f"if(_radius IS NULL, _cell, xxhash64(_cell, {', '.join(bins)}))"
    )
    joined = points.join(
        broadcast(points.sparkSession.createDataFrame(pa.table(cell_stats))),
        "_cell",
        "left",
    )
    return joined.withColumn("_cell", refined_cell_id).select(points.columns)
