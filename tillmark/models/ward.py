"""Agglomerative clustering with Ward linkage (Ward, 1963), without pairwise distances between members.

Spark assigns all members to a few hundred leaves and computes each leaf's exact size and mean.
Ward's criterion depends only on those statistics, so the tree above the leaves is exact. If every
distinct point has its own leaf, the whole tree is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import create_small_df
from tillmark.models.clusterings import WardModel, with_labels
from tillmark.models.kmeans import run_lloyd
from tillmark.models.points import PointSet, order_clusters_by_spend, squared_distances
from tillmark.models.scaler import Scaler
from tillmark.models.summary import NEGLIGIBLE_VARIANCE
from tillmark.names import MEMBER_KEY, SCALED_FEATURES
from tillmark.operators.labels import unpivot_labels

LEAVES = 384

# Maximum within-leaf fraction of the total sum of squares before the number of leaves is increased.
MAX_LEAF_SCATTER = 0.05


@dataclass(frozen=True)
class Node:
    """A leaf, or the merge of two earlier nodes."""

    size: float
    mean: np.ndarray
    children: tuple[int, ...] = ()
    height: float = 0.0


@dataclass(frozen=True)
class WardTree:
    """A dendrogram stored as leaves, then merges in order. Each point belongs to the leaf with the nearest anchor."""

    scaler: Scaler
    anchors: np.ndarray
    nodes: list[Node]

    def _branches(self, k: int) -> list[int]:
        """Return the subtree roots left after undoing the last `k` - 1 merges, ordered by ascending spend."""
        if k < 1:
            raise ValueError("a tree cannot be cut into fewer than one cluster")
        cut_index = max(len(self.nodes) - k + 1, len(self.anchors))
        children = {child for node in self.nodes[cut_index:] for child in node.children}
        roots = sorted(
            index for index in {len(self.nodes) - 1, *children} if index < cut_index
        )
        return [
            roots[i]
            for i in order_clusters_by_spend(
                np.array([self.nodes[index].mean for index in roots])
            )
        ]

    def cut(self, k: int, first_label: int = 0) -> WardModel:
        """Cut the tree into `k` clusters, or one cluster per leaf if there are fewer than `k` leaves."""
        labels = {
            root: label for label, root in enumerate(self._branches(k), first_label)
        }
        for index in range(max(labels), -1, -1):
            labels |= dict.fromkeys(self.nodes[index].children, labels[index])
        return WardModel(
            self.scaler,
            tuple(labels[leaf] for leaf in range(len(self.anchors))),
            self.anchors,
        )

    def nested_cuts(self, points: DataFrame, k_values: Sequence[int]) -> DataFrame:
        """Return each member's 1-based `cluster` for every `k` in `k_values`, using a single nearest-leaf search."""
        labelled = with_labels(
            points,
            {f"k_{k}": self.cut(k, first_label=1) for k in k_values},
            scaled=True,
        )
        unpivoted = unpivot_labels(
            labelled, {str(k): f"k_{k}" for k in k_values}, [MEMBER_KEY], "k"
        )
        return unpivoted.selectExpr(MEMBER_KEY, "int(k) AS k", "cluster")

    def linkage(self, spark: SparkSession) -> DataFrame:
        """Return the linkage table: one row per node with its children, size, merge height and mean."""
        rows = [
            (
                index,
                *(node.children or (None, None)),
                int(node.size),
                node.height,
                *node.mean,
            )
            for index, node in enumerate(self.nodes)
        ]
        base_schema = "node bigint, left_node bigint, right_node bigint, members bigint, height double"
        return create_small_df(
            spark,
            rows,
            ", ".join([base_schema, *(f"{axis} double" for axis in SCALED_FEATURES)]),
        )

    def top(self, spark: SparkSession, k: int) -> DataFrame:
        """Return the truncated dendrogram: the clusters of `cut(k)` at height 0, then the merges above them."""
        roots = self._branches(k)
        merges = range(len(self.nodes) - len(roots) + 1, len(self.nodes))
        output_ids = {
            index: output_id for output_id, index in enumerate([*roots, *merges])
        }
        parents = {
            child: output_ids[index]
            for index in merges
            for child in self.nodes[index].children
        }
        rows = [
            (
                output_id,
                parents.get(index),
                int(self.nodes[index].size),
                self.nodes[index].height * (index in merges),
            )
            for index, output_id in output_ids.items()
        ]
        return create_small_df(
            spark, rows, "node int, parent_node int, members bigint, height double"
        )


def fit_ward(points: PointSet, leaves: int = LEAVES) -> WardTree:
    """Fit a Ward tree on all members, doubling `leaves` until within-leaf scatter is at most MAX_LEAF_SCATTER.

    That fraction is computed on the members, usually in a single pass. Ward's merges are greedy, so
    slightly different leaves can change the cost of the top cuts by 20%. Each pass therefore evaluates
    four sets of leaves. An exact tree is preferred; otherwise the one with the lowest-cost top cuts is used.
    """
    summary = points.summary
    total_scatter = summary.condensed(1).scatter
    tolerance = NEGLIGIBLE_VARIANCE * summary.sizes.sum()
    while True:
        groupings = summary.condensations(
            max(leaves * eighths // 8, 1) for eighths in (5, 6, 7, 8)
        )
        anchor_sets = {len(grouping.means): grouping.means for grouping in groupings}
        runs = run_lloyd(points, list(anchor_sets.values()), max_iterations=1)
        if accepted_runs := [
            run
            for run in runs
            if run.cost <= MAX_LEAF_SCATTER * total_scatter + tolerance
        ]:
            break
        leaves *= 2
        if leaves > len(summary.sizes):
            summary = points.in_groups(leaves)

    candidates = []
    for run in accepted_runs:
        is_nonempty = run.sizes > 0
        nodes = merge_leaves(run.sizes[is_nonempty], run.means[is_nonempty])
        costs = run.cost + np.cumsum([node.height**2 / 2 for node in nodes])
        tree = WardTree(points.scaler, run.centres[is_nonempty], nodes)
        candidates.append(((run.cost > tolerance, costs[-8:-1].prod()), tree))
    return min(candidates, key=lambda candidate: candidate[0])[1]


def merge_leaves(sizes: np.ndarray, means: np.ndarray) -> list[Node]:
    """Repeatedly merge the pair of clusters that least increases the sum of squares, until one cluster remains."""
    nodes = [Node(size, mean) for size, mean in zip(sizes, means, strict=True)]
    sizes, means, node_ids = sizes.copy(), means.copy(), np.arange(len(nodes))
    is_active = np.ones(len(nodes), dtype=bool)

    def find_nearest_neighbours(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        costs = (
            2
            * squared_distances(means, means[slots])
            / np.add.outer(1 / sizes[slots], 1 / sizes)
        )
        costs[:, ~is_active] = costs[np.arange(len(slots)), slots] = np.inf
        return costs.argmin(axis=1), costs.min(axis=1)

    nearest, merge_costs = find_nearest_neighbours(node_ids)
    for _ in range(len(sizes) - 1):
        pair = target, source = [merge_costs.argmin(), nearest[merge_costs.argmin()]]
        size, mean = sizes[pair].sum(), np.average(
            means[pair], axis=0, weights=sizes[pair]
        )
        children = tuple(sorted(node_ids[pair].tolist()))
        nodes.append(
            Node(
                size,
                mean,
                children,
                max(float(np.sqrt(merge_costs[target])), nodes[-1].height),
            )
        )
        sizes[target], means[target], node_ids[target] = size, mean, len(nodes) - 1
        is_active[source], merge_costs[source] = False, np.inf
        # A merge never creates a closer neighbour, so only update clusters whose nearest neighbour was merged.
        stale_slots = np.flatnonzero(
            is_active & ((nearest == target) | (nearest == source))
        )
        nearest[stale_slots], merge_costs[stale_slots] = find_nearest_neighbours(
            stale_slots
        )
    return nodes
