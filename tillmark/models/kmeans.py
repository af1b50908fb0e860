"""Fit k-means models.

MLlib cannot start from given centres or share a pass between runs, and its initial centres depend on how
the members are partitioned. Every fit here therefore uses Lloyd's algorithm with k-means++ initialisation
on the summary, and each pass over the members updates all runs at once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillmark.models.clusterings import KMeansModel
from tillmark.models.points import (
    PointSet,
    order_clusters_by_spend,
    nearest_centre_indices,
    squared_distances,
)
from tillmark.models.scaler import Scaler
from tillmark.models.summary import Summary
from tillmark.names import DEFAULT_CLUSTERS, DEFAULT_SEED, FEATURES

# A run has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class KMeansRun:
    """Result of a k-means run: the centres used in the last assignment step and the resulting cluster statistics.

    `cost` is the sum of squared distances from the points to their cluster `means`.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    iterations: int

    def model(self, scaler: Scaler) -> KMeansModel:
        """Build a model that reproduces these clusters exactly, labelled in ascending order of spend."""
        non_empty = self.sizes > 0
        centres = self.centres[non_empty][
            order_clusters_by_spend(self.means[non_empty])
        ]
        return KMeansModel(scaler, tuple(range(len(centres))), centres)


def _cluster_sums(
    runs: Sequence[np.ndarray], points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per run and centre: its points' total weight and weighted sums of squared distance and offset."""
    sums = []
    for centres in runs:
        assignments = nearest_centre_indices(points, centres)
        offsets = points.T - centres.T[:, assignments]
        terms = (1, np.square(offsets).sum(axis=0), *offsets)
        sums.append(
            np.column_stack(
                [
                    np.bincount(assignments, weights * term, len(centres))
                    for term in terms
                ]
            )
        )
    return np.concatenate(sums)


def run_lloyd(
    points: PointSet | Summary,
    starts: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float = TOLERANCE,
) -> list[KMeansRun]:
    """Run Lloyd's algorithm from each set of initial centres. Empty clusters keep their centres."""
    runs = {}
    active_centres = dict(enumerate(starts))
    for iteration in range(1, max_iterations + 1):
        sums = points.total(partial(_cluster_sums, list(active_centres.values())))
        for index, centres in list(active_centres.items()):
            run_sums, sums = np.split(sums, [len(centres)])
            sizes = run_sums[:, 0]
            shifts = run_sums[:, 2:] / np.maximum(run_sums[:, :1], 1)
            sq_shifts = np.square(shifts).sum(axis=1)
            runs[index] = KMeansRun(
                centres,
                sizes,
                centres + shifts,
                max(run_sums[:, 1].sum() - sizes @ sq_shifts, 0.0),
                iteration,
            )
            active_centres[index] = runs[index].means
            if sq_shifts.sum() <= tolerance:
                del active_centres[index]
        if not active_centres:
            break
    return list(runs.values())


def _init_kmeans_plus_plus(
    summary: Summary, n_clusters: int, rng: np.random.Generator, initial_centres=()
) -> np.ndarray:
    """Initialise centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Returns fewer than `n_clusters` centres if there are not enough distinct points.
    """
    centres = [*initial_centres] or [
        rng.choice(summary.means, p=summary.sizes / summary.sizes.sum())
    ]
    min_sq_distances = squared_distances(summary.means, np.array(centres)).min(axis=0)
    while len(centres) < n_clusters and min_sq_distances.any():
        weights = summary.sizes * min_sq_distances
        candidates = rng.choice(
            summary.means, 2 + int(math.log(n_clusters)), p=weights / weights.sum()
        )
        candidate_sq_distances = np.minimum(
            squared_distances(summary.means, candidates), min_sq_distances
        )
        best_index = (candidate_sq_distances @ summary.sizes).argmin()
        centres.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return np.array(centres)


def select_best_run(runs: Sequence[KMeansRun]) -> KMeansRun:
    """Return the run with the lowest cost (first on ties)."""
    return min(runs, key=lambda run: run.cost)


def fit_summary_runs(
    summary: Summary, n_clusters: int, seed: int, starts: int = 10
) -> list[KMeansRun]:
    """Fit independent k-means runs on a summary, to initialise the runs on all members."""
    if n_clusters < 1 or starts < 1:
        raise ValueError("k-means needs at least one cluster and one start")
    initial_centres = [
        _init_kmeans_plus_plus(summary, n_clusters, np.random.default_rng([seed, i]))
        for i in range(starts)
    ]
    return run_lloyd(
        summary, initial_centres, max_iterations=100, tolerance=TOLERANCE / 10
    )


def fit_restarts(
    points: PointSet,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    starts: int = 10,
    max_iterations: int = 300,
) -> list[KMeansRun]:
    """Run k-means to convergence on all members once per initialisation. Results do not depend on partitioning."""
    return run_lloyd(
        points,
        [
            run.means
            for run in fit_summary_runs(points.summary, n_clusters, seed, starts)
        ],
        max_iterations,
    )


def fit_kmeans(
    points: PointSet, n_clusters: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED
) -> KMeansModel:
    """Fit k-means from ten initialisations and return the model with the lowest cost."""
    return select_best_run(fit_restarts(points, n_clusters, seed)).model(points.scaler)


def fit_sweep(
    points: PointSet, k_values: Sequence[int], seed: int = DEFAULT_SEED
) -> dict[int, KMeansRun]:
    """Fit one run on all members for each cluster count in `k_values`.

    Besides fresh initialisations, each k is warm-started from the previous k's best centres, extended
    with k-means++, so that the cost curve decreases instead of reflecting initialisation noise.
    """
    k_values = sorted(set(k_values))
    coarse_summary = points.summary.condensed(1024)
    starts = []
    for k in k_values:
        warm_start = _init_kmeans_plus_plus(
            coarse_summary, k, np.random.default_rng(seed), starts[-1] if starts else ()
        )
        starts.append(
            select_best_run(
                fit_summary_runs(coarse_summary, k, seed)
                + run_lloyd(coarse_summary, [warm_start], 100)
            ).means
        )
    starts = [
        run.means for run in run_lloyd(points.summary, starts, 100, TOLERANCE / 10)
    ]
    return dict(
        zip(k_values, run_lloyd(points, starts, 300, TOLERANCE * 10), strict=True)
    )


def refresh_kmeans(
    model: KMeansModel, members: DataFrame, iterations: int = 20
) -> tuple[KMeansModel, np.ndarray]:
    """Refit a saved model's centres on the current members, keeping its scaler and labels.

    Returns the new model and the cluster sizes from the last iteration. Members with a null feature
    are skipped. Stops early only if further iterations would have no effect.
    """
    points = PointSet(members.dropna(subset=list(FEATURES)), model.scaler)
    [run] = run_lloyd(points, [model.centres], iterations, tolerance=1e-26)
    return replace(model, centres=run.means), run.sizes


def fit_single_runs(
    points: PointSet,
    n_clusters: int = DEFAULT_CLUSTERS,
    seeds: Sequence[int] = (DEFAULT_SEED,),
    max_iterations: int = 20,
) -> list[KMeansModel]:
    """Fit one model per seed, without restarts. The runs are independent but share each pass over the members."""
    starts = [
        fit_summary_runs(points.summary, n_clusters, seed, starts=1)[0].means
        for seed in seeds
    ]
    return [
        run.model(points.scaler) for run in run_lloyd(points, starts, max_iterations)
    ]
