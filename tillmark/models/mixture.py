"""Fit a full-covariance Gaussian mixture with expectation-maximisation (EM).

MLlib's mixture cannot warm-start from a saved model and has no covariance floor, so a feature that is
constant within a component (as category diversity often is) makes its covariance singular. Here each
iteration is one pass over the members that sums posterior-weighted moments.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillmark.models.clusterings import MixtureModel
from tillmark.models.kmeans import select_best_run, fit_summary_runs
from tillmark.models.points import (
    PointSet,
    order_clusters_by_spend,
    nearest_centre_indices,
)
from tillmark.models.summary import Summary
from tillmark.names import DEFAULT_CLUSTERS, DEFAULT_SEED, FEATURES, SCALED_FEATURES

COVARIANCE_FLOOR = 1e-6 * np.eye(len(SCALED_FEATURES))

# If the moments' origin is farther than this from the new centre, the covariance floor is lost to cancellation error.
_LONGEST_SAFE_MOVE = 30.0


def _weighted_moments(
    model: MixtureModel, origins: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each component's posterior-weighted sum of outer(v, v), v = (1, log density, offset from its origin)."""
    log_densities = model.log_densities(points)
    max_log_density = log_densities.max(axis=0)
    odds = np.exp(log_densities - max_log_density)
    total_odds = odds.sum(axis=0)
    shared_terms = [np.ones(len(points)), max_log_density + np.log(total_odds)]
    moments = []
    for origin, posterior in zip(origins, odds * (weights / total_odds), strict=True):
        terms = np.vstack([*shared_terms, (points - origin).T])
        moments.append((terms * posterior) @ terms.T)
    return np.array(moments)


def _em_step(
    points: PointSet | Summary, model: MixtureModel, origins: np.ndarray
) -> tuple[MixtureModel, float]:
    """Run one EM iteration and return the updated model and the mean log-likelihood of the input model."""
    moments = points.total(partial(_weighted_moments, model, origins))
    soft_counts = moments[:, 0, 0]
    if not soft_counts.any():
        return model, 0.0
    centres = model.centres.copy()
    covariances = model.covariances.copy()
    for index in np.flatnonzero(soft_counts > np.finfo(float).tiny):
        shift = moments[index, 0, 2:] / soft_counts[index]
        second_moments = (moments[index, 2:, 2:] + moments[index, 2:, 2:].T) / (
            2 * soft_counts[index]
        )
        centres[index] = origins[index] + shift
        covariances[index] = second_moments - np.outer(shift, shift) + COVARIANCE_FLOOR
    if (
        np.abs(centres - origins).max() > _LONGEST_SAFE_MOVE
        and origins is model.centres
    ):
        return _em_step(points, model, centres)
    weights = np.maximum(soft_counts / soft_counts.sum(), np.finfo(float).tiny)
    log_likelihood = moments[:, 0, 1].sum() / soft_counts.sum()
    return (
        replace(model, weights=weights, centres=centres, covariances=covariances),
        log_likelihood,
    )


def run_em(
    points: PointSet | Summary,
    model: MixtureModel,
    max_iterations: int,
    tolerance: float = -np.inf,
) -> MixtureModel:
    """Run EM until the mean log-likelihood improves by less than `tolerance`. Empty components are retained."""
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        model, log_likelihood = _em_step(points, model, model.centres)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    return model


def _init_from_kmeans(points: PointSet, n_components: int, seed: int) -> MixtureModel:
    summary = points.summary
    run = select_best_run(fit_summary_runs(summary, n_components, seed, starts=3))
    assignments = nearest_centre_indices(summary.means, run.centres)
    non_empty = np.flatnonzero(run.sizes)
    covariances = [
        np.cov(
            summary.means[assignments == i].T,
            aweights=summary.sizes[assignments == i],
            ddof=0,
        )
        for i in non_empty
    ]
    weights = run.sizes[non_empty] / run.sizes.sum()
    labels = tuple(range(len(non_empty)))
    return MixtureModel(
        points.scaler,
        labels,
        run.means[non_empty],
        weights,
        covariances + COVARIANCE_FLOOR,
    )


def fit_mixture(
    points: PointSet,
    n_components: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 100,
    tolerance: float = 1e-3,
) -> MixtureModel:
    """Fit a mixture on all members, with components labelled in ascending order of spend.

    Initialising from a mixture fitted on the summary reduces the number of passes over the members.
    """
    initial_model = run_em(
        points.summary,
        _init_from_kmeans(points, n_components, seed),
        max_iterations,
        tolerance / 10,
    )
    model = run_em(points, initial_model, max_iterations, tolerance)
    order = order_clusters_by_spend(model.centres)
    return replace(
        model,
        weights=model.weights[order],
        centres=model.centres[order],
        covariances=model.covariances[order],
    )


def refresh_mixture(
    model: MixtureModel, members: DataFrame, iterations: int = 10
) -> MixtureModel:
    """Refit a saved mixture on the current members, keeping its scaler and labels.

    Runs exactly `iterations` iterations. Members with a null feature are skipped.
    """
    return run_em(
        PointSet(members.dropna(subset=list(FEATURES)), model.scaler), model, iterations
    )
