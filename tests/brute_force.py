"""Brute-force reference implementations for validating the distributed algorithms on small inputs."""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def exact_quartile_edges(values: Sequence) -> list[Fraction]:
    """Return the five quartile edges, using a full sort and linear interpolation."""
    sorted_values = sorted(map(Fraction, values))
    positions = (
        [Fraction((len(sorted_values) - 1) * j, 4) for j in range(5)]
        if sorted_values
        else []
    )
    return [
        sorted_values[int(p)]
        + (sorted_values[math.ceil(p)] - sorted_values[int(p)]) * (p % 1)
        for p in positions
    ]


def standardise(features: np.ndarray, ddof: int = 0) -> np.ndarray:
    """Convert each feature column to z-scores."""
    return (features - features.mean(axis=0)) / features.std(axis=0, ddof=ddof)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per entry in `points`."""
    return np.array(
        [np.linalg.norm(points - other, axis=1) for other in other_points]
    ).T


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster, in label order."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def nearest_centroid_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of points assigned to their nearest centroid."""
    return np.mean(
        np.unique(labels)[
            pairwise_distances(points, cluster_means(points, labels)).argmin(axis=1)
        ]
        == labels
    )


def kmeans(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final labels and centroids. Empty clusters keep their centroid."""
    for _ in range(iterations):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
    return labels, centroids


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest cost across ten k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            squared_distances = (
                pairwise_distances(points, np.array(centroids)).min(axis=1) ** 2
            )
            centroids.append(
                rng.choice(points, p=squared_distances / squared_distances.sum())
            )
        costs.append(cost(points, kmeans(points, np.array(centroids), 60)[0]))
    return min(costs)


def weighted_log_densities(
    points: np.ndarray, weights: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> np.ndarray:
    """Return log(weight * Gaussian density), with one row per point and one column per component."""
    columns = []
    for weight, mean, covariance in zip(weights, means, covariances, strict=True):
        mahalanobis_sq = np.einsum(
            "ij,ji->i", points - mean, np.linalg.solve(covariance, (points - mean).T)
        )
        columns.append(
            math.log(weight)
            - (mahalanobis_sq + np.linalg.slogdet(2 * math.pi * covariance)[1]) / 2
        )
    return np.column_stack(columns)


def run_em_step(
    points: np.ndarray, *mixture_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weights, means and covariances after one expectation-maximisation iteration."""
    log_densities = weighted_log_densities(points, *mixture_params)
    posteriors = np.exp(
        log_densities - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
    ).T
    means = [np.average(points, axis=0, weights=posterior) for posterior in posteriors]
    covariances = [
        np.cov(points.T, aweights=posterior, ddof=0) + 1e-6 * np.eye(4)
        for posterior in posteriors
    ]
    return posteriors.mean(axis=1), np.array(means), np.array(covariances)


def ward(
    means: np.ndarray, sizes: np.ndarray | None = None
) -> tuple[list[float], dict[int, np.ndarray]]:
    """Return Ward merge heights and the labels for each cluster count, comparing all pairs at every step."""
    means, sizes = means.copy(), (
        np.ones(len(means)) if sizes is None else sizes.astype(float)
    )
    labels = np.arange(len(means))
    heights = []
    labels_by_k = {}
    while len(active := np.unique(labels)) > 1:
        labels_by_k[len(active)] = labels.copy()
        weights = (
            2
            * np.outer(sizes[active], sizes[active])
            / np.add.outer(sizes[active], sizes[active])
        )
        distances = np.sqrt(weights) * pairwise_distances(means[active], means[active])
        np.fill_diagonal(distances, np.inf)
        pair = active[list(np.unravel_index(distances.argmin(), distances.shape))]
        heights.append(distances.min())
        means[pair[0]], sizes[pair[0]] = (
            np.average(means[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        labels[labels == pair[1]] = pair[0]
    return heights, labels_by_k


def ward_costs(points: np.ndarray) -> dict[int, float]:
    """Return the exact Ward cost for each cluster count, using the nearest-neighbour chain algorithm."""
    means = points.copy()
    sizes = np.ones(len(points))
    merge_costs = []
    chain = []
    while len(merge_costs) < len(points) - 1:
        chain = chain or [int(sizes.argmax())]
        last = chain[-1]
        candidate_costs = (
            np.square(means - means[last]).sum(axis=1)
            * sizes
            * sizes[last]
            / (sizes + sizes[last])
        )
        candidate_costs[sizes == 0] = candidate_costs[last] = np.inf
        if len(chain) < 2 or candidate_costs.min() < candidate_costs[chain[-2]]:
            chain.append(int(candidate_costs.argmin()))
            continue
        pair, chain = chain[-2:], chain[:-2]
        merge_costs.append(candidate_costs[pair[0]])
        means[last], sizes[pair] = np.average(
            means[pair], axis=0, weights=sizes[pair]
        ), (0, sizes[pair].sum())
    return dict(enumerate(np.cumsum(sorted(merge_costs))[::-1], start=1))


def silhouettes(points: np.ndarray, labels: np.ndarray, power: int = 1) -> np.ndarray:
    """Compute each point's silhouette score from its distances to all other points."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        distance_sums = np.bincount(
            labels, np.linalg.norm(points - points[i], axis=1) ** power
        )
        if sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = (b - a) / (max(a, b) or 1)
    return scores


def agreement(labels_a: Sequence, labels_b: Sequence) -> tuple[float, float]:
    """Return the adjusted Rand index and normalised mutual information, rounded to four decimals."""
    tables = (
        Counter(zip(labels_a, labels_b, strict=True)),
        Counter(labels_a),
        Counter(labels_b),
    )
    joint_pairs, pairs_a, pairs_b = (
        sum(math.comb(size, 2) for size in table.values()) for table in tables
    )
    expected = Fraction(pairs_a * pairs_b, math.comb(len(labels_a), 2) or 1)
    ari = (
        (joint_pairs - expected) / (Fraction(pairs_a + pairs_b, 2) - expected)
        if pairs_a + pairs_b != 2 * expected
        else 1
    )
    joint_entropy, entropy_a, entropy_b = (
        sum(n * math.log(len(labels_a) / n) for n in table.values()) for table in tables
    )
    nmi = (
        2 * (entropy_a + entropy_b - joint_entropy) / (entropy_a + entropy_b)
        if entropy_a + entropy_b
        else 1
    )
    return float(round(ari, 4)), float(round(nmi, 4))
