"""Silhouette scores (Rousseeuw, 1987) for every member, in linear time.

A silhouette needs a member's mean distance to each cluster. To avoid pairwise distances, each cluster
is summarised as a few small groups with exact size, mean and variance, and distances are computed from
every member to those groups. No sampling is used for either the summaries or the scored members.

For squared distances the mean over a group is exactly |x - mean|^2 + variance, so one group per
cluster gives the exact result. For Euclidean distances it lies between |x - mean| and the square root of
that sum. This bounds every member's true silhouette, and the groups are refined until no member's
error can exceed MAX_ERROR. The actual error is usually in the third decimal place.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    row_number,
    stack,
)

from tillmark.frames import repartition_if_skewed
from tillmark.functions.literals import array
from tillmark.models.points import as_matrix, split_points
from tillmark.models.summary import Summary, summarise
from tillmark.names import MEMBER_KEY, SCALED_FEATURES
from tillmark.operators.labels import MAX_CLUSTERS, Labelings, unpivot_labels
from tillmark.sources.storage import StagedTable

MAX_ERROR = 0.05
FIRST_GROUPS = 128

# To second order, only variance orthogonal to the point-to-mean direction increases the mean distance.
_ORTHOGONAL_FRACTION = 1 - 1 / len(SCALED_FEATURES)


def _compute_distance_bounds(
    points: np.ndarray, summary: Summary, squared: bool
) -> np.ndarray:
    """Return two rows: the lower and upper bounds on each point's mean distance to a cluster's members."""
    weights = summary.sizes / summary.sizes.sum()
    centroid = weights @ summary.means
    means = summary.means - centroid
    offsets = points - centroid
    sq_norms = np.square(offsets).sum(axis=1)
    if squared:
        return np.array(
            [sq_norms + weights @ (np.square(means).sum(axis=1) + summary.variances)]
            * 2
        )
    # A single matrix product gives |x|^2 - 2 * dot(x, m) + |m|^2 for every point x and group mean m.
    group_matrix = np.vstack(
        [-2 * means.T, np.ones(len(means)), np.square(means).sum(axis=1)]
    )
    bounds = []
    for chunk in split_points(
        np.column_stack([offsets, sq_norms, np.ones(len(points))]), len(means)
    ):
        sq_distances = np.abs(chunk @ group_matrix)
        bounds.append(
            [
                np.sqrt(sq_distances) @ weights,
                np.sqrt(sq_distances + summary.variances) @ weights,
            ]
        )
    return np.concatenate(bounds, axis=1)


def _silhouette_expr(
    summaries: Mapping[int, Summary], label_column: str, squared: bool
) -> Column:
    """Build a struct column with the silhouette `value`, (b - a) / max(a, b), and a bound on its `error`.

    The value is 0 in a singleton cluster, and null if the label is null or there are fewer than two clusters.
    """
    return_type = "struct<value: double, error: double>"
    if len(summaries) < 2:
        return lit(None).cast(return_type)
    cluster_ids = sorted(summaries)
    peer_counts = np.array([summaries[cid].sizes.sum() - 1 for cid in cluster_ids])

    @arrow_udf(return_type)
    def silhouette(labels: pa.Array, *features: pa.Array) -> pa.Array:
        points = as_matrix(features)
        own_idx = np.searchsorted(
            cluster_ids, labels.fill_null(cluster_ids[0]).to_numpy()
        )
        rows = np.arange(len(points))
        bounds = np.stack(
            [
                _compute_distance_bounds(points, summaries[cid], squared)
                for cid in cluster_ids
            ],
            axis=1,
        )
        distances = np.array(
            [
                bounds[0],
                bounds[0] + _ORTHOGONAL_FRACTION * (bounds[1] - bounds[0]),
                bounds[1],
            ]
        )
        intra_dist = (
            distances[:, own_idx, rows]
            * (peer_counts[own_idx] + 1)
            / np.maximum(peer_counts[own_idx], 1)
        )
        distances[:, own_idx, rows] = np.inf
        inter_dist = distances.min(axis=1)[::-1]
        denom = np.maximum(intra_dist, inter_dist)
        is_defined = (denom > 0) & (peer_counts[own_idx] > 0)
        upper, value, lower = np.divide(
            inter_dist - intra_dist, denom, out=np.zeros_like(denom), where=is_defined
        )
        error = np.maximum(upper - value, value - lower)
        return pa.StructArray.from_arrays(
            [value, error], ["value", "error"], mask=labels.is_null()
        )

    return silhouette(label_column, *SCALED_FEATURES)


def _summarise_clusters(
    points: DataFrame, labels: list[str], num_groups: int
) -> dict[str, dict[int, Summary]]:
    stacked = unpivot_labels(
        points, {label: label for label in labels}, SCALED_FEATURES
    ).where("cluster IS NOT NULL")
    summaries = summarise(stacked, ("method", "cluster"), num_groups)
    return {
        label: {
            cid: summary
            for (method, cid), summary in summaries.items()
            if method == label
        }
        for label in labels
    }


def _map_equivalent_labelings(points: DataFrame, labels: list[str]) -> dict[str, str]:
    """Map each label column to the first with an equivalent clustering, so each clustering is scored once."""
    pairs = (
        f"named_struct('a', '{a}', 'b', '{b}', 'x', `{a}`, 'y', `{b}`)"
        for a in labels
        for b in labels
    )
    values = (
        points.select(*labels)
        .distinct()
        .selectExpr(f"inline({array(pairs)})")
        .repartition("a", "b")
        .distinct()
    )
    pair_counts = Counter(
        {(a, b): count for a, b, count in values.groupBy("a", "b").count().collect()}
    )
    if sum(pair_counts[label, label] for label in labels) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters")
    return {
        a: next(
            b
            for b in labels
            if pair_counts[a, a] == pair_counts[b, b] == pair_counts[a, b]
        )
        for a in labels
    }


def with_silhouettes(
    points: DataFrame,
    score_cols: Mapping[str, str],
    squared: bool = False,
    max_error: float = MAX_ERROR,
) -> DataFrame:
    """Add each member's silhouette per labeling. `score_cols` maps label columns to output columns.

    Every value is guaranteed to be within `max_error` of the true one: error bounds are observed while the
    result is staged, and a labeling that exceeds the tolerance is rescored with more groups. `points` must have
    the SCALED_FEATURES columns and is scanned at least three times, so expensive labels should be materialized.
    """
    if max_error < 1e-6:
        raise ValueError("max_error must be at least 1e-6")
    canonical = _map_equivalent_labelings(points, list(score_cols))
    pending, num_groups, score_exprs = (
        list(dict.fromkeys(canonical.values())),
        1 if squared else FIRST_GROUPS,
        {},
    )
    while True:
        for label, summaries in _summarise_clusters(
            points, pending, num_groups
        ).items():
            score_exprs[score_cols[label]] = _silhouette_expr(summaries, label, squared)
        errors = Observation()
        metrics = (
            expr(f"coalesce(max(`{score_cols[label]}`.error), 0) AS `{label}`")
            for label in pending
        )
        stage = StagedTable(
            repartition_if_skewed(points, MEMBER_KEY)
            .withColumns(score_exprs)
            .observe(errors, *metrics)
        )
        if not (
            pending := [
                label for label, error in errors.get.items() if error > max_error
            ]
        ):
            break
        stage.discard()
        num_groups *= 3
    return stage.rows.withColumns(
        {
            score_cols[label]: stage.rows[score_cols[src]].value
            for label, src in canonical.items()
        }
    )


def compute_cluster_silhouettes(
    points: DataFrame,
    labelings: Labelings,
    squared: bool = False,
    unscored: Labelings | None = None,
) -> DataFrame:
    """Return the member count and unrounded mean `silhouette` per method and cluster.

    The silhouette is null for `unscored` methods.
    """
    score_cols = {label: f"_score_{label}" for label in labelings.values()}
    all_labelings = {**labelings, **(unscored or {})}
    totals = (
        with_silhouettes(points, score_cols, squared)
        .groupBy(*dict.fromkeys(all_labelings.values()))
        .agg(
            expr("count(*) AS members"),
            *(expr(f"sum({score}) AS {score}") for score in score_cols.values()),
        )
    )
    stack_args = [
        column
        for method, label in all_labelings.items()
        for column in (
            lit(method),
            col(label),
            expr(score_cols.get(label, "double(NULL)")),
        )
    ]
    return (
        totals.select(
            "members",
            stack(lit(len(all_labelings)), *stack_args).alias(
                "method", "cluster", "total"
            ),
        )
        .repartition("method")
        .groupBy("method", "cluster")
        .agg(
            expr("sum(members) AS members"),
            expr("sum(total) / sum(members) AS silhouette"),
        )
    )


def rank_methods(
    points: DataFrame, labelings: Labelings, unscored: Labelings | None = None
) -> DataFrame:
    """Return each method's mean Euclidean `silhouette` to four decimals, cluster count and `is_best` flag.

    The silhouette is null unless there are at least two clusters and fewer clusters than members. A method
    with a null silhouette is never marked best, and ties are broken by the order of `labelings`.
    """
    mean_sql = "bround(sum(silhouette * members) / sum(members), 4)"
    methods = (
        compute_cluster_silhouettes(points, labelings, unscored=unscored)
        .groupBy("method")
        .agg(
            expr(f"if(count(cluster) < sum(members), {mean_sql}, NULL) AS silhouette"),
            expr("int(count(cluster)) AS clusters"),
        )
    )
    method_order = array_position(lit(list(labelings)), col("method"))
    rank = row_number().over(
        Window.orderBy(desc_nulls_last("silhouette"), method_order)
    )
    return methods.withColumn("is_best", isnotnull("silhouette") & (rank == 1))


def compute_clustering_costs(points: DataFrame, labelings: Labelings) -> DataFrame:
    """Compute each method's `cost`: the sum of squared distances from members to their cluster centroid."""
    cost_sql = f"count(*) * ({' + '.join(f'var_pop({feature})' for feature in SCALED_FEATURES)}) AS cost"
    clusters = (
        unpivot_labels(points, labelings, SCALED_FEATURES)
        .groupBy("method", "cluster")
        .agg(expr(cost_sql))
    )
    return clusters.groupBy("method").agg(F.sum("cost").alias("cost"))
