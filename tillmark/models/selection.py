"""Compare k-means fits on the same members across cluster counts and seeds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillmark.frames import create_small_df
from tillmark.models.clusterings import KMeansModel, with_labels
from tillmark.models.kmeans import fit_single_runs, fit_sweep
from tillmark.models.points import PointSet
from tillmark.names import MEMBER_KEY, SCALED_FEATURES
from tillmark.operators.agreement import compute_pairwise_agreement, join_method_metric
from tillmark.operators.labels import Labelings, unpivot_labels
from tillmark.operators.silhouette import compute_clustering_costs, rank_methods
from tillmark.sources.storage import materialize


class Comparison(NamedTuple):
    """A report comparing several fits, and the underlying labels with one row per member and fit."""

    report: DataFrame
    labels: DataFrame


def _assign_labels(
    points: PointSet, models: Mapping[int, KMeansModel], param_name: str
) -> tuple[DataFrame, Labelings, DataFrame]:
    """Return the materialised points with a label column per model, those column names, and the unpivoted labels."""
    label_cols = {str(value): f"{param_name}_{value}" for value in models}
    labelled_df = with_labels(
        points.rows,
        {f"{param_name}_{value}": model for value, model in models.items()},
        scaled=True,
    )
    labelled_df = materialize(
        labelled_df.select(MEMBER_KEY, *SCALED_FEATURES, *label_cols.values())
    )
    unpivoted_df = unpivot_labels(labelled_df, label_cols, [MEMBER_KEY]).selectExpr(
        MEMBER_KEY, f"int(method) AS {param_name}", "cluster"
    )
    return labelled_df, label_cols, unpivoted_df


def compare_cluster_counts(
    points: PointSet, k_values: Sequence[int], seed: int
) -> Comparison:
    """Report the cost, mean silhouette and smallest cluster size for each cluster count `k`, flagging the best."""
    if not k_values:
        raise ValueError("there is no cluster count to try")
    runs = fit_sweep(points, k_values, seed)
    labelled_df, label_cols, unpivoted_df = _assign_labels(
        points, {k: run.model(points.scaler) for k, run in runs.items()}, "k"
    )
    run_stats_df = create_small_df(
        labelled_df.sparkSession,
        [
            (k, int(run.sizes.sum()), run.cost, int(run.sizes[run.sizes > 0].min()))
            for k, run in runs.items()
        ],
        "k int, members bigint, cost double, smallest_cluster bigint",
    )
    ranked_df = (
        rank_methods(labelled_df, label_cols)
        .withColumn("k", expr("int(method)"))
        .join(broadcast(run_stats_df), "k")
    )
    return Comparison(
        ranked_df.select(
            "k", "members", "cost", "silhouette", "smallest_cluster", "is_best"
        ),
        unpivoted_df,
    )


def compare_seeds(
    points: PointSet, n_clusters: int, seeds: Sequence[int]
) -> Comparison:
    """Fit one run per seed and report the agreement (ARI and NMI) and costs for each pair of runs."""
    if len(seeds) < 2:
        raise ValueError("it takes two runs to compare")
    models = dict(zip(seeds, fit_single_runs(points, n_clusters, seeds), strict=True))
    labelled_df, label_cols, unpivoted_df = _assign_labels(points, models, "seed")
    pairs_df = join_method_metric(
        compute_pairwise_agreement(labelled_df, label_cols),
        compute_clustering_costs(labelled_df, label_cols),
        "cost",
    )
    seed_exprs = ("int(method_a) AS seed_a", "int(method_b) AS seed_b")
    return Comparison(
        pairs_df.selectExpr(*seed_exprs, "members", "ari", "nmi", "cost_a", "cost_b"),
        unpivoted_df,
    )
