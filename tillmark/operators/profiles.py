"""Tier and cluster profiles: sizes, shares, feature means and chart data.

Each report aggregates the members once. Window functions run only on the small aggregated result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bround,
    col,
    desc,
    expr,
    format_string,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from tillmark.functions.numbers import divide_half_even, percent
from tillmark.functions.rules import TIERS
from tillmark.names import (
    CLUSTERINGS,
    DEFAULT_CLUSTERS,
    FEATURES,
    MEAN_COLUMNS,
    MEASURES,
    METHODS,
)
from tillmark.operators.labels import (
    Labelings,
    aggregate_cluster_totals,
    unpivot_labels,
)

_TIER_CHART = "Tiers"
_CLUSTER_BUBBLE = 3

# Maps each persona to its recommended marketing strategy.
PERSONAS = {
    "Loyal high spenders": "Keep them close with early access, premium bundles and a say in the range",
    "Growth prospects": "Build the habit with points for repeat visits and personal suggestions",
    "Bargain seekers": "Lift the basket with value packs and short offers that protect the margin",
    "Fading customers": "Make one win-back offer and ask what went wrong before letting go",
}


def _percent() -> Column:
    return percent("members", "population").cast("double").alias("percent")


def _position() -> Column:
    return row_number().over(Window.partitionBy("method").orderBy("cluster")) - 1


def profiles(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Return the member count, four unrounded feature means and two-decimal `percent` per method and cluster."""
    return _compute_cluster_means(labelled, labelings).select(
        "method", "cluster", "members", *MEAN_COLUMNS, _percent()
    )


def _compute_cluster_means(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    mean_exprs = (
        f"double({feature}) / members AS {mean_col}"
        for feature, mean_col in zip(FEATURES, MEAN_COLUMNS, strict=True)
    )
    return aggregate_cluster_totals(labelled, labelings, FEATURES).selectExpr(
        "*", *mean_exprs
    )


def build_tier_profiles(scored: DataFrame) -> DataFrame:
    """Return each tier's member count, four feature means and `percent` of all members, without rounding."""
    return _compute_cluster_means(scored, {_TIER_CHART: "tier"}).selectExpr(
        "cluster AS tier",
        "members",
        *MEAN_COLUMNS,
        "100 * members / population AS percent",
    )


def shares(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Return the member count and two-decimal `percent` for each method's observed labels."""
    return aggregate_cluster_totals(labelled, labelings).select(
        "method", "cluster", "members", _percent()
    )


def share_matrix(
    labelled: DataFrame, labelings: Labelings, positions: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Pivot cluster percentages to one column per method and one row per position in its sorted labels.

    Clusters are aligned by position only. The result is padded to at least `positions` rows.
    """
    padding = labelled.sparkSession.range(0, positions, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    cells = shares(labelled, labelings).withColumn("position", _position())
    cells = cells.unionByName(padding, allowMissingColumns=True)
    return cells.groupBy("position").pivot("method", list(labelings)).max("percent")


def build_method_summaries(labelled: DataFrame) -> DataFrame:
    """Return the `shares` of all six methods, with labels cast to strings."""
    return shares(labelled, METHODS).withColumn(
        "cluster", col("cluster").cast("string")
    )


def build_share_table(labelled: DataFrame) -> DataFrame:
    """Return the `share_matrix` of all six methods, with snake_case column names."""
    column_names = (
        "position",
        "kmeans",
        "gmm",
        "agglomerative",
        "hierarchical",
        "rfm",
        "spark_kmeans",
    )
    return share_matrix(labelled, METHODS).toDF(*column_names)


def build_model_profiles(labelled: DataFrame) -> DataFrame:
    """Return the recency, frequency and spend `profiles` of the five clusterings."""
    return profiles(labelled, CLUSTERINGS).drop("diversity_mean")


def profile_file(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Return the feature means of all methods in one table. Each method populates only its own label column."""
    method = col("method")
    cluster = col("cluster")
    label_cols = (
        when(method == name, cluster).alias(column)
        for name, column in labelings.items()
    )
    return _compute_cluster_means(labelled, labelings).select(
        "method", *label_cols, *MEAN_COLUMNS
    )


def _build_chart_groups(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    display_labels = {
        column: expr(f"concat('Cluster ', string({column}))")
        for column in labelings.values()
    }
    cluster_stats = _compute_cluster_means(
        labelled.withColumns(display_labels), {_TIER_CHART: "tier", **labelings}
    )
    return cluster_stats.withColumnsRenamed({"method": "chart", "cluster": "label"})


def bubbles(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Return a bubble chart point per tier and cluster: mean recency (x) and mean spend (y), sized by mean frequency."""
    size_expr = (
        f"if(chart = '{_TIER_CHART}', 1, {_CLUSTER_BUBBLE}) * frequency_mean AS size"
    )
    return _build_chart_groups(labelled, labelings).selectExpr(
        "chart", "label", "recency_mean AS x", "monetary_mean AS y", size_expr
    )


def _format_caption(of_tier: bool) -> Column:
    share = percent("members", "population")
    format_args = [
        "label",
        *(divide_half_even(measure, "members").cast("string") for measure in MEASURES),
        "members",
    ]
    spend_format, share = ("%s $", share) if of_tier else ("$%s", bround(share, 1))
    return format_string(
        f"%s\n%s days\n%s orders\n{spend_format}\n%s customers (%s%%)",
        *format_args,
        share.cast("string"),
    )


def captions(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Return a treemap tile per tier and cluster, with its member count and a five-line `caption`."""
    caption = when(
        col("chart") == _TIER_CHART, _format_caption(of_tier=True)
    ).otherwise(_format_caption(of_tier=False))
    return _build_chart_groups(labelled, labelings).select(
        "chart", "label", "members", caption.alias("caption")
    )


def cluster_report(
    labelled: DataFrame, labelings: Labelings, charted: Labelings
) -> DataFrame:
    """Return position, size, share and means per method and cluster, plus bubble size and caption if `charted`."""
    cluster_stats = _compute_cluster_means(labelled, labelings).withColumn(
        "label", expr("concat('Cluster ', string(cluster))")
    )
    is_charted = col("method").isin(*charted)
    return cluster_stats.select(
        "method",
        "cluster",
        _position().alias("position"),
        "members",
        _percent(),
        *MEAN_COLUMNS,
        when(is_charted, _CLUSTER_BUBBLE * col("frequency_mean")).alias("bubble_size"),
        when(is_charted, _format_caption(of_tier=False)).alias("caption"),
    )


def compute_tier_overlap(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Compute each cluster's tier distribution and flag its most common tier. Ties go to the higher tier."""
    combinations = labelled.groupBy("tier", *labelings.values()).count()
    cluster_window = Window.partitionBy("method", "cluster")
    rank_window = cluster_window.orderBy(
        desc("members"), array_position(lit(list(TIERS)), col("tier"))
    )
    return (
        unpivot_labels(combinations, labelings, ["tier", "count"])
        .repartition("method", "cluster")
        .groupBy("method", "cluster", "tier")
        .agg(F.sum("count").alias("members"))
        .withColumn("share", col("members") / F.sum("members").over(cluster_window))
        .withColumn("is_main", row_number().over(rank_window) == 1)
    )


def personas(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    """Assign each cluster a persona by comparing its mean recency and spend with the overall means.

    A cluster whose mean recency exceeds 1.25 times the overall mean is fading, regardless of spend.
    The rest are high spenders at 1.5 times the mean spend or more, growth prospects at 0.75 times or more,
    and bargain seekers otherwise. Personas are based on behaviour, so multiple clusters can share one.
    """
    cluster_stats = _compute_cluster_means(labelled, {"clusters": label}).selectExpr(
        "*",
        "try_divide(recency_mean * population, sum(recency) OVER (PARTITION BY method)) AS recency_index",
        "try_divide(double(monetary), abs(sum(monetary) OVER (PARTITION BY method))) AS spend_share",
    )
    spend_index = expr("spend_share * population / members")
    loyal, growth, bargain, fading = PERSONAS
    persona = (
        when(col("recency_index") > 1.25, fading)
        .when(spend_index >= 1.5, loyal)
        .when(spend_index >= 0.75, growth)
        .otherwise(bargain)
    )
    strategies = map_from_arrays(lit(list(PERSONAS)), lit(list(PERSONAS.values())))
    return cluster_stats.select(
        "cluster",
        persona.alias("persona"),
        "members",
        _percent(),
        *MEAN_COLUMNS,
        "recency_index",
        spend_index.alias("spend_index"),
        "spend_share",
        strategies[persona].alias("strategy"),
    )
