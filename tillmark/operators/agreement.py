"""Agreement metrics between two labelings of the same members.

The adjusted Rand index (Hubert and Arabie, 1985) and normalised mutual information are both derived
from the contingency table, so a single aggregation over the members covers every pair of labelings.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, get, lit

from tillmark.functions.literals import array
from tillmark.names import METHODS, get_short_name
from tillmark.operators.labels import Labelings

# Twice the number of member pairs that share a cluster in both labelings, in the first and in the second.
# Exact decimals avoid losing precision when these counts are subtracted from each other.
_PAIR_COUNT_EXPRS = (
    "sum(cast(cell AS decimal(19,0)) * (cell - 1)) AS both",
    "sum(cast(cell AS decimal(19,0)) * (size_a - 1)) AS together_a",
    "sum(cast(cell AS decimal(19,0)) * (size_b - 1)) AS together_b",
    "sum(cast(cell AS decimal(19,0)) * (members - 1)) AS pairs",
)
_MUTUAL_INFO_EXPRS = (
    "sum(cell * ln(cell / size_a * members / size_b)) AS shared",
    "sum(cell * (ln(members / size_a) + ln(members / size_b))) / 2 AS entropy",
)
_ARI_EXPR = """
    try_divide(
        2 * (double(both) * (pairs - together_a - together_b + both) - double(together_a - both) * (together_b - both)),
        double(together_a) * (pairs - together_b) + double(together_b) * (pairs - together_a))
"""


def get_labelings_by_short_name(methods: Iterable[str]) -> dict[str, str]:
    """Map each method's short name, as used in agreement tables, to its label column."""
    return {get_short_name(method): METHODS[method] for method in methods}


def compute_pairwise_agreement(labelled: DataFrame, labelings: Labelings) -> DataFrame:
    """Compute `ari`, `nmi` and `members` for each pair of labelings, with `method_a` listed before `method_b`.

    Both scores are 1 for identical clusterings, regardless of label numbering, and are rounded to four decimals.
    """
    label_cols = list(labelings.values())
    label_pairs = array(
        f"named_struct('first', {i}, 'second', {j}, 'a', string(`{label_cols[i]}`), 'b', string(`{label_cols[j]}`))"
        for i, j in combinations(range(len(label_cols)), 2)
    )
    contingency = (
        labelled.groupBy(*dict.fromkeys(label_cols))
        .count()
        .selectExpr("count", f"inline({label_pairs})")
        .repartition("first", "second")
        .groupBy("first", "second", "a", "b")
        .agg(F.sum("count").alias("cell"))
        .selectExpr(
            "*",
            "sum(cell) OVER (PARTITION BY first, second, a) AS size_a",
            "sum(cell) OVER (PARTITION BY first, second, b) AS size_b",
            "sum(cell) OVER (PARTITION BY first, second) AS members",
        )
    )
    totals = contingency.groupBy("first", "second", "members").agg(
        *map(expr, _PAIR_COUNT_EXPRS + _MUTUAL_INFO_EXPRS)
    )
    method_names = lit(list(labelings))
    return totals.select(
        get(method_names, "first").alias("method_a"),
        get(method_names, "second").alias("method_b"),
        expr(f"bround(coalesce({_ARI_EXPR}, 1D), 4) AS ari"),
        expr("bround(coalesce(try_divide(shared, entropy), 1D), 4) AS nmi"),
        "members",
    )


def join_method_metric(
    pairs: DataFrame, method_metrics: DataFrame, metric_col: str
) -> DataFrame:
    """Join a metric from a table with one row per `method`, adding `<metric_col>_a` and `<metric_col>_b`."""
    for side in "ab":
        side_metrics = method_metrics.selectExpr(
            f"method AS method_{side}", f"{metric_col} AS {metric_col}_{side}"
        )
        pairs = pairs.join(broadcast(side_metrics), f"method_{side}")
    return pairs


def build_ari_matrix(agreement: DataFrame, method_names: Sequence[str]) -> DataFrame:
    """Pivot the adjusted Rand indices into an upper triangular matrix without the diagonal."""
    matrix = (
        agreement.groupBy("method_a")
        .pivot("method_b", list(method_names[1:]))
        .max("ari")
    )
    return matrix.toDF(*(column.lower() for column in matrix.columns))
