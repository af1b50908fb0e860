"""Exact quartiles without a global sort or collecting all values on one node.

Spark's `percentile` holds every distinct value in one buffer and `ntile` splits ties. Instead, a first
pass builds a histogram with buckets of equal relative width to find the few buckets that contain the
target ranks. Later passes refine only those buckets.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_FLOOR, Context, Decimal, localcontext
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

# Relative width of a first-pass bucket, and the number of sub-buckets per bucket in each later pass.
_BUCKET_WIDTH = 1 / 256
_NUM_SUB_BUCKETS = 2048

_DOUBLE_DIGITS = 15
_DECIMAL_CONTEXT = Context(prec=80)


@dataclass(frozen=True)
class Quartiles:
    """The minimum, the three inner edges and the maximum of a measure; no edges if it has no values."""

    edges: tuple[Decimal, ...] = ()

    @property
    def all_distinct(self) -> bool:
        """Whether there are five distinct edges, giving four bins of non-zero width."""
        return len(set(self.edges)) == 5

    def code(self, column: str, data_type: DataType) -> Column:
        """Return the number of inner edges strictly below the value (0 to 3), or null if it is not finite.

        Equal values share a code, and values outside the fitted range fall in the first or last bin.
        """
        if not self.edges:
            return F.expr("cast(NULL AS int)")
        code_sql = " + ".join(
            f"int(`{column}` > {_edge_literal_sql(edge, data_type)})"
            for edge in self.edges[1:4]
        )
        if isinstance(data_type, IntegralType | DecimalType):
            return F.expr(code_sql)
        return F.expr(f"if(abs(`{column}`) < double('inf'), {code_sql}, NULL)")


def _edge_literal_sql(edge: Decimal, data_type: DataType) -> str:
    """Format an edge as a SQL literal of the column's type. Flooring to its scale preserves `>` comparisons."""
    if isinstance(data_type, IntegralType):
        return f"{edge.to_integral_value(ROUND_FLOOR):f}"
    if isinstance(data_type, DecimalType):
        return f"{edge.quantize(Decimal(1).scaleb(-data_type.scale), ROUND_FLOOR, _DECIMAL_CONTEXT):f}BD"
    return f"{float(edge)!r}D"


def bucket_index_sql(column: str) -> str:
    """Return SQL for a monotonically non-decreasing, log-scale bucket index; null for non-finite values.

    A few thousand buckets cover all likely values, and 370,000 cover the full range of doubles.
    """
    magnitude = (
        f"try_cast(ln(1 + abs(double(`{column}`))) * {1 / _BUCKET_WIDTH}D AS int)"
    )
    return f"if(`{column}` < 0, -1, 1) * {magnitude}"


class _Bucket(NamedTuple):
    low: Decimal
    high: Decimal
    rows: int


class _Ranking:
    """A sorted histogram of one measure, used to look up the values at the quartile ranks."""

    def __init__(self, buckets: Sequence[_Bucket]) -> None:
        self.buckets = sorted(buckets)
        self.starts = [0, *accumulate(bucket.rows for bucket in self.buckets)]
        self.positions = (
            [divmod((self.starts[-1] - 1) * j, 4) for j in range(5)] if buckets else []
        )

    def _holder(self, rank: int) -> int:
        return bisect_right(self.starts, rank) - 1

    def _value(self, rank: int) -> Decimal | None:
        index = self._holder(rank)
        low, high, _ = self.buckets[index]
        if low == high or rank == self.starts[index]:
            return low
        return high if rank == self.starts[index + 1] - 1 else None

    def unsettled(self) -> list[_Bucket]:
        """Return the buckets that contain a target rank whose value is still unresolved."""
        ranks = {
            rank + offset
            for rank, remainder in self.positions
            for offset in (0, remainder > 0)
        }
        return sorted(
            {
                self.buckets[self._holder(rank)]
                for rank in ranks
                if self._value(rank) is None
            }
        )

    def refined(self, sub_buckets: Sequence[_Bucket]) -> "_Ranking":
        """Return a new ranking with the unresolved buckets replaced by their sub-buckets."""
        return _Ranking([*set(self.buckets).difference(self.unsettled()), *sub_buckets])

    def quartiles(self) -> Quartiles:
        """Return the interpolated edges. All target ranks must already be resolved."""
        edges = []
        with localcontext(_DECIMAL_CONTEXT):
            for rank, remainder in self.positions:
                lower, upper = self._value(rank), self._value(rank + (remainder > 0))
                edges.append(lower + (upper - lower) * remainder / 4)
        return Quartiles(tuple(edges))


def compute_exact_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Quartiles]:
    """Compute the quartile edges of each column's finite values, interpolated linearly in exact arithmetic.

    Each pass collects a bounded histogram, and each pass after the first narrows the search
    2048-fold; monetary amounts take two passes. `df` is scanned once per pass, so it should be materialized.

    All columns are searched together as doubles, which have 15 digits of precision. A column that needs
    more is searched again in its original type.
    """
    result = _search_quartiles(
        df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in columns))
    )
    for name in columns:
        data_type = df.schema[name].dataType
        limit = 10 ** (_DOUBLE_DIGITS - getattr(data_type, "scale", 0))
        if isinstance(data_type, IntegralType | DecimalType) and any(
            abs(edge) >= limit for edge in result[name].edges
        ):
            result |= _search_quartiles(df.select(name))
    return result


def _search_quartiles(df: DataFrame) -> dict[str, Quartiles]:
    """Find each column's quartiles by iterative histogram refinement. All columns must have the same type."""
    sql_type = df.dtypes[0][1]
    rankings = {
        name: _Ranking(buckets)
        for name, buckets in _count_buckets(
            df, {name: bucket_index_sql(name) for name in df.columns}
        ).items()
    }
    while unresolved := {
        name: ranking.unsettled()
        for name, ranking in rankings.items()
        if ranking.unsettled()
    }:
        bucket_exprs = {
            name: _sub_bucket_index_sql(name, sql_type, buckets)
            for name, buckets in unresolved.items()
        }
        for name, sub_buckets in _count_buckets(df, bucket_exprs).items():
            rankings[name] = rankings[name].refined(sub_buckets)
    return {name: ranking.quartiles() for name, ranking in rankings.items()}


def _sub_bucket_index_sql(
    column: str, sql_type: str, buckets: Sequence[_Bucket]
) -> str:
    """Return SQL that indexes the equal-width sub-buckets of `buckets`; null for values outside all of them."""
    cases = []
    for i, bucket in enumerate(buckets):
        low = f"cast('{bucket.low}' AS {sql_type})"
        high = f"cast('{bucket.high}' AS {sql_type})"
        offset = f"int(double(`{column}` - {low}) / double({high} - {low}) * {_NUM_SUB_BUCKETS})"
        cases.append(
            f"WHEN `{column}` >= {low} AND `{column}` <= {high} THEN {i * (_NUM_SUB_BUCKETS + 1)} + {offset}"
        )
    return f"CASE {' '.join(cases)} END"


def _count_buckets(
    df: DataFrame, bucket_exprs: Mapping[str, str]
) -> dict[str, list[_Bucket]]:
    stack_args = ", ".join(
        f"{index}, {expr}, `{name}`"
        for index, (name, expr) in enumerate(bucket_exprs.items())
    )
    histograms = (
        df.selectExpr(
            f"stack({len(bucket_exprs)}, {stack_args}) AS (measure, bucket, value)"
        )
        .where("bucket IS NOT NULL")
        .groupBy("measure", "bucket")
        .agg(*map(F.expr, ("min(value)", "max(value)", "count(*)")))
    )
    column_buckets = [[] for _ in bucket_exprs]
    for index, _, low, high, count in histograms.collect():
        column_buckets[index].append(
            _Bucket(Decimal(str(low)), Decimal(str(high)), count)
        )
    return dict(zip(bucket_exprs, column_buckets, strict=True))


def compute_approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> dict[str, Quartiles]:
    """Estimate edges with one-pass mergeable sketches. Each is an input value within `rank_error` of its rank."""
    estimates = df.approxQuantile(
        list(columns), [0.0, 0.25, 0.5, 0.75, 1.0], rank_error / 2
    )
    return {
        name: Quartiles(tuple(Decimal(repr(edge)) for edge in edges))
        for name, edges in zip(columns, estimates, strict=True)
    }
