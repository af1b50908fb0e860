"""Equal-width histograms for integer and monetary columns."""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from tillmark.frames import create_small_df
from tillmark.operators.labels import unpivot_labels


def compute_histograms(
    df: DataFrame, measures: Sequence[str], bins: int = 20
) -> DataFrame:
    """Count each measure's values in equal-width bins from its minimum to its maximum, including empty bins.

    Bins are half-open, [lower, upper), except the last, which includes the maximum. Comparisons are exact.
    A constant measure's range is padded by 0.5 on each side. A measure with no values produces no rows.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    ranges = df.selectExpr(
        *(f"array(min(`{name}`), max(`{name}`))" for name in measures)
    ).first()
    bin_edges = {
        name: _compute_bin_edges(*bounds, bins)
        for name, bounds in zip(measures, ranges, strict=True)
        if bounds[0] is not None
    }
    bins_df = create_small_df(
        df.sparkSession,
        [
            (name, i + 1, float(edges[i]), float(edges[i + 1]))
            for name, edges in bin_edges.items()
            for i in range(bins)
        ],
        "measure string, bin int, lower_edge double, upper_edge double",
    )
    binned = df.selectExpr(
        *(
            _bin_index_sql(
                name,
                getattr(df.schema[name].dataType, "scale", 0),
                bin_edges.get(name, []),
            )
            for name in measures
        )
    )
    grouped = unpivot_labels(
        binned, {name: name for name in measures}, [], "measure", "bin"
    ).groupBy("measure", "bin")
    return bins_df.join(grouped.count(), ["measure", "bin"], "left").selectExpr(
        *bins_df.columns, "coalesce(count, 0) AS members"
    )


def _compute_bin_edges(
    min_value: int | Decimal, max_value: int | Decimal, bins: int
) -> list[Fraction]:
    padding = Fraction(1, 2) if min_value == max_value else 0
    low = Fraction(min_value) - padding
    high = Fraction(max_value) + padding
    return [low + (high - low) * i / bins for i in range(bins + 1)]


def _bin_index_sql(column: str, scale: int, edges: Sequence[Fraction]) -> str:
    """Build SQL for a value's bin index. Rounding edges up to the column's scale does not affect comparisons."""
    when_clauses = " ".join(
        f"WHEN `{column}` < {Decimal(f'{math.ceil(edge * 10**scale)}e-{scale}'):f} THEN {bin_index}"
        for bin_index, edge in enumerate(edges[1:-1], start=1)
    )
    return f"CASE WHEN `{column}` IS NULL THEN NULL {when_clauses} ELSE {len(edges) - 1} END AS `{column}`"
