"""Standardise the four member features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.frames import require_columns
from tillmark.functions.literals import number
from tillmark.names import FEATURES, SCALED_FEATURES


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler: (value - mean) / standard deviation, with parameters stored in FEATURES order."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, members: DataFrame, sample: bool = False) -> "Scaler":
        """Fit using the population (or `sample`) standard deviation. A constant feature scales to 0."""
        require_columns(members, FEATURES, "members")
        agg_funcs = ("min", "max", "avg", "stddev_samp" if sample else "stddev_pop")
        stats = members.selectExpr(
            *(
                f"array({', '.join(f'{name}(double({feature}))' for name in agg_funcs)})"
                for feature in FEATURES
            )
        ).first()
        params = [
            (low or 0.0, 1.0) if low == high else (mean, stddev)
            for low, high, mean, stddev in stats
        ]
        return cls(*zip(*params, strict=True))

    def coordinates(self) -> list[str]:
        """Return SQL expressions for the scaled features."""
        return [
            f"((double({feature}) - {number(mean)}) / {number(stddev)})"
            for feature, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        ]

    def transform(self, members: DataFrame) -> DataFrame:
        """Add the SCALED_FEATURES columns, imputing null features with the mean."""
        scaled_exprs = zip(SCALED_FEATURES, self.coordinates(), strict=True)
        return members.withColumns(
            {name: expr(f"coalesce({sql}, 0D)") for name, sql in scaled_exprs}
        )

    def unscale(self, point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to its original units: days, lines, currency and categories."""
        return [
            float(z * stddev + mean)
            for z, mean, stddev in zip(point, self.means, self.deviations)
        ]
