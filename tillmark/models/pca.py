"""Principal component analysis (PCA) of the standardised features, for plotting the clusters in 2D."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillmark.frames import create_small_df
from tillmark.functions.geometry import dot
from tillmark.names import SCALED_FEATURES


@dataclass(frozen=True)
class Projection:
    """Unit-length principal axes, one per row in descending order of variance, and their explained variance ratios."""

    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_components: int = 2) -> "Projection":
        """Fit PCA on zero-mean features, computing the covariance matrix in a single aggregation.

        Each axis is oriented so that its largest-magnitude loading is positive, which prevents sign flips between fits.
        """
        covariances = df.selectExpr(
            *(
                f"coalesce(avg({a} * {b}), 0D)"
                for a in SCALED_FEATURES
                for b in SCALED_FEATURES
            )
        ).first()
        variances, eigenvectors = np.linalg.eigh(
            np.reshape(tuple(covariances), (len(SCALED_FEATURES), len(SCALED_FEATURES)))
        )
        axes = eigenvectors.T[::-1][:n_components]
        signs = [np.sign(axis[np.abs(axis).round(10).argmax()]) for axis in axes]
        return cls(
            axes * np.c_[signs], variances[::-1][:n_components] / (variances.sum() or 1)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one column per principal component: `pc1`, `pc2` and so on."""
        return df.withColumns(
            {
                f"pc{n}": expr(dot(SCALED_FEATURES, axis))
                for n, axis in enumerate(self.axes, start=1)
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per principal axis with its explained variance ratio and loadings."""
        rows = [
            (f"pc{n}", ratio, *axis)
            for n, (ratio, axis) in enumerate(zip(self.shares, self.axes), start=1)
        ]
        loading_fields = ", ".join(f"{feature} double" for feature in SCALED_FEATURES)
        return create_small_df(
            spark, rows, f"axis string, variance_share double, {loading_fields}"
        )
