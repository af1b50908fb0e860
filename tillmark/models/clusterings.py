"""Fitted clustering models and cluster assignment. Each row is assigned independently of other rows.

A single k-means or mixture model is evaluated as a SQL expression in the JVM. Expressions for several
models, or for hundreds of tree leaves, exceed the JVM's method size limit for compilation and fall back
to interpretation. Those cases use NumPy over Arrow batches instead, evaluating all models in one step.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from tillmark.frames import require_columns
from tillmark.functions.geometry import offsets, squared_norm, squared_mahalanobis
from tillmark.functions.literals import array, number
from tillmark.models.points import as_matrix, nearest_centre_indices
from tillmark.models.scaler import Scaler
from tillmark.names import FEATURES, SCALED_FEATURES

# Beyond this many standard deviations, only a point's direction determines its cluster. Clipping its L1 norm
# to this value prevents overflow when squaring and keeps differences between clusters from being lost to rounding.
_HORIZON = 1e9

_AXIS_COLUMNS = tuple(f"_{axis}" for axis in SCALED_FEATURES)


@dataclass(frozen=True, eq=False)
class ClusteringModel(ABC):
    """Base class for models defined by a scaler and labelled centres in scaled feature space."""

    scaler: Scaler
    labels: tuple[int, ...]
    centres: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Assign clusters from unscaled features. A null, NaN or infinite feature gives null results."""
        require_columns(df, FEATURES, "customers")
        return self.assign(df, self.scaler.coordinates())

    @abstractmethod
    def assign(
        self, df: DataFrame, coordinates: Sequence[str] = SCALED_FEATURES
    ) -> DataFrame:
        """Assign clusters from scaled features, adding `cluster` and any model-specific columns."""

    def choose(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the centre assigned to each scaled point."""
        return nearest_centre_indices(points, self.centres)

    def label_at(self, position: str) -> str:
        """Return SQL for the label of the centre at a 1-based position. A null position gives null."""
        return f"try_element_at({array(self.labels)}, {position})"


class _SqlExpressionModel(ClusteringModel):
    def assign(
        self, df: DataFrame, coordinates: Sequence[str] = SCALED_FEATURES
    ) -> DataFrame:
        norm_ratio = " + ".join(
            f"abs({axis}) * {number(1 / _HORIZON)}" for axis in _AXIS_COLUMNS
        )
        best_position = "if(_pull IS NULL, NULL, int(array_position(_scores, _least)))"
        output_exprs = {"cluster": self.label_at(best_position), **self._details()}
        # Predicate pushdown on the output columns inlines the expression at every reference, producing
        # thousands of terms. A single-row generator blocks pushdown for those filters only.
        scores = f"explode(array({array(self._scores())}))"
        return (
            df.withColumns(
                dict(zip(_AXIS_COLUMNS, map(expr, coordinates), strict=True))
            )
            .withColumn(
                "_pull",
                expr(
                    f"if({norm_ratio} < double('inf'), greatest(1D, {norm_ratio}), NULL)"
                ),
            )
            .withColumns(
                {axis: expr(f"coalesce({axis} / _pull, 0D)") for axis in _AXIS_COLUMNS}
            )
            .withColumn("_scores", expr(scores))
            .withColumn("_least", expr("array_min(_scores)"))
            .withColumns({name: expr(sql) for name, sql in output_exprs.items()})
            .drop("_pull", "_scores", "_least", *_AXIS_COLUMNS)
        )

    @abstractmethod
    def _scores(self) -> list[str]:
        """Return one SQL score expression per centre. The lowest score is selected, with ties going to the first."""

    @abstractmethod
    def _details(self) -> dict[str, str]:
        """Return SQL expressions for the model-specific columns, which are null when `_pull` is null."""


class KMeansModel(_SqlExpressionModel):
    """K-means model that assigns each row to its nearest centre and adds the Euclidean `distance`."""

    def _scores(self) -> list[str]:
        return [squared_norm(offsets(_AXIS_COLUMNS, centre)) for centre in self.centres]

    def _details(self) -> dict[str, str]:
        return {"distance": "_pull * sqrt(_least)"}


@dataclass(frozen=True, eq=False)
class MixtureModel(_SqlExpressionModel):
    """Gaussian mixture model that assigns each row to its most probable component.

    Adds that component's posterior `probability`, the `odds` of all components relative to it, and the mixture's
    `log_density`. These are computed in log space, so they remain accurate when densities would underflow.
    """

    weights: np.ndarray
    covariances: np.ndarray

    def _components(self) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Return each component's centre, whitening matrix and log of its weighted peak density."""
        cholesky_factors = np.array(
            [_cholesky_factor(covariance) for covariance in self.covariances]
        )
        log_norms = np.log(
            cholesky_factors.diagonal(axis1=1, axis2=2) * np.sqrt(2 * np.pi)
        ).sum(axis=1)
        return list(
            zip(
                self.centres,
                np.tril(np.linalg.inv(cholesky_factors)),
                np.log(self.weights) - log_norms,
                strict=True,
            )
        )

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return log(weight * density), with one row per component and one column per scaled point."""
        return np.array(
            [
                log_peak - np.square(whitening @ (points - centre).T).sum(axis=0) / 2
                for centre, whitening, log_peak in self._components()
            ]
        )

    def choose(self, points: np.ndarray) -> np.ndarray:
        return self.log_densities(points).argmax(axis=0)

    def _scores(self) -> list[str]:
        return [
            f"0.5D * {squared_mahalanobis(_AXIS_COLUMNS, centre, whitening)} - {number(log_peak)}"
            for centre, whitening, log_peak in self._components()
        ]

    def _details(self) -> dict[str, str]:
        odds = [f"exp(_least - _scores[{index}])" for index in range(len(self.labels))]
        total_odds = f"({' + '.join(odds)})"
        log_density = f"ln({total_odds}) - _least * _pull * _pull"
        output_exprs = {
            "probability": f"1 / {total_odds}",
            "odds": array(odds),
            "log_density": log_density,
        }
        return {
            name: f"if(_pull IS NULL, NULL, {sql})"
            for name, sql in output_exprs.items()
        }

    def memberships(self, df: DataFrame, min_probability: float = 1e-9) -> DataFrame:
        """Return the posterior `probability` per input row and `cluster`, set to 0 below `min_probability`."""
        posterior = "_odds * probability"
        return (
            self.predict(df)
            .selectExpr(
                "*",
                f"posexplode(coalesce(odds, array_repeat(1D, {len(self.labels)}))) AS (_index, _odds)",
            )
            .withColumn("cluster", expr(self.label_at("_index + 1")))
            .withColumn(
                "probability",
                expr(f"if({posterior} < {number(min_probability)}, 0D, {posterior})"),
            )
            .select(*df.columns, "cluster", "probability")
        )


def _cholesky_factor(covariance: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor, retrying with diagonal jitter if the covariance is numerically singular.

    This can happen when a component spans two extremely large accounts.
    """
    try:
        return np.linalg.cholesky(covariance)
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(covariance + 1e-12 * np.diag(covariance.diagonal()))


class WardModel(ClusteringModel):
    """Ward tree cut that labels each row by its nearest leaf (first on ties) and adds the 1-based `leaf_no`."""

    def assign(
        self, df: DataFrame, coordinates: Sequence[str] = SCALED_FEATURES
    ) -> DataFrame:
        assigned_df = df.withColumn(
            "leaf_no", _positions([self], coordinates, scaled=True)[0]
        )
        return assigned_df.withColumn("cluster", expr(self.label_at("leaf_no")))


def _positions(
    models: Sequence[ClusteringModel], feature_exprs: Sequence[str], scaled: bool
) -> Column:
    """Return an array column with the 1-based position of the centre assigned by each model.

    Cuts of the same Ward tree share one nearest-leaf search.
    """

    def find_positions(model: ClusteringModel, points: np.ndarray) -> np.ndarray:
        with np.errstate(invalid="ignore", over="ignore"):
            points = (
                points
                if scaled
                else (points - model.scaler.means) / model.scaler.deviations
            )
            clip_factor = np.maximum(np.abs(points / _HORIZON).sum(axis=1), 1)
            return np.where(
                np.isfinite(clip_factor),
                model.choose(np.nan_to_num(points / clip_factor[:, None])) + 1,
                0,
            )

    @arrow_udf("array<int>")
    def positions(*columns: pa.Array) -> pa.Array:
        points = as_matrix(columns)
        cache = {}
        model_positions = []
        for model in models:
            key = (
                (model.scaler, model.centres.tobytes())
                if isinstance(model, WardModel)
                else model
            )
            if key not in cache:
                cache[key] = find_positions(model, points)
            model_positions.append(cache[key])
        flat_positions = np.column_stack(model_positions).ravel()
        list_offsets = np.arange(0, flat_positions.size + 1, len(models))
        return pa.ListArray.from_arrays(
            list_offsets, pa.array(flat_positions, pa.int32(), mask=flat_positions == 0)
        )

    return positions(*map(expr, feature_exprs))


def with_labels(
    df: DataFrame,
    models: Mapping[str, ClusteringModel],
    scaled: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Add one label column per model, named by its key in `models`.

    If `scaled` is set, use the SCALED_FEATURES columns, which must be valid for all models; otherwise use the
    unscaled features. If `positions` is set, also add `<name>_position`, identifying the assigned centre or leaf.
    """
    if not models:
        return df
    require_columns(df, SCALED_FEATURES if scaled else FEATURES, "customers")
    feature_exprs = (
        SCALED_FEATURES if scaled else [f"double({feature})" for feature in FEATURES]
    )
    output_exprs = {
        name: model.label_at(f"_positions[{index}]")
        for index, (name, model) in enumerate(models.items())
    }
    if positions:
        output_exprs |= {
            f"{name}_position": f"_positions[{index}]"
            for index, name in enumerate(models)
        }
    assigned_df = df.withColumn(
        "_positions", _positions(list(models.values()), feature_exprs, scaled)
    )
    return assigned_df.withColumns(
        {name: expr(sql) for name, sql in output_exprs.items()}
    ).drop("_positions")


def distances_by_method(
    df: DataFrame, key_col: str, models: Mapping[str, KMeansModel]
) -> DataFrame:
    """Return the `cluster` and the `distance` to its centre for each input row and k-means `method`."""
    prediction_dfs = (
        model.predict(df).withColumn("method", lit(method))
        for method, model in models.items()
    )
    return reduce(DataFrame.union, prediction_dfs).select(
        key_col, "method", "cluster", "distance"
    )


def leaves_by_method(
    df: DataFrame, key_col: str, models: Mapping[str, WardModel]
) -> DataFrame:
    """Return the nearest `leaf_no` and its `cluster` for each input row and tree `method`."""
    stack_args = ", ".join(
        f"'{method}', `{method}_position`, `{method}`" for method in models
    )
    labelled_df = with_labels(df, models, positions=True)
    return labelled_df.selectExpr(
        key_col, f"stack({len(models)}, {stack_args}) AS (method, leaf_no, cluster)"
    )
