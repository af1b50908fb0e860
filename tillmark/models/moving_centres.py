"""Mini-batch k-means with exponential decay (based on Sculley, 2010). Preserves the model's scaler and labels."""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from tillmark.frames import collect_bounded, create_small_df
from tillmark.functions.literals import array
from tillmark.models.clusterings import KMeansModel
from tillmark.names import FEATURES

STATE_SCHEMA = (
    "cluster int, customers bigint, clipped bigint, weight double, centre array<double>"
)


@dataclass(frozen=True)
class MovingCentres:
    """Mini-batch k-means state, with centres maintained as weighted means.

    Tracks, per centre, the number of `customers` seen, how many were `clipped`, and their decayed `weights`.
    """

    model: KMeansModel
    customers: np.ndarray
    clipped: np.ndarray
    weights: np.ndarray

    @classmethod
    def resume(
        cls, saved_model: KMeansModel, state_df: DataFrame, prior_weight: float
    ) -> "MovingCentres":
        """Restore the stored state. If it is empty, weight each saved centre as `prior_weight` customers."""
        n_clusters = len(saved_model.labels)
        state_by_label = {
            row.cluster: row
            for row in collect_bounded(state_df, n_clusters, "stored centres")
        }
        if not state_by_label:
            return cls(
                saved_model,
                *np.zeros((2, n_clusters), dtype=int),
                np.full(n_clusters, float(prior_weight)),
            )
        _, *stats, centres = map(
            np.array,
            zip(*(state_by_label[label] for label in saved_model.labels), strict=True),
        )
        return cls(replace(saved_model, centres=centres), *stats)

    def after(
        self, batch_df: DataFrame, half_life: float, max_pull: float = math.inf
    ) -> "MovingCentres":
        """Return the state updated with a batch. Existing weights halve for every `half_life` valid customers.

        Each customer's offset from its centre is clipped to a length of `max_pull` standard deviations.
        """
        counts, clipped_counts, offset_sums = self._pulls(batch_df, max_pull)
        weights = self.weights * 0.5 ** (counts.sum() / half_life) + counts
        updated_model = replace(
            self.model,
            centres=self.model.centres + offset_sums / np.maximum(weights, 1)[:, None],
        )
        return MovingCentres(
            updated_model,
            self.customers + counts,
            self.clipped + clipped_counts,
            weights,
        )

    def _pulls(
        self, batch_df: DataFrame, max_pull: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each centre's customer count, clipped customer count and sum of offsets after clipping."""
        labels = self.model.labels
        centres = self.model.centres
        is_clipped = col("distance") > max_pull
        clip_weight = when(is_clipped, max_pull / col("distance")).otherwise(1)
        assigned_df = (
            self.model.predict(batch_df)
            .where("cluster IS NOT NULL")
            .withColumn("share", clip_weight)
        )
        point_sum_expr = expr(
            array(f"sum(share * {axis})" for axis in self.model.scaler.coordinates())
        )
        sums_df = assigned_df.groupBy("cluster").agg(
            F.count("*"), count_if(is_clipped), F.sum("share"), point_sum_expr
        )
        (counts, clipped_counts), offset_sums = np.zeros(
            (2, len(labels)), dtype=int
        ), np.zeros_like(centres)
        for label, count, n_clipped, weight_sum, point_sum in collect_bounded(
            sums_df, len(labels), "clusters"
        ):
            index = labels.index(label)
            counts[index], clipped_counts[index], offset_sums[index] = (
                count,
                n_clipped,
                point_sum - weight_sum * centres[index],
            )
        return counts, clipped_counts, offset_sums

    def state(self, spark: SparkSession) -> DataFrame:
        """Return the state as a DataFrame that `resume` can restore."""
        rows = zip(
            self.model.labels,
            self.customers,
            self.clipped,
            self.weights,
            self.model.centres,
            strict=True,
        )
        return create_small_df(spark, rows, STATE_SCHEMA)

    def report(self, spark: SparkSession, saved_model: KMeansModel) -> DataFrame:
        """Return each cluster's unscaled centre and its `drift` from the saved centre in standard deviations."""
        unscaled = np.array(
            [saved_model.scaler.unscale(centre) for centre in self.model.centres]
        )
        drifts = np.linalg.norm(self.model.centres - saved_model.centres, axis=1)
        rows = zip(
            saved_model.labels,
            self.customers,
            self.clipped,
            self.weights,
            *unscaled.T,
            drifts,
            strict=True,
        )
        double_fields = ", ".join(
            f"{name} double" for name in ("weight", *FEATURES, "drift")
        )
        return create_small_df(
            spark,
            rows,
            f"cluster int, customers bigint, clipped bigint, {double_fields}",
        )
