"""Represent members as points in scaled feature space and compute distributed sums over them."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.models.scaler import Scaler
from tillmark.models.summary import Statistic, Summary, summarise
from tillmark.names import SCALED_FEATURES

# Above this many partitions, partial sums are aggregated with a shuffle before being collected to the driver.
MAX_FETCHED_PARTIALS = 64

START_GROUPS = 2048

_BLOCK_DISTANCES = 2**16
_FEW_CENTRES = 64


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a matrix with one point per row."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def split_points(points: np.ndarray, n_centres: int) -> list[np.ndarray]:
    """Split the points into chunks small enough for their distances to all centres to fit in the CPU cache."""
    return np.array_split(points, len(points) * n_centres // _BLOCK_DISTANCES + 1)


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre (first on ties)."""
    chunks = split_points(points, len(centres))
    if len(centres) > _FEW_CENTRES:
        half_sq_norms = np.square(centres).sum(axis=1) / 2
        return np.concatenate(
            [(half_sq_norms - chunk @ centres.T).argmin(axis=1) for chunk in chunks]
        )
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=0) for chunk in chunks]
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        np.square(np.subtract.outer(centre_col, point_col))
        for centre_col, point_col in zip(centres.T, points.T)
    )


def order_clusters_by_spend(centres: np.ndarray) -> np.ndarray:
    """Return the indices that sort clusters by monetary value, breaking ties by recency.

    Fitted cluster order is arbitrary. Sorting keeps a playbook keyed on the label valid after a refit.
    """
    rounded = centres.round(12)
    return np.lexsort(
        (
            rounded[:, SCALED_FEATURES.index("recency_z")],
            rounded[:, SCALED_FEATURES.index("monetary_z")],
        )
    )


class PointSet:
    """Members with their SCALED_FEATURES columns, shared by all fits that use the same scaler."""

    def __init__(self, members: DataFrame, scaler: Scaler) -> None:
        self.scaler = scaler
        self.rows = scaler.transform(members)
        self._coordinates = self.rows.select(*SCALED_FEATURES)
        self._summary: Summary | None = None
        self._summarising = Lock()

    @classmethod
    def standardised(cls, members: DataFrame, sample: bool = False) -> "PointSet":
        """Standardise members using their own means and population (or `sample`) standard deviations."""
        return cls(members, Scaler.fit(members, sample))

    def in_groups(self, n_groups: int) -> Summary:
        """Summarise the points into `n_groups` groups, or one per distinct point if there are fewer."""
        summaries = summarise(self._coordinates, (), n_groups)
        if not summaries:
            raise ValueError("there are no members to fit a model to")
        return summaries[()]

    @property
    def summary(self) -> Summary:
        """The summary used to initialise all fits. Computed only once, even under concurrent access."""
        with self._summarising:
            self._summary = self._summary or self.in_groups(START_GROUPS)
        return self._summary

    @cached_property
    def _tasks(self) -> int:
        return self._coordinates.rdd.getNumPartitions()

    def total(self, statistic: Statistic) -> np.ndarray:
        """Sum a statistic over all points in a single pass, with one partial sum per partition."""
        zero = np.zeros_like(statistic(np.zeros((1, len(SCALED_FEATURES))), np.ones(1)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(
                (
                    statistic(as_matrix(batch.columns), np.ones(len(batch)))
                    for batch in batches
                ),
                zero,
            )
            yield pa.record_batch(
                {"position": np.arange(zero.size), "value": partial_sum.ravel()}
            )

        partial_sums_df = self._coordinates.mapInArrow(
            sum_partition, "position bigint, value double"
        )
        if self._tasks > MAX_FETCHED_PARTIALS:
            partial_sums_df = partial_sums_df.groupBy("position").sum("value")
        result = zero.flatten()
        for position, value in partial_sums_df.collect():
            result[position] += value
        return result.reshape(zero.shape)
