"""Broadcast models to executors that do not have this library installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledByValue:
    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its class. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))
