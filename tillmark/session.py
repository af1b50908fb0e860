"""Create and configure a Spark session, and run independent jobs in it concurrently."""

import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single job generates about 100 classes, enough to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# TCP adds about 40 ms per Python task. Local only: cluster work directories can exceed the socket path length limit.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

ROWS_PER_REDUCER = 1_000_000

_SHUFFLE_PARTITION_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Spark sizes partitions by compressed bytes, but narrow rows take about 15x that space in a hash table.
# The file open cost is scaled down with the split size so that each task still reads as many small files.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the CLI. All jobs also accept a caller-provided session."""
    is_local = os.name == "posix" and (master or "").split("[")[0] == "local"
    defaults = _SETTINGS | _LOCAL_SETTINGS if is_local else _SETTINGS
    builder = SparkSession.builder.appName("tillmark").config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily limit partition sizes for grouping or sorting up to `rows` rows, so task count scales with input.

    Unlike `repartition`, this preserves partial aggregation before each shuffle, which prevents skew from hot keys.
    Session settings that already produce smaller tasks are left unchanged.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_reducers = math.ceil(rows / ROWS_PER_REDUCER)
    overrides = {
        key: max_bytes
        for key, max_bytes in _PARTITION_SIZE_SETTINGS.items()
        if parse_bytes(spark.conf.get(key)) > max_bytes
    }
    overrides |= {
        key: num_reducers
        for key in _SHUFFLE_PARTITION_KEYS
        if int(spark.conf.get(key) or num_reducers) < num_reducers
    }
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in argument order.

    This lets one step's small final stages and file commits overlap with another's wide stages.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
