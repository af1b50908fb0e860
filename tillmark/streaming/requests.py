"""Streaming services that classify submitted scores and raw values.

A request may be resent at any time, so seen request IDs are retained indefinitely in RocksDB state
distributed across the executors. A watermark would bound that state, but only by dropping late rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, to_date

from tillmark.functions.rules import DEFAULT_THRESHOLDS, Thresholds, score_segment
from tillmark.names import MEASURES, SCORE_COLUMNS
from tillmark.sources.running_table import RunningTable
from tillmark.sources.storage import Output
from tillmark.streaming.service import Service, create_append_service

_REQUEST_KEY = "request_id"


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch[_REQUEST_KEY].to_numpy(), return_index=True)[1]
        )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ID across all micro-batches.

    Streaming deduplication has no map-side combine, so duplicates are dropped within each Arrow batch
    before the shuffle. This stops a client that retries in a loop from overloading one state partition.
    """
    return requests.mapInArrow(
        _deduplicate_within_batches, requests.schema
    ).dropDuplicates([_REQUEST_KEY])


def answer_score_requests(requests: DataFrame, output: Output) -> Service:
    """Append one response per request, with its marketing segment, to `score_answers`."""
    responses = deduplicate_requests(
        requests.select(_REQUEST_KEY, *SCORE_COLUMNS, "note")
    ).withColumn("segment", score_segment())
    return create_append_service("score_answers", output, responses)


def count_value_requests(
    requests: DataFrame, output: Output, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Service:
    """Maintain total and incomplete request counts per day and segment in `daily_segments`."""
    has_missing_values = expr(
        " OR ".join(f"{measure} IS NULL OR isnan({measure})" for measure in MEASURES)
    )
    classified = requests.select(
        _REQUEST_KEY,
        to_date("requested_at").alias("request_date"),
        thresholds.segment().alias("segment"),
        has_missing_values.alias("has_gap"),
    )
    counts = (
        deduplicate_requests(classified)
        .groupBy("request_date", "segment")
        .agg(count("*").alias("requests"), count_if("has_gap").alias("incomplete"))
    )
    table = RunningTable(
        output.spark, output.path("daily_segments"), counts.schema.toDDL()
    )

    def write_batch(daily_counts: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A batch replayed after a restart must still execute, or its state would not be committed.
            daily_counts.write.format("noop").mode("append").save()
        else:
            table.replace(batch_id, daily_counts)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return Service("daily_segments", output, writer, table.read)
