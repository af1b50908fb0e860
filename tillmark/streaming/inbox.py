"""Streaming service for bulk scoring of uploaded files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillmark.functions.rules import DEFAULT_THRESHOLDS, Thresholds
from tillmark.operators.records import (
    LEDGER_SCHEMA,
    segment_by_slot,
    build_segment_ledger,
)
from tillmark.session import run_concurrently
from tillmark.sources.storage import Output, resolve_hadoop_path
from tillmark.sources.uploads import Uploads
from tillmark.streaming.service import Service


def score_uploads(
    uploads: DataFrame, output: Output, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Service:
    """Validate and score each file in the 'scores' and 'raw_values' slots, recording outcomes in `ledger`.

    Records from accepted files go to `scored_records` and rejected files to `quarantine`. Each micro-batch
    overwrites its own partition in all three tables, so replaying it after a restart is idempotent.
    The ledger is written last, so a ledger entry guarantees that the file's output has been written.
    """
    spark = output.spark

    def write_partition(table_name: str, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(
            output.path(f"{table_name}.parquet/batch={batch_id}"), mode="overwrite"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Uploads(batch_df) as files:
            segmented = segment_by_slot(files.records(), thresholds).drop("width")
            tables = {"scored_records": segmented, "quarantine": files.rejected()}
            run_concurrently(
                spark,
                *(
                    partial(write_partition, name, df, batch_id)
                    for name, df in tables.items()
                ),
            )
            write_partition("ledger", build_segment_ledger(files, segmented), batch_id)

    def read_ledger() -> DataFrame:
        path = output.path("ledger.parquet")
        file_system, ledger_dir = resolve_hadoop_path(spark, path)
        file_system.mkdirs(ledger_dir)
        return spark.read.schema(LEDGER_SCHEMA).parquet(path).drop("batch")

    scorable_uploads = uploads.where(col("slot").isin("scores", "raw_values"))
    return Service(
        "upload_inbox",
        output,
        scorable_uploads.writeStream.foreachBatch(process_batch),
        read_ledger,
    )
