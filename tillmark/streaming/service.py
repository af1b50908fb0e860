"""Query lifecycle and result access shared by all streaming services."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmark.session import session_defaults
from tillmark.sources.storage import Output

# Use RocksDB to keep unbounded state off the JVM heap. Explicit session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Service:
    """A named streaming query definition and a function that reads its stored result."""

    name: str
    output: Output
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background, with any trigger that `DataStreamWriter.trigger` accepts."""
        sc = self.output.spark.sparkContext
        default_conf = dict(_STATE_STORE_SETTINGS)
        if sc.master.startswith("local"):
            # Every shuffle partition opens a state store, and Spark's default of 200 is meant for a cluster.
            default_conf["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        writer = self.writer.option(
            "checkpointLocation", self.output.path(f"{self.name}.checkpoint")
        )
        with session_defaults(self.output.spark, default_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the stored result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def create_append_service(name: str, output: Output, df: DataFrame) -> Service:
    """Create a service that appends each row to the table `<name>.parquet` exactly once."""
    path = output.path(f"{name}.parquet")
    writer = df.writeStream.format("parquet").option("path", path)
    return Service(
        name, output, writer, lambda: output.spark.read.schema(df.schema).parquet(path)
    )
