"""Shared storage for intermediate tables and job outputs.

Data that a job reads more than once is materialized under `spark.checkpoint.dir`, so losing an
executor costs a re-read of a small table instead of another scan of the purchase lines.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, lpad

from tillmark.session import run_concurrently
from tillmark.sources.csv_files import CSV_OPTIONS, escape_glob
from tillmark.sources.text_files import NO_CHECKSUM_OPTIONS, write_text_files

_log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Renames are I/O-bound, so they run concurrently.
_MAX_CONCURRENT_RENAMES = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions default to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillmark/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


_active_scope: ContextVar[list | None] = ContextVar(
    "scratch folders of the open scope", default=None
)


class Scratch:
    """A temporary directory in shared storage.

    It is deleted on `discard`, when the enclosing `stage_scope` exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = make_unique_path(spark, prefix)
        self._file_system, self._folder = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)
        if (scope := _active_scope.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        """Delete the directory now, as long-running services must. Its data can no longer be read afterwards."""
        self._file_system.cancelDeleteOnExit(self._folder)
        self._file_system.delete(self._folder, True)


class StagedTable(Scratch):
    """A DataFrame materialized as Parquet in a temporary directory."""

    def __init__(self, rows: DataFrame, partition_by: str | None = None) -> None:
        super().__init__(rows.sparkSession, "stage")
        rows.write.parquet(self.path, mode="append", partitionBy=partition_by)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self.path)


@contextmanager
def stage_scope() -> Iterator[None]:
    """On exit, delete all staging data created in this scope. Write or collect results before exiting."""
    scratch_folders: list[Scratch] = []
    token = _active_scope.set(scratch_folders)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Stage a DataFrame to truncate its lineage. It lasts until the enclosing `stage_scope` or the application ends."""
    return StagedTable(rows, partition_by).rows


class Output:
    """A job's output directory, holding its named results.

    Writing a result overwrites any previous result of that name and leaves the rest of the directory intact.
    If no directory is given, a unique one in shared storage is used.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str = "output"
    ) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else make_unique_path(spark, job_name)
        )
        _log.info("results go to %s", self.folder)

    def apart_from(self, input_dir: str) -> "Output":
        """Validate that the output directory differs from `input_dir` to avoid overwriting inputs, and return self."""
        resolved_paths = (
            resolve_hadoop_path(self.spark, str(path))
            for path in (self.folder, input_dir)
        )
        output_path, input_path = (
            fs.makeQualified(path) for fs, path in resolved_paths
        )
        if output_path.equals(input_path):
            raise ValueError(
                f"the output folder must differ from the input folder {input_dir}"
            )
        return self

    def path(self, name: str) -> str:
        """Return the path of a named result."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `<name>.parquet`, overwriting all existing partitions, and read it back."""
        path = self.path(f"{name}.parquet")
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=partition_by
        )
        return self.spark.read.schema(rows.schema).parquet(path).select(rows.columns)

    def tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently and return the stored DataFrames in input order."""
        return run_concurrently(
            self.spark, *(partial(self.table, name, df) for name, df in tables.items())
        )

    def csv(self, name: str, rows: DataFrame, multiline: bool = False) -> DataFrame:
        """Write the directory `<name>.csv`, with a header in every file, and read it back with the same schema."""
        path = self.path(f"{name}.csv")
        rows.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
        return self.spark.read.options(**CSV_OPTIONS).csv(
            path, rows.schema, multiLine=multiline, mode="FAILFAST"
        )

    def csv_parts(
        self, name: str, df: DataFrame, key: str, order_by: str, most_parts: int
    ) -> None:
        """Write `line` values to one UTF-8 file per integer `key` and `part`, under `<name>/<key>=<value>/`.

        Lines are sorted by `order_by`. Parts are zero-based, and file names sort in part order. On a local or
        mounted disk, tasks write the files directly. Other file systems use Spark's writer plus a rename per file.
        """
        # File count dominates the cost, so small partitions must not be coalesced.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        fs, output_path = resolve_hadoop_path(self.spark, self.path(name))
        uri = fs.makeQualified(output_path).toUri()
        if uri.getScheme() == "file":
            key_value = coalesce(col(key).cast("string"), lit(_NULL_PARTITION))
            file_path = concat(
                lit(f"{key}="),
                key_value,
                lit("/part-"),
                lpad("part", 10, "0"),
                lit(".csv"),
            )
            write_text_files(
                df.withColumn("file", file_path),
                uri.getPath(),
                order_by,
                num_partitions + most_parts - 1,
            )
            return
        # Spark names files by partition ID, so assign the parts of each key to consecutive partitions.
        repartitioned_df = df.repartitionById(
            num_partitions + most_parts - 1,
            expr(f"int(pmod(hash({key}), {num_partitions}) + part)"),
        )
        sorted_df = repartitioned_df.sortWithinPartitions(key, order_by).select(
            key, "line"
        )
        sorted_df.write.options(**NO_CHECKSUM_OPTIONS).partitionBy(key).mode(
            "overwrite"
        ).text(self.path(name))
        self._name_as_csv(name)

    def _name_as_csv(self, name: str) -> None:
        """Rename a result's `.txt` files to `.csv`.

        Spark's CSV writer requires one schema for all files, and its text writer has a fixed extension.
        """
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{escape_glob(self.path(name))}/*/*.txt"
        )
        path_cls = self.spark._jvm.org.apache.hadoop.fs.Path
        statuses = fs.globStatus(pattern)

        def rename_shard(offset: int) -> None:
            for source_path in (
                statuses[index].getPath()
                for index in range(offset, len(statuses), _MAX_CONCURRENT_RENAMES)
            ):
                if not fs.rename(
                    source_path,
                    path_cls(f"{source_path.toString().removesuffix('.txt')}.csv"),
                ):
                    raise OSError(f"could not rename {source_path}")

        run_concurrently(
            self.spark,
            *(
                partial(rename_shard, offset)
                for offset in range(_MAX_CONCURRENT_RENAMES)
            ),
        )
