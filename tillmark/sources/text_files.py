"""Write many small text files to a local or mounted disk directly from executor tasks.

On these file systems, Spark's writer may spawn two processes per file to set permissions, and it renames
all files from a single thread at job commit. Both take far longer than writing a small file.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import concat_ws, lead, lit

# Disable checksum sidecar files for user-facing output on a local or mounted disk.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_text_files(
    df: DataFrame, folder: str, order_by: str, num_partitions: int
) -> None:
    """Overwrite the absolute path `folder` with one UTF-8 file per relative path in the `file` column.

    Each file holds its `line` values sorted by `order_by`. File writes are atomic and task retries are
    idempotent. `_SUCCESS` is written once all files are complete.
    """
    is_last = lead(lit(False), default=True).over(
        Window.partitionBy("file").orderBy(order_by)
    )
    encoded = concat_ws("", "line", lit("\n")).cast("binary")
    sorted_df = df.repartition(num_partitions, "file").select(
        "file", encoded.alias("line"), is_last.alias("is_last")
    )
    empty_df = sorted_df.mapInArrow(
        partial(write_batches, folder), "file string, line string"
    )
    # Spark's writer clears the directory first and adds _SUCCESS last. Partitioning avoids an empty part file.
    writer = empty_df.write.options(
        **NO_CHECKSUM_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy("file").mode("overwrite").text(f"file:{folder}")


def write_batches(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's (`file`, `line`, `is_last`) rows. The rows of each file must be contiguous."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for relative_path, file_rows in groupby(rows, itemgetter(0)):
        _write_atomically(Path(folder, relative_path), file_rows)
    return iter(())


def _write_atomically(
    target_path: Path, rows: Iterable[tuple[str, bytes, bool]]
) -> None:
    """Write to a temporary file and rename it to `target_path` only if it is complete.

    A cancelled task may receive truncated input, which must not overwrite another attempt's output.
    """
    target_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
    is_complete = False
    try:
        with temp_path.open("xb") as stream:
            for _, line, is_last in rows:
                stream.write(line)
                is_complete = is_last
        if not is_complete:
            raise OSError(f"the lines of {target_path} ended early")
        temp_path.replace(target_path)
    finally:
        temp_path.unlink(missing_ok=True)
