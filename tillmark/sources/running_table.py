"""A persistent aggregate table that applies versioned deltas exactly once.

Plain Parquet has no atomic updates, so each version is written to its own directory and is committed
only when its entry appears in `log/`. An interrupted run leaves the last version intact, and a
replayed delta is ignored. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import create_small_df
from tillmark.sources.storage import resolve_hadoop_path

# Compact when pending deltas exceed this fraction of the base snapshot's size, or reach this count.
COMPACTION_RATIO = 0.1
MAX_PENDING_DELTAS = 32


class _Part(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.version:012d}"


class RunningTable:
    """A merge-on-read table consisting of a base snapshot and pending deltas.

    `merge_fn` must aggregate any rows of the table's schema into one row per key, regardless of order.
    `notes` holds the commit metadata of the current version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = merge_fn
        self._files, self._folder = resolve_hadoop_path(spark, path)
        self._current: list[_Part] = []
        self._written_here: set[_Part] = set()
        self.notes: Mapping = {}

        self._files.mkdirs(self._inside("log"))
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._inside("log"))
        )
        commits = (
            name.removesuffix(".json").split("-")
            for name in names
            if not name.startswith(("_", "."))
        )
        for part in sorted(_Part(int(version), kind) for kind, version in commits):
            self._advance(part)
        if self._current:
            self.notes = json.loads(
                spark.read.text(f"{path}/log/{self._current[-1].name}.json")
                .first()
                .value
            )

    def has(self, version: int) -> bool:
        """Return whether a version is already committed. Versions must arrive in increasing order."""
        return bool(self._current) and version <= self._current[-1].version

    def read(self) -> DataFrame:
        """Read the current version, merged to one row per key."""
        df = self.unmerged()
        return self._combine(df) if len(self._current) > 1 else df

    def unmerged(self) -> DataFrame:
        """Read the current version without a shuffle. A key is repeated for each pending delta that contains it."""
        return self._read(self._current)

    def history(self, schema: str) -> DataFrame:
        """Return the commit metadata, one row per version."""
        return self._spark.read.schema(schema).json(f"{self._path}/log")

    def merged_with(self, delta_df: DataFrame) -> DataFrame:
        """Return the table merged with a delta, without committing it."""
        return self._combine(self.unmerged().unionByName(delta_df))

    def upsert(
        self,
        version: int,
        delta_df: DataFrame,
        metadata: Mapping | None = None,
        merge_at: float = COMPACTION_RATIO,
    ) -> None:
        """Upsert a delta with one row per key, inserting new keys and adding to the totals of existing ones.

        The table is rewritten only at a compaction threshold; until then `read` merges the pending
        deltas. This keeps small upserts cheap regardless of table size.
        """
        if self.has(version):
            return
        part = self._write(
            _Part(version, "increment" if self._current else "table"), delta_df
        )
        base, *deltas = [*self._current, part]
        if len(deltas) >= MAX_PENDING_DELTAS or sum(
            map(self._bytes, deltas)
        ) > merge_at * self._bytes(base):
            part = self._write(
                _Part(version, "table"), self._combine(self._read([base, *deltas]))
            )
        self._commit(part, metadata or {})

    def replace(
        self, version: int, df: DataFrame, metadata: Mapping | None = None
    ) -> None:
        """Overwrite the table with `df` and log `metadata`, unless the version is already committed."""
        if not self.has(version):
            self._commit(self._write(_Part(version, "table"), df), metadata or {})

    def _inside(self, relative_path: str) -> object:
        return self._folder.suffix(f"/{relative_path}")

    def _read(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{part.name}" for part in parts)
        )

    def _write(self, part: _Part, df: DataFrame) -> _Part:
        df.write.parquet(f"{self._path}/{part.name}", mode="overwrite")
        self._written_here.add(part)
        return part

    def _bytes(self, part: _Part) -> int:
        return self._files.getContentSummary(self._inside(part.name)).getLength()

    def _advance(self, part: _Part) -> None:
        self._current = [part] if part.kind == "table" else [*self._current, part]

    def _commit(self, part: _Part, metadata: Mapping) -> None:
        temp_path = self._inside(f"log/_{part.name}.json")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._inside(f"log/{part.name}.json")):
            raise OSError(f"could not commit {part.name} in {self._path}")
        self._discard_own_parts(keep={*self._current, part})
        self._advance(part)
        self.notes = metadata

    def _discard_own_parts(self, keep: set[_Part]) -> None:
        """Delete obsolete parts written by this instance. The previous version is retained for active readers."""
        for part in self._written_here - keep:
            self._files.delete(self._inside(part.name), True)
        self._written_here &= keep
