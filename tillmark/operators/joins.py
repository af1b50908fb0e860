"""Skew-aware joins between a large fact table and a lookup table."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmark.sources.storage import materialize

BROADCAST_BYTES = 64 * 2**20

_HOT_SHARE = 0.002
_MIN_SALTS = 512
_ROW_OVERHEAD = 24


def estimate_row_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of one row in a join's hash table, excluding string contents."""
    return _ROW_OVERHEAD + sum(
        24 if dtype.startswith("decimal") else 8 for _, dtype in rows.dtypes
    )


def _total_bytes_expr(rows: DataFrame) -> Column:
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return expr(
        f"coalesce(sum({' + '.join([f'{estimate_row_bytes(rows)}L', *length_exprs])}), 0) AS bytes"
    )


def materialize_lookup(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an expensive lookup table and measure its size for `lookup_join` during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, _total_bytes_expr(rows))),
        observation.get["bytes"],
    )


class HotKeys:
    """Join keys, including null, that may account for more than _HOT_SHARE of a table's rows.

    Detection is lazy: the table is scanned once for all the given joins, when the first of them needs a shuffle.
    """

    def __init__(self, facts: DataFrame, *join_key_sets: Sequence[str]) -> None:
        self._facts = facts
        self._joins = [tuple(join_keys) for join_keys in join_key_sets]

    def _hash(self, join_keys: Sequence[str]) -> Column:
        dtypes = dict(self._facts.dtypes)
        return xxhash64(*(col(name).try_cast(dtypes[name]) for name in join_keys))

    @cached_property
    def _found(self) -> Row:
        hashes = self._facts.select(
            *(
                self._hash(join_keys).alias(f"key_{i}")
                for i, join_keys in enumerate(self._joins)
            )
        )
        return hashes.freqItems(hashes.columns, _HOT_SHARE).first()

    def is_hot(self, join_keys: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key, usable on either side of the join on `join_keys`."""
        return self._hash(join_keys).isin(
            self._found[self._joins.index(tuple(join_keys))]
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    size: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a left or inner equi-join that keeps partitions balanced regardless of skew in `facts`.

    The lookup is broadcast if it is at most BROADCAST_BYTES; it is measured unless the caller passes
    an upper bound as `size`. A larger lookup uses a shuffle join with the hot keys salted.
    Detecting hot keys requires a scan of `facts`, unless `hot` derives them from a cheaper table.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if size is None:
        size = lookup.select(_total_bytes_expr(lookup)).first().bytes
    if size <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), join_keys, how)
    return _salted_join(
        facts,
        lookup,
        join_keys,
        how,
        size,
        (hot or HotKeys(facts, join_keys)).is_hot(join_keys),
    )


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    size: int,
    is_hot: Column,
) -> DataFrame:
    """Perform a shuffle join that salts each hot key, including null, across all shuffle partitions.

    There are at most 1 / _HOT_SHARE hot keys, and only their lookup rows are replicated.
    The salt is a hash of the row and its input partition ID, so duplicate rows are also
    distributed, and a retried task sends each row to the same partition. The fact table is not
    sorted as long as each partition of the lookup fits in memory.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = max(num_partitions, _MIN_SALTS)
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), num_salts)
    salted_facts = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    strategy = "shuffle_hash" if size / num_partitions <= BROADCAST_BYTES else "merge"
    return salted_facts.join(
        salted_lookup.hint(strategy), [*join_keys, "_salt"], how
    ).drop("_salt")
