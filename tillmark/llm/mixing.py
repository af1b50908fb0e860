"""Mix sources to target weights using pivotal sampling, or dependent rounding (Deville and Tille 1998).

A document's expected number of copies is its source's target divided by the source's size. The integer part is
assigned directly. Fractional parts are rounded in pairs: mass (in words) moves randomly between two documents
until one has a full copy or none, preserving both the total and each document's expectation. The undecided one
moves up a reduction tree, so a source is processed one node at a time and misses its target by under one document.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillmark.frames import collect_bounded, require_columns, create_small_df
from tillmark.llm.arrays import (
    GOLDEN_GAMMA,
    MIB,
    split_batches,
    run_start_mask,
    to_byte_buffer,
    mix64,
    numbers,
    uniform,
    rebatch_by_key,
    word_bounds,
)
from tillmark.llm.documents import (
    row_key,
    materialize_in_small_batches,
    select_texts,
    unique_column_name,
)
from tillmark.operators.joins import lookup_join
from tillmark.sources.storage import materialize

MAX_SOURCES = 1_000_000
FAN_IN = 128

Weights = Mapping[str | None, float] | Sequence[float]

_DOC_SIZE_SCHEMA = "doc_id bigint, key string, source string, size bigint"
_TARGET_SCHEMA = "source_key string, source_size bigint, target double, leaves bigint"
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: float
) -> list[float]:
    """Allocate `budget` by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    if any(not 0 <= value < math.inf for value in (*weights, budget, max_repeats)):
        raise ValueError(
            "weights, share and max_repeats must be finite and not negative"
        )
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(
                budget * weights[source] / remaining_weight, max_repeats * sizes[source]
            )
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def pivotal_sample(sizes: list[int], masses: list[float], draws: list[float]) -> int:
    """Round all but one mass to 0 or its full size in place, preserving the sum. Return the undecided index."""
    pivot = 0
    for candidate in range(1, len(sizes)):
        total = masses[pivot] + masses[candidate]
        min_mass = max(0.0, total - sizes[candidate])
        max_mass = min(sizes[pivot], total)
        pivot_gains = (
            draws[candidate] * (max_mass - min_mass) < masses[pivot] - min_mass
        )
        recipient, donor = (pivot, candidate) if pivot_gains else (candidate, pivot)
        masses[recipient] = min(sizes[recipient], total)
        masses[donor] = total - masses[recipient]
        pivot = donor if total >= sizes[recipient] else recipient
    return pivot


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MIB):
        data, offsets = to_byte_buffer(batch["text"])
        word_counts = np.diff(np.searchsorted(word_bounds(data, offsets)[0], offsets))
        yield batch.drop_columns("text").append_column("size", pa.array(word_counts))


def _sample_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "node", 8192):
        nodes, sizes, masses = numbers(batch, "node", "size", "mass")
        rounded_masses = []
        is_undecided = np.zeros(len(batch), bool)
        boundaries = [*np.flatnonzero(run_start_mask(nodes)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            draws = uniform(
                mix64(
                    nodes[start:end].view(np.uint64)
                    + GOLDEN_GAMMA * np.arange(end - start, dtype=np.uint64)
                )
            )
            node_masses = masses[start:end].tolist()
            is_undecided[
                start
                + pivotal_sample(sizes[start:end].tolist(), node_masses, draws.tolist())
            ] = True
            rounded_masses += node_masses
        passthrough = batch.drop_columns(["mass", "node"])
        sampled = passthrough.append_column(
            "mass", pa.array(rounded_masses, pa.float64())
        )
        yield sampled.append_column("undecided", pa.array(is_undecided))


def _round_masses(df: DataFrame, max_leaves: int, fan_in: int, seed: int) -> DataFrame:
    """Run pivotal sampling up each source's reduction tree. The last column of `df` must be `mass`."""
    row_hash = xxhash64(lit(seed), "key")
    schema = df.withColumn("undecided", lit(True)).schema.toNullable()
    levels, leaves_per_node = [], 1
    while True:
        node = floor(pmod(row_hash, col("leaves")) / leaves_per_node)
        with_node = df.withColumn(
            "node", xxhash64(lit(seed), lit(len(levels)), "source_key", node)
        )
        sampled = (
            with_node.repartition("node")
            .sortWithinPartitions("node", row_hash, "key")
            .mapInArrow(_sample_nodes, schema)
        )
        if leaves_per_node >= max_leaves:
            break
        levels.append(materialize(sampled))
        df = levels[-1].where("undecided").drop("undecided")
        leaves_per_node = leaves_per_node * fan_in
    for level in levels:
        sampled = sampled.union(level.where("NOT undecided"))
    return sampled


def _build_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: float,
    seed: int,
    fan_in: int,
) -> DataFrame:
    require_columns(docs, ["source"], "documents")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = select_texts(
        docs, key=row_key("source"), source=col("source").cast("string")
    )
    doc_sizes = materialize_in_small_batches(
        texts.mapInArrow(_count_words, _DOC_SIZE_SCHEMA)
    ).withColumn("source_key", expr(_SOURCE_KEY))

    totals = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("words"), count("*").alias("documents")
    )
    sources = sorted(
        collect_bounded(totals, MAX_SOURCES, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    if isinstance(weights, Mapping):
        weights = [weights.get(row.source, 0) for row in sources]
    weights = [weight for weight, _ in zip(cycle(weights), sources)]
    sizes = [row.words for row in sources]
    targets = allocate_source_targets(sizes, weights, share * sum(sizes), max_repeats)
    leaf_counts = [-(-row.documents // fan_in) for row in sources]
    targets_df = create_small_df(
        docs.sparkSession,
        zip((row.source_key for row in sources), sizes, targets, leaf_counts),
        _TARGET_SCHEMA,
    )

    expected_copies = expr("if(size = 0, 0D, target / source_size)")
    doc_masses = lookup_join(doc_sizes, targets_df, "source_key", "inner").withColumn(
        "mass", (expected_copies - floor(expected_copies)) * col("size")
    )
    rounded = _round_masses(doc_masses, max(leaf_counts, default=1), fan_in, seed)
    copies = floor(expected_copies) + (2 * col("mass") > col("size")).cast("bigint")
    sampled_words = (copies * col("size")).alias("taken")
    return rounded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
        "key",
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `doc_id`, `size` in words, `source_size`, `target`, `taken`, `copies` and `source` for each input row.

    The budget is `share` times the total word count. `weights` maps sources to weights (0 if absent), or is a list
    cycled over the sources in code point order, nulls last. Null is treated as a regular source. The fraction left
    at the root of each source's tree is rounded to the nearest integer. The result depends on the rows and the
    seed, not on partitioning. Texts that are null or have no words get zero copies. Duplicate rows and rows with a
    null id are treated as separate documents, other columns are ignored, and empty input returns an empty result.
    Weights are configured per source, so more than MAX_SOURCES sources raises an error.
    """
    return _build_sampling_plan(docs, weights, share, max_repeats, seed, fan_in).drop(
        "key"
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the mixed dataset: each row, with all its columns, repeated as many times as `plan_mix` specifies."""
    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    plan = _build_sampling_plan(docs, weights, share, max_repeats, seed, fan_in).where(
        "copies > 0"
    )
    copy_counts = plan.groupBy("key").agg(F.sum("copies")).toDF(key_col, copies_col)
    sampled = (
        docs.withColumn(key_col, row_key("source"))
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )
