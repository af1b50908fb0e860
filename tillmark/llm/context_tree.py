"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens 1995), computed from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision has a tree of preceding byte contexts, with a
Krichevsky-Trofimov (KT) estimate at every node. A node's weighted probability is the mean of its KT estimate and
the product of its children's weighted probabilities, which mixes all depths at once. These depend only on counts,
not on the order of the training text, so the model can be built in parallel: each subtree rooted at a two-byte
context is weighted in one task, and only the top two levels (at most 65,792 nodes) are broadcast.

An n-gram is packed into an integer: the predicted byte is lowest, with its context above it, most recent first.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from tillmark.llm.arrays import (
    MIB,
    sliding_uint64,
    to_byte_buffer,
    numbers,
    concat_ranges,
    iter_slices,
)
from tillmark.llm.sharing import broadcast_model

SHARED_DEPTHS = 2
MAX_DEPTH = 6

# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
BOUNDARY = 0xFF

_NGRAMS_PER_TASK = 250_000
_NODE_SCHEMA = "node bigint, zeros double, ones double, log_weighted double"


def iter_byte_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-grams, one per byte and end-of-text marker, with the text offsets within each batch."""
    data, offsets = to_byte_buffer(texts)
    padded = np.insert(
        data, np.concatenate([np.repeat(offsets[:-1], depth), offsets[1:]]), BOUNDARY
    )
    offsets = offsets + np.arange(len(offsets))
    for start, _, batch_offsets in iter_slices(offsets, MIB):
        indices = concat_ranges(
            start + batch_offsets[:-1] + depth * np.arange(len(texts)),
            np.diff(batch_offsets),
        )
        windows = sliding_uint64(
            padded[indices[0] : indices[-1] + depth + 1], byte_order=">"
        ) >> np.uint64(8 * (7 - depth))
        yield windows.view(np.int64)[indices - indices[0]], batch_offsets


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, unique_values = pd.factorize(values)
    return np.fromiter(map(math.lgamma, unique_values), float)[codes]


def _bit_decisions(
    ngrams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's node key at `depth` and its value for `bit`, where bit 0 is the most significant."""
    symbols = ngrams & 0xFF
    contexts = (ngrams >> 8) & (256**depth - 1)
    return contexts << 8 | (0x100 | symbols) >> (8 - bit), symbols >> (7 - bit) & 1


class _Level:
    """The nodes at one tree depth, with their bit counts and the mixture weights of their KT estimates."""

    def __init__(
        self,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> None:
        self.zeros, self.ones = zeros, ones
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        log_sum = np.logaddexp(log_kt, log_kt if log_children is None else log_children)
        self.log_weighted = log_sum - math.log(2)
        self._trust = (
            np.ones(len(zeros)) if log_children is None else np.exp(log_kt - log_sum)
        )

    def sums(self, parents: np.ndarray) -> list[np.ndarray]:
        """Sum the bit counts and weighted log probabilities by parent node, to build the level above."""
        return [
            np.bincount(parents, values)
            for values in (self.zeros, self.ones, self.log_weighted)
        ]

    def predict(
        self,
        nodes: np.ndarray,
        bits: np.ndarray,
        child_probabilities: np.ndarray | float,
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with that of the next longer context."""
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self._trust[nodes]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probabilities
        )


class _Subtrees(NamedTuple):
    roots: np.ndarray
    level: _Level
    probabilities: np.ndarray


def _weight_subtrees(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, bit: int
) -> _Subtrees:
    """Weight the subtrees for one bit position bottom-up, predicting that bit of every n-gram in the same pass."""
    leaves, bits = _bit_decisions(ngrams, depth, bit)
    nodes, node_keys = pd.factorize(leaves)
    level = _Level(
        np.bincount(nodes, counts * (1 - bits)), np.bincount(nodes, counts * bits)
    )
    probabilities = level.predict(nodes, bits, 0.0)
    for parent_depth in reversed(range(SHARED_DEPTHS, depth)):
        parents, node_keys = pd.factorize(node_keys & (256 ** (parent_depth + 1) - 1))
        level = _Level(*level.sums(parents))
        nodes = parents[nodes]
        probabilities = level.predict(nodes, bits, probabilities)
    return _Subtrees(node_keys, level, probabilities)


def ngram_log_probabilities(
    counts: DataFrame, num_distinct_ngrams: int, depth: int
) -> DataFrame:
    """Map `item` (an n-gram), `trained` and `uses` to `item`, `uses` and `value`, its last byte's log10 probability.

    Probabilities come from the fully trained tree, so they sum to 1 over the 256 byte values in every context.
    Unseen n-grams, where `trained` is 0, are scored too.
    """
    if not SHARED_DEPTHS <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SHARED_DEPTHS} and {MAX_DEPTH}")
    spark = counts.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        num_distinct_ngrams // _NGRAMS_PER_TASK,
    )
    bucketed = counts.withColumn(
        "task", pmod(xxhash64(expr("shiftright(item, 8) & 65535")), 4 * num_tasks)
    )
    subtrees = bucketed.repartition(num_tasks, "task").groupBy("task")

    def summarise(table: pa.Table) -> pa.Table:
        partial_sums = []
        for bit in range(8):
            roots, level, _ = _weight_subtrees(
                *numbers(table, "item", "trained"), depth, bit
            )
            parents, node_keys = pd.factorize(roots & 0xFFFF)
            partial_sums.append(
                pa.table(
                    [node_keys, *level.sums(parents)],
                    ["node", "zeros", "ones", "log_weighted"],
                )
            )
        return pa.concat_tables(partial_sums)

    totals = (
        subtrees.applyInArrow(summarise, _NODE_SCHEMA)
        .groupBy("node")
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    nodes, *sums = numbers(totals, *totals.column_names)
    dense = np.zeros((3, 256**SHARED_DEPTHS))
    dense[:, nodes] = sums
    level_one = _Level(*dense)
    top_levels = broadcast_model(
        spark,
        {1: level_one, 0: _Level(*level_one.sums(np.arange(dense.shape[1]) & 0xFF))},
    )

    def predict(table: pa.Table) -> pa.Table:
        ngrams, train_counts = numbers(table, "item", "trained")
        log_probabilities = np.zeros(len(ngrams))
        for bit in range(8):
            probabilities = _weight_subtrees(
                ngrams, train_counts, depth, bit
            ).probabilities
            for level_depth, level in top_levels.value.items():
                probabilities = level.predict(
                    *_bit_decisions(ngrams, level_depth, bit), probabilities
                )
            log_probabilities += np.log10(probabilities)
        return table.select(["item", "uses"]).append_column(
            "value", pa.array(log_probabilities)
        )

    return subtrees.applyInArrow(predict, "item bigint, uses bigint, value double")
