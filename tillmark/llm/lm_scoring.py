"""Score texts with language models trained on the corpus: a byte-level context tree and a word unigram baseline.

Both models are built from all training text without pruning, so they grow with the corpus. Scoring therefore
splits each model: a bounded number of the most frequent items is broadcast, which removes the hot keys, and the
rest go through a shuffle join. Long words are keyed by their digests, so the broadcast size stays bounded too.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from tillmark.frames import repartition_if_skewed
from tillmark.llm.arrays import (
    MIB,
    split_batches,
    distinct_words,
    to_list_array,
    numbers,
    lengths_to_offsets,
    segment_sums,
)
from tillmark.llm.context_tree import iter_byte_ngrams, ngram_log_probabilities
from tillmark.llm.documents import materialize_in_small_batches, select_texts
from tillmark.sources.storage import materialize

DEPTH = 4
MAX_BROADCAST_ITEMS = 2**19

_BLOCK_BYTES = 6 * MIB
_DIGEST_BYTES = 32
_COUNT_SCHEMA = "word binary, gram bigint, trained bigint, uses bigint"
_PARTIAL_SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_bytes bigint, n_words bigint,
    known bigint, word_sum double, gram_sum double, rare_words array<binary>, rare_grams array<bigint>"""


def _count_ngrams(texts: pa.Array, held_out: np.ndarray, depth: int) -> pa.RecordBatch:
    partial_counts = []
    for is_train in (True, False):
        for ngrams, _ in iter_byte_ngrams(texts.filter(held_out != is_train), depth):
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            partial_counts.append((unique_ngrams, counts * is_train, counts))
    ngrams, train_counts, counts = map(np.concatenate, zip(*partial_counts))
    codes, unique_ngrams = pd.factorize(ngrams, size_hint=2**19)
    sums = (
        np.bincount(codes, values).astype(np.int64) for values in (train_counts, counts)
    )
    return pa.record_batch(
        [pa.nulls(len(unique_ngrams), pa.binary()), unique_ngrams, *sums],
        ["word", "gram", "trained", "uses"],
    )


def _word_keys(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like `distinct_words`, but replace words of at least `_DIGEST_BYTES` bytes with their SHA-256 digests."""
    words, indices, offsets = distinct_words(texts)
    words = words.cast(pa.binary())
    is_long = pc.greater_equal(pc.binary_length(words), _DIGEST_BYTES)
    digests = [
        hashlib.sha256(word).digest() for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, pa.binary())),
        indices,
        offsets,
    )


def _count_words(texts: pa.Array, held_out: np.ndarray) -> pa.RecordBatch:
    words, indices, offsets = _word_keys(texts)
    train_counts = np.bincount(
        indices[np.repeat(~held_out, np.diff(offsets))], minlength=len(words)
    )
    columns = [
        words,
        pa.nulls(len(words), pa.int64()),
        train_counts,
        np.bincount(indices),
    ]
    return pa.record_batch(columns, ["word", "gram", "trained", "uses"])


def count_corpus_items(texts: DataFrame, depth: int) -> DataFrame:
    """Count each `word` (or its digest) and each `gram` in the training texts (`trained`) and in all texts (`uses`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            lowercased, (held_out,) = pc.ascii_lower(batch["text"]), numbers(
                batch, "held_out"
            )
            yield _count_words(lowercased, held_out)
            yield _count_ngrams(lowercased, held_out, depth)

    sums = (F.sum(name).alias(name) for name in ("trained", "uses"))
    return (
        texts.mapInArrow(count_partition, _COUNT_SCHEMA)
        .groupBy("word", "gram")
        .agg(*sums)
    )


@dataclass(frozen=True)
class _SplitTable:
    """An `item` to `value` lookup table, split into broadcast `frequent` items and a DataFrame of `rare` items."""

    frequent: Broadcast
    rare: DataFrame

    @classmethod
    def of(cls, items: DataFrame, max_broadcast_items: int) -> "_SplitTable":
        frequency_bucket = floor(8 * log2("uses"))
        min_bucket, cumulative_count = math.inf, 0
        for bucket, count in sorted(
            items.groupBy(frequency_bucket).count().collect(), reverse=True
        ):
            if (cumulative_count := cumulative_count + count) > max_broadcast_items:
                break
            min_bucket = bucket
        is_frequent = frequency_bucket >= min_bucket
        frequent = (
            items.where(is_frequent).select("item", "value").toArrow().combine_chunks()
        )
        rare = items.where(~is_frequent).select("item", "value")
        return cls(items.sparkSession.sparkContext.broadcast(frequent), rare)

    def rare_sums(
        self, partial_scores: DataFrame, items_col: str, *agg_exprs: str
    ) -> DataFrame:
        """Look up the rare items listed in `items_col` and aggregate their values per row."""
        exploded = partial_scores.select("row", explode(items_col).alias("item"))
        return (
            exploded.join(self.rare, "item").groupBy("row").agg(*map(expr, agg_exprs))
        )


def _score_words(texts: pa.Array, frequent: pa.Table) -> dict:
    words, indices, offsets = _word_keys(texts)
    counts = (
        frequent["value"]
        .take(pc.index_in(words, frequent["item"]))
        .fill_null(-1)
        .to_numpy()
    )
    is_rare = (counts < 0)[indices]
    return {
        "n_words": np.diff(offsets).astype(np.int64),
        "known": segment_sums((counts > 0)[indices], offsets),
        "word_sum": segment_sums(np.log10(counts.clip(0) + 1)[indices], offsets, float),
        "rare_words": to_list_array(
            words.take(indices[is_rare]),
            lengths_to_offsets(segment_sums(is_rare, offsets)),
        ),
    }


def _score_ngrams(
    texts: pa.Array, frequent: pd.Index, log_probs: np.ndarray, depth: int
) -> dict:
    """Score frequent n-grams and list rare ones. `log_probs` must end with 0, as rare n-grams get index -1."""
    sums = np.zeros(len(texts))
    rare_counts = np.zeros(len(texts), int)
    rare_ngrams = []
    for ngrams, offsets in iter_byte_ngrams(texts, depth):
        indices = frequent.get_indexer(ngrams)
        sums += segment_sums(log_probs[indices], offsets, float)
        rare_counts += segment_sums(indices < 0, offsets)
        rare_ngrams.append(ngrams[indices < 0])
    return {
        "gram_sum": sums,
        "rare_grams": to_list_array(
            np.concatenate(rare_ngrams), lengths_to_offsets(rare_counts)
        ),
    }


def _compute_partial_scores(
    texts: DataFrame, frequent_words: Broadcast, frequent_ngrams: Broadcast, depth: int
) -> DataFrame:
    """Sum each text's scores over the broadcast items, and list its rare items for the shuffle join."""
    column_names = [field.split()[0] for field in _PARTIAL_SCORE_SCHEMA.split(",")]

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, log_probs = numbers(frequent_ngrams.value, "item", "value")
        ngram_index = pd.Index(items)
        log_probs = np.append(log_probs, 0.0)
        for batch in split_batches(batches, _BLOCK_BYTES):
            lowercased = pc.ascii_lower(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_bytes": pc.binary_length(lowercased).cast(pa.int64()),
                **_score_words(lowercased, frequent_words.value),
                **_score_ngrams(lowercased, ngram_index, log_probs, depth),
            }
            yield pa.record_batch(columns).select(column_names)

    return texts.mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = DEPTH,
    broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Train on all rows where `held_out` is not true, then score every row. ASCII letters are lowercased first.

    `score` is the log10 probability of the text's bytes and end marker under context-tree weighting with `depth`
    context bytes, and `bits_per_byte` is the resulting code length. The other columns treat the text as word
    tokens plus one end token: `n_tokens`, `n_known` (seen in training), `train_tokens`, and `base_score`, the
    unigram log10 probability with add-one smoothing. `broadcast_items` affects the query plan, not the result.

    Null text is treated as empty, leaving only the end marker. Duplicate rows and rows with a null id are trained
    on and scored individually. With no training rows, every byte costs eight bits. Other columns are ignored, and
    empty input returns an empty result.
    """
    texts = repartition_if_skewed(
        select_texts(
            docs, held_out=lit(False) if held_out is None else held_out.eqNullSafe(True)
        )
    )
    totals = Observation()
    counts = count_corpus_items(texts, depth).observe(
        totals,
        expr("coalesce(sum(if(word IS NOT NULL, trained, 0)), 0) AS words"),
        expr("count_if(word IS NOT NULL AND trained > 0) AS distinct_words"),
        expr("count(gram) AS distinct_grams"),
    )
    counts = materialize_in_small_batches(counts)
    word_counts = counts.where("word IS NOT NULL").selectExpr(
        "word AS item", "uses", "trained AS value"
    )
    ngram_counts = counts.where("gram IS NOT NULL").selectExpr(
        "gram AS item", "trained", "uses"
    )
    ngram_scores = materialize(
        ngram_log_probabilities(ngram_counts, totals.get["distinct_grams"], depth)
    )
    word_table = _SplitTable.of(word_counts, broadcast_items)
    ngram_table = _SplitTable.of(ngram_scores, broadcast_items)

    partial_scores = materialize_in_small_batches(
        _compute_partial_scores(texts, word_table.frequent, ngram_table.frequent, depth)
    )
    n_train_docs = partial_scores.where("NOT held_out").count()
    train_tokens = totals.get["words"] + n_train_docs
    vocab_size = totals.get["distinct_words"] + bool(n_train_docs)
    word_aggs = (
        "count_if(value > 0) AS known_rest",
        "sum(log10(value + 1)) AS word_rest",
    )
    rare_word_sums = word_table.rare_sums(partial_scores, "rare_words", *word_aggs)
    rare_ngram_sums = ngram_table.rare_sums(
        partial_scores, "rare_grams", "sum(value) gram_rest"
    )
    joined = partial_scores.join(rare_word_sums, "row", "left").join(
        rare_ngram_sums, "row", "left"
    )

    n_tokens = col("n_words") + 1
    score = col("gram_sum") + zeroifnull("gram_rest")
    log_numerator = (
        col("word_sum") + zeroifnull("word_rest") + math.log10(n_train_docs + 1)
    )
    return joined.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known") + zeroifnull("known_rest") + int(n_train_docs > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_numerator - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        (-score * math.log2(10) / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )
