"""Tests for language-model scoring against a reference context tree updated one bit at a time."""

import functools
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows, collect_rows
from tillmark.llm import lm_scoring
from tillmark.llm.context_tree import iter_byte_ngrams
from tillmark.llm.lm_scoring import score_texts


def extract_ngrams(text, depth):
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    return [padded[start : start + depth + 1] for start in range(len(padded) - depth)]


class ReferenceContextTree:
    """Textbook context tree weighting. Each node stores bit counts and the log ratio of its probability to its children's."""

    def __init__(self):
        self.nodes = defaultdict(lambda: [0, 0, 0.0])

    def log_probability(self, ngram, learn=False):
        bits, log_prob = f"{ngram[-1]:08b}", 0.0
        for bit_index, bit in enumerate(map(int, bits)):
            weighted_prob = None
            for context_start in range(len(ngram)):
                node = self.nodes[ngram[context_start:-1], bits[:bit_index]]
                node_prob = (node[bit] + 0.5) / (node[0] + node[1] + 1)
                weighted_prob = weighted_prob or node_prob
                weight = (1 + math.tanh(node[2] / 2)) / 2
                if learn:
                    node[bit], node[2] = node[bit] + 1, node[2] + math.log(
                        node_prob / weighted_prob
                    )
                weighted_prob = weight * node_prob + (1 - weight) * weighted_prob
            log_prob += math.log10(weighted_prob)
        return log_prob


def reference_scores(rows, is_held_out, depth):
    tokenised_docs = [[*(row[1] or "").encode().lower().split(), None] for row in rows]
    counts, tree = Counter(), ReferenceContextTree()
    for row, tokens in zip(rows, tokenised_docs):
        if not is_held_out(row[0]):
            counts.update(tokens)
            for ngram in extract_ngrams(row[1], depth):
                tree.log_probability(ngram, learn=True)
    total = counts.total()
    predict = functools.cache(tree.log_probability)
    for (doc_id, text, *_), tokens in zip(rows, tokenised_docs):
        unigram_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = math.fsum(map(predict, ngrams := extract_ngrams(text, depth)))
        num_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), num_in_vocab, total, unigram_score, score, -score * math.log2(10) / len(
            ngrams
        )


@pytest.mark.parametrize(("depth", "broadcast_items"), [(4, 10**6), (3, 200), (2, 0)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, depth, broadcast_items
):
    rows = (
        [(i, generate_text(i, 60, "ab"[i % 2] * 2).title()) for i in range(10, 30)]
        + duplicate_and_null_rows()
        + edge_case_rows()
    )
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") > 1004, depth, broadcast_items
    )
    assert_same_rows(
        scores_df,
        list(reference_scores(rows, lambda doc_id: (doc_id or 0) > 1004, depth)),
    )


def test_frequent_long_word_is_not_shuffled(spark, monkeypatch):
    shuffled_words = Counter()
    original_rare_sums = lm_scoring._SplitTable.rare_sums

    def rare_sums_spy(table, partial_df, items_col, *sums):
        if items_col == "rare_words":
            shuffled_words.update(collect_rows(partial_df.select(explode(items_col))))
        return original_rare_sums(table, partial_df, items_col, *sums)

    monkeypatch.setattr(lm_scoring._SplitTable, "rare_sums", rare_sums_spy)
    rows = [(i, f"{'shared/' * 20} {'x' * (20 + i)}") for i in range(30)]
    scores_df = score_texts(
        documents(spark, rows), col("doc_id") > 25, depth=2, broadcast_items=5
    )
    assert_same_rows(
        scores_df, list(reference_scores(rows, lambda doc_id: doc_id > 25, 2))
    )
    assert (
        list(shuffled_words.values()) == [1] * 30
        and max(len(word) for (word,) in shuffled_words) == 32
    )


def test_ngrams_are_preserved_across_batch_boundaries():
    texts = ["", "ab" * 1_100_000, "", "c"]
    batches = list(iter_byte_ngrams(pa.array(texts), 2))
    assert sum(np.diff(offsets) for _, offsets in batches).tolist() == [
        len(text) + 1 for text in texts
    ]
    expected = [
        int.from_bytes(ngram) for text in texts for ngram in extract_ngrams(text, 2)
    ]
    assert (
        len(batches) == 3
        and np.concatenate([ngrams for ngrams, _ in batches]).tolist() == expected
    )


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = [(i, generate_text(i, 300)) for i in range(41)] + [
        (41, generate_text(40, 300)[::-1])
    ]
    bits_per_byte = dict(
        collect_rows(
            score_texts(documents(spark, rows), col("doc_id") >= 40).select(
                "doc_id", "bits_per_byte"
            )
        )
    )
    assert bits_per_byte[40] < 2.6 and bits_per_byte[41] > 2 * bits_per_byte[40]


def test_scoring_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_texts(documents(spark, [(1, "a b")]), lit(True))
    assert_same_rows(
        untrained_scores_df, [(1, True, 3, 0, 0, 0.0, -4 * math.log10(256), 8.0)]
    )
    assert score_texts(documents(spark, [])).isEmpty()
