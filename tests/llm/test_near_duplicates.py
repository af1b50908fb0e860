"""Tests for BagMinHash and near-duplicate clustering against an all-pairs reference."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows
from tillmark.llm.bag_minhash import Bags, compute_signatures
from tillmark.llm.near_duplicates import NearDuplicateDetector
from tillmark.operators import joins


def count_shingles(text, size=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    )


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return (
        intersection / (left.total() + right.total() - intersection)
        if intersection
        else 0
    )


def reference_near_duplicates(rows):
    shingle_counts, cluster_ids = {
        doc_id: count_shingles(text) for doc_id, text in rows
    }, {doc_id: doc_id for doc_id, _ in rows}
    for a, b in combinations(shingle_counts, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and weighted_jaccard(shingle_counts[a], shingle_counts[b]) >= 0.8
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 5 + "b", "a " * 6 + "b b c"),
        ("a " * 700, "a " * 1000),
        (generate_text(1, 900), generate_text(2, 700)),
        ("a", "b"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    left, right = compute_signatures(Bags.of(pa.array(texts), 1), 8192)
    assert (left == right).mean() == pytest.approx(
        weighted_jaccard(*(count_shingles(text, 1) for text in texts)), abs=0.02
    )
    assert (compute_signatures(Bags.of(pa.array(texts[1:]), 1), 8192) == right).all()


def make_near_duplicate_rows():
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(replace_words(chain[-1], 3, step))
    distinct_words = [f"w{i}" for i in range(104)]
    texts = [
        *chain[::2],
        *chain[1::2],
        *(replace_words(generate_text(2, 200), 1 + i % 6, i) for i in range(120)),
        generate_text(2, 200),
        *(generate_text(3, 100) + generate_text(100 + i, 8 + i) for i in range(60)),
        *[generate_text(4, 50)] * 30,
        generate_text(4, 50).upper(),
        *(
            " ".join(words)
            for words in (distinct_words, distinct_words[:84], distinct_words[21:])
        ),
        *(generate_text(5, 30) * repeats for repeats in (2, 6, 7)),
    ]
    return list(enumerate(texts)) + edge_case_rows()


@pytest.mark.parametrize(
    ("block_shingles", "broadcast_bytes"),
    [(2**17, joins.BROADCAST_BYTES), (1000, 2000)],
)
def test_clusters_match_connected_components_of_similar_pairs(
    spark, monkeypatch, block_shingles, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    clusters_df = NearDuplicateDetector(block_shingles=block_shingles).classes(
        documents(spark, make_near_duplicate_rows())
    )
    assert_same_rows(clusters_df, reference_near_duplicates(make_near_duplicate_rows()))


def test_drop_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        [*duplicate_and_null_rows(), (10, replace_words(generate_text(9, 80), 1, 0))],
    )
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, documents(spark, duplicate_and_null_rows()[1:]))


def test_clustering_handles_empty_input(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).isEmpty()
