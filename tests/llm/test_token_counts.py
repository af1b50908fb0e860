"""Tests for trie-based token counting against a per-word Viterbi reference implementation."""

import functools
import math
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows
from tillmark.llm.documents import resolve_tokenizer_path
from tillmark.llm.token_counts import (
    PRE_TOKEN_BYTES,
    UnigramVocabulary,
    count_tokens,
    read_piece_scores,
    segment_words,
)


def make_viterbi_segmenter(piece_scores):
    scores = {piece.encode(): score for piece, score in piece_scores.items()}
    fallback_score = min(piece_scores.values()) - 10

    @functools.cache
    def segment(data):
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            candidates = [
                (start, scores.get(data[start:end], -math.inf))
                for start in range(max(0, end - 48), end)
            ]
            candidates.append((end - 1, fallback_score))
            best.append(
                max(
                    (best[start][0] + score, best[start][1] - 1)
                    for start, score in candidates
                )
            )
        return -best[-1][1], best[-1][0]

    return segment


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abéc", min_size=1, max_size=9), max_size=20, unique=True),
)
def test_segment_words_matches_viterbi_and_prefers_fewer_tokens_on_ties(
    piece_scores, words
):
    counts, scores = segment_words(
        pa.array(words, pa.string()), UnigramVocabulary.from_scores(piece_scores)
    )
    assert list(zip(counts, scores)) == [
        make_viterbi_segmenter(piece_scores)(f" {word}".encode()) for word in words
    ]


def test_long_word_is_split_at_character_boundaries():
    counts, _ = segment_words(
        pa.array(["漢" * 1000]), UnigramVocabulary.from_scores({"漢": -1, " ": -1})
    )
    assert counts.tolist() == [1001]


def test_count_tokens_sums_word_results_per_document(spark):
    piece_scores = read_piece_scores(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert sum(map(math.exp, piece_scores.values())) == pytest.approx(1)
    rows = (
        [(i, generate_text(i, 50, "abc"[i % 3] * 2)) for i in range(30)]
        + edge_case_rows()
        + duplicate_and_null_rows()
    )
    segment = make_viterbi_segmenter(piece_scores)
    expected = []
    for doc_id, text, *_ in rows:
        words = [b" " + word for word in (text or "").encode().split()]
        results = [
            segment(bytes(chunk))
            for word in words
            for chunk in batched(word, PRE_TOKEN_BYTES)
        ]
        expected.append(
            (
                doc_id,
                len(words),
                sum(count for count, _ in results),
                math.fsum(score for _, score in results),
            )
        )
    assert_same_rows(count_tokens(documents(spark, rows), piece_scores), expected)


def test_count_tokens_handles_null_text_and_empty_input(spark):
    assert_same_rows(
        count_tokens(documents(spark, [(1, None)]), {"a": -1}), [(1, 0, 0, 0.0)]
    )
    assert count_tokens(documents(spark, []), {"a": -1}).isEmpty()
