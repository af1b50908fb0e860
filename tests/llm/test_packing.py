"""Tests for sequence packing: the least-squares plan and an exact round trip of token IDs."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows
from tillmark.llm.documents import resolve_tokenizer_path
from tillmark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillmark.llm.packing_plan import (
    enumerate_combinations,
    plan_patterns,
    solve_repeats,
)


def run_packing(spark, rows, max_seq_len, partitions=3):
    pieces = tokenize_and_split(
        documents(spark, rows, partitions),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
        max_seq_len,
    )
    return pack_pieces(pieces, max_seq_len)


def test_enumerates_all_exact_fit_combinations_up_to_max_depth():
    assert sorted(map(tuple, enumerate_combinations(5, 3))) == [
        (2, 2, 1),
        (3, 1, 1),
        (3, 2, 0),
        (4, 1, 0),
        (5, 0, 0),
    ]
    assert len(enumerate_combinations(512, 3)) == round(515**2 / 12)


@pytest.mark.parametrize("seed", range(4))
def test_solve_repeats_satisfies_nnls_optimality_conditions(seed):
    histogram = np.append(
        0, np.random.default_rng(seed).poisson(4000 / np.arange(1, 65) ** (seed / 2))
    )
    combinations = enumerate_combinations(64, 3)
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array([np.bincount(row, minlength=65) for row in combinations])
    gradient = matrix @ (np.arange(65) / 65 * (histogram - repeats @ matrix))
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-2
        and np.abs(gradient[repeats > 0]).max() < 1e-2
    )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    patterns = plan_patterns({4: 10**12, 3: 2 * 10**12}, window=10)
    assert sum(pattern.repeats for pattern in patterns) == 10**12


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**6), max_size=30),
    st.integers(1, 64),
)
def test_plan_assigns_each_piece_once_within_max_sequence_length(histogram, bins):
    assigned_counts = Counter()
    for length_counts, repeats in plan_patterns(histogram, 50, bins=bins):
        assert (
            repeats > 0
            and sum(length * count for length, count in length_counts.items()) <= 50
        )
        assigned_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert assigned_counts == histogram


def test_token_ids_round_trip_through_packed_sequences(spark):
    rows = (
        [(i, generate_text(i, 5 + i % 70, "ab"[i % 2] * 2)) for i in range(400)]
        + edge_case_rows()
        + [(-1, "~ a~b ~~")]
    )
    pieces = run_packing(spark, rows, 256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 0, 256).collect()
    }
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    pieces = pieces.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        sequence = sequences[piece.sequence_id]
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            sequence.ids, "<u4", piece.length, 4 * piece.offset
        ).tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 256
        )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and len(sequence_lengths) <= sequence_lengths.total() / 256 + 3
    )


def test_packing_preserves_duplicate_rows_and_is_independent_of_partitioning(spark):
    pieces = run_packing(spark, duplicate_and_null_rows(), 512).collect()
    assert Counter(piece.doc_id for piece in pieces) == {7: 2, None: 2, 9: 1}
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 5
    assert_same_rows(
        run_packing(spark, duplicate_and_null_rows()[::-1], 512, partitions=1), pieces
    )


def test_packing_handles_empty_input(spark):
    assert run_packing(spark, [], 64).isEmpty()


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 2
        )
