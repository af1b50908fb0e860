"""Tests for source target allocation, pivotal sampling and document mixing."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows
from tillmark.llm.mixing import (
    pivotal_sample,
    mix_documents,
    plan_mix,
    allocate_source_targets,
)

SOURCES = ["B", "a", "é", None]
ROWS = [
    (i, generate_text(i, 1 + i % 40), "aa", SOURCES[min(i % 6, 3)]) for i in range(600)
]


def test_redistributes_excess_from_capped_sources():
    assert allocate_source_targets([10, 30, 1000], [3, 2, 1], 200, 2) == [20, 60, 120]
    assert allocate_source_targets([100, 100, 0, 5], [3, 1, 2, 0], 100, 2) == [
        75,
        25,
        0,
        0,
    ]
    assert allocate_source_targets([1, 2], [1, 1], 100, 2) == [2, 4]
    with pytest.raises(ValueError):
        allocate_source_targets([1], [-1], 1, 2)


def test_pivotal_sampling_preserves_total_and_expected_values():
    sizes = [1, 50, 7, 7, 20]
    initial_masses = [0.9, 10.0, 3.5, 0.0, 15.0]
    outcomes = []
    for draws in np.random.default_rng(0).random((20_000, 5)).tolist():
        residual_index = pivotal_sample(sizes, masses := list(initial_masses), draws)
        assert all(
            mass in (0, size)
            for index, (mass, size) in enumerate(zip(masses, sizes))
            if index != residual_index
        )
        outcomes.append(masses)
    assert np.allclose(np.sum(outcomes, axis=1), sum(initial_masses))
    assert np.allclose(
        np.mean(outcomes, axis=0) / sizes, np.divide(initial_masses, sizes), atol=0.012
    )


def test_multilevel_sampling_meets_targets_within_half_a_document(spark):
    plan = plan_mix(documents(spark, ROWS), (3, 1, 2), 1.5, fan_in=8).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(text.split()) for doc_id, text, *_ in ROWS
    }
    rows_by_source = [
        [row for row in plan if row.source == source] for source in SOURCES
    ]
    sizes = [sum(row.size for row in rows) for rows in rows_by_source]
    for rows, size, target in zip(
        rows_by_source,
        sizes,
        allocate_source_targets(sizes, [3, 1, 2, 3], 1.5 * sum(sizes), 2),
    ):
        assert {(row.source_size, row.target) for row in rows} == {(size, target)}
        assert abs(sum(row.taken for row in rows) - target) <= 20
        assert all(
            abs(row.copies - target / size) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
    assert_same_rows(
        plan_mix(documents(spark, ROWS[::-1], partitions=5), (3, 1, 2), 1.5, fan_in=8),
        plan,
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows() + duplicate_and_null_rows())
    mix_config = {"weights": {"web": 1, None: 1}, "share": 1.5}
    plan = plan_mix(docs, **mix_config).collect()
    mixed_df = mix_documents(docs, **mix_config)
    assert len(plan) == docs.count() and all(
        (row.copies == 0) == (row.size == 0) for row in plan
    )
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_mix_handles_empty_input(spark):
    assert mix_documents(documents(spark, []), (1,)).isEmpty()
