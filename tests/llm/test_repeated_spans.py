"""Tests for suffix sorting, and for repeated-span removal against a sliding-window reference."""

import random
import re
from os.path import commonprefix

import numpy as np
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
from tillmark.llm.repeated_spans import remove_repeats
from tillmark.llm.suffix_sort import (
    build_lcp_array,
    smaller_than_successor,
    build_suffix_array,
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 200, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_naive_sort(data, depth):
    text = np.frombuffer(data, np.uint8)
    assert smaller_than_successor(text).tolist() == [
        data[i:] < data[i + 1 :] for i in range(len(data))
    ]
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[i : i + depth] for i in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(data))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def reference_remove_repeats(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_repeated_span_rows():
    passage = generate_text(0, 60)
    rows = [
        (
            i,
            generate_text(i, 30)
            + passage[: 60 + 3 * i]
            + generate_text(i + 500, 30, "bb"),
        )
        for i in range(1, 60)
    ]
    short_text = generate_text(70, 50)
    threshold_rows = [
        (-1, "#" + passage[:99] + "#"),
        (70, short_text[:100]),
        (71, short_text[:100]),
        (72, short_text[:99]),
    ]
    split_span_rows = [
        (73, generate_text(73, 50)[:60]),
        (74, generate_text(73, 50)[60:120]),
        (75, generate_text(73, 50)[:120]),
    ]
    excerpt = generate_text(99, 60_000)[130_000:133_000]
    internal_repeat_rows = [
        (76, "q" * 101),
        (77, "0123456" * 16),
        (78, generate_text(78, 40) * 3),
        (2**62, excerpt),
    ]
    return (
        rows
        + threshold_rows
        + split_span_rows
        + internal_repeat_rows
        + edge_case_rows()
    )


@pytest.mark.parametrize("runs_per_sort", [8192, 4])
def test_remove_repeats_matches_reference_with_and_without_salting(
    spark, runs_per_sort
):
    assert_same_rows(
        remove_repeats(documents(spark, make_repeated_span_rows()), 100, runs_per_sort),
        list(reference_remove_repeats(make_repeated_span_rows(), 100)),
    )


@pytest.mark.parametrize("length", [8, 19, 50])
def test_removes_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", [length / 5, 1], k=rng.randrange(400))))
        for i in range(40)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows), length, 50),
        list(reference_remove_repeats(rows, length)),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    cleaned_df = remove_repeats(
        documents(spark, [*duplicate_and_null_rows(), (None, generate_text(9, 80))])
    )
    expected = [
        (doc_id, (text or "").encode())
        for doc_id, text, *_ in duplicate_and_null_rows()
    ]
    assert_same_rows(cleaned_df.select("doc_id", "kept"), [*expected, (None, b"")])


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
