"""Tests for paragraph diffs decoded from sketches against exact multiset differences."""

from collections import Counter

from xxhash import xxh3_64_digest

from tests.llm.corpus import edge_case_rows, generate_text
from tillmark.frames import create_small_df
from tillmark.llm.paragraph_sketch import (
    SKETCH_ROWS,
    SKETCH_WIDTH,
    fingerprint,
    fingerprint_changes,
    paragraph_changes,
)

LONG_TEXT = generate_text(1, 20_000)
EDGE_CASE_TEXTS = [text for _, text in edge_case_rows()]
PAIRS = [
    (LONG_TEXT, LONG_TEXT + "\nan added line"),
    ("a\nb\na", "b\r\n\n a "),
    ("a\nb\na", "b\r\n\n a "),
    (LONG_TEXT, generate_text(2, 20_000)),
    (None, ""),
    *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    *(
        (generate_text(i, 300), generate_text(i, 5 * i) + generate_text(-i, 40))
        for i in range(1, 60)
    ),
]


def paragraph_digests(text):
    counts = Counter(
        filter(None, (line.strip() for line in (text or "").encode().split(b"\n")))
    )
    hashes = (
        xxh3_64_digest(line, n) for line, count in counts.items() for n in range(count)
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def compare_pairs(spark, pairs):
    pairs_df = create_small_df(
        spark, pairs, "likeness string, cells string"
    ).selectExpr("*", "likeness AS old", "cells AS new")
    fingerprints_df = pairs_df.withColumns(
        {"before": fingerprint("old"), "after": fingerprint("new")}
    )
    diff_columns = {
        "full": paragraph_changes("old", "new"),
        "quick": fingerprint_changes("before", "after"),
    }
    return fingerprints_df.withColumns(diff_columns)


def test_sketch_decoding_recovers_exact_paragraph_changes(spark):
    rows = compare_pairs(spark, PAIRS).collect()
    for row in rows:
        old = paragraph_digests(row.old)
        new = paragraph_digests(row.new)
        assert (row.full.removed, row.full.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.full.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.before == row.after) == (old == new) and len(row.before) == len(
            rows[0].before
        )
        assert row.quick == (
            row.full if row.full.cells == SKETCH_ROWS * SKETCH_WIDTH else None
        )
    assert (
        rows[0].quick.likeness > 0.999
        and rows[1].quick.likeness == 2 / 3
        and rows[3].full.cells > 1000
    )


def test_diff_handles_null_fingerprints_and_empty_input(spark):
    null_fingerprint_df = compare_pairs(spark, [("a", "b")]).selectExpr(
        "before", "string(NULL) AS after"
    )
    assert (
        null_fingerprint_df.select(fingerprint_changes("before", "after")).first()[0]
        is None
    )
    assert compare_pairs(spark, []).collect() == []
