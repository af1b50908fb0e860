"""Tests for language identification: Kneser-Ney models, held-out accuracy and rejection."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows
from tillmark.llm.language_id import (
    LanguageIdentifier,
    LanguageModels,
    extract_char_ngrams,
    build_kneser_ney_tables,
)

ROWS = [
    (i, generate_text(i, 15 + i % 60, "abc"[i % 3] * 2), "abc"[i % 3] * 2)
    for i in range(10, 310)
]


def test_hash_table_probabilities_match_recursive_kneser_ney():
    text = re.sub("[^a-z]+", " ", generate_text(1, 200))
    ngrams, counted, _ = extract_char_ngrams(pa.array([generate_text(1, 200)]), 3)
    models = LanguageModels({"aa": build_kneser_ney_tables(ngrams[counted])}, 3)
    counts = {3: Counter(f"  {text}"[i : i + 3] for i in range(len(text)))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram):
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 3
        )
        if not (
            successor_counts := [
                count
                for other, count in ngram_counts.items()
                if other[:-1] == ngram[:-1]
            ]
        ):
            return reference_probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * reference_probability(ngram[1:])
        ) / sum(successor_counts)

    normalised_to_raw = {"then zq 漢 erha": "Then, zq 漢 erha", "a ": "1. a $$$"}
    expected = [
        -np.mean(
            [
                math.log2(reference_probability(f"  {sample}"[i : i + 3]))
                for i in range(len(sample))
            ]
        )
        for sample in normalised_to_raw
    ]
    assert models.bits_per_character(pa.array(normalised_to_raw.values()))[0][
        :, 0
    ] == pytest.approx(expected)
    all_continuations = np.column_stack(
        [np.full((0x110000, 2), [ord("t"), ord("h")]), np.arange(0x110000)]
    ).astype("u4")
    assert models.probabilities(all_continuations).sum() == pytest.approx(1)


def test_identifies_held_out_texts_and_rejects_only_unknown_languages(spark):
    mislabelled_rows = [
        (doc_id, text, lang if doc_id < 200 else "wrong") for doc_id, text, lang in ROWS
    ]
    extra_rows = [
        (500, "αβγ δεζ ηθι κλμ " * 9),
        (501, generate_text(1, 60) + generate_text(2, 25, "bb")),
        (502, "Ok?"),
    ]
    extra_rows.append(
        (
            503,
            generate_text(3, 60)
            + generate_text(4, 60, "bb")
            + generate_text(5, 60, "cc"),
        )
    )
    docs = documents(spark, mislabelled_rows + extra_rows + edge_case_rows())
    result = LanguageIdentifier(sample_bytes=30_000).identify(
        docs, learn_from=col("doc_id") < 200
    )
    predictions = {row.doc_id: row for row in result.collect()}
    for doc_id, _, lang in ROWS:
        assert (
            predictions[doc_id].lang_pred == lang
            and 0.5 < predictions[doc_id].score <= 1
            and not predictions[doc_id].rejected
        )
    assert predictions[500].rejected and predictions[500].lang_pred in (
        "aa",
        "bb",
        "cc",
    )
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].rejected)
        for doc_id in (501, 1011)
    ] == [("aa", False)] * 2
    assert not predictions[502].rejected and not predictions[503].rejected
    assert {
        doc_id
        for doc_id, row in predictions.items()
        if row[1:] == ("und", 0, None, True)
    } == {1000, 1001, 1002, 1007}


def test_language_ties_are_broken_alphabetically(spark):
    result = LanguageIdentifier().identify(
        documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    assert_same_rows(
        result.select("lang_pred", "score", "rejected"), [("yy", 0.5, False)] * 2
    )


def test_drop_rejected_preserves_duplicate_rows_null_ids_and_columns(spark):
    filtered_df = LanguageIdentifier().drop_rejected(
        documents(spark, duplicate_and_null_rows())
    )
    assert_same_rows(filtered_df, documents(spark, duplicate_and_null_rows()[:4]))


def test_identify_handles_unlabelled_and_empty_input(spark):
    result = LanguageIdentifier().identify(
        documents(spark, [(1, "words", None), (2, "1", "aa")])
    )
    assert_same_rows(
        result.drop("bits_per_char"), [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    )
    assert LanguageIdentifier().identify(documents(spark, [])).isEmpty()
