"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.frames import create_small_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or".split(),
    "bb": "é ou eau le tion è que ai oi ré elle aux vi ê".split(),
    "cc": "ка ро ни ст во ли ме да по ту жи бы".split(),
}

# Column names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = """key KEY_ listed copies size kept class_id keep_id group_size recipe chunks length start offset ids
    sequence_id score held_out label rejected place version spans tile bucket side load mass node digest payload
    record_type row item _shard _salt _root count""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text of synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words)


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    df = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.repartition(partitions).selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with null, empty, blank, duplicate and very long texts, each with a unique ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "Tie",
        "Tie",
        "tie ",
        "12 345 !?",
        "nul\x00byte no break é İ 漢字 😀 <|endoftext|>",
        "z" * 30_000,
        "ab " * 20_000,
        generate_text(99, 60_000),
    ]
    return list(enumerate(texts, first_id))


def duplicate_and_null_rows() -> list[tuple]:
    """Return two identical rows, plus rows with nulls in some or all columns."""
    duplicate_row = (7, generate_text(7, 80), "aa", "web")
    return [
        duplicate_row,
        duplicate_row,
        (None, generate_text(8, 80), "aa", None),
        (9, generate_text(9, 80), None, "web"),
        (None, None, None, None),
    ]
