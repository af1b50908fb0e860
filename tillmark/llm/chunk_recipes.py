"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on content, so a shared passage produces the same chunks regardless of its position.
Distinct chunks are shuffled once to check for chunk ID collisions. Each text is then represented by its recipe,
the ordered list of its chunk IDs, and equal recipes guarantee equal texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    decode,
    encode,
    explode_outer,
    expr,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    substring,
    transform,
    unhex,
    when,
)

from tillmark.llm.documents import (
    select_one_row_per_key,
    row_key,
    select_texts,
    anti_join_keys,
)
from tillmark.llm.groups import with_group_totals
from tillmark.sources.storage import materialize

SENTENCES_PER_CHUNK = 16
ID_BYTES = 12

# Match through the next full stop or newline, up to a maximum of 1,024 bytes.
_SENTENCE_PATTERN = r"(?s)[^\n.]{0,1023}."
_DIGEST_BYTES = 32


def with_chunks(
    texts: DataFrame, sentences_per_chunk: int = SENTENCES_PER_CHUNK
) -> DataFrame:
    """Replace `text` with `chunks` that concatenate to its bytes. Sentence hashes determine the boundaries."""
    # Latin-1 maps every byte to a character, so splitting is lossless even for invalid UTF-8.
    latin1_text = decode(col("text").cast("binary"), "ISO-8859-1")
    sentences = col("_sentences")
    boundaries = col("_cuts")

    def get_boundary(sentence: Column, index: Column) -> Column:
        is_boundary = pmod(F.hash(sentence), sentences_per_chunk) == 0
        return when(is_boundary | (index + 1 == size(sentences)), index + 1)

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get(boundaries, index - 1), lit(0))
        return encode(
            array_join(F.slice(sentences, start + 1, end - start), ""), "ISO-8859-1"
        )

    return (
        texts.withColumn(
            "_sentences", regexp_extract_all(latin1_text, lit(_SENTENCE_PATTERN), 0)
        )
        .withColumn("_cuts", array_compact(transform(sentences, get_boundary)))
        .withColumn("chunks", transform(boundaries, build_chunk))
        .drop("text", "_sentences", "_cuts")
    )


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return substring(unhex(sha2(chunk, 256)), 1, id_bytes)


def build_chunk_store(chunked: DataFrame, id_bytes: int) -> DataFrame:
    """Return each distinct `chunk` with its `chunk_id`. Chunks are deduplicated map-side before the shuffle."""
    distinct_chunks = (
        chunked.select(explode_outer("chunks").alias("chunk")).dropna().distinct()
    )
    return distinct_chunks.select(
        _chunk_id(col("chunk"), id_bytes).alias("chunk_id"), "chunk"
    )


def find_collision_free_id_bytes(chunked: DataFrame, id_bytes: int = ID_BYTES) -> int:
    """Return a collision-free chunk ID width, starting at `id_bytes` and doubling as needed."""
    while (
        not build_chunk_store(chunked, id_bytes)
        .groupBy("chunk_id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        if id_bytes >= _DIGEST_BYTES:
            raise RuntimeError("two different chunks have the same SHA-256 digest")
        id_bytes = min(2 * id_bytes, _DIGEST_BYTES)
    return id_bytes


def with_recipes(chunked: DataFrame, id_bytes: int) -> DataFrame:
    """Replace `chunks` with `recipe`, the ordered list of chunk IDs."""
    chunk_ids = transform("chunks", lambda chunk: _chunk_id(chunk, id_bytes))
    return chunked.withColumn("recipe", chunk_ids).drop("chunks")


def find_exact_duplicates(
    docs: DataFrame, id_bytes: int = ID_BYTES, **extra_cols: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `extra_cols` expressions for each input row.

    Texts of any length are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    largest `doc_id`; a null ID is kept only if the group has no other. Duplicate rows each count towards
    `group_size` and get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    chunked = with_chunks(select_texts(docs, **extra_cols))
    recipes = materialize(
        with_recipes(chunked, find_collision_free_id_bytes(chunked, id_bytes))
    )
    grouped = with_group_totals(
        recipes,
        "recipe",
        ["doc_id"],
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    return grouped.select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id AS kept"),
        *extra_cols
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, as chosen by `find_exact_duplicates`, preserving all columns."""
    duplicates = materialize(
        find_exact_duplicates(docs, key=row_key())
        .where("group_size > 1")
        .select("key", "kept")
    )
    canonical_docs = select_one_row_per_key(
        docs, row_key(), duplicates.where("kept").select("key")
    )
    return anti_join_keys(docs, row_key(), duplicates.select("key")).union(
        canonical_docs
    )
