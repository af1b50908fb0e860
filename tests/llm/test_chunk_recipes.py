"""Tests for exact deduplication using chunk recipes (each document's ordered list of chunk IDs)."""

from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tillmark.llm.chunk_recipes import (
    build_chunk_store,
    deduplicate_texts,
    find_exact_duplicates,
    with_recipes,
    find_collision_free_id_bytes,
    with_chunks,
)
from tillmark.llm.documents import select_texts

ROWS = (
    [(i, generate_text(i % 60, 900)) for i in range(90)]
    + [(90, "a.b."), (91, "b.a."), (92, "a.b.\n")]
    + edge_case_rows()
)


def reference_exact_duplicates(rows):
    groups = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for _, text in rows
    ]
    return [
        (doc_id, max(group), len(group), doc_id == max(group))
        for (doc_id, _), group in zip(rows, groups)
    ]


def test_exact_duplicates_match_reference_without_python_udfs(spark):
    docs = documents(spark, ROWS)
    assert_same_rows(find_exact_duplicates(docs), reference_exact_duplicates(ROWS))
    plan = get_physical_plan(
        with_recipes(with_chunks(spark.range(1).selectExpr("string(id) AS text")), 12)
    )
    assert "Python" not in plan and plan.count("regexp_extract_all") == 1


def test_chunk_ids_are_widened_on_hash_collision(spark):
    docs = documents(spark, ROWS)
    assert find_collision_free_id_bytes(with_chunks(select_texts(docs)), 1) > 1
    assert_same_rows(
        find_exact_duplicates(docs, id_bytes=1), reference_exact_duplicates(ROWS)
    )


def test_recipes_reconstruct_texts_and_keep_trailing_chunks_after_insertion(spark):
    rows = [*ROWS, (-1, "An opening. " + generate_text(0, 900))]
    chunked_df = with_chunks(select_texts(documents(spark, rows)))
    chunk_store = dict(collect_rows(build_chunk_store(chunked_df, 12)))
    recipes = dict(collect_rows(with_recipes(chunked_df, 12)))
    reconstructed = {
        doc_id: b"".join(map(chunk_store.get, recipe)).decode()
        for doc_id, recipe in recipes.items()
    }
    assert reconstructed == {doc_id: text or "" for doc_id, text in rows}
    assert len(recipes[0]) > 3 and recipes[-1][-3:] == recipes[0][-3:]


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    docs = spark.range(2).select(
        col("id").alias("doc_id"), expr("string(if(id = 0, X'61FF', X'61FE')) AS text")
    )
    assert find_exact_duplicates(docs).where("kept").count() == 2


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [*duplicate_and_null_rows(), (None, generate_text(9, 80))])
    expected = (
        [(7, 7, 2, True)] * 2
        + [(None, None, 1, True)] * 2
        + [(9, 9, 2, True), (None, 9, 2, False)]
    )
    assert_same_rows(find_exact_duplicates(docs), expected)
    deduplicated_df = deduplicate_texts(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, documents(spark, duplicate_and_null_rows()[1:]))


def test_deduplication_handles_empty_input(spark):
    assert deduplicate_texts(documents(spark, [])).isEmpty()
