"""Tests for the corpus jobs on sample tables, plus end-to-end pipeline tests."""

import zlib
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    duplicate_and_null_rows,
)
from tests.support import assert_matches_sql
from tillmark import cli
from tillmark.llm import jobs, jobs_sql
from tillmark.session import run_concurrently
from tillmark.sources.tables import read_raw_table


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, jobs_sql.EXACT_COPIES),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["copies", "pages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


def test_all_jobs_run_via_cli_and_output_one_row_per_input_row(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    docs = documents(spark, duplicate_and_null_rows() + edge_case_rows()[:9])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def run_job_and_count_ids(name):
        cli.main([name, str(tmp_path), "--save", f"{tmp_path}/{name}"], jobs.JOBS)
        return Counter(
            row[0] for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        )

    id_counts = run_concurrently(
        spark, *(partial(run_job_and_count_ids, name) for name in jobs.JOBS)
    )
    assert id_counts == [Counter(row.doc_id for row in docs.collect())] * 10


def test_language_id_is_accurate_on_held_out_split(spark, sample_dir):
    docs = read_raw_table(spark, sample_dir, "documents")
    rows = jobs.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 100)) for i in range(100, 160)]
    injected_rows = [
        (200, generate_text(100, 100)),
        (201, replace_words(generate_text(101, 100), 1, 0)),
        (202, "αβγ δεζ ηθι " * 20),
    ]
    documents(
        spark, clean_rows + injected_rows + duplicate_and_null_rows() + edge_case_rows()
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert {doc_id for doc_id in copy_counts if (doc_id or 0) < 1000} == {
        None,
        7,
        9,
        *range(101, 160),
        200,
    }
    assert (
        set(copy_counts.values()) == {1, 2}
        and 1011 in copy_counts
        and not {1000, 1001, 1002, 1004} & set(copy_counts)
    )
    assert all(
        zlib.crc32(piece.ids) == piece.ids_crc32 and piece.offset + piece.length <= 4096
        for piece in pieces
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
