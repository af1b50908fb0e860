"""Tests for WARC round trips, indexing and range reads, using synthetic pages."""

import gzip
import re

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_same_rows
from tillmark.frames import create_small_df
from tillmark.llm.warc import coalesce_ranges, read_pages, read_records, write_archive

PAGES = [
    *((i, f"http://example.com/{i}", generate_text(i, 200)) for i in range(20, 60)),
    (3, "http://example.com/late", "x" * 100),
    (2, "http://example.com/first", "x" * 100),
    (2, "http://example.com/first", "x" * 100),
    (None, "http://example.com/nameless", "x" * 100),
    (4, "http://example.com/short", "y" * 99),
    (5, "http://example.com/short", "y" * 99),
    (6, None, None),
    (7, "", ""),
    (
        8,
        "http://example.com/é \r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n\x00 😀" + generate_text(1, 100_000),
    ),
]


def pages(spark, rows):
    df = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)
    return df.selectExpr("*", *(f"1 AS `{name}`" for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "with space"
    return (
        write_archive(pages(spark, PAGES), str(archive_dir), file_bytes=8000),
        archive_dir,
    )


def test_round_trip_preserves_pages_and_only_long_duplicates_become_revisits(archive):
    index_df, archive_dir = archive
    assert_same_rows(
        read_pages(index_df, str(archive_dir)).drop("url"),
        [(page_id, html or "") for page_id, _, html in PAGES],
    )
    records_df = read_records(index_df, str(archive_dir))
    revisits_df = records_df.where("record_type != 'response'")
    assert_same_rows(
        revisits_df.select("page_id", "refers_to", "payload"), [(3, 2, None)]
    )
    expected_urls = [
        ("about:blank",),
        ("about:blank",),
        ("http://example.com/%C3%A9%20%0D%0AWARC-Type:%20x",),
    ]
    assert_same_rows(
        records_df.where("page_id IN (6, 7, 8)").select("url"), expected_urls
    )


def test_revisit_resolves_when_its_response_is_filtered_out_of_index(archive):
    index_df, archive_dir = archive
    assert_same_rows(
        read_pages(
            index_df.where("url LIKE '%late' OR page_id = 30"), str(archive_dir)
        ),
        [PAGES[10], PAGES[40]],
    )


def test_files_are_standard_warc_and_revisits_reference_a_response(archive):
    headers = []
    for file in (files := list(archive[1].glob("*.warc.gz"))):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    assert len(files) > 2 and len(headers) == len(PAGES) + len(files)
    referenced_ids = {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    }
    assert referenced_ids == {
        header["WARC-Record-ID"]
        for header in headers
        if header.get("WARC-Page-ID") == "2"
    }


def test_nearby_ranges_are_coalesced_up_to_max_bytes():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    assert [
        len(group) for group in coalesce_ranges(entries, max_gap=5, max_bytes=40)
    ] == [3, 4, 1]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    index_df = write_archive(pages(spark, PAGES[:6]), str(tmp_path))
    entry_to_corrupt = index_df.where("page_id = 22").first()
    with open(tmp_path / entry_to_corrupt.file, "r+b") as file:
        file.seek(entry_to_corrupt.offset + 50)
        file.write(b"damage made up for the test")
    assert read_records(index_df.where("page_id != 22"), str(tmp_path)).count() == 5
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert read_pages(
        write_archive(pages(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()
