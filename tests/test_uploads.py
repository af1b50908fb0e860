"""Tests for validation, ingestion and bulk scoring of uploaded files."""

import csv
import io
import tracemalloc
from contextlib import suppress
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from tests import shop
from tests.support import assert_same_rows, collect_rows
from tests.uploads import FILES, SCORE_WORKBOOK, build_workbook
from tillmark.functions.rules import SEGMENTS, Thresholds
from tillmark.plans import segments, uploads
from tillmark.session import session_defaults
from tillmark.sources.decoding import UnreadableFileError, decode
from tillmark.sources.storage import Output
from tillmark.sources.tables import read_raw_table
from tillmark.sources.text_files import NO_CHECKSUM_OPTIONS, write_batches
from tillmark.sources.uploads import (
    RECORDS_PER_CHUNK,
    Uploads,
    iter_chunks,
    read_upload_folder,
)

VIP, LOYAL, AT_RISK, REGULAR = SEGMENTS


@pytest.fixture(scope="module")
def upload_dir(tmp_path_factory):
    return shop.write_tables(tmp_path_factory.mktemp("uploads"), upload_files=FILES)


def read_output_parts(output_dir, file_id):
    paths = sorted(output_dir.glob(f"scored_files/file_id={file_id}/*"))
    assert {path.suffix for path in paths} == {".csv"}
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in paths
    ]


def read_output_records(output_dir, file_id):
    [records] = read_output_parts(output_dir, file_id)
    return records


def to_csv_bytes(header, rows):
    csv.writer(buffer := io.StringIO()).writerows([header, *rows])
    return buffer.getvalue().encode()


def mock_remote_store(spark, local_dir):
    """Return a ViewFS URI for the directory that only Hadoop can open. Like a real store, it has no checksum files."""
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration()
    for key, value in {
        **NO_CHECKSUM_OPTIONS,
        "fs.viewfs.mounttable.uploads.link./shop": local_dir.as_uri(),
    }.items():
        hadoop_conf.set(key, value)
    root = spark._jvm.org.apache.hadoop.fs.Path("viewfs://uploads/shop")
    assert root.getFileSystem(hadoop_conf).exists(root)
    return root.toString()


def test_validation_reports_status_per_upload_and_quarantines_invalid_files(
    spark, upload_dir, tmp_path
):
    accepted = {1: (3, 5), 2: (3, 4), 3: (0, 3), 13: (3, 4), 14: (2, 4), 15: (2, 4)}
    expected = [(file_id, "ok", "", *shape) for file_id, shape in accepted.items()]
    expected += [
        (4, "missing_columns", "F,R", 1, 3),
        *((i, "unreadable", None, None, None) for i in range(5, 13)),
    ]
    assert_same_rows(
        uploads.validate_uploads(spark, upload_dir, output=tmp_path), expected
    )

    rejected = sorted(read_raw_table(spark, tmp_path, "rejected_files").collect())
    assert [row.file_bytes for row in rejected] == [data for *_, data in FILES[3:12]]
    assert [row.reason.split(":")[0] for row in rejected] == [
        "missing columns",
        "no content",
        "no header",
        "invalid UTF-8",
        "unclosed quote",
        "record 2 is longer than the header",
        "broken workbook",
        "broken workbook",
        "no header",
    ]


def test_corrupted_workbook_raises_or_decodes_unchanged():
    expected = list(decode("b.xlsx", SCORE_WORKBOOK))
    for offset in range(len(SCORE_WORKBOOK)):
        corrupted = bytearray(SCORE_WORKBOOK)
        corrupted[offset] ^= 0xFF
        with suppress(UnreadableFileError):
            assert list(decode("b.xlsx", bytes(corrupted))) == expected


def test_only_line_feed_terminates_a_record():
    records = decode("a.csv", b'R,Note\r\n4,a\rb\n3,"c\rd\r\n"\n2,e\r\r\n1,f\r')
    assert [record.fields[1] for record in records] == [
        "Note",
        "a\rb",
        "c\rd\r\n",
        "e\r",
        "f\r",
    ]
    with pytest.raises(UnreadableFileError, match="after a closing quote"):
        list(decode("a.csv", b'R\n"a"b\n'))


@pytest.mark.parametrize("name", ["far column.xlsx", "long.csv"])
def test_decoding_memory_is_bounded_by_one_chunk_of_non_empty_cells(name):
    num_rows = 20 * RECORDS_PER_CHUNK
    rows_xml = "".join(
        f'<row r="{row}"><c r="XFD{row}"><v>1</v></c></row>'
        for row in range(2, num_rows + 2)
    )
    data = (
        build_workbook(rows_xml)
        if name.endswith(".xlsx")
        else to_csv_bytes("ABCDEF", [["some text"] * 6] * num_rows)
    )
    tracemalloc.start()
    try:
        assert (
            sum(
                len(chunk["records"])
                for chunk in iter_chunks({"file_name": name, "file_bytes": data})
            )
            == num_rows
        )
        assert tracemalloc.get_traced_memory()[1] < 10 * 2**20
    finally:
        tracemalloc.stop()


def test_malformed_last_record_rejects_entire_multi_chunk_file():
    data = to_csv_bytes("RFM", [[1, 2, 3]] * 3 * RECORDS_PER_CHUNK) + b'"'
    [chunk] = iter_chunks({"file_name": "a.csv", "file_bytes": data})
    assert (chunk["problem"], chunk["records"]) == ("unclosed quote", [])


def test_workbook_ingestion_preserves_cell_position_type_and_text(
    spark, upload_dir, tmp_path
):
    expected = [
        (2, 1, 1, "R", 4.0, None),
        (2, 1, 2, "F", None, " 3 "),
        (2, 1, 4, "M", 4.0, None),
        (2, 3, 1, "R", 2.0, None),
        (2, 3, 2, "F", None, "crème\r"),
        (2, 3, 3, None, None, "TRUE"),
        (2, 3, 5, None, None, "beyond"),
        (12, 1, 28, None, 1000.0, None),
    ]
    assert_same_rows(
        uploads.ingest_workbooks(spark, upload_dir, output=tmp_path), expected
    )
    assert_same_rows(
        read_raw_table(spark, tmp_path, "broken_workbooks").select("file_id"),
        [(10,), (11,)],
    )


def test_purchase_ingestion_casts_types_and_is_idempotent(spark, upload_dir, tmp_path):
    for _ in range(2):
        lines = uploads.ingest_purchase_files(spark, upload_dir, output=tmp_path)
    assert_same_rows(
        lines,
        [
            (14, 1, 9_000_000_000, date(2024, 2, 29), 7, 2, 0),
            (14, 2, None, None, None, None, 3),
        ],
    )


def test_catalogue_ingestion_preserves_text_fields(spark, upload_dir):
    expected = [
        (15, 1, 1, '9" tray, big', Decimal("2.66"), "Café "),
        (15, 2, None, None, None, None),
    ]
    assert_same_rows(uploads.ingest_catalogue_files(spark, upload_dir), expected)


def test_score_files_are_classified_and_written_back(spark, upload_dir, tmp_path):
    expected = [
        (1, 1, 3.0, 3.0, 4.0, VIP),
        (1, 2, 2.0, 1.0, 1.0, AT_RISK),
        (1, 3, None, None, None, REGULAR),
        (2, 1, 4.0, 3.0, 4.0, VIP),
        (2, 2, None, None, None, REGULAR),
        (2, 3, 2.0, None, None, REGULAR),
    ]
    assert_same_rows(
        uploads.bulk_score_files(spark, upload_dir, output=tmp_path), expected
    )
    assert read_output_records(tmp_path, 1) == [
        ["M", "Segment", "R", "F", "R"],
        ["4", VIP, "3", "3", "1"],
        ["1", AT_RISK, "2", "1e0", ""],
        ["NaN", REGULAR, "", "", ""],
    ]
    assert read_output_records(tmp_path, 2) == [
        ["R", "F", "", "M", "", "Segment"],
        ["4", " 3 ", "", "4.0", "", VIP],
        ["", "", "", "", "", REGULAR],
        ["2", "crème\r", "TRUE", "", "beyond", REGULAR],
    ]
    assert read_output_records(tmp_path, 3) == [["R", "F", "M", "Segment"]]
    assert read_raw_table(spark, tmp_path, "rejected_files").count() == 9


def test_value_files_are_classified_with_given_thresholds(spark, upload_dir, tmp_path):
    scored = uploads.bulk_value_files(spark, upload_dir, output=tmp_path)
    expected = [
        (13, 1, 45.0, 10.0, 3000.0, VIP),
        (13, 2, 300.0, 1.0, -5.0, AT_RISK),
        (13, 3, None, 9.0, 1.0, REGULAR),
    ]
    assert_same_rows(scored, expected)
    uploads.bulk_value_files(
        spark, upload_dir, output=tmp_path, thresholds=Thresholds(100, 11, 1)
    )
    notes_and_segments = [
        (record[0], record[-1]) for record in read_output_records(tmp_path, 13)
    ]
    assert notes_and_segments == [
        ("Note", "Segment"),
        ("two\r\nlines", LOYAL),
        (" x ", REGULAR),
        ("", REGULAR),
    ]


def test_large_file_preserves_all_records_in_order(spark, tmp_path):
    rows = [[str(i), "3", "3", str(i % 5)] for i in range(30 * RECORDS_PER_CHUNK + 1)]
    upload = (1, "scores", "big.csv", shop.NOON, to_csv_bytes(["Ref", *"RFM"], rows))
    data_dir = shop.write_tables(tmp_path, upload_files=[upload])
    scored = uploads.bulk_score_files(spark, data_dir, output=tmp_path / "out")
    assert scored.where("m = (row_no - 1) % 5").select(
        "row_no"
    ).distinct().count() == len(rows)
    parts = read_output_parts(tmp_path / "out", 1)
    assert [part[0] for part in parts] == [["Ref", *"RFM", "Segment"]] * 2
    assert [record[:-1] for part in parts for record in part[1:]] == rows


def test_uploads_in_single_row_group_are_balanced_across_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files = [
        (i, "scores", "a.csv", shop.NOON, to_csv_bytes("RFM", [[i + 3, 3, 4]]))
        for i in range(50 * cores)
    ]
    data_dir = shop.write_tables(tmp_path, upload_files=files)
    split_bytes = (tmp_path / "upload_files.parquet").stat().st_size // cores
    with session_defaults(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        scored = uploads.bulk_score_files(spark, data_dir, output=tmp_path / "out")
        assert_same_rows(scored, [(i, 1, i + 3.0, 3.0, 4.0, VIP) for i, *_ in files])
        files_per_task = dict(
            collect_rows(
                scored.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        )
    assert max(files_per_task.values()) <= 2 * len(files) / cores


def test_tasks_write_value_files_to_final_paths_and_rerun_removes_stale_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Output,
        "_name_as_csv",
        lambda *_: pytest.fail("files are renamed outside the tasks"),
    )
    header, output = ["Recency", "Frequency", "Monetary"], tmp_path / "café 100% #1"
    for ids in (range(40), range(-5, 20)):
        files = [
            (i, "raw_values", "a.csv", shop.NOON, to_csv_bytes(header, [[i, 10, 3000]]))
            for i in ids
        ]
        uploads.bulk_value_files(
            spark,
            shop.write_tables(tmp_path / str(len(ids)), upload_files=files),
            output=output,
        )
        assert {path.name for path in output.glob("scored_files/*")} == {
            "_SUCCESS",
            *(f"file_id={i}" for i in ids),
        }
        assert all(
            read_output_records(output, i)
            == [[*header, "Segment"], [str(i), "10", "3000", VIP]]
            for i in ids
        )


@pytest.mark.parametrize("on_disk", [True, False])
def test_score_files_are_written_as_ordered_parts_on_local_and_remote_storage(
    spark, tmp_path, monkeypatch, on_disk
):
    monkeypatch.setattr("tillmark.operators.records.RECORDS_PER_PART", 2)
    if on_disk:
        monkeypatch.setattr(
            Output,
            "_name_as_csv",
            lambda *_: pytest.fail("files are renamed outside the tasks"),
        )
    rows = [[str(i), "3", "3", "4"] for i in range(23)]
    files = [
        (file_id, "scores", "a.csv", shop.NOON, to_csv_bytes(["Ref", *"RFM"], rows))
        for file_id in (7, None)
    ]
    data_dir = shop.write_tables(tmp_path, upload_files=files)
    uploads.bulk_score_files(
        spark,
        data_dir,
        output=f"{tmp_path if on_disk else mock_remote_store(spark, tmp_path)}/out",
    )
    for file_id in (7, "__HIVE_DEFAULT_PARTITION__"):
        parts = read_output_parts(tmp_path / "out", file_id)
        assert [part[0] for part in parts] == [["Ref", *"RFM", "Segment"]] * 12
        assert [record for part in parts for record in part[1:]] == [
            [*row, VIP] for row in rows
        ]


def test_retried_or_cancelled_task_leaves_one_complete_file(tmp_path):
    batch = pa.record_batch(
        {"file": ["a/b.csv"] * 2, "line": [b"R\n", b"4\n"], "is_last": [False, True]}
    )
    for _ in range(2):
        write_batches(str(tmp_path), [batch[:1], batch[1:]])
    with pytest.raises(OSError, match="ended early"):
        write_batches(str(tmp_path), [batch[:1]])
    assert {path.name: path.read_bytes() for path in tmp_path.glob("a/*")} == {
        "b.csv": b"R\n4\n"
    }


def test_uploaded_and_stored_purchases_produce_same_segments(spark, shop_dir, tmp_path):
    lines = [line[:4] for line in shop.purchase_lines()]
    header = ["Member_number", "Date", "productId", "items"]
    parts = [
        to_csv_bytes(header, lines[::2]),
        to_csv_bytes(header[::-1], [line[::-1] for line in lines[1::2]]),
    ]
    data_dir = shop.write_tables(
        tmp_path,
        upload_files=[(i, "purchases", "x.csv", shop.NOON, parts[i]) for i in (0, 1)],
    )
    assert_same_rows(
        uploads.uploaded_member_segments(spark, data_dir),
        segments.rule_dashboard(spark, shop_dir),
    )


def test_uploads_can_be_read_from_a_directory(spark, tmp_path):
    for _, _, name, _, data in FILES[:4]:
        (tmp_path / name).write_bytes(data)
    with Uploads(read_upload_folder(spark, str(tmp_path), "scores")) as files:
        statuses = dict(collect_rows(files.files().select("file_name", "status")))
    assert statuses == {
        "a.csv": "ok",
        "b.xlsx": "ok",
        "header only.csv": "ok",
        "padded.csv": "missing_columns",
    }


def test_output_row_counts_match_accepted_sample_uploads(spark, sample_dir):
    jobs = [uploads.ingest_purchase_files, uploads.ingest_catalogue_files]
    jobs += [uploads.bulk_score_files, uploads.bulk_value_files]
    output_counts = [
        row
        for job in jobs
        for row in collect_rows(job(spark, sample_dir).groupBy("file_id").count())
    ]
    accepted = uploads.validate_uploads(spark, sample_dir).where(
        "status = 'ok' AND data_rows > 0"
    )
    assert_same_rows(accepted.select("file_id", "data_rows"), output_counts)
