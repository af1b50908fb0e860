"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import random
import time
from datetime import date
from functools import partial
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, to_date

from tests import brute_force, shop
from tests.support import assert_same_rows, collect_rows
from tests.uploads import FILES
from tillmark.functions.rules import DEFAULT_THRESHOLDS, score_segment
from tillmark.models.store import load_clustering
from tillmark.plans import features, prediction, scores
from tillmark.sources.storage import Output
from tillmark.sources.tables import Inbox, read_raw_table, read_table
from tillmark.streaming import jobs
from tillmark.streaming.customers import update_centres_online
from tillmark.streaming.purchases import maintain_member_totals

MAX_INFLUENCE = 4.0


@pytest.fixture
def stop_and_resume(spark, shop_dir, tmp_path):
    """Run a job on three shuffled micro-batches, simulating a crash between writing and committing the second."""

    def run(job, table, rows):
        rows = random.Random(0).sample(rows, len(rows))
        options = {
            "output": tmp_path / "out",
            "inbox": Inbox(str(tmp_path / "inbox"), files_per_batch=1),
        }
        for batch_id in (0, 1):
            shop.write_table(
                tmp_path / "inbox" / f"{batch_id}.parquet", table, rows[batch_id::3]
            )
        job(spark, shop_dir, **options)
        # Without its commit file, Spark treats the micro-batch as incomplete and replays it.
        commit_files = list(tmp_path.glob("out/*.checkpoint/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        shop.write_table(
            late_file := tmp_path / "inbox" / "2.parquet", table, rows[2::3]
        )
        os.utime(late_file, (10**9, 10**9))
        return job(spark, shop_dir, **options)

    return run


def test_member_totals(spark, shop_dir, stop_and_resume):
    totals = stop_and_resume(
        jobs.stream_member_totals, "purchase_lines", shop.purchase_lines()
    )
    lines = features.enrich_lines(spark, shop_dir)
    last_dates = lines.groupBy("member_number").agg(
        F.max("purchase_date").alias("last_date")
    )
    expected = features.customer_features(spark, shop_dir).join(
        last_dates, "member_number"
    )
    assert_same_rows(totals, expected.select(totals.columns))


def test_running_service_processes_new_files_and_preserves_session_config(
    spark, shop_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    original_conf = spark.conf.getAll
    inbox.mkdir()
    lines = Inbox(str(inbox)).read(spark, shop_dir, "purchase_lines")
    service = maintain_member_totals(
        lines, read_table(spark, shop_dir, "products"), Output(spark, tmp_path / "out")
    )
    query = service.start(processingTime="100 milliseconds")
    try:
        for num_files, day in enumerate(["2025-05-01", "2025-01-01"], start=1):
            shop.write_table(
                staged_file := tmp_path / "draft.parquet",
                "purchase_lines",
                [(1, day, 31, 1, shop.NOON)],
            )
            staged_file.rename(inbox / f"{num_files}.parquet")
            deadline = time.monotonic() + 120
            while (
                not any(tmp_path.glob(f"out/*.checkpoint/commits/{num_files - 1}"))
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            assert collect_rows(service.result()) == [
                (1, date(2025, 5, 1), num_files, 250 * num_files, 0)
            ]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_monthly_spend_includes_new_members(spark, shop_dir, stop_and_resume):
    new_member_line = (77, "2031-01-01", 31, 2, shop.NOON)
    spend = stop_and_resume(
        jobs.stream_monthly_spend,
        "purchase_lines",
        [*shop.purchase_lines(), new_member_line],
    )
    lines = features.enrich_lines(spark, shop_dir).join(
        scores.rfm_scores(spark, shop_dir), "member_number"
    )
    expected = lines.groupBy("year_month", "tier").agg(
        F.count("*"), coalesce(F.sum("amount"), lit(0))
    )
    assert_same_rows(spend, [*collect_rows(expected), ("2031-01", None, 1, 500)])


def test_score_requests_are_processed_exactly_once(spark, shop_dir, stop_and_resume):
    requests = shop.tables()["score_requests"]
    responses = stop_and_resume(
        jobs.stream_score_segments, "score_requests", requests + requests[5:6] * 200
    )
    expected = (
        read_table(spark, shop_dir, "score_requests")
        .distinct()
        .withColumn("segment", score_segment())
    )
    assert_same_rows(responses, expected.select(responses.columns))


def test_value_requests_are_counted_exactly_once(spark, shop_dir, stop_and_resume):
    counts = stop_and_resume(
        jobs.stream_value_segment_counts,
        "value_requests",
        shop.tables()["value_requests"],
    )
    requests = read_table(spark, shop_dir, "value_requests").distinct()
    expected = requests.groupBy(
        to_date("requested_at"), DEFAULT_THRESHOLDS.segment()
    ).agg(
        F.count("*"),
        expr("count_if(nanvl(recency + frequency + monetary, NULL) IS NULL)"),
    )
    assert_same_rows(counts, expected)


def test_new_customers_get_recommendations_exactly_once(
    spark, shop_dir, stop_and_resume
):
    actual = stop_and_resume(
        jobs.stream_predict_kmeans, "new_customers", shop.tables()["new_customers"]
    )
    recommendations = dict(shop.tables()["cluster_playbook"])
    predictions = (
        prediction.predict_kmeans(spark, shop_dir).where("method = 'KMeans'").collect()
    )
    assert_same_rows(
        actual,
        [
            (row.prospect_id, row.cluster, recommendations.get(row.cluster))
            for row in predictions
        ],
    )


def test_stream_reads_source_table_when_no_inbox_is_given(spark, shop_dir):
    assert jobs.stream_predict_kmeans(spark, shop_dir).count() == len(
        shop.tables()["new_customers"]
    )


def test_uploads_are_processed_or_quarantined_exactly_once(
    spark, stop_and_resume, tmp_path
):
    audit_log = stop_and_resume(
        jobs.stream_upload_inbox, "upload_files", [*FILES, (16, *FILES[0][1:])]
    )
    accepted = {
        1: (1, 0, 1, 1),
        2: (1, 0, 0, 2),
        3: (0, 0, 0, 0),
        13: (1, 0, 1, 1),
        16: (1, 0, 1, 1),
    }
    expected = [(file_id, "ok", *counts) for file_id, counts in accepted.items()]
    expected += [
        (i, "missing_columns" if i == 4 else "unreadable", 0, 0, 0, 0)
        for i in range(4, 13)
    ]
    assert_same_rows(audit_log, expected)
    assert read_raw_table(spark, tmp_path / "out", "scored_records").count() == 12
    assert read_raw_table(spark, tmp_path / "out", "quarantine").count() == 9


def test_kmeans_refresh_processes_valid_customers_exactly_once(
    spark, shop_dir, stop_and_resume
):
    refresh = partial(jobs.stream_kmeans_refresh, max_pull=MAX_INFLUENCE)
    centres = stop_and_resume(refresh, "new_customers", shop.tables()["new_customers"])
    valid_count = prediction.predict_gmm(spark, shop_dir).dropna().count()
    assert collect_rows(
        centres.selectExpr("count(*)", "sum(customers)", "max(drift) < 1")
    ) == [(4, valid_count, True)]


@pytest.mark.parametrize("clipping", [{"max_pull": MAX_INFLUENCE}, {}])
def test_centres_track_drift_and_clip_outliers_only_when_enabled(
    spark, shop_dir, tmp_path, clipping
):
    model = load_clustering(spark, shop_dir, "KMeans")
    means = np.array(model.scaler.means)
    deviations = np.array(model.scaler.deviations)
    targets = np.rint((model.centres + 0.2) * deviations + means).astype(int)
    batch = [*targets.tolist() * 40, [5, 5, 10**9, 5]]
    prospect_ids = count()
    for batch_id in range(3):
        rows = [
            (next(prospect_ids), shop.NOON, *values)
            for values in [*batch, [None, 1, 1, 1]]
        ]
        shop.write_table(
            tmp_path / "inbox" / f"{batch_id}.parquet", "new_customers", rows
        )
    stream = Inbox(str(tmp_path / "inbox"), 1).read(spark, shop_dir, "new_customers")
    service = update_centres_online(
        stream,
        model,
        Output(spark, tmp_path),
        half_life=len(batch),
        prior_weight=20,
        **clipping,
    )
    service.start(availableNow=True).awaitTermination()

    points = (np.array(batch) - means) / deviations
    centres = model.centres.copy()
    weights = np.full(4, 20.0)
    for _ in range(3):
        labels = brute_force.pairwise_distances(points, centres).argmin(axis=1)
        weights = weights / 2 + np.bincount(labels)
        offsets = points - centres[labels]
        if clipping:
            offsets *= MAX_INFLUENCE / np.maximum(
                np.linalg.norm(offsets, axis=1, keepdims=True), MAX_INFLUENCE
            )
        np.add.at(centres, labels, offsets / weights[labels, None])
    assert load_clustering(spark, tmp_path, "KMeans").centres == pytest.approx(centres)
    assert (np.abs(centres - (targets - means) / deviations).max() < 0.12) == bool(
        clipping
    )
    assert collect_rows(service.result().selectExpr("sum(clipped)")) == [
        (3 if clipping else 0,)
    ]
