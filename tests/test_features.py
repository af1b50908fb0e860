"""Tests for member features, input validation and the underlying joins."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests import shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tillmark.frames import MissingColumnsError, create_small_df
from tillmark.operators import joins
from tillmark.operators.features import member_features, build_rfm_snapshot
from tillmark.operators.histograms import compute_histograms
from tillmark.plans import (
    features,
    features_sql,
    prediction,
    prediction_sql,
    scores,
    scores_sql,
)

CATALOGUE = [
    (1, "a", Decimal("7.80"), "Fresh"),
    (2, "b", Decimal("1.80"), "Dairy"),
    (3, "c", Decimal(3), "Fresh"),
]


def write_input_tables(path, lines, catalogue=CATALOGUE):
    return shop.write_tables(
        path, purchase_lines=[(*line, shop.NOON) for line in lines], products=catalogue
    )


def test_customer_features_handle_duplicates_nulls_and_unknown_products(
    spark, tmp_path
):
    lines = [
        (1, "2015-01-01", 1, 2),
        (1, "2015-01-01", 1, 2),
        (1, "2015-03-15", 2, 1),
        (2, "2015-03-31", 3, 4),
        (2, "2015-02-10", 999, 1),
        (3, "2015-03-01", 999, 5),
        (4, "2015-03-21", None, 1),
        (5, None, 2, 3),
        (None, "2015-04-10", 2, 1),
    ]
    expected = [
        (1, 26, 3, "33.00", 2),
        (2, 10, 2, "12.00", 1),
        (3, 40, 1, "0.00", 0),
        (4, 20, 0, "0.00", 0),
    ]
    actual_df = features.customer_features(spark, write_input_tables(tmp_path, lines))
    assert_same_rows(
        actual_df.withColumn("monetary", expr("string(monetary)")),
        [*expected, (5, 40, 1, "5.40", 1)],
    )


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [(None, "2024-01-01", 1, 1)],
        [(1, "junk", 1, 1), (2, None, 2, 1), (None, "2024-01-01", 1, 1)],
        [(1, "0001-01-01", 1, 1), (2, "9999-12-31", 2, 2**31 - 1)],
    ],
    ids=["no lines", "no members", "no dated member", "extreme dates"],
)
@pytest.mark.parametrize(
    "name", ["customer_features", "scale_sample", "feature_histograms"]
)
def test_degenerate_inputs(spark, tmp_path, lines, name):
    data_dir = write_input_tables(tmp_path, lines)
    assert_matches_sql(
        getattr(features, name)(spark, data_dir),
        getattr(features_sql, name.upper()),
        data_dir,
    )


@pytest.mark.parametrize("categories", [0, 64, 65, 256, 257, 400])
def test_diversity_is_exact_for_any_number_of_categories(spark, tmp_path, categories):
    catalogue = [(i, None, Decimal(1), f"kind {i}") for i in range(categories)]
    catalogue += [
        (i, None, Decimal(2), f"kind {categories - 1 - i}")
        for i in range(0, categories, 7)
    ]
    catalogue += [(3, None, None, None)] * bool(categories)
    lines = [
        (member, "2024-01-01", i, 1)
        for member in (1, 2, 5)
        for i in range(0, 402, member)
    ]
    data_dir = write_input_tables(tmp_path, lines, catalogue)
    assert_matches_sql(
        features.customer_features(spark, data_dir),
        features_sql.CUSTOMER_FEATURES,
        data_dir,
    )


def test_missing_columns_are_reported_before_execution(spark):
    lines_df = spark.range(1).selectExpr(
        "id AS Member_Number",
        "raise_error('read') AS purchase_date",
        "id AS product_id",
    )
    with pytest.raises(MissingColumnsError, match="member_number, item_count"):
        member_features(lines_df, spark.range(1))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            features.features_uploaded_catalogue,
            features_sql.FEATURES_UPLOADED_CATALOGUE,
        ),
        (prediction.label_lines, prediction_sql.LABEL_LINES),
        (scores.rfm_scores_by_category, scores_sql.RFM_SCORES_BY_CATEGORY),
    ],
    ids=["catalogue", "labels", "group edges"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, shop_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(job(spark, shop_dir), sql, shop_dir)


def test_large_lookup_join_avoids_broadcast_and_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(0, 60_000, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = session.range(60_000).selectExpr("int(id) AS key", "id * 2 AS twice")
    joined_df = joins.lookup_join(facts_df, lookup_df, "key")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert joined_df.where("twice <=> key * 2").count() == joined_df.count() == 60_000
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1.3 * 60_000 / 8


def test_hot_key_detection_does_not_recompute_orders_join_with_broadcast_disabled(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df_class = type(spark.range(0))
    captured_plans = []
    original_freq_items = df_class.freqItems

    def spy_freq_items(df, *args):
        captured_plans.append(get_physical_plan(df))
        return original_freq_items(df, *args)

    monkeypatch.setattr(df_class, "freqItems", spy_freq_items)
    assert_matches_sql(
        scores.order_tier_report(spark, shop_dir),
        scores_sql.ORDER_TIER_REPORT,
        shop_dir,
    )
    assert len(captured_plans) == 1 and "Join" not in captured_plans[0]


def test_date_recovery_requires_exact_format_match(spark, tmp_path):
    parseable_dates = [
        " 2024-02-29 ",
        "29/02/2024",
        "29-02-2024",
        "20240229",
        "2024-02-29 23:59",
    ]
    unparseable_dates = [
        "29/02/2023",
        "9/02/2024",
        "29/02-2024",
        "2024-02-29 24:00",
        "00000101",
        "20240229\n",
        "\t20240229",
        "",
    ]
    lines = [(1, text, 1, 1) for text in (*parseable_dates, "2024-01-01")] + [
        (2, text, 1, 1) for text in (*unparseable_dates, None)
    ]
    data_dir = write_input_tables(tmp_path, [*lines, (None, "02/03/2024", 1, 1)])
    actual_df = features.recover_purchase_dates(
        spark, data_dir, output=tmp_path / "out"
    )
    assert_same_rows(actual_df, [(1, date(2024, 2, 29), 2, 5, 0), (2, None, 2, 0, 9)])
    unparsed_df = spark.read.parquet(f"{tmp_path}/out/unread_dates.parquet")
    assert {row.date_text for row in unparsed_df.collect()} == set(unparseable_dates)
    us_format_df = features.recover_purchase_dates(
        spark, data_dir, layouts=["MM/dd/yyyy", "yyyy-MM-dd"]
    )
    assert collect_rows(us_format_df.where("member_number = 1")) == [
        (1, date(2024, 2, 29), 0, 1, 4)
    ]


def test_strict_mode_quarantines_invalid_dates_and_raises(spark, shop_dir, tmp_path):
    with pytest.raises(
        features.InvalidDatesError, match=f"{3 * len(shop.INVALID_DATES)} lines"
    ):
        features.strict_date_check(spark, shop_dir, output=tmp_path, strict=True)
    quarantined_df = spark.read.parquet(str(tmp_path / "misdated_lines.parquet"))
    assert_same_rows(
        quarantined_df,
        [line for line in shop.purchase_lines() if line[1] in shop.INVALID_DATES],
    )


def test_strict_mode_accepts_valid_and_null_dates(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, [(1, "2024-01-01", 1, 1), (1, None, 1, 1)])
    assert features.strict_date_check(spark, data_dir, strict=True).isEmpty()


@pytest.mark.parametrize(
    ("kind", "zone"), [("timestamp_ntz", None), ("timestamp", UTC)]
)
def test_snapshot_recency_counts_elapsed_days_ignoring_date_boundaries_and_dst(
    spark, kind, zone
):
    times_by_user = {1: (10, 1, 0), 2: (9, 23, 0), 3: (9, 1, 0), 4: (9, 1, 1)}
    rows = [
        (user, datetime(2025, 3, *time, tzinfo=zone), "x")
        for user, time in times_by_user.items()
    ]
    events_df = create_small_df(
        spark, [*rows, (5, None, None)], f"who int, at {kind}, what string"
    )
    expected = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 1, 1), (4, 1, 1, 1), (5, 2, 0, 0)]
    assert_same_rows(
        build_rfm_snapshot(events_df, "who", "at", "what", amount="absent"), expected
    )


def test_histogram_bins_boundary_values_exactly(spark):
    rows = [(Decimal(cents) / 100, 5) for cents in range(0, 201, 10)]
    actual = collect_rows(
        compute_histograms(
            create_small_df(spark, rows, "tenths decimal(38,2), same int"),
            ["tenths", "same"],
        )
    )
    counts = {
        (measure, bin_number): member_count
        for measure, bin_number, _, _, member_count in actual
    }
    assert [counts["tenths", bin_number] for bin_number in range(1, 21)] == [1] * 19 + [
        2
    ]
    assert [counts["same", bin_number] for bin_number in range(1, 21)] == [0] * 10 + [
        21
    ] + [0] * 9
