"""Test incremental table updates, including failure recovery and resumed runs."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests import shop
from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from tillmark.operators.incremental import FeatureTable, MemberTotals
from tillmark.plans.features import customer_features, incremental_feature_merge
from tillmark.plans.features_sql import INCREMENTAL_FEATURE_MERGE
from tillmark.session import session_defaults
from tillmark.sources.running_table import RunningTable
from tillmark.sources.tables import read_purchases


def make_counter_table(spark, path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return RunningTable(spark, str(path), "id bigint, n bigint", sum_by_id)


def ones(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).selectExpr("id", "1L AS n")


def test_upsert_defers_compaction_until_increments_are_large(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.upsert(0, ones(spark, 0, 20_000))
    table.upsert(1, ones(spark, 19_999, 20_001))
    table.upsert(1, ones(spark, 0, 5))
    assert len(list(tmp_path.glob("table-*"))) == 1
    assert_same_rows(
        make_counter_table(spark, tmp_path).read().where("n > 1 OR id > 19998"),
        [(19_999, 2), (20_000, 1)],
    )

    for version in (2, 3):
        table.upsert(version, ones(spark, 0, 20_000))
    assert (
        not list(tmp_path.glob("increment-*"))
        and len(list(tmp_path.glob("table-*"))) == 2
    )
    latest_snapshot_df = spark.read.parquet(str(max(tmp_path.glob("table-*"))))
    assert collect_rows(latest_snapshot_df.selectExpr("count(*)", "sum(n)")) == [
        (20_001, 60_002)
    ]


def test_versions_from_previous_runs_are_retained(spark, tmp_path):
    make_counter_table(spark, tmp_path).replace(0, ones(spark, 0, 1))
    table = make_counter_table(spark, tmp_path)
    for version in (1, 2, 3):
        table.replace(version, ones(spark, 0, version))
    assert sorted(int(path.name[-1]) for path in tmp_path.glob("table-*")) == [0, 2, 3]


def test_merge_resumes_after_failure_and_is_idempotent(
    spark, shop_dir, tmp_path, monkeypatch
):
    assert (
        incremental_feature_merge(
            spark, shop_dir, output=tmp_path, through="2025-01"
        ).count()
        == 2
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(RunningTable, "_commit", None)
        incremental_feature_merge(spark, shop_dir, output=tmp_path)
    for _ in range(2):
        loads_df = incremental_feature_merge(spark, shop_dir, output=tmp_path)
        assert_matches_sql(loads_df, INCREMENTAL_FEATURE_MERGE, shop_dir)
    assert_same_rows(
        FeatureTable(spark, f"{tmp_path}/member_features").features(),
        customer_features(spark, shop_dir),
    )


def test_merge_handles_new_categories_between_loads(spark, tmp_path):
    lines = [
        (None, "junk", 1, 1, datetime(2023, 11, 1)),
        (9, None, None, 1, datetime(2023, 12, 31, 23, 59)),
    ]
    for month, num_products in enumerate((3, 70, 300, 310), start=1):
        received_at = datetime(2024, month, 1)
        for member in (1, 1 + month):
            lines += [
                (member, f"2024-0{month}-01", i, 1, received_at)
                for i in range(0, num_products, member)
            ]
        catalogue = [
            (i, None, Decimal(1), f"kind {999 - i}") for i in range(num_products)
        ]
        data_dir = shop.write_tables(
            tmp_path / f"data{month}", purchase_lines=lines, products=catalogue
        )
        loads_df = incremental_feature_merge(spark, data_dir, output=tmp_path)
    assert_matches_sql(loads_df, INCREMENTAL_FEATURE_MERGE, data_dir)
    assert_same_rows(
        FeatureTable(spark, f"{tmp_path}/member_features").features(),
        customer_features(spark, data_dir),
    )


def test_merge_picks_up_new_lines_for_partially_loaded_month(spark, tmp_path):
    arrivals = [(1, 2023, 12, 30), (2, 2024, 1, 6), (3, 2024, 1, 21), (1, 2024, 1, 21)]
    arrivals += [(4, 2024, 1, 31), (2, 2024, 2, 3)]
    lines = [
        (member, f"{datetime(*day):%Y-%m-%d}", i, 1, datetime(*day))
        for i, (member, *day) in enumerate(arrivals)
    ]

    def merge_and_verify(num_lines):
        received_lines = lines[:num_lines]
        data_dir = shop.write_tables(
            tmp_path / f"data{num_lines}",
            purchase_lines=received_lines,
            products=shop.products(),
        )
        assert_matches_sql(
            incremental_feature_merge(spark, data_dir, output=tmp_path),
            INCREMENTAL_FEATURE_MERGE,
            data_dir,
        )
        table = FeatureTable(spark, f"{tmp_path}/member_features")
        assert_same_rows(table.features(), customer_features(spark, data_dir))
        return sorted(tmp_path.glob("member_features/**/*"))

    merge_and_verify(2)
    assert merge_and_verify(4) == merge_and_verify(4)
    with pytest.raises(ValueError, match="lacks some of the 3 lines"):
        merge_and_verify(3)
    merge_and_verify(6)


def test_small_loads_do_not_rewrite_the_table(spark, tmp_path):
    lines = [
        (member, "2024-01-01", 1, member, datetime(2024, 1, 2))
        for member in range(5000)
    ]
    lines += [
        (month, f"2024-0{month}-01", 2, 1, datetime(2024, month, 2))
        for month in (2, 3, 4)
    ]
    data_dir = shop.write_tables(
        tmp_path / "data", purchase_lines=lines, products=shop.products()
    )
    assert_matches_sql(
        incremental_feature_merge(spark, data_dir, output=tmp_path),
        INCREMENTAL_FEATURE_MERGE,
        data_dir,
    )
    version_dirs = sorted(path.name for path in tmp_path.glob("member_features/*-*"))
    assert version_dirs == [
        "increment-000000202402",
        "increment-000000202403",
        "table-000000202401",
    ]


@pytest.mark.parametrize("monthly", [True, False])
def test_large_loads_are_aggregated_in_bounded_partitions(
    spark, tmp_path, monkeypatch, monthly
):
    lines = [
        (i if i % 2 else 0, "2024-01-01", 1, 1, datetime(2024, 1, 2))
        for i in range(8000)
    ]
    data_dir = shop.write_tables(
        tmp_path / "data", purchase_lines=lines, products=shop.products()
    )
    original_increments, partition_sizes = MemberTotals._increments, []

    def record_partition_sizes(*args):
        totals_df = original_increments(*args)
        partition_sizes.extend(
            count
            for _, count in collect_rows(
                totals_df.groupBy(spark_partition_id()).count()
            )
        )
        return totals_df

    monkeypatch.setattr("tillmark.session.ROWS_PER_REDUCER", 200, raising=False)
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        if monthly:
            monkeypatch.setattr(MemberTotals, "_increments", record_partition_sizes)
            assert_matches_sql(
                incremental_feature_merge(spark, data_dir),
                INCREMENTAL_FEATURE_MERGE,
                data_dir,
            )
        else:
            table, (batch_df, catalogue_df) = MemberTotals(
                spark, str(tmp_path)
            ), read_purchases(spark, data_dir)
            table.upsert(0, batch_df, table.adopt(catalogue_df))
            partition_sizes = [
                count
                for _, count in collect_rows(
                    table.read().groupBy(input_file_name()).count()
                )
            ]
    assert sum(partition_sizes) == 4001 and max(partition_sizes) <= 200


def test_merge_only_lowers_partition_sizes_and_restores_conf_on_failure(
    spark, shop_dir, monkeypatch
):
    user_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    captured_values = []

    def capture_conf_and_fail(*_):
        captured_values.extend(map(spark.conf.get, user_conf))
        raise OSError("disk full")

    monkeypatch.setattr(FeatureTable, "_apply", capture_conf_and_fail)
    with session_defaults(spark, user_conf):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError, match="disk full"):
            incremental_feature_merge(spark, shop_dir)
        assert spark.conf.getAll == original_conf
    assert captured_values == ["1m", str(16 * 2**20)]
