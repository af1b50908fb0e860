"""Test query plan and storage properties that matter at scale but are not visible in small results."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import make_members_df, get_physical_plan, collect_rows
from tillmark.frames import collect_bounded, repartition_if_skewed
from tillmark.models.points import PointSet
from tillmark.models.segmenter import fit_clusterings
from tillmark.operators.catalogue import FoldedCatalogue
from tillmark.plans import prediction, reports, scores, segments
from tillmark.session import run_concurrently, session_defaults
from tillmark.sources.storage import Output, materialize, get_shared_folder, stage_scope
from tillmark.sources.tables import read_purchases
from tillmark.streaming.purchases import aggregate_batch_spend


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_totals_use_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, shop_dir
):
    lines_df, catalogue_df = read_purchases(spark, shop_dir)
    catalogue = FoldedCatalogue.of(catalogue_df)
    totals_df = catalogue.totals(lines_df, [], [catalogue.diversity()])
    plan = get_physical_plan(totals_df)
    assert (
        plan.count("purchase_date:string")
        == plan.count("hashpartitioning(member_number")
        == 1
    )
    assert (
        "received_at" not in plan
        and "product_name" not in plan
        and "partial_bit_or" in plan
    )
    assert not {
        "ObjectHashAggregate",
        "SortAggregate",
        "Expand",
        "SortMergeJoin",
    } & set(operators(totals_df))


@pytest.mark.parametrize(
    "job",
    [
        scores.rfm_scores,
        prediction.predict_kmeans,
        prediction.predict_gmm,
        prediction.gmm_membership,
    ],
)
def test_scoring_uses_codegen_without_shuffle_or_python_udfs(spark, shop_dir, job):
    result_df = job(spark, shop_dir)
    assert set(operators(result_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
        "Union",
    }
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(result_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_filter_on_predictions_does_not_duplicate_scoring_expression(spark, shop_dir):
    predictions_df = prediction.predict_gmm(spark, shop_dir)
    assert (
        get_physical_plan(
            predictions_df.where("probability > 0.9 AND cluster = 1")
        ).count("pow(")
        == get_physical_plan(predictions_df).count("pow(")
        > 0
    )


@pytest.mark.parametrize("job", [prediction.predict_kmeans, prediction.predict_gmm])
def test_key_filter_on_predictions_is_pushed_down_to_scan(spark, shop_dir, job):
    assert "EqualTo(prospect_id,7)" in get_physical_plan(
        job(spark, shop_dir).where("prospect_id = 7 AND cluster = 1")
    )


@pytest.mark.parametrize(
    "layout", ["one row group", "filtered to one row group", "even row groups"]
)
def test_repartition_if_skewed_balances_any_row_group_layout(spark, tmp_path, layout):
    cores = spark.sparkContext.defaultParallelism
    path = tmp_path / "rows.parquet"
    total_rows = 8000 * cores
    selected_rows = 1000 if layout == "filtered to one row group" else total_rows
    pq.write_table(
        pa.table({"id": range(total_rows)}),
        path,
        row_group_size=total_rows if layout == "one row group" else 1000,
    )
    with session_defaults(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // (2 * cores))},
    ):
        df = spark.read.parquet(str(path)).where(f"id < {selected_rows}")
        assert df.rdd.getNumPartitions() >= cores
        balanced_df = repartition_if_skewed(df, "id")
        ids, partition_ids = zip(
            *collect_rows(balanced_df.selectExpr("id", "spark_partition_id()")),
            strict=True,
        )
    assert sorted(ids) == list(range(selected_rows))
    assert max(Counter(partition_ids).values()) <= 2 * selected_rows / cores
    if layout == "even row groups":
        assert "Exchange" not in operators(balanced_df)


def test_cluster_profiles_scans_members_once_for_all_methods(spark, shop_dir):
    plan_operators = operators(reports.cluster_profiles(spark, shop_dir))
    assert plan_operators.count("Scan") == plan_operators.count("ArrowEvalPython") == 1


def test_concurrent_fits_summarise_members_once(spark):
    point_set = PointSet.standardised(
        make_members_df(spark, [(i, i % 7, i * i, i % 3) for i in range(40)])
    )
    point_set.in_groups = Mock(wraps=point_set.in_groups)
    assert len(fit_clusterings(point_set)) == 4 and point_set.in_groups.call_count == 1


@pytest.mark.parametrize(
    "job", [segments.threshold_sweep, scores.tier_shares, reports.monthly_spend_trend]
)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(spark, shop_dir, job):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators(job(spark, shop_dir))
    )


def test_small_batch_does_not_shuffle_tier_table(spark, shop_dir):
    lines_df, catalogue_df = read_purchases(spark, shop_dir)
    tiers_df = spark.range(10**12).selectExpr("id AS member_number", "'VIP' AS tier")
    plan_lines = get_physical_plan(
        aggregate_batch_spend(
            lines_df, FoldedCatalogue.of(catalogue_df).stored(), tiers_df
        ),
        "simple",
    ).splitlines()
    [scan_index] = [i for i, line in enumerate(plan_lines) if "Range" in line]
    assert "BroadcastHashJoin" in next(
        line for line in reversed(plan_lines[:scan_index]) if "Project" not in line
    )


def test_intermediate_tables_and_default_outputs_use_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())
    assert Output(spark, None).folder.startswith(shared_dir)
    assert Output(spark, None).folder != Output(spark, None).folder


def test_stage_scope_cleans_up_only_its_own_staging_dirs(spark):
    def create_staging_dir():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parent

    unscoped_dir = create_staging_dir()
    with stage_scope():
        outer_dirs = run_concurrently(spark, create_staging_dir, create_staging_dir)
        with stage_scope():
            inner_dir = create_staging_dir()
        assert not inner_dir.exists() and all(path.exists() for path in outer_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in outer_dirs)


def test_shared_folder_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_shared_folder_falls_back_to_spark_context_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "hdfs:///shared")
    assert (
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
        == "hdfs:///shared"
    )


def test_overwriting_table_preserves_other_files_in_output_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for num_rows in (5, 2):
        saved_df = Output(spark, tmp_path).table("numbers", spark.range(num_rows))
    assert saved_df.count() == 2 and (tmp_path / "notes.txt").read_text() == "mine"


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")
