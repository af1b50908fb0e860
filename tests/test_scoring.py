"""Tests for quartiles, quartile-based scores, and handling of duplicate bin edges."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests import brute_force, shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas_by_member,
    collect_rows,
)
from tillmark.frames import create_small_df
from tillmark.functions.rules import Thresholds
from tillmark.models.rfm import RfmModel
from tillmark.names import MEASURES
from tillmark.operators.group_quartiles import with_group_codes
from tillmark.operators.quartiles import compute_exact_quartiles
from tillmark.operators.scoring import DuplicateEdgesError, DuplicateEdgesWarning
from tillmark.plans import scores, scores_sql, segments, segments_sql
from tillmark.sources.tables import read_raw_table

CENTS = st.one_of(
    st.integers(-3, 3), st.integers(10**12, 10**12 + 50), st.integers(-(10**26), 10**26)
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(CENTS, max_size=40))
@example([100, 200, 400, 800, 900, 2000])
@example([10**25 + cents**3 for cents in range(37)])
def test_edges_and_codes_are_exact_for_any_amounts(spark, cents):
    values = [Decimal(amount).scaleb(-2) for amount in cents]
    df = create_small_df(
        spark, [(value,) for value in [*values, None]], "x decimal(38,2)"
    )
    quartiles = compute_exact_quartiles(df, ["x"])["x"]
    edges = brute_force.exact_quartile_edges(values)
    assert [*map(Fraction, quartiles.edges)] == edges
    codes = dict(
        collect_rows(df.select("x", quartiles.code("x", df.schema["x"].dataType)))
    )
    assert codes == {None: None} | {
        value: sum(edge < value for edge in edges[1:4]) for value in values
    }


def test_codes_match_pandas_qcut_and_skip_non_finite_values(spark):
    values = np.random.default_rng(0).lognormal(5, 2, 5000).round(1) - 40
    df = create_small_df(
        spark,
        [(value,) for value in [*values, math.nan, math.inf, -math.inf]],
        "x double",
    )
    code_col = compute_exact_quartiles(df.repartition(5), ["x"])["x"].code(
        "x", df.schema["x"].dataType
    )
    assert [code for [code] in collect_rows(df.select(code_col))] == [
        *pd.qcut(values, 4).codes,
        None,
        None,
        None,
    ]


def test_group_codes_match_reference_quartiles(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.choice([0, 0, 1, 10**9 + rng.randint(0, 30)]) for _ in range(size)]
        for size in range(14)
    }
    groups[99] = [rng.randint(-(10**6), 10**6) for _ in range(3000)]
    expected = []
    for group, values in groups.items():
        edges = brute_force.exact_quartile_edges(values)
        codes = [(value, sum(edge < value for edge in edges[1:4])) for value in values]
        expected += [
            (group, *pair, len(set(edges)) == 5) for pair in [*codes, (None, None)]
        ]
    df = create_small_df(spark, [row[:2] for row in expected], "g int, x bigint")
    assert_same_rows(with_group_codes(df, "g", {"x": "code"}), expected)


@pytest.fixture(scope="module")
def tied_dir(tmp_path_factory):
    """Write nine members with one purchase line each, so all have the same frequency."""
    lines = [
        (member, f"2024-0{member}-01", member, 1, shop.NOON) for member in range(1, 10)
    ]
    return shop.write_tables(
        tmp_path_factory.mktemp("tied"), purchase_lines=lines, products=shop.products()
    )


def test_duplicate_edges_error_names_the_measure(spark, tied_dir):
    with pytest.raises(
        DuplicateEdgesError, match="^the quartile edges of frequency repeat[^;]*$"
    ):
        scores.rfm_scores(spark, tied_dir)


def test_fit_raises_on_duplicate_total_score_edges(spark):
    rows = [(i, i, [0, 0, 0, 1, 1, 2, 2, 3, 3][i] + i / 100) for i in range(9)]
    with pytest.raises(DuplicateEdgesError, match="rfm_score"):
        RfmModel.fit(
            create_small_df(spark, rows, "recency int, frequency int, monetary double")
        )


def test_codes_fall_back_to_zeros_with_a_warning(spark, tied_dir):
    with pytest.warns(DuplicateEdgesWarning, match="frequency"):
        codes = scores.rfm_score_codes(spark, tied_dir)
    assert_same_rows(codes, [(member, 0, 0, 0, 0, 0) for member in range(1, 10)])


def test_dashboard_warns_and_is_empty_on_duplicate_edges(spark, tied_dir):
    with pytest.warns(DuplicateEdgesWarning):
        assert segments.rule_dashboard(spark, tied_dir).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "tier_migration",
        "monthly_tier_backfill",
        "rfm_codes_by_cohort",
        "rfm_scores_by_category",
    ],
)
@pytest.mark.parametrize(
    "dates", [[], [None, "junk"], ["2024-01-01", "2024-01-01", "2024-09-01"]], ids=str
)
def test_jobs_tolerate_duplicate_edges(spark, tmp_path, name, dates):
    lines = [(member, day, 1, 1, shop.NOON) for member, day in enumerate(dates)]
    data_dir = shop.write_tables(
        tmp_path, purchase_lines=lines, products=shop.products()
    )
    assert_matches_sql(
        getattr(scores, name)(spark, data_dir),
        getattr(scores_sql, name.upper()),
        data_dir,
    )


def test_dashboard_applies_custom_thresholds_and_writes_counts(
    spark, shop_dir, tmp_path
):
    members = to_pandas_by_member(
        segments.rule_dashboard(
            spark, shop_dir, output=tmp_path, thresholds=Thresholds(400, 4, 4)
        )
    )
    assert list(members.segment_raw == "VIP") == list(
        (members.recency <= 200) & (members.frequency >= 6)
    )
    counts = [
        (name.upper(), *pair)
        for name in "rfm"
        for pair in members[name].value_counts().items()
    ]
    assert_same_rows(read_raw_table(spark, tmp_path, "score_counts"), counts)
    ranked = [
        (*pair, rank)
        for rank, pair in enumerate(members.segment.value_counts().items(), start=1)
    ]
    assert collect_rows(read_raw_table(spark, tmp_path, "segment_counts")) == ranked


def test_sweep_reports_rejected_settings_and_batches_valid_settings(
    spark, shop_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmark.operators.segments.SETTINGS_PER_PASS", 2)
    sweep = segments.threshold_sweep(spark, shop_dir, output=tmp_path)
    assert_matches_sql(sweep, segments_sql.THRESHOLD_SWEEP, shop_dir)
    rejected = read_raw_table(spark, tmp_path, "refused_settings").select(
        "setting_id", "reason"
    )
    assert_same_rows(
        rejected,
        [(6, "r_thresh is below 1"), (7, "f_thresh is missing, m_thresh is below 1")],
    )


def test_backfill_rerun_overwrites_month_partitions(spark, tied_dir, tmp_path):
    first_run = collect_rows(
        scores.monthly_tier_backfill(spark, tied_dir, output=tmp_path)
    )
    assert_same_rows(
        scores.monthly_tier_backfill(spark, tied_dir, output=tmp_path), first_run
    )
    assert len(list(tmp_path.glob("tier_history.parquet/year_month=*"))) == 9


def test_backfill_removes_stale_partitions_after_date_correction(spark, tmp_path):
    for day in ("2042-01-05", "2024-01-05"):
        lines = [(1, "2024-01-01", 1, 1, shop.NOON), (2, day, 1, 1, shop.NOON)]
        data_dir = shop.write_tables(
            tmp_path / day, purchase_lines=lines, products=shop.products()
        )
        history = scores.monthly_tier_backfill(spark, data_dir, output=tmp_path)
    assert collect_rows(history.select("year_month").distinct()) == [("2024-01",)]
    assert [
        path.name for path in tmp_path.glob("tier_history.parquet/year_month=*")
    ] == ["year_month=2024-01"]


def test_order_snapshot_supports_custom_columns_date_format_and_amounts(
    spark, tmp_path
):
    rows = [
        (1, "31.01.2024", "a", 1.005),
        (1, "2024-02-05", "b", float("inf")),
        (2, "01.01.2024", "c", -2.675),
    ]
    orders = create_small_df(
        spark, rows, "who bigint, day string, what string, paid double"
    )
    orders.write.parquet(f"{tmp_path}/log.parquet")
    options = {
        "table": "log",
        "customer": "who",
        "time": "day",
        "counted": "what",
        "date_layout": "dd.MM.yyyy",
    }
    thresholds = Thresholds(2, 2, 1)
    scored = segments.scored_order_snapshot(
        spark, str(tmp_path), amount="paid", thresholds=thresholds, **options
    )
    actual = [
        (*row[:3], str(row[3]), *row[4:7], row[8]) for row in collect_rows(scored)
    ]
    expected = [
        (1, 1, 2, "1.01", 0, 3, 3, "Loyal Customers"),
        (2, 31, 1, "-2.68", 3, 0, 0, "At Risk/ Lost"),
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(
        segments.scored_order_snapshot(spark, str(tmp_path), **options).select(
            "monetary"
        ),
        [(2,), (1,)],
    )


@pytest.mark.parametrize("rank_error", [0.001, 0.05])
def test_approx_edges_are_within_rank_error_and_determine_scores(
    spark, shop_dir, tmp_path, rank_error
):
    members = to_pandas_by_member(
        scores.approx_rfm_scores(
            spark, shop_dir, output=tmp_path, rank_error=rank_error
        )
    )
    edges = collect_rows(
        scores.approx_quartile_edges(spark, shop_dir, rank_error=rank_error)
    )
    assert [row[:2] for row in edges] == [
        (measure, j) for measure in MEASURES for j in (1, 2, 3)
    ]
    saved_rows = read_raw_table(spark, tmp_path, "estimated_edges").collect()
    saved_edges = {row.measure: (row.q1, row.q2, row.q3) for row in saved_rows}
    for measure, quartile, returned_edge, count in edges:
        values = members[measure].astype(float)
        assert count == len(values)
        for edge in (returned_edge, saved_edges[measure][quartile - 1]):
            assert edge in set(values)
            assert (values < edge).sum() <= (quartile / 4 + rank_error) * count + 1
            assert (values <= edge).sum() >= (quartile / 4 - rank_error) * count - 1
    codes = [
        sum(members[measure].astype(float) > edge for edge in saved_edges[measure])
        for measure in MEASURES
    ]
    assert members[["r", "f", "m"]].values.T.tolist() == [
        list(4 - codes[0]),
        list(codes[1] + 1),
        list(codes[2] + 1),
    ]
    assert list(members.tier == "VIP") == list(members.r + members.f + members.m >= 10)
