"""Test recommendations, bundles, win-back offers and request classification against hand-computed results."""

import math
from datetime import date

import pytest

from tests.support import assert_same_rows, collect_rows
from tillmark.frames import create_small_df
from tillmark.functions.rules import Thresholds
from tillmark.operators.products import (
    recommend_by_cluster,
    find_segment_bundles,
    with_favourite_product,
)
from tillmark.operators.segments import classify_request

MONDAY, TUESDAY = "2024-01-01", "2024-01-02"


def make_input_dfs(spark, lines, num_products=6):
    columns = "id AS product_id", "'' AS product_name", "1 AS price", "'' AS category"
    catalogue_df = spark.range(num_products).selectExpr(*columns)
    schema = (
        "member_number bigint, purchase_date string, product_id bigint, item_count int"
    )
    return create_small_df(spark, lines, schema), catalogue_df


def test_recommendations_exclude_purchased_products_and_break_ties_by_id(spark):
    purchases = {0: [3, 3, 1, 2, 4], 1: [3, 4, 99], None: [5, 5]}
    lines = [
        (member, None, product, 1)
        for member, products in purchases.items()
        for product in products
    ] + [(2, MONDAY, 3, -1)]
    members_df = spark.range(3).selectExpr("id AS member_number", "0 AS cluster")
    recommendations_df = recommend_by_cluster(
        *make_input_dfs(spark, lines), members_df, 3
    )
    expected = [(1, 1, 1, 1), (1, 2, 2, 1), (2, 1, 3, 2), (2, 2, 4, 2), (2, 3, 1, 1)]
    assert_same_rows(
        recommendations_df.select("member_number", "position", "product_id", "buyers"),
        expected,
    )
    with pytest.raises(ValueError):
        recommend_by_cluster(*make_input_dfs(spark, lines), members_df, 0)


def test_bundles_count_each_basket_once_regardless_of_size(spark):
    lines = [(0, MONDAY, product, 1) for product in (*range(100), 1, 2)]
    lines += [
        (0, TUESDAY, 1, 1),
        (0, TUESDAY, 2, 1),
        (0, TUESDAY, 2, -1),
        (1, MONDAY, 1, 1),
        (1, MONDAY, 2, 0),
    ]
    lines += [
        (1, "junk", 1, 1),
        (1, "junk", 2, 1),
        (None, MONDAY, 1, 1),
        (1, TUESDAY, 999, 1),
        (2, MONDAY, 1, 1),
    ]
    members_df = spark.range(3).selectExpr(
        "id AS member_number", "if(id < 2, 'a', 'b') AS segment"
    )
    assert collect_rows(
        find_segment_bundles(*make_input_dfs(spark, lines, 100), members_df, 2)
    ) == [("a", 1, 2, 2, 3, 2, 3, 1.0)]
    assert find_segment_bundles(
        *make_input_dfs(spark, lines, 100), members_df, 1
    ).count() == math.comb(100, 2)


def test_favourite_product_is_net_of_returns_and_breaks_ties_by_latest_purchase(spark):
    lines = [
        (0, MONDAY, 1, 9),
        (0, TUESDAY, 1, -8),
        (0, MONDAY, 2, 3),
        (0, TUESDAY, 2, -1),
        (0, MONDAY, 99, 50),
    ]
    lines += [
        (1, None, 1, 2),
        (1, MONDAY, 2, 2),
        (1, TUESDAY, 4, 2),
        (1, TUESDAY, 3, 2),
    ]
    lines += [
        (2, MONDAY, 1, 1),
        (2, MONDAY, 1, -1),
        (2, MONDAY, 2, None),
        (3, "junk", 5, 1),
    ]
    result_df = with_favourite_product(
        spark.range(4).toDF("member_number"), *make_input_dfs(spark, lines)
    )
    expected = [
        (0, 2, 2, date(2024, 1, 1)),
        (1, 3, 2, date(2024, 1, 2)),
        (2, None, None, None),
        (3, 5, 1, None),
    ]
    assert_same_rows(result_df.drop("product_name", "price"), expected)


def test_classify_request_returns_segment_and_ordered_actions(spark):
    actions = [("VIP", 10, "Call"), ("VIP", 9, "Gift")]
    playbook_df = create_small_df(
        spark, actions, "segment string, action_no int, action_text string"
    )
    assert classify_request(playbook_df, 45, 10, 3000)[3:] == (
        True,
        "VIP",
        "Gift & Call",
        2,
    )
    assert classify_request(playbook_df, -1, 1, 1.5, Thresholds(1, 1, 1))[3:5] == (
        False,
        "VIP",
    )
    assert classify_request(playbook_df, 45, 10, math.nan)[2:] == (
        None,
        False,
        "Loyal Customers",
        None,
        0,
    )
