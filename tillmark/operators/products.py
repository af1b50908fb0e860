"""Product recommendations: top products per cluster, frequently co-purchased pairs and each member's favourite.

Each operator first aggregates lines to one row per member and product, or per basket, so that popular
products and high-volume accounts do not cause task skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    expr,
    isnotnull,
    row_number,
    size,
    sort_array,
)

from tillmark.names import MEMBER_KEY
from tillmark.operators.joins import lookup_join, materialize_lookup
from tillmark.operators.lines import with_parsed_dates
from tillmark.sources.storage import materialize

# Baskets with more products than this are repartitioned to spread pair counting across tasks.
_MAX_SINGLE_TASK_BASKET_SIZE = 64


def _filter_catalogued_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Parse dates and keep lines with a non-null member key and a product in the catalogue."""
    member_lines = with_parsed_dates(lines).where(isnotnull(MEMBER_KEY))
    return lookup_join(
        member_lines, catalogue.select("product_id").distinct(), "product_id", "inner"
    )


def recommend_by_cluster(
    lines: DataFrame, catalogue: DataFrame, members: DataFrame, top_n: int
) -> DataFrame:
    """Recommend the `top_n` products each member has not bought, ranked by buyer count in their `cluster`.

    To avoid a member-product cross join, products are ranked once per cluster and each member gets the
    top ranks missing from their list of purchased ranks.
    """
    if top_n < 1:
        raise ValueError("a member needs at least one recommendation")
    sales = _filter_catalogued_lines(lines.where("item_count > 0"), catalogue)
    products_by_member = sales.groupBy(MEMBER_KEY).agg(
        collect_set("product_id").alias("own")
    )
    members = materialize(
        members.select(MEMBER_KEY, "cluster").join(
            products_by_member, MEMBER_KEY, "left"
        )
    )
    purchases = members.select(
        MEMBER_KEY, "cluster", explode_outer("own").alias("product_id")
    )

    buyer_counts = (
        purchases.dropna()
        .groupBy("cluster", "product_id")
        .agg(count("*").alias("buyers"))
    )
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("buyers"), "product_id")
    )
    ranked = buyer_counts.withColumn("rank", rank).join(
        members.groupBy("cluster").count(), "cluster"
    )
    ranked, lookup_bytes = materialize_lookup(
        ranked.withColumn("buyer_share", expr("buyers / count")).drop("count")
    )

    purchased_ranks = lookup_join(
        purchases,
        ranked.select("cluster", "product_id", "rank"),
        ["cluster", "product_id"],
        size=lookup_bytes,
    )
    missing_ranks_expr = (
        f"slice(array_except(sequence(1, size(ranks) + {top_n}), ranks), 1, {top_n})"
    )
    candidates = purchased_ranks.groupBy(MEMBER_KEY, "cluster").agg(
        collect_list("rank").alias("ranks")
    )
    candidates = candidates.selectExpr(
        MEMBER_KEY, "cluster", f"posexplode({missing_ranks_expr}) AS (index, rank)"
    )
    recommendations = lookup_join(
        candidates, ranked, ["cluster", "rank"], "inner", lookup_bytes
    )
    return lookup_join(
        recommendations,
        catalogue.select("product_id", "product_name", "category"),
        "product_id",
    ).selectExpr(
        MEMBER_KEY,
        "index + 1 AS position",
        "cluster",
        "product_id",
        "product_name",
        "category",
        "buyers",
        "buyer_share",
    )


def find_segment_bundles(
    lines: DataFrame, catalogue: DataFrame, members: DataFrame, min_baskets: int
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets per `segment`, with their lift.

    A basket is the set of products one member bought on one day. Identical baskets are counted together, and
    products below `min_baskets` are pruned as the first item of a pair. Pairs are partially aggregated within
    each task, so the exploded pairs are never materialized.
    """
    if min_baskets < 1:
        raise ValueError("a pair needs at least one shared basket")
    sales = _filter_catalogued_lines(lines.where("item_count > 0"), catalogue).where(
        "purchase_date IS NOT NULL"
    )
    baskets = sales.groupBy(MEMBER_KEY, "purchase_date").agg(
        sort_array(collect_set("product_id")).alias("products")
    )
    baskets = baskets.join(members.select(MEMBER_KEY, "segment"), MEMBER_KEY).groupBy(
        "segment", "products"
    )
    baskets = materialize(baskets.agg(count("*").alias("baskets")))

    basket_items = baskets.selectExpr("*", "posexplode(products) AS (index, product_a)")
    segment_totals = baskets.groupBy("segment").agg(
        F.sum("baskets").alias("segment_baskets")
    )
    support_a = basket_items.groupBy("segment", "product_a").agg(
        F.sum("baskets").alias("baskets_a")
    )
    support_a, lookup_bytes = materialize_lookup(
        support_a.where(col("baskets_a") >= min_baskets).join(segment_totals, "segment")
    )

    basket_items = lookup_join(
        basket_items,
        support_a.select("segment", "product_a"),
        ["segment", "product_a"],
        "inner",
        lookup_bytes,
    )
    is_large = size("products") > _MAX_SINGLE_TASK_BASKET_SIZE
    basket_items = basket_items.where(~is_large).union(
        basket_items.where(is_large).repartition("product_a", F.hash("products"))
    )
    candidate_pairs = basket_items.selectExpr(
        "*", "explode(slice(products, index + 2, size(products))) AS product_b"
    )
    pairs = candidate_pairs.groupBy("segment", "product_a", "product_b").agg(
        F.sum("baskets").alias("baskets")
    )
    pairs = materialize(pairs.where(col("baskets") >= min_baskets))

    support_b = support_a.selectExpr(
        "segment", "product_a AS product_b", "baskets_a AS baskets_b"
    )
    pairs = lookup_join(
        pairs, support_a, ["segment", "product_a"], "inner", lookup_bytes
    )
    pairs = lookup_join(
        pairs, support_b, ["segment", "product_b"], "inner", lookup_bytes
    )
    lift_expr = (
        "double(baskets) * segment_baskets / (double(baskets_a) * baskets_b) AS lift"
    )
    count_cols = "baskets", "baskets_a", "baskets_b", "segment_baskets"
    return pairs.selectExpr("segment", "product_a", "product_b", *count_cols, lift_expr)


def with_favourite_product(
    members: DataFrame, lines: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add each member's top product by net `units` and its `last_bought` date, or nulls if there is none.

    Returned items are subtracted. Ties are broken by latest purchase date, then by lowest product ID.
    """
    member_lines = lookup_join(
        _filter_catalogued_lines(lines, catalogue),
        members.select(MEMBER_KEY),
        MEMBER_KEY,
        "inner",
    )
    net_purchases = member_lines.groupBy(MEMBER_KEY, "product_id").agg(
        expr("sum(item_count) AS units"),
        expr("max(purchase_date) FILTER (WHERE item_count > 0) AS last_bought"),
    )
    top_product = expr(
        "max(struct(units, last_bought, ~product_id, product_id)) AS best"
    )
    favourites = net_purchases.where("units > 0").groupBy(MEMBER_KEY).agg(top_product)
    favourites = materialize(
        favourites.select(
            MEMBER_KEY, "best.product_id", "best.units", "best.last_bought"
        )
    )
    enriched_favourites = lookup_join(
        favourites,
        catalogue.select("product_id", "product_name", "price"),
        "product_id",
    )
    product_cols = "product_id", "product_name", "price", "units", "last_bought"
    return members.join(enriched_favourites, MEMBER_KEY, "left").select(
        *members.columns, *product_cols
    )
