"""Date parsing, pricing and data quality checks for purchase lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    to_date,
)

from tillmark.frames import require_columns
from tillmark.functions.dates import parse_date, year_month
from tillmark.functions.money import MONEY, split_price_digits
from tillmark.functions.numbers import finite_or_null
from tillmark.names import MEMBER_KEY
from tillmark.operators.joins import HotKeys, lookup_join

LINE_COLUMNS = (MEMBER_KEY, "purchase_date", "product_id", "item_count")


def with_parsed_dates(lines: DataFrame) -> DataFrame:
    """Convert `purchase_date` to a date. Strings that are not valid yyyy-MM-dd dates become null."""
    require_columns(lines, LINE_COLUMNS, "purchase lines")
    is_string = dict(lines.dtypes)["purchase_date"] == "string"
    return lines.withColumn(
        "purchase_date",
        parse_date("purchase_date") if is_string else to_date("purchase_date"),
    )


def price_lines(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Parse dates, then add `category` and the price columns that `functions.money.spend` aggregates."""
    require_columns(catalogue, ("product_id", "price", "category"), "catalogue")
    prices = (
        catalogue.select("product_id", "price", "category")
        .withColumns(split_price_digits())
        .drop("price")
    )
    return lookup_join(with_parsed_dates(lines), prices, "product_id")


def with_amounts(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join the catalogue and add the exact `amount`. Lines with unmatched products are kept, with nulls."""
    amount = expr(f"cast(item_count * price AS {MONEY})")
    return lookup_join(lines, catalogue, "product_id").withColumn("amount", amount)


def enrich(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Enrich each line with its parsed date, month, product attributes and amount."""
    product_cols = ("product_name", "price", "category")
    require_columns(catalogue, ("product_id", *product_cols), "catalogue")
    priced_lines = with_amounts(with_parsed_dates(lines), catalogue).withColumn(
        "year_month", year_month("purchase_date")
    )
    return priced_lines.select(
        MEMBER_KEY,
        "purchase_date",
        "year_month",
        "product_id",
        "item_count",
        *product_cols,
        "amount",
    )


def convert_orders_to_lines(
    order_lines: DataFrame, orders: DataFrame, parts: DataFrame
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Build purchase lines and a catalogue from a TPC-H style schema, where orders hold the customer and date.

    Lines without a matching order are dropped. A part's brand is used as its category. Hot keys for the order
    and product joins are detected from the order lines alone, so the large join with orders runs only once.
    """
    order_headers = orders.selectExpr(
        "o_orderkey AS order_key",
        f"o_custkey AS {MEMBER_KEY}",
        "to_date(o_orderdate) AS purchase_date",
    )
    line_items = order_lines.selectExpr(
        "l_orderkey AS order_key", "l_partkey AS product_id", "l_quantity"
    )
    hot_keys = HotKeys(line_items, ["order_key"], ["product_id"])
    lines = lookup_join(line_items, order_headers, "order_key", "inner", hot=hot_keys)
    catalogue = parts.select(
        col("p_partkey").alias("product_id"),
        finite_or_null("p_retailprice").cast("decimal(18,2)").alias("price"),
        col("p_brand").alias("category"),
    )
    return (
        lines.withColumn(
            "item_count", finite_or_null("l_quantity").cast("bigint")
        ).select(*LINE_COLUMNS),
        catalogue,
        hot_keys,
    )


def filter_invalid_dates(lines: DataFrame) -> DataFrame:
    """Return lines whose date string cannot be parsed. Null dates count as missing, not invalid."""
    return lines.where(
        isnotnull("purchase_date") & parse_date("purchase_date").isNull()
    )


def count_by_date_string(lines: DataFrame) -> DataFrame:
    """Count lines and distinct members per date string."""
    return lines.groupBy(col("purchase_date").alias("date_text")).agg(
        count("*").alias("lines"), count_distinct(MEMBER_KEY).alias("members")
    )


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, columns and rows with at least one null in each named table."""

    def compute_stats(name: str, df: DataFrame) -> DataFrame:
        has_null = reduce(
            lambda left, right: left | right,
            (df[i].isNull() for i in range(len(df.columns))),
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_if(has_null).alias("rows_with_null"),
        )

    return reduce(
        DataFrame.unionByName, (compute_stats(name, df) for name, df in tables.items())
    )
