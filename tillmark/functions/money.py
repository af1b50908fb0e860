"""Exact monetary aggregation using fast integer sums.

Multiplying price by quantity produces a decimal with precision above 18, which Spark sums using one
BigDecimal object per row. Splitting cents into nine-digit groups keeps per-row arithmetic in 64-bit
integers for any price and quantity; the decimal is reconstructed once per aggregation group.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

MONEY = "decimal(38,2)"

_DIGIT_GROUP_BASE = 10**9


def round_to_cents(amount_col: str) -> Column:
    """Round an amount half up to cents, returning null for NaN, infinity or non-numeric strings."""
    return col(amount_col).try_cast(MONEY)


def split_price_digits(price_col: str = "price") -> dict[str, Column]:
    """Return the catalogue columns required by `spend`: the high and low digit groups of the price in cents."""
    return {
        "price_high": expr(f"({price_col} * 100) div {_DIGIT_GROUP_BASE}"),
        "price_low": expr(f"cast(({price_col} * 100) % {_DIGIT_GROUP_BASE} AS bigint)"),
    }


def spend(quantity_col: str = "item_count") -> Column:
    """Return the exact sum of quantity * price over rows where both are non-null, or 0 if there are none."""
    low = f"({quantity_col} * price_low)"
    high = f"({quantity_col} * price_high)"
    ones = f"sum({low} % {_DIGIT_GROUP_BASE})"
    billions = f"sum({low} div {_DIGIT_GROUP_BASE} + {high} % {_DIGIT_GROUP_BASE})"
    quintillions = f"sum({high} div {_DIGIT_GROUP_BASE})"
    high_order_sum = f"{billions} * {_DIGIT_GROUP_BASE // 100}BD + {quintillions} * {_DIGIT_GROUP_BASE**2 // 100}BD"
    total = f"if({billions} = 0 AND {quintillions} = 0, {ones} * 0.01, {ones} * 0.01 + {high_order_sum})"
    return expr(f"cast(coalesce({total}, 0) AS {MONEY})")
