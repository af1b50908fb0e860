"""Numeric parsing of user-entered strings, and exact rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    expr,
    lit,
    nanvl,
    pmod,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from tillmark.functions import ColumnOrName, as_column

_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_INTEGER_PATTERN = r"\A *([+-]?[0-9]++)(?:\.0*+)? *\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(value).cast("double")
    return when(F.abs(value) < math.inf, value)


def without_nan(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN with null because Spark orders NaN above every number."""
    return nanvl(as_column(value).cast("double"), lit(None))


def parse_number(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal with optional sign, fraction and exponent as a double, or return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer such as '7' or '7.00', returning null if it is invalid or overflows `data_type`."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)


def parse_price(text: ColumnOrName) -> Column:
    """Parse an exact decimal and round half to even to cents, returning null on invalid input or overflow.

    Spark's cast uses every digit but rounds half up. The two modes differ only on an exact tie, which has
    three decimal places and therefore loses no significant digits when cast to scale 3.
    """
    text = trim(text)
    magnitude = F.abs(parse_number(text))
    thousandths = text.try_cast("decimal(21,3)")
    is_exact = _significant_digits(text) == _significant_digits(
        thousandths.cast("string")
    )
    rounded = when(is_exact, bround(thousandths, 2)).otherwise(
        text.try_cast("decimal(21,2)")
    )
    return (
        when(magnitude < 0.001, 0)
        .when(magnitude < 1e17, rounded)
        .try_cast("decimal(18,2)")
    )


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0"))


def divide_half_even(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide an integer or decimal by a positive count, rounding the exact quotient half to even."""
    numerator = as_column(numerator).cast("decimal(38,2)")
    denominator = as_column(denominator)
    remainder = pmod(numerator, denominator)
    quotient = ((numerator - remainder) / denominator).cast("decimal(33,0)")
    midpoint_delta = remainder * 2 - denominator
    return quotient + (
        (midpoint_delta > 0) | ((midpoint_delta == 0) & (quotient % 2 != 0))
    ).cast("int")


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * count / total as a decimal, rounded half to even to two places."""
    return divide_half_even(as_column(count) * 10_000, total) * expr("0.01")
