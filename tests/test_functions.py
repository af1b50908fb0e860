"""Test column expressions for dates, numbers, money, CSV records and segment rules."""

import csv
import io
import math
import re
from contextlib import suppress
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product

import pytest

from tests.shop import INVALID_DATES
from tests.support import collect_rows
from tillmark.frames import create_small_df
from tillmark.functions import numbers, rules
from tillmark.functions.dates import parse_date, year_month
from tillmark.functions.money import split_price_digits, spend
from tillmark.functions.text import to_csv_record

VIP, LOYAL, AT_RISK, REGULAR = rules.SEGMENTS


def apply(spark, column, inputs, data_type="string"):
    """Evaluate `column` with the inputs as column `x` and return an input-to-result dict."""
    return dict(
        collect_rows(
            create_small_df(
                spark, [(value,) for value in inputs], f"x {data_type}"
            ).select("x", column)
        )
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    valid["1582-10-10"] = date(1582, 10, 10)
    invalid = dict.fromkeys(
        [
            *INVALID_DATES,
            None,
            "2023-02-29",
            "2024-01-1T",
            "2024-01-01 00:00",
            "+2024-1-01",
            "2024",
        ]
    )
    assert apply(spark, parse_date("x"), valid | invalid) == valid | invalid


def test_parse_date_matches_reference_on_two_character_mutations(spark):
    def reference_parse_date(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )

    mutated_dates = {
        "".join(
            dict(zip(positions, replacements, strict=True)).get(i, char)
            for i, char in enumerate("2010-11-21")
        )
        for positions in combinations(range(10), 2)
        for replacements in product(
            ["", "0", "9", "-", "+", " ", "T", "\n", "\x7f", "é", "11"], repeat=2
        )
    }
    assert apply(spark, parse_date("x"), mutated_dates) == {
        text: reference_parse_date(text) for text in mutated_dates
    }


def test_parse_date_with_custom_format(spark):
    expected = {
        "21-07-2015": date(2015, 7, 21),
        "31-02-2015": None,
        "2015-07-21": None,
        "21-07-2015 x": None,
    }
    assert apply(spark, parse_date("x", "dd-MM-yyyy"), expected) == expected


def test_year_month_pads_year_to_four_digits(spark):
    expected = {date(33, 4, 5): "0033-04", None: None}
    assert apply(spark, year_month("x"), expected, "date") == expected


def test_parse_number(spark):
    expected = {" 4 ": 4.0, "-2.5": -2.5, "+3.2E3": 3200.0, "1e-2": 0.01, ".5": 0.5}
    expected |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "inf",
            "1,5",
            "-",
            "4d",
            "0x10",
            "４",
            "4\n",
            "\t4",
            "1e",
            "1 2",
        ]
    )
    assert apply(spark, numbers.parse_number("x"), expected) == expected


def test_parse_integer(spark):
    expected = {" +7 ": 7, "-007.00": -7, "2147483647": 2**31 - 1, "0" * 30 + "5": 5}
    expected |= dict.fromkeys([None, "", "2147483648", "7.5", "1e3", "guest", "7\n"])
    assert apply(spark, numbers.parse_integer("x", "int"), expected) == expected


def test_parse_price_rounds_half_even_at_full_precision(spark):
    tie = "0.125"
    rounded = {
        tie: "0.12",
        "0.135": "0.14",
        "-2.665": "-2.66",
        tie + "0" * 50: "0.12",
        tie + "0" * 50 + "1": "0.13",
    }
    rounded |= {
        "0.134" + "9" * 50: "0.13",
        "125e-3": "0.12",
        " 3 ": "3",
        "1e-999999999": "0",
        "0.005": "0",
    }
    rounded["9" * 16 + ".994"] = "9" * 16 + ".99"
    expected = {text: Decimal(value) for text, value in rounded.items()}
    expected |= dict.fromkeys(
        ["9" * 16 + ".995", "1e16", "1e999999999", "NaN", "1,5", None]
    )
    assert apply(spark, numbers.parse_price("x"), expected) == expected


def test_divide_half_even_rounds_exactly(spark):
    numerators = [Decimal(n) / 2 for n in range(-9, 10)] + [
        Decimal("25000000000000000000.01")
    ]
    pairs = list(product(numerators, [1, 2, 3, 10**18]))
    df = create_small_df(spark, pairs, "n decimal(38,2), d bigint")
    assert collect_rows(df.select(numbers.divide_half_even("n", "d"))) == [
        (round(Fraction(n) / d),) for n, d in pairs
    ]


def test_percent_rounds_half_even(spark):
    df = create_small_df(
        spark, [(1, 32), (3, 32), (2, 3), (10**12, 10**12)], "part bigint, whole bigint"
    )
    actual = [
        str(value)
        for [value] in collect_rows(df.select(numbers.percent("part", "whole")))
    ]
    assert actual == ["3.12", "9.38", "66.67", "100.00"]


def test_spend_is_exact_for_extreme_prices_and_counts(spark):
    prices = [
        None,
        *map(Decimal, ["0.01", "-10000000.01", "9999999.99", "9999999999999999.99"]),
    ]
    cases = list(enumerate(product(prices, [None, 0, 7, -(2**31), 2**31 - 1])))
    lines_df = create_small_df(
        spark,
        [(i, *case) for i, case in cases] * 50,
        "id int, price decimal(18,2), item_count int",
    )
    totals = dict(
        collect_rows(
            lines_df.withColumns(split_price_digits()).groupBy("id").agg(spend())
        )
    )
    assert totals == {
        i: Fraction(price or 0) * (count or 0) * 50 for i, (price, count) in cases
    }


def test_csv_record_round_trip(spark):
    fields = [
        "plain",
        None,
        " padded ",
        'a "quote"',
        "a,b",
        "two\r\nlines",
        "back\\slash $1 %s",
        "ü",
    ]
    [[record]] = collect_rows(
        create_small_df(spark, [(fields,)], "x array<string>").select(
            to_csv_record("x")
        )
    )
    assert list(csv.reader(io.StringIO(record, newline=""))) == [
        [field or "" for field in fields]
    ]


def test_tier_boundaries(spark):
    vip, loyal, ordinary, lost = rules.TIERS
    expected = {
        12: vip,
        10: vip,
        9: loyal,
        7: loyal,
        6: ordinary,
        4: ordinary,
        3: lost,
        None: None,
    }
    assert apply(spark, rules.tier("x"), expected, "int") == expected


def test_score_rules(spark):
    cases = [
        (4, 4, 4, VIP, "Champions"),
        (3, 2, 2, REGULAR, "Regular"),
        (1, 1, 1, REGULAR, "Lost Customers"),
        (2, 3, 2, LOYAL, "Regular"),
        (4, 4, 3, LOYAL, "Loyal Customers"),
        (2, 1, 1, AT_RISK, "At Risk"),
        (None, 4, 4, REGULAR, "Frequent Buyers"),
        (math.nan, 3, 4, REGULAR, "Big Spenders"),
    ]
    df = create_small_df(
        spark, [case[:3] for case in cases], "r double, f double, m double"
    )
    assert collect_rows(df.select(rules.score_segment(), rules.detailed_segment())) == [
        case[3:] for case in cases
    ]


@pytest.mark.parametrize(
    ("thresholds", "cases"),
    [
        (
            rules.Thresholds(),
            [
                (45, 10, 3000, VIP),
                (46, 10, 3000, LOYAL),
                (270, 5, 1000, REGULAR),
                (271, 5, 1000, AT_RISK),
            ],
        ),
        (
            rules.Thresholds(),
            [
                (10, math.nan, 5000, REGULAR),
                (10, 12, math.nan, LOYAL),
                (None, 1, 1, REGULAR),
            ],
        ),
        (
            rules.Thresholds(45, 7, 301),
            [(22, 7, 451.5, VIP), (23, 7, 451.5, LOYAL), (23, 3, 0, REGULAR)],
        ),
    ],
)
def test_threshold_rule_boundaries(spark, thresholds, cases):
    df = create_small_df(
        spark,
        [case[:3] for case in cases],
        "recency int, frequency double, monetary double",
    )
    assert collect_rows(df.select(thresholds.segment())) == [case[3:] for case in cases]


@pytest.mark.parametrize("value", [0, 0.5, -1, None, math.nan])
def test_invalid_thresholds_are_rejected(value):
    with pytest.raises(ValueError, match="frequency threshold"):
        rules.Thresholds(frequency=value)
