"""Boundary-value tests for the business rule and formatting column functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.functions import clock, money, payloads, rules, text
from tests.support import settings


def apply(spark, function, data_type: str, values) -> list:
    column = F.array(*[F.lit(value).cast(data_type) for value in values])
    input_df = spark.range(1).select(F.explode(column).alias("x"))
    return [row[0] for row in input_df.select(function(F.col("x"))).collect()]


def amount_parts(amount):
    return F.struct(*money.Total.of(amount))


CASES = [
    (
        rules.price_sensitivity,
        "double",
        {79.99: "high", 80: "medium", 119.99: "medium", 120: "low", None: "low"},
    ),
    (
        rules.stock_trend,
        "int",
        {-1: "low", 19: "low", 20: "medium", 49: "medium", 50: "high", None: "high"},
    ),
    (
        rules.price_tier,
        "double",
        {0: "budget", 80: "mid-range", 129.99: "mid-range", 130: "premium"},
    ),
    (rules.demand_score, "long", {None: 0.0, 7: 0.07, 150: 1.5}),
    (rules.is_available, "int", {0: False, -1: True, None: True, 1: True}),
    (
        money.two_decimals,
        "double",
        {84.995: "85.00", 2.675: "2.68", 1234.5: "1234.50", -0.001: "0.00", None: None},
    ),
    (money.two_decimals, "double", {1e40: "1" + "0" * 40 + ".00"}),
    (
        money.plain_decimal,
        "double",
        {0.3: "0.3", 2: "2.0", 0.0001: "0.0001", 12345678.9: "12345678.9", None: None},
    ),
    (
        amount_parts,
        "double",
        {0.1: (Decimal("0.1"), 0), -1e300: (0, -1e300), None: (0, 0)},
    ),
    (
        money.parse_amount,
        "string",
        {" 88.1 ": (88.1, Decimal("88.1")), "1e2": (100, 100), "1e30": (1e30, None)},
    ),
    (
        money.parse_amount,
        "string",
        dict.fromkeys(["$95", "88,50", "1e999", "Infinity", "5d", "5\n", None], (0, 0)),
    ),
    (
        clock.minute_of,
        "long",
        {
            0: 0,
            59_999: 0,
            60_000: 1,
            -1: -1,
            -60_000: -1,
            2**63 - 1: (2**63 - 1) // 60_000,
        },
    ),
    (
        text.words,
        "string",
        {"Trail-2X café \N{KELVIN SIGN}": ["trail", "2x", "caf"], "?!": [], None: None},
    ),
    (
        text.search_term,
        "string",
        {" Light\t\r\nGRIP ": "light grip", "ÉCRU\xa0": "Écru\xa0"},
    ),
    (
        payloads.normalize_key,
        "string",
        {"007": "7", "00": "0", "70": "70", "0x": "0x", "-07": "-07", "07\n": "07\n"},
    ),
]


@pytest.mark.parametrize(
    ("function", "kind", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_column_function(spark, function, kind, expected):
    assert apply(spark, function, kind, expected) == list(expected.values())


def test_price_bands_overlap_and_have_inclusive_bounds(spark):
    def band_flags(price):
        return F.array(
            *[
                rules.in_price_band(F.lit(label), price)
                for label in ("high", "medium", "low", "unknown")
            ]
        )

    assert apply(spark, band_flags, "double", [79.99, 80, 90, 90.01, 120.01]) == [
        [True, False, True, False],
        [True, True, True, False],
        [True, True, True, False],
        [False, True, True, False],
        [False, False, True, False],
    ]


def test_timestamps_are_formatted_in_utc_even_in_dst_gap(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted = apply(
            spark,
            lambda ms: clock.format_utc_millis(F.timestamp_millis(ms)),
            "long",
            [1741487400007, -1],
        )
    assert formatted == ["2025-03-09 02:30:00.007", "1969-12-31 23:59:59.999"]
