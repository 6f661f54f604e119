"""Test column expressions on hand-picked values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstat.frames import create_local_df
from reelstat.functions.fixed_point import exact_sum
from reelstat.functions.money import (
    billions_label,
    money_as_decimal,
    money_as_double,
    sum_money,
)
from reelstat.functions.numbers import parse_int
from reelstat.functions.periods import RELEASE_PERIODS
from tests.compare import collect_rows

VALID_AMOUNTS = {
    "$700,059,566": ("700059566.00", 700059566.0),
    " $ 1,2 34.50 ": ("1234.50", 1234.5),
    "0.005": ("0.01", 0.005),
    "-$0.005": ("-0.01", -0.005),
    "0.004" + "9" * 60: ("0.00", 0.005),
    "0" * 50 + "12": ("12.00", 12.0),
    "+.5": ("0.50", 0.5),
    "5.": ("5.00", 5.0),
    "9999999999999999.994": ("9999999999999999.99", 1e16),
    "9999999999999999.995": (None, 1e16),
    "1" + "0" * 60: (None, 1e60),
    "1.25E+08": (None, 1.25e8),
}
INVALID_AMOUNTS = [
    *(
        None,
        "",
        "$",
        "-",
        ".",
        "1.2.3",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "12.5M",
        "5F",
        "1d",
    ),
    *("0x10", "1_000", "(12)", "€5", "1\xa0000", "\t5", "5\n", "١٢"),
]


def evaluate_expressions(spark, values, data_type, *expressions):
    df = create_local_df(spark, zip(values), f"x {data_type}")
    return collect_rows(
        df.select(*(expression(F.col("x")) for expression in expressions))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_parsing_is_strict_and_returns_null_for_invalid_input(
    spark, setting, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    actual = evaluate_expressions(
        spark,
        [*VALID_AMOUNTS, *INVALID_AMOUNTS],
        "string",
        money_as_decimal,
        money_as_double,
    )
    expected = [
        (decimal_str and Decimal(decimal_str), double)
        for decimal_str, double in VALID_AMOUNTS.values()
    ]
    assert actual == expected + [(None, None)] * len(INVALID_AMOUNTS)


def test_sum_money_preserves_cent_precision(spark):
    amounts = ["$9,999,999,999,999,999.99"] * 1000 + ["$0.01", "N/A"]
    total_df = create_local_df(spark, zip(amounts), "x string").agg(sum_money("x"))
    assert collect_rows(total_df) == [(Decimal("9999999999999999990.01"),)]


def test_parse_int_accepts_only_32_bit_integers(spark):
    texts = [" +007 ", "-2147483648", "2147483648", "3.0", "1e3", "1 2", " ", "\t9"]
    assert evaluate_expressions(spark, texts, "string", parse_int) == [
        (7,),
        (-(2**31),),
        *[(None,)] * 6,
    ]


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1, 0.2], 0.3),
        ([0.1] * 1000 + [None], 100.0),
        ([7.1234564, 7.1234566, -0.5], 13.746913),
        ([7.9999995, 0.0000005], 8.000001),
        ([-7.9999995], -8.0),
        ([1.7e308], 1.7e308),
        ([1e300, 1.5], 1e300),
        ([None], None),
    ],
)
def test_exact_sum(spark, values, total):
    df = create_local_df(spark, zip(values), "x double")
    assert collect_rows(df.agg(exact_sum("x"))) == [(total,)]


def test_period_bounds_are_inclusive_and_out_of_range_years_are_null(spark):
    years = [1975, 1979, 1980, 2024, 1974, 2025, -(2**31), None]
    position = RELEASE_PERIODS.position
    actual = evaluate_expressions(
        spark, years, "int", position, lambda x: RELEASE_PERIODS.label(position(x))
    )
    expected_in_range = [
        (1, "1975-1979"),
        (1, "1975-1979"),
        (2, "1980-1984"),
        (10, "2020-2024"),
    ]
    assert actual == expected_in_range + [(None, None)] * 4


def test_billions_label(spark):
    actual = evaluate_expressions(
        spark, [1234.04, 0.26, None], "double", billions_label
    )
    assert actual == [("$1234.0B",), ("$0.3B",), (None,)]
