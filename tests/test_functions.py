"""Tests for the rounding, date, hashing and SQL helpers, using Python as the reference."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from twinledger.functions.dates import invalid_date_reason
from twinledger.functions.digests import row_digest
from twinledger.functions.numbers import (
    cents,
    dollars,
    format_money,
    percent,
    rounded_ratio,
)
from twinledger.functions.sql import matches_fully, count_true, literal, quote
from twinledger.operators.frames import create_literal_df


def evaluate(spark, schema: str, rows, expression: str) -> list:
    return [
        row[0]
        for row in create_literal_df(spark, schema, rows)
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize("decimals", [1, 2, 4])
def test_ratios_round_half_away_from_zero(spark, decimals):
    cases = list(
        product(
            [0, 1, -1, 181, -181, 201, 1005, 10**12],
            [1, -1, 3, 8, 200, -200, 1000, 20000],
        )
    )
    unit = Decimal(1).scaleb(-decimals)
    expected = [float((Decimal(a) / b).quantize(unit, ROUND_HALF_UP)) for a, b in cases]
    assert (
        evaluate(spark, "a bigint, b bigint", cases, rounded_ratio("a", "b", decimals))
        == expected
    )


def test_division_by_zero_does_not_raise(spark):
    assert evaluate(spark, "a int, b int", [(3, 0)], rounded_ratio("a", "b", 2)) == [
        None
    ]
    assert evaluate(spark, "a int, b int", [(0, 0)], percent("a", "b", 2)) == [0.0]


def test_percent_does_not_overflow_near_bigint_limit(spark):
    assert evaluate(
        spark, "a bigint, b bigint", [(3 * 10**18, 9 * 10**18)], percent("a", "b", 4)
    ) == [33.3333]


def test_money_sums_are_exact(spark):
    amounts = [[0.1], [0.2], [0.29], [1.15], [-0.07], [9_999_999_999.99]]
    assert evaluate(spark, "x double", amounts, dollars(f"sum({cents('x')})")) == [
        10_000_000_001.66
    ]


def test_format_money_avoids_scientific_notation_and_negative_zero(spark):
    assert evaluate(spark, "x double", [[1e9], [-0.0], [0.07]], format_money("x")) == [
        "1000000000.00",
        "0.00",
        "0.07",
    ]


def test_invalid_date_reason_matches_python_datetime(spark):
    def get_expected_reason(year, month, day):
        try:
            date(year, month, day)
        except ValueError:
            return "bad_day" if 1 <= month <= 12 else "bad_month"

    date_parts = list(
        product(
            [1500, 1582, 1900, 2000, 2008, 9999],
            range(14),
            [0, 1, 10, 28, 29, 30, 31, 32],
        )
    )
    values = [[year * 10000 + month * 100 + day] for year, month, day in date_parts]
    assert evaluate(spark, "d bigint", values, invalid_date_reason("d")) == [
        get_expected_reason(*parts) for parts in date_parts
    ]
    edge_cases = [[0], [-20080101], [9_999_999], [2**62], [None]]
    assert evaluate(spark, "d bigint", edge_cases, invalid_date_reason("d")) == [
        "not_eight_digits"
    ] * 4 + [None]


def test_row_digest_distinguishes_nulls_empty_strings_and_shifted_values(spark):
    rows = list(
        product([None, "", "a", "ab"], [None, "", "a", "b"], [None, 0, 1], [None, 0, 1])
    )
    digests = evaluate(
        spark, "a string, b string, c int, d int", rows, row_digest("abcd")
    )
    assert len(set(digests)) == len(rows)


def test_matches_fully_rejects_trailing_newline(spark):
    assert evaluate(
        spark, "v string", [["123"], ["123\n"], ["١٢٣"]], matches_fully("v", "[0-9]+")
    ) == [True, False, False]


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${spark.master}", "a`b.c", "\n😀"]
)
def test_literals_and_identifiers_escape_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
    name = text.replace("$", "")
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_count_true_handles_many_conditions(spark):
    count_expr = count_true(f"x > {threshold}" for threshold in range(70))
    assert evaluate(spark, "x int", [[None], [0], [31], [32], [99]], count_expr) == [
        0,
        0,
        31,
        32,
        70,
    ]
