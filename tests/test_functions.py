"""Tests for column expressions, using hand-computed expected values."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, current_date

from tallyhall.functions import dates, formats
from tallyhall.functions.arithmetic import decimal_lit, safe_divide, rounded_quotient
from tallyhall.functions.cases import decode, label_by_threshold
from tallyhall.functions.periods import in_period
from tallyhall.functions.text import join_text, title_case
from tests.support import collect_column, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input row to its expected value."""

    def check_cases(schema, expression, cases):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = collect_column(
            make_df(spark, schema, rows).select(expression.alias("result")), "result"
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_format_money_rounds_half_away_from_zero_and_marks_overflow(check):
    cases = {
        "1234567": "$1.234.567",
        "2.50": "$3",
        "-4.50": "-$5",
        "-0.49": "$0",
        "999999999.49": "$999.999.999",
        "999999999.50": "#########",
        "-1000000000": "#########",
        None: None,
    }
    check("x decimal(18,2)", formats.format_money("x"), cases)


def test_format_money_supports_custom_locale_and_width(check):
    gbp_style = formats.NumberStyle(currency="£", group=",", decimal=".")
    check(
        "x bigint",
        formats.format_money("x", 12, gbp_style),
        {-12345678901: "-£12,345,678,901"},
    )


def test_format_fixed_width_with_decimals_drops_leading_zero(check):
    cases = {
        "1234.5": "1.234,50",
        "0.5": ",50",
        "0": ",00",
        "-0.125": "-,13",
        "10.004": "10,00",
    }
    check("x decimal(18,3)", formats.format_fixed_width("x", decimals=2), cases)


def test_format_percent_strips_insignificant_zeros(check):
    cases = {
        40: "40%",
        100: "100%",
        33.33: "33.33%",
        12.5: "12.5%",
        0.5: ".5%",
        -0.05: "-.05%",
    }
    check("x decimal(9,2)", formats.format_percent("x"), cases | {0: "0%", None: "%"})


def test_format_tax_id_preserves_check_digit(check):
    cases = {
        (9876543, "k"): "9.876.543-k",
        (123456789, "1"): "########-1",
        (5, None): "5-",
    }
    check("n bigint, d string", formats.format_tax_id("n", "d"), cases)


def test_format_phone_pads_or_truncates_to_nine_digits(check):
    cases = {87654321: "08-765-4321", 1234567890: "12-345-6789", None: None}
    check("x bigint", formats.format_phone("x"), cases)


def test_parse_number_returns_null_for_malformed_input(check):
    valid_cases = {
        "1.234.567,50": Decimal("1234567.50"),
        "-0,5": Decimal("-0.50"),
        "1234": Decimal(1234),
    }
    invalid_cases = dict.fromkeys(
        ["s/i", "1.23", "1,234", "12\n", " 1", "1e3", "9" * 17, ""]
    )
    check(
        "x string",
        formats.parse_number("x", "decimal(18,2)", decimals=2),
        valid_cases | invalid_cases,
    )


def test_title_case_capitalizes_after_any_non_alphanumeric_character(check):
    cases = {
        "ANA-MARÍA o'neil ": "Ana-María O'Neil ",
        "av.ñandú  7B\tlote\n2\\b": "Av.Ñandú  7b\tLote\n2\\B",
        "ВЕРА $1 岚溪": "Вера $1 岚溪",
        "": "",
        None: None,
    }
    check("x string", title_case("x"), cases)


def test_join_text_keeps_separators_around_nulls(check):
    schema = "a string, b string"
    check(
        schema,
        join_text("a", "b", separator=" "),
        {("x", None): "x ", (None, None): " "},
    )
    check(schema, join_text("a", "b"), {("", None): None})


def test_rounded_quotient_avoids_double_rounding(check):
    rng = random.Random(5)
    pairs = [
        (rng.randrange(-(10**17), 10**17), rng.randrange(1, 10**9)) for _ in range(200)
    ]
    pairs += [(1, 2), (-1, 2), (5, -2), (4_999_999_999, 10**10), (0, 3)]

    def divide_half_up(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        return math.floor(abs(quotient) + Fraction(1, 2)) * (1 if quotient > 0 else -1)

    cases = {pair: divide_half_up(*pair) for pair in pairs} | {
        (1, 0): None,
        (None, 1): None,
    }
    check("n decimal(38,0), d bigint", rounded_quotient("n", "d"), cases)


def test_safe_divide_returns_null_for_zero_denominator(check):
    check("n int, d int", safe_divide("n", "d"), {(1, 4): 0.25, (1, 0): None})


def test_decimal_lit_preserves_decimal_arithmetic(check):
    check(
        "x decimal(18,2)",
        col("x") * decimal_lit(0.1) * decimal_lit(1e6),
        {"0.03": Decimal(3000)},
    )


def test_decode_and_label_by_threshold_fall_back_to_default(check):
    check(
        "x int", decode("x", {1: "one"}, "other"), {1: "one", 2: "other", None: "other"}
    )
    check(
        "x int",
        label_by_threshold("x", {3: "mid", 6: "top"}, "low"),
        {2: "low", 3: "mid", 7: "top"},
    )


def test_in_period_is_start_inclusive_and_end_exclusive(spark, check):
    in_april = in_period(spark.range(0), "x", dates.year_before(date(2026, 1, 1)), 4)
    cases = {
        "2025-04-01": True,
        "2025-04-30 23:59:59.999999": True,
        "2025-05-01": False,
    }
    check("x timestamp_ntz", in_april, cases | {"2024-04-15": False, None: None})


def test_days_between_uses_24_hour_days_regardless_of_session_timezone(check):
    cases = {
        ("2024-09-07 12:30", "2024-09-08 00:30"): 0.5,
        ("2024-09-09", "2024-09-07"): -2.0,
    }
    check("a timestamp_ntz, b timestamp_ntz", dates.days_between("a", "b"), cases)


def test_calendar_years_between_ignores_month_and_day(check):
    cases = {("2000-12-31", "2001-01-01"): 1}
    check(
        "a timestamp_ntz, b timestamp_ntz",
        dates.calendar_years_between("a", "b"),
        cases,
    )


def test_as_of_date_defaults_to_current_date(check):
    check("x int", dates.as_of_date() == current_date(), {1: True})
