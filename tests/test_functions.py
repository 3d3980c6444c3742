"""Tests for scalar SQL expressions on edge cases where engines tend to disagree."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from salesfloor.functions import arithmetic, calendar, text
from salesfloor.functions.literals import text_literal


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.sql(f"SELECT {expression} FROM VALUES (1)").first()[
        0
    ]


@pytest.mark.parametrize(
    ("numerator", "denominator", "plain", "or_zero"),
    [
        ("3", "2", 1.5, 1.5),
        ("3", "0", None, 0.0),
        ("NULL", "0", None, None),
        ("3", "NULL", None, None),
    ],
)
def test_ratios_handle_division_by_zero(
    value_of, numerator, denominator, plain, or_zero
):
    assert value_of(arithmetic.ratio(numerator, denominator)) == plain
    assert value_of(arithmetic.ratio_or_zero(numerator, denominator)) == or_zero


@pytest.mark.parametrize(
    ("amount", "hours", "rate"),
    [
        ("1.00", "8", "0.13"),
        ("-1.00", "8", "-0.13"),
        ("5.00", "0", "0"),
        ("49.99", "9998.01", "0"),
    ],
)
def test_hourly_rates_are_rounded_once_half_away_from_zero(
    value_of, amount, hours, rate
):
    expression = arithmetic.money_per_hour(
        arithmetic.cast_to_money(amount), f"CAST({hours} AS DECIMAL(6,2))"
    )
    assert value_of(expression) == Decimal(rate)


@pytest.mark.parametrize(
    "amounts",
    [
        ["NULL"],
        ["0.01", "NULL", "-999999.99", "999999.99"],
        ["1000000", "-1000000.01", "-2500000.55", "3.10"],
        ["9999999999999999.99"] * 12,
    ],
)
def test_fast_money_sum_is_exact_over_full_decimal_range(spark, amounts):
    df = spark.sql(
        f"SELECT explode(CAST(array({', '.join(amounts)}) AS ARRAY<DECIMAL(18,2)>)) AS amount"
    )
    actual, expected = df.selectExpr(
        arithmetic.fast_money_sum("amount"), "sum(amount)"
    ).first()
    assert actual == expected


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2026-01-31", "2026-02-01", 1),
        ("2026-01-01", "2026-01-31", 0),
        ("2024-12-20", "2026-01-05", 13),
    ],
)
def test_tenure_counts_month_boundaries(value_of, start, end, months):
    assert (
        value_of(calendar.count_month_boundaries(f"DATE '{start}'", f"DATE '{end}'"))
        == months
    )


def test_weekend_flag_covers_friday_to_sunday(value_of):
    sunday_to_saturday = [f"DATE '2026-03-0{day}'" for day in range(1, 8)]
    assert [value_of(calendar.day_of_week(day)) for day in sunday_to_saturday] == list(
        range(7)
    )
    assert [value_of(calendar.weekend_flag(day)) for day in sunday_to_saturday] == [
        1,
        0,
        0,
        0,
        0,
        1,
        1,
    ]


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    timestamps = "array(TIMESTAMP_NTZ '2026-03-08 02:45:10', TIMESTAMP_NTZ '1969-12-31 23:59:59', NULL)"
    hours_df = new_york_session.sql(f"SELECT explode({timestamps}) AS time").selectExpr(
        calendar.truncate_to_hour("time")
    )
    assert hours_df.collect() == [
        (datetime(2026, 3, 8, 2),),
        (datetime(1969, 12, 31, 23),),
        (None,),
    ]


@pytest.mark.parametrize(
    ("written", "sql_type", "expected"),
    [
        ("2024-02-29", "date", date(2024, 2, 29)),
        ("2026-02-29", "date", None),
        ("2026-2-1", "date", None),
        ("2026-02-01\n", "date", None),
        ("2026-02-01 23:59:59", "timestamp_ntz", datetime(2026, 2, 1, 23, 59, 59)),
        ("2026-02-01 24:00:00", "timestamp_ntz", None),
        ("2026-02-01T10:00:00", "timestamp_ntz", None),
        ("-0009999.9", "decimal(6,2)", Decimal("-9999.90")),
        ("10000", "decimal(6,2)", None),
        ("1.005", "decimal(6,2)", None),
        ("1e2", "decimal(6,2)", None),
        ("٣", "decimal(6,2)", None),
    ],
)
def test_strict_parsing_accepts_only_exact_formats(
    value_of, written, sql_type, expected
):
    assert value_of(text.parse_strictly(text_literal(written), sql_type)) == expected


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        (",a,,", ["", "a", "", ""]),
        ('"a,b","",",""",', ["a,b", "", ',"', ""]),
        ('a,"never closed, b', ["a", '"never closed, b']),
        ('a"b,c"d, e', ['a"b,c"d', " e"]),
    ],
)
def test_csv_split_ignores_commas_inside_quotes(value_of, line, fields):
    assert value_of(text.split_csv_fields(text_literal(line))) == fields


def test_csv_split_handles_very_long_quoted_field(value_of):
    line = """concat('1,"', repeat('a, ""b"" ', 100000), '",2')"""
    assert value_of(text.split_csv_fields(line)) == ["1", 'a, "b" ' * 100_000, "2"]


def test_identifiers_keep_only_ascii_letters_and_digits(value_of):
    assert (
        value_of(text.normalize_identifier(text_literal(" Größe & manager's note\\2_")))
        == "GR_E_MANAGER_S_NOTE_2"
    )
