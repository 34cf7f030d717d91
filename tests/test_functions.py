"""Tests for the column expression helpers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import DST_GAP_TIMESTAMP
from tests.support import day, make_df
from tidegauge.functions import dates, numbers, text


def evaluate(spark, data_type: str, values: list, column_fn) -> list:
    return (
        make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(column_fn(F.col("x")))
        .toArrow()[0]
        .to_pylist()
    )


def test_parse_number_accepts_only_finite_ascii_literals(spark):
    valid = {"1.5": 1.5, "-2": -2.0, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0, "1E-2": 0.01}
    invalid = [
        ".",
        "",
        "abc",
        "NaN",
        "inf",
        "1d",
        "1.5f",
        "0x1p3",
        "1_000",
        "1e999",
        "1,5",
        "−1",
        "٣",
        "1\n",
        "e5",
        None,
    ]
    assert evaluate(spark, "STRING", [*valid, *invalid], numbers.parse_number) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_number_allows_padding_only_when_enabled(spark):
    assert evaluate(spark, "STRING", [" -2 "], numbers.parse_number) == [None]
    assert evaluate(
        spark, "STRING", [" -2 ", "- 2"], lambda x: numbers.parse_number(x, padded=True)
    ) == [-2.0, None]


def test_parse_integer_accepts_only_64_bit_integers(spark):
    values = ["-9223372036854775808", "9223372036854775808", "1.0", " 1", "007"]
    assert evaluate(spark, "STRING", values, numbers.parse_integer) == [
        -(2**63),
        None,
        None,
        None,
        7,
    ]


def test_format_decimal_rounds_exact_value_half_even(spark):
    values = [0.125, 0.375, 2.675, 1234.5, -0.001, 100.0, 0.005]
    assert evaluate(
        spark, "DOUBLE", values, lambda x: numbers.format_decimal(x, 2)
    ) == [f"{x:.2f}" for x in values]


def test_parse_date_accepts_only_valid_strict_iso_dates(spark):
    values = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05T00",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
    ]
    assert evaluate(spark, "STRING", values, dates.parse_date) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_format_time_ignores_session_time_zone(spark):
    assert evaluate(
        spark,
        "TIMESTAMP_NTZ",
        [DST_GAP_TIMESTAMP],
        lambda x: dates.format_time(x, "timestamp"),
    ) == ["2024-03-10 02:30:00 UTC"]
    assert evaluate(spark, "TIMESTAMP_NTZ", [DST_GAP_TIMESTAMP], dates.format_time) == [
        "2024-03-10"
    ]
    with pytest.raises(ValueError, match="unknown time style"):
        dates.format_time(F.col("x"), "week")


def test_epoch_millis_does_not_overflow(spark):
    assert evaluate(
        spark, "DATE", [date(2024, 1, 1), date(1969, 12, 31)], dates.epoch_millis
    ) == [1704067200000, -86400000]


def test_seconds_between_rounds_down(spark):
    midnight = datetime(2024, 3, 10)
    end_times = [
        DST_GAP_TIMESTAMP,
        midnight - timedelta(seconds=0.5),
        midnight - timedelta(seconds=2),
        midnight,
    ]
    assert evaluate(
        spark,
        "TIMESTAMP_NTZ",
        end_times,
        lambda x: dates.seconds_between(F.lit(midnight.date()), x),
    ) == [9000, -1, -2, 0]


def test_weekday_and_weekly_date_counts_match_brute_force(spark):
    date_ranges = [
        (day(start), day(start + length))
        for start in [*range(7), -20_000]
        for length in range(1, 17)
    ]
    start_col, end_col = F.col("a"), F.col("b")
    count_cols = [
        dates.count_weekdays_between(start_col, end_col),
        dates.count_weekly_dates_between(start_col, end_col, F.lit(3)),
    ]
    for a, b, n_weekdays, n_wednesdays in (
        make_df(spark, "a DATE, b DATE", date_ranges)
        .select("a", "b", *count_cols)
        .collect()
    ):
        days_of_week = [
            (a + timedelta(days=offset)).isoweekday()
            for offset in range(1, (b - a).days)
        ]
        assert (n_weekdays, n_wednesdays) == (
            sum(weekday <= 5 for weekday in days_of_week),
            days_of_week.count(3),
        )


def test_has_theme_matches_prefix_literally(spark):
    theme_lists = [
        "TAX;ECON_A",
        "ECON_",
        "SOCIOECON_X;ECONOMY;ECONX_A",
        " ECON_A;econ_a",
        "",
        None,
    ]
    assert evaluate(
        spark, "STRING", theme_lists, lambda x: text.has_theme(x, "ECON_")
    ) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_redacts_every_api_key(spark):
    # These API keys are fake.
    messages = ["?api_key=abc&x=1 then api_key=d/e\tend api_key="]
    assert evaluate(spark, "STRING", messages, text.redact_api_key) == [
        "?api_key=***&x=1 then api_key=***\tend api_key=***"
    ]
