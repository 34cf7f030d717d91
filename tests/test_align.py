"""Tests for selecting series and aligning them into panels."""

from __future__ import annotations

import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, day, make_df, rows
from tidegauge.operators import align, series

LONG_SCHEMA = "series STRING, obs_date DATE, obs_value DOUBLE"
FEATURES = {"a": "a", "b": "b"}


def test_alignment_rules(spark):
    observations = [
        ("b", date(2023, 1, 7), 77.0),  # One day too old to seed the forward fill.
        ("a", day(1), 1.0),  # Before the first usable observation of b.
        ("a", day(2), 5.0),
        ("a", day(2), 2.0),
        ("b", day(2), 10.0),
        ("x", day(3), 7.0),  # Not a feature, but adds a date to the spine.
        ("a", day(4), 3.0),
        ("b", day(4), math.nan),
        ("b", day(5), math.inf),
        ("b", None, 4.0),
        ("b", day(9), 20.0),  # After the as-of date.
    ]
    panel_df = align.align_panel(
        make_df(spark, LONG_SCHEMA, observations), FEATURES, as_of=day(7)
    )
    assert rows(panel_df) == [
        (day(2), 5.0, 10.0),
        (day(3), 5.0, 10.0),
        (day(4), 3.0, 10.0),
    ]
    assert rows(align.get_latest_rows(panel_df)) == [(day(4), 3.0, 10.0)]


def test_forward_fills_values_onto_spine_dates(spark):
    obs_df = make_df(
        spark, LONG_SCHEMA, [("a", day(0), 1.0), ("b", day(1), 2.0), ("a", day(3), 3.0)]
    )
    spine_df = make_df(spark, "obs_date DATE", [(day(0),), (day(2),), (day(5),)])
    assert rows(align.align_panel(obs_df, FEATURES, spine=spine_df)) == [
        (day(2), 1.0, 2.0),
        (day(5), 3.0, 2.0),
    ]


def test_year_lookback_differs_from_365_days_across_leap_day(spark):
    obs_df = make_df(
        spark, "obs_date DATE", [(day(offset),) for offset in range(-400, 200)]
    )
    assert rows(series.lookback_days(obs_df, date(2024, 6, 1), 365))[0] == (
        date(2023, 6, 2),
    )
    assert rows(series.lookback_years(obs_df, date(2024, 6, 1)))[0] == (
        date(2023, 6, 1),
    )
    leap_day_window = rows(series.lookback_years(obs_df, date(2024, 2, 29)))
    assert (leap_day_window[0], leap_day_window[-1]) == (
        (date(2023, 2, 28),),
        (date(2024, 2, 29),),
    )


def test_weekly_resample_averages_daily_means(spark):
    observations = [
        ("a", day(1), 1.0, 3),
        ("a", day(1), 3.0, 3),
        ("a", day(2), 8.0, 3),
        ("a", day(3), 7.0, 3),
    ]
    weekly_df = series.resample(
        make_df(spark, f"{LONG_SCHEMA}, week_end INT", observations), frequencies=["w"]
    )
    assert rows(weekly_df) == [("a", "w", day(2), 5.0, 2), ("a", "w", day(9), 7.0, 1)]


def test_union_series_matches_columns_by_name_and_keeps_duplicates(spark):
    tagged_df = series.tag_series(
        make_df(spark, "n INT, d DATE", [(1, day(0))]), "a", "d", "n"
    )
    union_df = series.union_series(
        tagged_df, tagged_df.select("obs_value", "obs_date", "series")
    )
    assert rows(union_df) == [("a", day(0), 1.0)] * 2


OBSERVATION_STRATEGY = st.tuples(
    st.integers(1, 3),
    st.sampled_from("abx"),
    st.integers(0, 8).map(day) | st.none(),
    st.sampled_from([1.0, 2.0, -3.0, math.nan, math.inf, None]),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(OBSERVATION_STRATEGY, min_size=30, max_size=80))
def test_panel_matches_reference_and_forward_fill_is_idempotent(spark, observations):
    valid_rows = [
        row
        for row in observations
        if row[2] and row[3] is not None and math.isfinite(row[3])
    ]
    expected = []
    for key, obs_date in {(row[0], row[2]) for row in valid_rows}:
        histories = [
            [
                (d, v)
                for k, s, d, v in valid_rows
                if (k, s) == (key, code) and d <= obs_date
            ]
            for code in FEATURES
        ]
        if all(histories):
            expected.append(
                (key, obs_date, *[max(history)[1] for history in histories])
            )

    panel_df = align.align_panel(
        make_df(spark, f"k INT, {LONG_SCHEMA}", observations).repartition(3),
        FEATURES,
        ["k"],
    )
    assert_rows_equal(panel_df, expected)
    assert_rows_equal(align.forward_fill(panel_df, ["a", "b"], ["k"]), expected)


def test_get_latest_rows_preserves_nulls_and_handles_empty_panel(spark):
    latest_rows = [
        (1, day(2), None, "b"),
        (2, None, 4.0, None),
        (None, day(1), 6.0, "e"),
    ]
    earlier_rows = [
        (1, day(1), 1.0, "a"),
        (1, None, 3.0, "c"),
        (None, day(0), 5.0, "d"),
    ]
    panel_df = make_df(
        spark,
        "k INT, obs_date DATE, x DOUBLE, note STRING",
        latest_rows + earlier_rows + latest_rows,
    )
    assert rows(align.get_latest_rows(panel_df, ["k"])) == latest_rows
    assert rows(align.get_latest_rows(panel_df)) == latest_rows[:1]
    assert rows(align.get_latest_rows(panel_df.filter("x > 9"))) == []
