"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support import assert_rows_equal, run_duckdb_query, rows
from tidegauge.plans import coverage, quality
from tidegauge.plans.panels_sql import VALID_OBS
from tidegauge.plans.tone_sql import ECONOMIC_THEMES_EXPR, MARKET_NEWS, WEIGHTABLE_NEWS
from tidegauge.sinks.versioned import VersionedTable


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantile(
    sorted_values: list, estimate, quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_tone_quantiles_are_within_error_bounds(spark, data_dir):
    exact_rows = rows(
        run_duckdb_query(
            data_dir,
            f"SELECT market_id, month_start, list(tone ORDER BY tone) FROM {MARKET_NEWS} WHERE isfinite(tone) GROUP BY ALL",
        )
    )
    for (*group_key, tones), actual in zip(
        exact_rows, rows(coverage.approx_tone_quantiles(spark, data_dir)), strict=True
    ):
        assert actual[:3] == (*group_key, len(tones))
        for quantile, estimate in zip([0.05, 0.5, 0.95], actual[3:], strict=True):
            assert_quantile(tones, estimate, quantile, 0.01)


def test_arrival_lag_quantiles_are_within_error_bounds(spark, data_dir):
    lag_expr = (
        "floor((epoch_us(received_at) - epoch_us(obs_date::TIMESTAMP)) / 1e6)::BIGINT"
    )
    exact_rows = rows(
        run_duckdb_query(
            data_dir,
            f"SELECT series, list_sort(list({lag_expr})) FROM {VALID_OBS} GROUP BY ALL",
        )
    )
    for (series, lags), actual in zip(
        exact_rows, rows(quality.approx_arrival_lag(spark, data_dir)), strict=True
    ):
        assert actual[:3] == (series, len(lags), lags[-1])
        for quantile, estimate in zip([0.5, 0.95, 0.99], actual[3:], strict=True):
            assert_quantile(lags, estimate, quantile, 0.001)


def test_theme_reach_is_within_error_bounds_for_any_month_range(spark, data_dir, out):
    def assert_within_tolerance(
        estimates_df, period_expr: str, condition: str = "true"
    ):
        mentions_sql = f"""(
            SELECT *, unnest({ECONOMIC_THEMES_EXPR}) AS theme FROM news
            WHERE outlet IS NOT NULL AND published_at IS NOT NULL)"""
        exact_counts = run_duckdb_query(
            data_dir,
            f"SELECT theme, {period_expr} count(DISTINCT outlet) FROM {mentions_sql} WHERE {condition} GROUP BY ALL",
        )
        for actual, expected in zip(
            rows(estimates_df), rows(exact_counts), strict=True
        ):
            assert actual[:-1] == expected[:-1]
            assert actual[-1] >= 1
            assert abs(actual[-1] - expected[-1]) <= max(2, 0.05 * expected[-1])

    reach_df = coverage.approx_theme_reach(spark, data_dir, out)
    assert_within_tolerance(
        reach_df.filter("period != 'all'"), "strftime(published_at, '%Y-%m'),"
    )
    assert_within_tolerance(reach_df.filter("period = 'all'"), "'all',")
    sketches_df = VersionedTable(
        spark, f"{out}/sketches", "theme STRING, month_start DATE, outlets BINARY"
    ).read()
    quarter_reach_df = coverage.estimate_distinct_outlets(
        sketches_df, date(2024, 1, 1), date(2024, 3, 1)
    )
    assert_within_tolerance(
        quarter_reach_df,
        "",
        "published_at >= '2024-01-01' AND published_at < '2024-04-01'",
    )


def test_dominant_outlets_match_exact_query(spark, data_dir):
    exact_sql = f"""
        SELECT outlet, sum(volume)::BIGINT AS own, (sum(own) OVER ())::BIGINT AS total
        FROM {WEIGHTABLE_NEWS} WHERE outlet IS NOT NULL GROUP BY outlet QUALIFY own * 100 >= total"""
    assert_rows_equal(
        coverage.approx_dominant_outlets(spark, data_dir),
        run_duckdb_query(data_dir, exact_sql),
    )
