"""Test reports on small synthetic datasets against hand-computed results. Day 0 is a Monday."""

from __future__ import annotations

import math

import pytest

from tests.awkward import SERIES_CATALOG, FEATURE_CODES
from tests.support import assert_rows_equal, body, day, make_timestamp, write_tables
from tidegauge.plans import (
    diagnostics,
    features,
    panels,
    quality,
    responses,
    scores,
    snapshots,
    tone,
)
from tidegauge.plans.observation_store import feed_reconciliation

LAST_DAY = 181
SQRT_2 = math.sqrt(2)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        assert_rows_equal(job(spark, write_tables(tmp_path, **tables)), expected)

    return assert_job_output


def reading(
    code: str, obs_day: int, value: float, received_day: float = 0, market: int = 1
) -> tuple:
    return (market, code, day(obs_day), float(value), make_timestamp(received_day))


def panel(*columns: list[float], market: int = 1, first_day: int = 0) -> list[tuple]:
    """Build daily observations for the leading features. The remaining features are constant at 0."""
    series = zip(FEATURE_CODES, [*columns, *[[0]] * 5])
    return [
        reading(code, i, x, i, market)
        for code, values in series
        for i, x in enumerate(values, first_day)
    ]


def story(
    story_id: int,
    published_at,
    tone_score: float,
    volume: int = 1,
    themes: str = "ECON_A",
    market: int = 1,
) -> tuple:
    return (
        story_id,
        market,
        published_at,
        published_at,
        None,
        themes,
        float(tone_score),
        volume,
    )


def download(run_id: int, *records: tuple, status: int = 200) -> tuple:
    return (run_id, "REPO", make_timestamp(9), status, body(*records), None)


def test_snapshot_diff_skips_invalid_download_and_compares_numerically(check):
    check(
        snapshots.snapshot_diff,
        [
            (1, 3, 1, "REPO", "b", 2.0, 4.0, "revised"),
            (1, 3, 1, "REPO", "c", 3.0, None, "removed"),
            (1, 3, 1, "REPO", "d", None, 5.0, "added"),
        ],
        fetch_runs=[(run_id, 1, "snapshot", make_timestamp(0)) for run_id in (1, 2, 3)],
        responses=[
            download(1, ("a", "1.5"), ("b", "2"), ("c", "3")),
            download(2, ("a", "9"), ("b", None)),
            download(3, ("a", "1.50"), ("b", "1"), ("b", "4"), ("c", "."), ("d", "5")),
        ],
    )


def test_feed_reconciliation_uses_latest_run_per_date(check):
    check(
        feed_reconciliation,
        [(1, "REPO", 2, 1, 1, 1), (1, "repo", 0, 0, 0, 1)],
        fetch_runs=[
            (1, 1, "snapshot", make_timestamp(0)),
            (2, 1, "index", make_timestamp(1)),
        ],
        responses=[
            download(1, (day(0), "7"), (day(1), "2"), (day(2), "3"), (day(3), "4")),
            download(2, (day(0), "1"), (day(1), ".")),
        ],
        observations=[
            *[
                reading("REPO", *pair)
                for pair in [
                    (0, 1),
                    (1, 2.0000009),
                    (2, 3.000002),
                    (3, math.nan),
                    (4, 5),
                ]
            ],
            reading("repo", 0, 1),
        ],
    )


def test_dropped_record_audit_reports_first_failed_check(check):
    invalid = download(
        1,
        (None, None),
        (None, "."),
        (None, "x"),
        ("soon", "inf"),
        ("2024-02-30", "1"),
        (day(0), " 1 "),
    )
    counts = {
        "no_value": 1,
        "placeholder": 1,
        "no_date": 1,
        "not_a_number": 1,
        "bad_date": 1,
    }
    check(
        responses.dropped_record_audit,
        [
            *[(day(9), "REPO", kind, count, 1) for kind, count in counts.items()],
            (day(9), "REPO", "usable", 3, 2),
        ],
        responses=[
            invalid,
            invalid,
            download(2, (day(0), "1"), (day(0), "1")),
            download(3, (day(0), "1"), status=203),
        ],
    )


def test_point_in_time_panel_uses_values_from_their_received_date(check):
    updates = [
        reading("SPREAD", LAST_DAY - 2, 2, LAST_DAY - 0.001),
        reading("SPREAD", LAST_DAY - 3, 9, LAST_DAY),
        reading("SPREAD", LAST_DAY, 8, LAST_DAY + 1),
    ]
    check(
        panels.point_in_time_panel,
        [
            (1, day(LAST_DAY - lag), spread, 0.0, 0.0, 0.0, 0.0)
            for lag, spread in enumerate([2.0, 2.0, 1.0, 1.0])
        ],
        observations=panel([1], first_day=LAST_DAY - 3) + updates,
    )


def test_trading_day_panel_forward_fills_across_weekends_and_holidays(check):
    monday = LAST_DAY - 6
    check(
        panels.trading_day_panel,
        [
            (1, day(monday + i), spread, 0.0, 0.0, 0.0, 0.0)
            for i, spread in [(0, 1.0), (1, 1.0), (3, 5.0), (4, 5.0)]
        ],
        markets=[(1, "M", None, "c", None)],
        holidays=[
            ("c", day(monday + 2), None),
            ("c", day(monday + 2), None),
            ("C", day(monday), None),
        ],
        observations=[
            *panel([1], first_day=monday - 1),
            reading("SPREAD", monday + 2, 5),
        ],
    )


def test_series_gaps_counts_only_expected_dates(check):
    check(
        quality.series_gaps,
        [(1, "ASSETS", day(2), day(23), 2), (1, "REPO", day(7), day(11), 2)],
        series_catalog=SERIES_CATALOG,
        markets=[(1, "M", None, "c", None)],
        holidays=[("c", day(9), None)],
        observations=[reading("REPO", i, 1) for i in (4, 7, 11)]
        + [reading("ASSETS", i, 1) for i in (2, 23, 30)],
    )


def test_revision_summary_breaks_timestamp_ties_by_ascending_value(check):
    revisions = [
        (0, 5, 1),
        (0, 4, 1),
        (0, 3, 2),
        (1, 2, 1),
        (1, 1, 1),
        (2, 7, 1),
        (2, 7, 2),
        (2, math.inf, 3),
    ]
    check(
        quality.revision_summary,
        [
            (1, "REPO", day(0), 3, 4.0, 3.0, 5.0, True),
            (1, "REPO", day(1), 2, 1.0, 2.0, 2.0, False),
        ],
        observations=[reading("REPO", *revision) for revision in revisions],
    )


def test_latest_observation_handles_large_catalog(spark, tmp_path):
    tables = {
        "series_catalog": [
            (f"S{i}", f"s{i}", "d", 5, None, None) for i in range(100_001)
        ],
        "markets": [(1, "M", None, None, None)],
        "observations": [
            reading("S7", LAST_DAY - 2, 4),
            reading("S7", LAST_DAY + 1, 5),
            reading("other", 0, 1),
        ],
    }
    latest = quality.latest_observation(
        spark, write_tables(tmp_path, **tables)
    ).toArrow()
    assert len(latest) == 100_001
    assert_rows_equal(latest.drop_null(), [(1, "S7", day(LAST_DAY - 2), 4.0, 2)])


def test_tone_lead_lag_requires_thirty_pairs(check):
    check(
        tone.tone_lead_lag,
        [(1, 14, 30, -1.0)],
        news=[story(i, make_timestamp(i), i % 7) for i in range(30)],
        observations=[reading("SPREAD", i + 14, -2 * (i % 7)) for i in range(30)],
    )


def test_release_tone_reaction_windows_include_start_and_exclude_end(check):
    stories = [(-72.01, 9, 1), (-72, 1, 3), (-0.01, 5, 1), (0, -2, 1), (72, 9, 1)]
    check(
        tone.release_tone_reaction,
        [
            (1, day(5), make_timestamp(10), 2, 1, 2.0, -2.0),
            (1, day(40), make_timestamp(50), 0, 0, None, None),
        ],
        observations=[
            reading("CLAIMS", 5, 1, 10),
            reading("CLAIMS", 5, 2, 11),
            reading("CLAIMS", 40, 1, 50),
        ],
        news=[
            story(i, make_timestamp(10, hours=hours), *rest)
            for i, (hours, *rest) in enumerate(stories)
        ],
    )


def test_tone_rollup_groups_unknown_markets_under_null_bloc(check):
    check(
        tone.tone_rollup,
        [
            (day(0), "market", 5, 1, 1, 4, 1.0),
            (day(0), "market", None, 2, 1, 1, 6.0),
            (day(0), "market", None, 3, 1, 3, 2.0),
            (day(0), "bloc", 5, None, 1, 4, 1.0),
            (day(0), "bloc", None, None, 2, 4, 3.0),
            (day(0), "world", None, None, 3, 8, 2.0),
        ],
        markets=[(1, "M", 5, None, None), (2, "N", None, None, None)],
        news=[
            story(1, make_timestamp(0), 1, 4),
            story(2, make_timestamp(30.99), 6, 1, market=2),
            story(3, make_timestamp(9), 2, 3, market=3),
            story(4, make_timestamp(31), 9, 0),
        ],
    )


def test_tone_rollup_returns_null_volume_on_overflow(check):
    check(
        tone.tone_rollup,
        [
            (day(0), "market", None, 1, 2, None, 5.0),
            (day(0), "market", None, 2, 1, 2, -3.0),
            (day(0), "bloc", None, None, 3, None, 5.0),
            (day(0), "world", None, None, 3, None, 5.0),
        ],
        markets=[],
        news=[
            story(1, make_timestamp(0), 5, 2**62),
            story(2, make_timestamp(0), 5, 2**62),
            story(3, make_timestamp(0), -3, 2, market=2),
        ],
    )


def test_theme_tone_drivers_breaks_ties_by_code_point(check):
    check(
        tone.theme_tone_drivers,
        [
            (1, day(0), 1, "ECON_z", 2, 4, 4.0),
            *[
                (1, day(0), rank, f"ECON_{letter}", 1, 1, 1.0)
                for rank, letter in enumerate("ABCa", 2)
            ],
        ],
        news=[
            story(
                1,
                make_timestamp(0),
                1,
                1,
                "ECON_b;ECON_a;ECON_C;ECON_B;ECON_A;ECON_z; ECON_0",
            ),
            story(2, make_timestamp(1), 5, 3, "ECON_z;ECON_z"),
        ],
    )


def test_smoothed_series_has_ten_day_half_life(check):
    check(
        panels.smoothed_series,
        [
            (1, "REPO", day(0), 8.0, 8.0),
            (1, "REPO", day(10), 4.0, 6.0),
            (1, "REPO", day(30), 2.0, 3.0),
        ],
        observations=[
            reading("REPO", *pair)
            for pair in [(0, 8), (10, 4), (10, 1), (20, math.nan), (30, 2)]
        ],
    )


def test_divergence_episodes_merges_consecutive_rows_regardless_of_sign(check):
    # Two series alternating between 1 and -1 diverge on two of n days. On those days |pc2| is sqrt(2),
    # or sqrt(n / 2) standard deviations: above the threshold of 2 for n = 10, below it for n = 6.
    def make_diverging_panel(n: int, market: int) -> list[tuple]:
        return panel(
            [1, -1] * (n // 2), [1, -1] * (n // 2 - 1) + [-1, 1], market=market
        )

    obs = make_diverging_panel(10, 1) + make_diverging_panel(6, 2)
    check(
        diagnostics.divergence_episodes,
        [(1, day(8), day(9), 2, SQRT_2)],
        observations=obs,
    )


def test_feature_sensitivity_is_null_when_only_varying_feature_is_dropped(check):
    # In market 2 the correlation is 1/2, so the explained variance ratios are 3/4 and 1/4
    # and the index is 2 * SPREAD + REPO: 0, 4, 5.
    check(
        diagnostics.feature_sensitivity,
        [
            (1, "SPREAD", None, None),
            *[(1, code, 25.0, 0.0) for code in FEATURE_CODES[1:]],
            (2, "SPREAD", 50.0, 70 / 3),
            (2, "REPO", 100.0, 10.0),
            *[(2, code, 100.0, 0.0) for code in FEATURE_CODES[2:]],
        ],
        observations=panel([0, 4, 1])
        + panel([0, 1, 2], [0, 2, 1], market=2)
        + panel([3, 3], market=3),
    )


def test_pooled_pca_index_min_max_scales_across_markets(check):
    # The z-scores are [-1, 1] in market 1 and [-0.5, -0.5, -0.5, -0.5, 2] in market 2.
    market_1 = [(1, day(0), -1.0, 0.0, -1.0, 0.0), (1, day(1), 1.0, 0.0, 1.0, 200 / 3)]
    market_2 = [
        *[(2, day(i), -0.5, 0.0, -0.5, 50 / 3) for i in range(4)],
        (2, day(4), 2.0, 0.0, 2.0, 100.0),
    ]
    obs = panel([1, 3]) + panel([0, 0, 0, 0, 50], market=2) + panel([3, 3], market=3)
    check(scores.pooled_pca_index, market_1 + market_2, observations=obs)


def test_index_method_gap_is_zero_when_incremental_pca_is_exact(check):
    two_features = panel([i % 5 for i in range(70)], [i % 7 + i / 9 for i in range(70)])
    one_batch = panel(
        *([i**power % 11 for i in range(31)] for power in (1, 2, 3)), market=2
    )
    obs = two_features + one_batch + panel([3, 3], market=3)
    check(
        diagnostics.index_method_gap,
        [(1, 0.0, 0.0, 1.0), (2, 0.0, 0.0, 1.0)],
        observations=obs,
    )


def test_extreme_values_do_not_drop_markets(spark, tmp_path):
    obs = [
        row
        for market, peak in enumerate([1e151, 1e300])
        for row in panel([0, peak, 0], [2, 1, 2], market=market)
    ]
    data_dir = write_tables(
        tmp_path,
        observations=obs,
        markets=[(market, "M", None, None, None) for market in (0, 1)],
    )
    assert_rows_equal(
        quality.panel_readiness(spark, data_dir).select("status", "n_rows"),
        [("ready", 3)] * 2,
    )
    assert_rows_equal(
        scores.composite_index(spark, data_dir).select("score"),
        [(0.0,), (100.0,), (0.0,)] * 2,
    )
    assert_rows_equal(
        features.feature_correlations(spark, data_dir).select("correlation").dropna(),
        [(-1.0,)] * 2,
    )
