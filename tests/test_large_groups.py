"""Tests that operators which split large or skewed groups match the unsplit result."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import load_standardised_rows
from tests.support import (
    assert_rows_equal,
    day,
    run_duckdb_query,
    make_df,
    make_timestamp,
    rows,
    write_tables,
)
from tidegauge.operators.comovement import _correlation_mask, correlation_clusters
from tidegauge.operators.factors import standardised_histories
from tidegauge.operators.graph import connected_components
from tidegauge.operators.neighbours import find_cross_panel_neighbours
from tidegauge.operators.outliers import robust_zscore
from tidegauge.operators.running import asof_join_max, rank_descending
from tidegauge.plans.cross_market import approx_analog_days, bloc_score_ranking
from tidegauge.plans.cross_market_sql import BLOC_SCORE_RANKING, COMOVEMENT_CLUSTERS
from tidegauge.settings import AS_OF
from tidegauge.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def test_asof_join_carries_values_across_time_buckets_and_handles_hot_timestamp(spark):
    rng = random.Random(1)
    facts = [
        (
            rng.randrange(2),
            make_timestamp(0, minutes=20 * rng.randrange(5, 90)),
            rng.randrange(1000),
        )
        for _ in range(30)
    ]
    events = [
        (key, make_timestamp(0, minutes=20 * step))
        for key in range(3)
        for step in range(0, 100, 3)
    ]
    hot_ts = make_timestamp(0, hours=9, microseconds=5)
    facts += [(0, hot_ts, value) for value in range(1000, 1200)] + [
        (0, make_timestamp(0, hours=9, microseconds=6), 2000)
    ]
    events += [(0, hot_ts)] * 50 + [
        (1, hot_ts),
        (0, make_timestamp(0, hours=9, microseconds=4)),
    ]
    joined_df = asof_join_max(
        make_df(spark, "k INT, asked TIMESTAMP_NTZ", events),
        "asked",
        make_df(spark, "k INT, told TIMESTAMP_NTZ, v INT", facts),
        "told",
        "v",
        ["k"],
    )
    assert_rows_equal(
        joined_df,
        [
            (
                key,
                event_ts,
                max(
                    (v for k, fact_ts, v in facts if k == key and fact_ts <= event_ts),
                    default=None,
                ),
            )
            for key, event_ts in events
        ],
    )


@pytest.mark.parametrize("width", [0.25, 1.0, 1000.0])
def test_rank_applies_tie_tolerance_across_buckets(spark, width):
    rng = random.Random(2)
    values = [
        (rng.randrange(2), rng.randrange(10) + rng.choice([0, 0, 4e-7, -4e-7, 3e-6]))
        for _ in range(200)
    ]
    ranked_df = rank_descending(
        make_df(spark, "k INT, v DOUBLE", values), "v", ["k"], 1e-6, F.lit(width)
    )
    assert_rows_equal(
        ranked_df,
        [
            (key, v, 1 + sum(k == key and other > v + 1e-6 for k, other in values))
            for key, v in values
        ],
    )


def test_bloc_ranking_is_independent_of_bucketing(spark, awkward_dir):
    ranking_df = bloc_score_ranking(spark, awkward_dir, markets_per_task=1)
    assert_rows_equal(
        ranking_df, run_duckdb_query(awkward_dir, BLOC_SCORE_RANKING), tolerance=1e-6
    )


def test_medians_are_exact_for_skewed_groups(spark):
    rng = np.random.default_rng(3)
    groups = [
        rng.standard_cauchy(4000),
        rng.normal(size=3001).round(1),
        np.repeat([1.0, 5.0], 400),
        np.ones(50),
        rng.normal(size=12),
        np.arange(4.0),
    ]
    df = make_df(
        spark,
        "k INT, v DOUBLE",
        [(key, v) for key, group in enumerate(groups) for v in group],
    ).repartition(6)
    expected = []
    for key, group in enumerate(groups):
        median = np.median(group)
        mad = np.median(np.abs(group - median))
        expected += [
            (key, v, median, mad, 0.6745 * (v - median) / mad if mad else None)
            for v in group
        ]
    assert_rows_equal(
        robust_zscore(df, "v", ["k"], df.groupBy("k").count(), task_rows=10), expected
    )


def test_connected_components_handles_long_chain_and_hub(spark):
    chain = random.Random(4).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 30)],
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = [
        *[(node, 100) for node in chain],
        *[(node, 10) for node in [50, *range(10, 30)]],
        (1, 1),
        (2, 1),
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a INT, b INT", edges), "a", "b"), expected
    )


def test_correlation_clusters_are_independent_of_tiling(spark, tmp_path):
    rng = np.random.default_rng(5)
    phases = rng.permutation([*np.arange(12) * 0.25, *(4 + np.arange(4) * 0.2)])
    series = {
        market: {d: np.sin(d / 5 + phase) for d in range(120) if rng.random() < 0.85}
        for market, phase in enumerate(phases)
    }
    series[20] = {d: np.sin(d / 5) for d in range(59)}
    series[21] = {-1: 5.0} | dict.fromkeys(range(120), 0.1)
    series[22] = {-2: 7.0} | dict.fromkeys(range(120), 0.3)
    series[23] = {-3: 1e7} | {d: np.sin(d / 5) for d in range(120)}
    data_dir = write_tables(
        tmp_path,
        markets=[
            (market, "M", 1 if market else None, None, None) for market in [*series, 30]
        ],
        observations=[
            (market, "SPREAD", day(d), v, make_timestamp(d))
            for market, values in series.items()
            for d, v in values.items()
        ],
    )
    histories_df = standardised_histories(
        read_table(spark, data_dir, "observations"), ["obs_value"], ["market_id"], AS_OF
    )
    clusters_df = correlation_clusters(
        histories_df,
        read_table(spark, data_dir, "markets"),
        "market_id",
        "bloc_id",
        0.8,
        60,
        tile_members=4,
    )
    expected = rows(run_duckdb_query(data_dir, COMOVEMENT_CLUSTERS))
    assert max(size - degree for _, _, size, degree in expected) > 5
    assert_rows_equal(clusters_df, expected)


@pytest.mark.parametrize("limits", [{"task_rows": 64}, {"max_depth": 1}])
def test_neighbours_are_exact_with_many_cells_and_skewed_cells(spark, limits):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(30, 40, 3))
    points[:10, :35] = 0.5
    points[11] += 50
    points[12, -1] = 0.5
    records = [(key, day(d), *points[key, d]) for key in range(30) for d in range(40)]
    points_df = make_df(
        spark, "k INT, obs_date DATE, x DOUBLE, y DOUBLE, z DOUBLE", records
    )
    neighbours_df = find_cross_panel_neighbours(
        points_df.filter(points_df.obs_date == day(39)),
        points_df,
        "k",
        ["x", "y", "z"],
        10,
        cell_rows=16,
        **limits,
    )
    expected = []
    for key in range(30):
        candidates = sorted(
            (np.linalg.norm(point - points[key, -1]), k, d)
            for k, d, *point in records
            if k != key
        )
        expected += [
            (key, rank, k, d, distance)
            for rank, (distance, k, d) in enumerate(candidates[:10], 1)
        ]
    assert_rows_equal(
        neighbours_df.select("k", "rank", "panel", "obs_date", "distance"), expected
    )


def test_neighbour_search_handles_single_panel_cells_and_duplicate_points(spark):
    records = [(0, day(d), 100.0 + d) for d in range(300)]
    records += [(key, day(d), 0.0) for key in (1, 2, 3) for d in range(90)]
    points_df = make_df(spark, "k INT, obs_date DATE, x DOUBLE", records)
    neighbours_df = find_cross_panel_neighbours(
        points_df.filter(points_df.obs_date == day(89)),
        points_df,
        "k",
        ["x"],
        2,
        cell_rows=60,
    )
    nearest = {0: (1, 189.0), 1: (2, 0.0), 2: (1, 0.0), 3: (1, 0.0)}
    expected = [
        (key, d + 1, panel, day(d), distance)
        for key, (panel, distance) in nearest.items()
        for d in (0, 1)
    ]
    assert_rows_equal(
        neighbours_df.select("k", "rank", "panel", "obs_date", "distance"), expected
    )


@pytest.mark.parametrize("count", [10, 5000])
def test_analog_days_returns_k_nearest_or_all_available(spark, awkward_dir, count):
    z = load_standardised_rows(awkward_dir)
    expected = []
    for market, market_pdf in z.groupby("market_id"):
        distances = np.sort(
            np.linalg.norm(z.drop(market) - market_pdf.iloc[-1], axis=1)
        )
        expected += [
            (market, rank, distance)
            for rank, distance in enumerate(distances[:count], 1)
        ]
    analogs_df = approx_analog_days(spark, awkward_dir, count=count)
    assert_rows_equal(
        analogs_df.select("market_id", "analog_rank", "distance"), expected
    )


def test_correlation_mask_is_exact_for_series_nearly_constant_on_overlapping_days():
    rng = np.random.default_rng(2)
    series = rng.normal(size=60) + rng.normal(size=(50, 60)) * rng.uniform(
        0, 1, (50, 1)
    )
    series[:40] = 5 + 1e-9 * series[:40]
    series[:5] = 5
    series[rng.random(series.shape) < 0.2] = np.nan
    expected = pd.DataFrame(series.T - 5).corr(min_periods=38).to_numpy() >= 0.8
    assert (_correlation_mask(series, series, 0.8, 38) == expected).all()
