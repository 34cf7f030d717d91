"""Tests for fitted models against dense reference solutions or held-out ground truth."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward import FEATURE_CODES, build_edge_case_tables
from tests.brute_force import load_standardised_rows
from tests.support import (
    assert_rows_equal,
    day,
    run_duckdb_query,
    make_df,
    make_timestamp,
    rows,
    read_output_rows,
    write_tables,
)
from tidegauge.operators import planning, regression
from tidegauge.operators.align import pivot_max
from tidegauge.operators.clustering import kmeans
from tidegauge.operators.factors import dynamic_factor
from tidegauge.operators.scale import minmax_score
from tidegauge.operators.series import lookback_years
from tidegauge.plans import learning
from tidegauge.plans.coverage import bias_adjusted_tone, outlet_bias
from tidegauge.plans.cross_market import common_factor
from tidegauge.plans.panels_sql import DAILY_MAX_OBS, YEAR_FILTER
from tidegauge.plans.tone_sql import MARKET_NEWS
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, FEATURES, MARKET_KEY
from tidegauge.sources.tables import read_table


def test_common_factor_matches_leading_singular_vector(spark, awkward_dir, out):
    spreads_pdf = run_duckdb_query(
        awkward_dir,
        f"SELECT * FROM {DAILY_MAX_OBS} WHERE series = 'SPREAD' AND {YEAR_FILTER}",
    ).to_pandas()
    wide_pdf = spreads_pdf.pivot(
        index="obs_date", columns="market_id", values="obs_value"
    )
    wide_pdf = wide_pdf.loc[:, wide_pdf.min() < wide_pdf.max()].dropna(how="all")
    matrix = ((wide_pdf - wide_pdf.mean()) / wide_pdf.std(ddof=0)).fillna(0).T
    factor = np.linalg.svd(matrix)[2][0]
    factor *= np.sign(factor[np.abs(factor).argmax()])
    loadings = matrix @ factor
    assert_rows_equal(
        common_factor(spark, awkward_dir, out),
        zip(
            wide_pdf.columns, wide_pdf.count(), loadings, loadings**2 / wide_pdf.count()
        ),
    )
    assert_rows_equal(
        read_output_rows(spark, f"{out}/factor", "obs_date DATE, factor DOUBLE"),
        zip(wide_pdf.index, factor),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_outlet_bias_approximates_dense_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    news_pdf = run_duckdb_query(
        data_dir,
        f"SELECT * FROM {MARKET_NEWS} WHERE outlet IS NOT NULL AND isfinite(tone)",
    ).to_pandas()
    design = pd.get_dummies(news_pdf["outlet"], dtype=float)
    demeaned = design - design.groupby(
        [news_pdf["market_id"], news_pdf["news_date"]]
    ).transform("mean")
    bias = np.linalg.solve(
        demeaned.T @ demeaned + 10 * np.eye(design.shape[1]),
        demeaned.T @ news_pdf["tone"],
    )
    assert_rows_equal(
        outlet_bias(spark, data_dir),
        zip(design.columns, design.sum().astype(int), bias),
        tolerance=0.005,
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_adjusted_tone_is_robust_to_outlet_mix(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(planning, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(regression, "is_small", lambda _: False)
    reports = [(offset, "glad", 2.0, 1 + 8 * (offset % 2)) for offset in range(200)]
    reports += [(offset, "glum", -2.0, 9 - 8 * (offset % 2)) for offset in range(200)]
    news = [
        (
            record_id,
            1,
            make_timestamp(offset),
            make_timestamp(offset),
            outlet,
            "ECON_A",
            tone,
            volume,
        )
        for record_id, (offset, outlet, tone, volume) in enumerate(
            [*reports, (300, None, 4.0, 1)]
        )
    ]
    # The ridge penalty of 10 leaves 10 / (200 + 10) of each outlet's bias uncorrected.
    expected = [
        (1, day(offset), tone, tone / 21)
        for offset, tone in enumerate([-1.6, 1.6] * 100)
    ]
    adjusted_df = bias_adjusted_tone(spark, write_tables(tmp_path, news=news))
    assert_rows_equal(
        adjusted_df, [*expected, (1, day(300), 4.0, 4.0)], tolerance=0.005
    )


def _best_kmeans_cost(points: np.ndarray, starts: int) -> float:
    costs = []
    for seed in range(starts):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(60):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in range(4)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_regime_clusters_are_consistent_and_near_reference_kmeans_cost(
    spark, sample_dir, out
):
    z = load_standardised_rows(sample_dir)
    labels_pdf = (
        learning.regime_clusters(spark, sample_dir, out)
        .toPandas()
        .set_index(["market_id", "obs_date"])
    )
    assert len(labels_pdf) == len(z)
    labels_pdf = labels_pdf.loc[z.index]
    centroids = z.groupby(labels_pdf["regime"]).mean()
    distances = np.linalg.norm(z.to_numpy()[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids[0].is_monotonic_increasing
    assert labels_pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(z)), labels_pdf["regime"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == labels_pdf["regime"]).mean() >= 0.95
    assert (labels_pdf["distance"] ** 2).sum() <= 1.25 * _best_kmeans_cost(
        z.to_numpy(), starts=10
    )
    saved_centroids = read_output_rows(
        spark, f"{out}/centres", "regime INT, centre ARRAY<DOUBLE>"
    )
    assert np.array([centroid for _, centroid in saved_centroids]) == pytest.approx(
        centroids.to_numpy()
    )


@pytest.mark.parametrize(
    ("values", "regimes"),
    [([5, 5, 1], [2, 2, 1]), ([1, 1.001, 1.002, *[900] * 50], [1, 2, 3, *[4] * 50])],
)
def test_regime_count_is_reduced_only_with_too_few_distinct_rows(
    spark, tmp_path, values, regimes
):
    obs = [
        (1, code, day(offset), float(value), make_timestamp(0))
        for code in FEATURE_CODES
        for offset, value in enumerate(values)
    ]
    labels_df = learning.regime_clusters(
        spark, write_tables(tmp_path, observations=obs)
    )
    assert [regime for _, _, regime, _ in rows(labels_df)] == regimes


def test_kmeans_assigns_rare_points_to_separate_clusters(spark):
    points_df = make_df(spark, "x DOUBLE", [(0.1,)] * 2000 + [(5.0,), (-5.0,)])
    cluster_col, centroids = kmeans(points_df, ["x"], 4)
    assert rows(points_df.groupBy(cluster_col).count()) == [(1, 1), (2, 2000), (3, 1)]
    assert centroids[:, 0] == pytest.approx([-5, 0.1, 5])


def test_stress_classifier_meets_holdout_auc_threshold(spark, sample_dir, out):
    predictions_pdf = learning.stress_classifier(spark, sample_dir, out).toPandas()
    labels_sql = "SELECT market_id, label_date AS obs_date, max(stressed) AS label FROM stress_labels GROUP BY ALL"
    labelled_pdf = predictions_pdf.merge(
        run_duckdb_query(sample_dir, labels_sql).to_pandas()
    )
    positive_probs, negative_probs = (
        labelled_pdf.loc[labelled_pdf["label"] == label, "probability"].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2
    assert predictions_pdf["obs_date"].min() == date(2024, 4, 1)
    assert auc >= 0.75
    assert_rows_equal(
        read_output_rows(spark, f"{out}/evaluation", "holdout_auc DOUBLE"),
        [(auc,)],
        tolerance=0.005,
    )


def test_holdout_labels_do_not_leak_into_stress_model(spark, tmp_path):
    tables = build_edge_case_tables()
    modified_labels = [
        (market, label_date, 1 if label_date >= learning.HOLDOUT_FROM else label)
        for market, label_date, label in tables["stress_labels"]
    ]
    single_class_labels = [
        (market, label_date, int(label_date >= learning.HOLDOUT_FROM))
        for market, label_date, _ in modified_labels
    ]
    original_df, modified_df, untrained_df = (
        learning.stress_classifier(
            spark,
            write_tables(
                tmp_path / str(i),
                observations=tables["observations"],
                stress_labels=labels,
            ),
        )
        for i, labels in enumerate(
            [tables["stress_labels"], modified_labels, single_class_labels]
        )
    )
    assert_rows_equal(modified_df, original_df)
    assert rows(untrained_df) == [
        (market, obs_date, None) for market, obs_date, _ in rows(original_df)
    ]


def test_claims_nowcast_matches_per_market_ridge_regression(spark, awkward_dir):
    expected = []
    for market, market_pdf in (
        run_duckdb_query(awkward_dir, f"SELECT * FROM {DAILY_MAX_OBS}")
        .to_pandas()
        .groupby("market_id")
    ):
        wide_pdf = (
            market_pdf.pivot(index="obs_date", columns="series", values="obs_value")
            .reindex(columns=FEATURE_CODES)
            .sort_index()
        )
        claims = wide_pdf["CLAIMS"].dropna()
        x = pd.DataFrame(
            [
                wide_pdf.loc[
                    end - timedelta(days=6) : end, ["SPREAD", "REPO", "TONE"]
                ].mean()
                for end in claims.index
            ],
            claims.index,
        ).dropna()
        x_train = x[x.index < learning.HOLDOUT_FROM]
        if len(x_train) >= 20:
            z = (x - x_train.mean()) / x_train.std(ddof=0).where(
                lambda stddev: stddev >= 1e-9, np.inf
            )
            z_train = z.loc[x_train.index]
            y_train = claims[x_train.index]
            predictions = y_train.mean() + z.drop(x_train.index) @ np.linalg.solve(
                z_train.T @ z_train + np.eye(3), z_train.T @ (y_train - y_train.mean())
            )
            expected += [
                (market, obs_date, claims[obs_date], value)
                for obs_date, value in predictions.items()
            ]
    assert expected
    assert_rows_equal(learning.claims_nowcast(spark, awkward_dir), expected)


def test_dynamic_factor_recovers_synthetic_factor(spark, tmp_path):
    rng = np.random.default_rng(8)
    days = np.arange(-150, 182)
    true_factor = np.sin(days / 25) + 0.5 * np.sin(days / 9)
    obs = [
        (
            1,
            code,
            day(offset),
            100 + loading * level + rng.normal(0, noise),
            make_timestamp(0),
        )
        for code, loading, noise, step in zip(
            FEATURE_CODES, [3, -1, 2, -2, 0], [0.9, 0.6, 1, 1, 1], [1, 1, 7, 7, 1]
        )
        for offset, level in zip(days[::step], true_factor[::step])
        if rng.random() < 0.7 and not 40 <= offset < 55
    ]
    constant_obs = [
        (2, "REPO", day(offset), 0.1, make_timestamp(0)) for offset in range(9)
    ]
    two_point_obs = [(3, "TONE", day(n), float(n), make_timestamp(0)) for n in (1, 2)]
    result_pdf = learning.dynamic_factor_index(
        spark, write_tables(tmp_path, observations=obs + constant_obs + two_point_obs)
    ).toPandas()
    assert set(result_pdf["market_id"]) == {1, 3}
    assert np.isfinite(result_pdf[["factor", "std_error", "score"]]).all(axis=None)
    market_pdf = (
        result_pdf[result_pdf["market_id"] == 1].set_index("obs_date").sort_index()
    )
    assert (
        np.corrcoef(market_pdf["factor"], true_factor[-len(market_pdf) :])[0, 1] > 0.97
    )
    assert market_pdf.loc[day(47), "std_error"] > 1.5 * market_pdf["std_error"].median()
    assert (market_pdf["score"].min(), market_pdf["score"].max()) == (0, 100)


def test_dynamic_factor_converges_by_default_and_reports_non_convergence(
    spark, sample_dir
):
    wide_df = pivot_max(
        lookback_years(read_table(spark, sample_dir, "observations"), AS_OF),
        FEATURES,
        MARKET_KEY,
    )

    def fit_scores(**kwargs) -> pd.DataFrame:
        factors_df = dynamic_factor(
            wide_df, FEATURE_COLUMNS, MARKET_KEY, AS_OF, **kwargs
        )
        return (
            minmax_score(factors_df, "factor", MARKET_KEY)
            .toPandas()
            .set_index([*MARKET_KEY, "obs_date"])
        )

    baseline_pdf = fit_scores()
    assert baseline_pdf["converged"].all()
    assert (
        baseline_pdf["score"] - fit_scores(tolerance=0.0, max_cycles=200)["score"]
    ).abs().max() < 0.01
    assert not fit_scores(max_cycles=1)["converged"].any()
