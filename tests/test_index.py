"""Tests for scaling, PCA and the composite indices built from them."""

from __future__ import annotations

import numpy as np
import pytest

from tests.brute_force import compute_reference_index, load_panels, standardise
from tests.support import assert_rows_equal, day, make_df, rows
from tidegauge.operators import pca, refits, scale
from tidegauge.operators.index import composite_index
from tidegauge.plans import diagnostics, scores
from tidegauge.plans.panels_sql import VALID_OBS, complete

PANEL_KEYS = ["k"]


def make_panel_df(spark, panels: list[np.ndarray]):
    """Return a DataFrame with one panel per matrix, and its feature column names."""
    columns = [f"x{i}" for i in range(panels[0].shape[1])]
    records = [
        (key, day(offset), *row)
        for key, x in enumerate(panels)
        for offset, row in enumerate(x.astype(float))
    ]
    return (
        make_df(
            spark,
            "k INT, obs_date DATE, " + ", ".join(f"{name} DOUBLE" for name in columns),
            records,
        ),
        columns,
    )


def to_keyed_rows(results: list[np.ndarray], first_day: int = 0) -> list[tuple]:
    return [
        (key, day(offset), *row)
        for key, result in enumerate(results)
        for offset, row in enumerate(result, first_day)
    ]


def walks(*lengths: int, p: int = 5) -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    return [rng.normal(size=(length, p)).cumsum(axis=0) for length in lengths]


@pytest.mark.parametrize("batch_size", [30, None])
def test_single_pass_index_matches_general_path(spark, batch_size):
    extreme = walks(70)[0] * [1e-300, 1e300, 1, 0, 1]
    panel_df, columns = make_panel_df(
        spark,
        [*walks(9, 1, 2, 31, 32, 61), np.ones((5, 5)), extreme, *walks(*[365] * 180)],
    )
    # The single partition holds more rows than are fitted at a time, and one panel has a null key.
    panel_df = panel_df.replace(0, None, "k").repartition(1)
    single_pass_df = composite_index(
        panel_df, columns, PANEL_KEYS, batch_size=batch_size, short_panels=True
    )
    general_df = composite_index(panel_df, columns, PANEL_KEYS, batch_size=batch_size)
    assert single_pass_df.dtypes == general_df.dtypes
    assert_rows_equal(single_pass_df, general_df)


def test_single_trailing_row_is_merged_into_previous_batch(spark):
    panel_df, _ = make_panel_df(spark, walks(1, 29, 31, 32, 61, 62))
    sizes = [
        count
        for _, _, count in rows(
            pca.assign_batches(panel_df, PANEL_KEYS).groupBy("k", "batch_no").count()
        )
    ]
    assert sizes == [1, 29, 31, 30, 2, 30, 31, 30, 30, 2]


def test_zscore_uses_population_stddev_and_handles_large_offset(spark):
    panel_df, columns = make_panel_df(
        spark, [np.array([[1, 0.1, 1e15 + 1], [2, 0.1, 1e15 + 2], [3, 0.1, 1e15 + 3]])]
    )
    z = 1.5**0.5
    assert_rows_equal(
        scale.zscore(panel_df, columns).select(columns),
        [(-z, 0.0, -z), (0.0, 0.0, 0.0), (z, 0.0, z)],
    )


def test_minmax_score_is_null_for_constant_series(spark):
    panel_df, _ = make_panel_df(
        spark, [np.array([[-2], [0], [6]]), np.array([[4], [4]])]
    )
    assert [
        row[-1] for row in rows(scale.minmax_score(panel_df, "x0", PANEL_KEYS))
    ] == [0.0, 25.0, 100.0, None, None]


@pytest.mark.parametrize(
    ("batch_size", "shares", "some_scores"),
    [
        (30, [0.383587, 0.340125], [0, 71.325257, 75.540801]),
        (None, [0.391183, 0.373191], [0, 55.598339, 100]),
    ],
)
def test_worked_example(spark, batch_size, shares, some_scores):
    i = np.arange(65)
    x = np.column_stack(
        [i, i + 3 * (7 * i % 11), i**2 % 13, i**2 % 13 + 3 * i % 7, 5 * i % 17]
    )
    panel_df, columns = make_panel_df(spark, [x])
    model = pca.fit_incremental_pca(panel_df, columns, batch_size=batch_size).first()
    assert model.shares == pytest.approx(shares, abs=1e-6)
    assert np.array(model.components) @ np.array(model.components).T == pytest.approx(
        np.eye(2)
    )
    scored_rows = rows(
        composite_index(panel_df, columns, batch_size=batch_size).select(
            "obs_date", "score"
        )
    )
    assert [score for _, score in scored_rows[::32]] == pytest.approx(
        some_scores, abs=1e-6
    )


@pytest.mark.parametrize(
    ("batch_size", "k", "p"), [(30, 2, 5), (7, 3, 4), (None, 1, 2)]
)
def test_moment_based_fit_matches_svd_of_stacked_rows(spark, batch_size, k, p):
    panels = walks(3, 29, 30, 31, 32, 61, 200, p=p)
    panels[-1][:, 0] = 1e12 + np.round(panels[-1][:, 0])
    panels[-2][:40] = panels[-2][0]
    panels[-3][:, 1] = 0.1
    panel_df, columns = make_panel_df(spark, panels)
    scored_df = composite_index(
        panel_df.repartition(5), columns, PANEL_KEYS, k, batch_size
    ).drop("n_rows", "varies")
    assert_rows_equal(
        scored_df,
        to_keyed_rows([compute_reference_index(x, batch_size, k) for x in panels]),
        tolerance=1e-7,
    )


def test_degenerate_panels_do_not_affect_other_panels(spark):
    panel_df, columns = make_panel_df(
        spark, [np.ones((1, 2)), np.full((2, 2), 0.1), np.array([[1, 5], [2, 3]])]
    )
    assert_rows_equal(
        composite_index(panel_df, columns, PANEL_KEYS).select(
            "k", "pc1", "pc2", "score"
        ),
        [
            (1, 0.0, 0.0, None),
            (1, 0.0, 0.0, None),
            (2, -(2**0.5), 0.0, 0.0),
            (2, 2**0.5, 0.0, 100.0),
        ],
    )


def test_results_are_scale_invariant(spark):
    (x,) = walks(12, p=2)
    factors = [1, 1e151, 1e300, 1.7e308 / np.abs(x).max(), 1e-300]
    panel_df, columns = make_panel_df(spark, [x * [factor, 1] for factor in factors])
    scored_df = composite_index(panel_df, columns, PANEL_KEYS).drop("n_rows", "varies")
    assert_rows_equal(scored_df, to_keyed_rows([compute_reference_index(x)] * 5))
    assert_rows_equal(
        scale.zscore(panel_df, columns, PANEL_KEYS).drop("varies"),
        to_keyed_rows([standardise(x)] * 5),
    )
    bands_df = refits.bootstrap_bands(panel_df, columns, PANEL_KEYS, resamples=5)
    assert_rows_equal(
        bands_df.select("k", "obs_date", "score"),
        to_keyed_rows([compute_reference_index(x)[:, -1:]] * 5),
    )
    moments = rows(
        scale.feature_moments(panel_df, columns, PANEL_KEYS).filter("feature = 'x0'")
    )
    unscaled = [
        (mean / factors[key], stddev / factors[key])
        for key, _, _, mean, stddev, _, _ in moments
    ]
    assert_rows_equal(unscaled, [(x[:, 0].mean(), x[:, 0].std())] * 5)


def test_sentinel_value_affects_only_windows_containing_it(spark):
    (x,) = walks(12, p=2)
    x[5, 0] = np.finfo(float).max
    panel_df, columns = make_panel_df(spark, [x])
    # The reference can use 1e30: relative to either value, all others are indistinguishable from 0.
    x[5, 0] = 1e30
    windows = [x[end - 4 : end] for end in range(4, 13)]
    assert_rows_equal(
        scale.rolling_zscore(panel_df, columns, 4, PANEL_KEYS),
        to_keyed_rows([[standardise(w)[-1] for w in windows]], 3),
    )
    scores_df = refits.rolling_index(panel_df, columns, 4, PANEL_KEYS).drop(
        "pc1", "pc2"
    )
    assert_rows_equal(
        scores_df,
        to_keyed_rows(
            [[compute_reference_index(w, None)[-1, -1:] for w in windows]], 3
        ),
    )


def test_rejects_more_components_than_features(spark):
    with pytest.raises(ValueError, match="cannot keep"):
        composite_index(*make_panel_df(spark, walks(5, p=1)))


def test_rolling_zscore_recovers_after_spike_and_detects_constant_windows(spark):
    panels = walks(9, 10, 11, 47, p=2)
    panels[-1][0] = 1e13
    panels[-1][15] = -1e13
    panels[-1][23:40] = 0.1
    panel_df, columns = make_panel_df(spark, panels)
    expected = [
        [standardise(x[end - 10 : end][::-1])[0] for end in range(10, len(x) + 1)]
        for x in panels
    ]
    assert_rows_equal(
        scale.rolling_zscore(panel_df, columns, 10, PANEL_KEYS),
        to_keyed_rows(expected, first_day=9),
    )


def test_rolling_index_matches_reference_across_chunk_boundaries(spark):
    panels = walks(19, 20, 2 * refits.WINDOWS_PER_CHUNK + 20, p=3)
    panel_df, columns = make_panel_df(spark, [*panels, np.ones((30, 3))])
    expected = [
        [
            compute_reference_index(x[end - 20 : end], None)[-1, [0, 1, 3]]
            for end in range(20, len(x) + 1)
        ]
        for x in panels
    ]
    assert_rows_equal(
        refits.rolling_index(panel_df, columns, 20, PANEL_KEYS),
        to_keyed_rows(expected, first_day=19),
        tolerance=1e-7,
    )


def test_rolling_pca_index_refits_every_window(spark, awkward_dir):
    expected = [
        (
            market,
            dates[end - 1],
            *compute_reference_index(x[end - 252 : end], None)[-1, [0, 1, 3]],
        )
        for market, (dates, x) in load_panels(awkward_dir, complete(VALID_OBS)).items()
        for end in range(252, len(x) + 1)
        if np.ptp(x[end - 252 : end], axis=0).any()
    ]
    assert expected
    assert_rows_equal(
        scores.rolling_pca_index(spark, awkward_dir), expected, tolerance=1e-6
    )


def test_business_activity_index_final_score_matches_known_value(spark, sample_dir):
    history = rows(scores.business_activity_index(spark, sample_dir))
    assert len(history) == 361
    assert history[-1][-1] == pytest.approx(35.526870, abs=1e-6)


def test_bootstrap_bands_are_narrow_for_strong_factor_and_wide_for_noise(spark):
    rng = np.random.default_rng(2)
    signal = np.sin(np.arange(300) / 9)[:, None] + rng.normal(0, 0.05, (300, 5))
    panel_df, columns = make_panel_df(
        spark, [signal, rng.normal(size=(300, 5)), np.ones((9, 5))]
    )
    bands_df = refits.bootstrap_bands(panel_df, columns, PANEL_KEYS)
    widths = dict(
        rows(
            bands_df.selectExpr("k", "upper - lower AS width").groupBy("k").avg("width")
        )
    )
    assert widths.keys() == {0, 1}
    assert widths[0] < 1
    assert widths[1] > 20
    assert rows(bands_df) == rows(
        refits.bootstrap_bands(panel_df.repartition(7), columns, PANEL_KEYS)
    )


def test_bootstrap_refits_match_reference_index():
    (x,) = walks(91)
    x[:, 2] = np.where(np.arange(91) == 0, 0.3, 0.1)
    resample_indices = np.random.default_rng(3).integers(1, 91, size=(4, 91))
    for indices, actual in zip(
        resample_indices, refits._score_bootstrap_refits(x, resample_indices, 2, 30)
    ):
        assert np.corrcoef(actual[indices], compute_reference_index(x[indices])[:, 2])[
            0, 1
        ] == pytest.approx(1, abs=1e-12)


def test_confidence_bands_cover_published_scores(spark, awkward_dir):
    bands_table = diagnostics.score_confidence_bands(spark, awkward_dir).toArrow()
    published_df = scores.compute_market_scores(spark, awkward_dir).select(
        "market_id", "obs_date", "score"
    )
    assert_rows_equal(
        bands_table.select(["market_id", "obs_date", "score"]),
        published_df,
        tolerance=1e-6,
    )
    bands_pdf = bands_table.to_pandas()
    assert (
        (0 <= bands_pdf["lower"])
        & (bands_pdf["lower"] <= bands_pdf["median"])
        & (bands_pdf["median"] <= bands_pdf["upper"])
        & (bands_pdf["upper"] <= 100)
    ).all()
    assert (
        bands_pdf["score"].between(bands_pdf["lower"], bands_pdf["upper"]).mean() > 0.8
    )


def test_bootstrap_bands_report_sign_flip_share(spark):
    rng = np.random.default_rng(3)
    correlated = rng.normal(size=(120, 1)) + 0.3 * rng.normal(size=(120, 4))
    panel_df, columns = make_panel_df(spark, [correlated, correlated * [1, 1, -1, -1]])
    bands_df = refits.bootstrap_bands(panel_df, columns, PANEL_KEYS, resamples=100)
    (_, stable_flip_share), (_, unstable_flip_share) = rows(
        bands_df.select("k", "flipped_share").distinct()
    )
    assert stable_flip_share == 0
    assert unstable_flip_share > 0.1


def test_single_pass_index_handles_downstream_filters_edge_case_panels_and_small_arrow_batches(
    spark,
):
    sizes = {None: 5, 1: 1, 2: 40, 3: 1, 4: 2}
    records = [
        (key, day(n), float(n * n % 7), float(n))
        for key, size in sizes.items()
        for n in range(size)
    ]
    records += 2 * [(5, day(0), 1.0, 1.0)]
    panel_df = make_df(spark, "k INT, obs_date DATE, a DOUBLE, b DOUBLE", records)
    cases = [
        ("true", "true"),
        ("true", "obs_date > '2024-01-20'"),
        ("k = 1", "true"),
        ("k = 9", "true"),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        for input_filter, output_filter in cases:
            single_pass_df, general_df = (
                composite_index(
                    panel_df.filter(input_filter), ["a", "b"], ["k"], short_panels=s
                )
                for s in (True, False)
            )
            assert_rows_equal(
                single_pass_df.filter(output_filter), general_df.filter(output_filter)
            )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
