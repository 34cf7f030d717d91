"""Latent factor models: a factor shared across panels, and a per-panel dynamic factor that allows missing values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.arrays import chunk_slices, densify_histories, to_list_array
from tidegauge.functions.components import top_principal_components
from tidegauge.functions.numbers import power_of_two_scale

# Maximum days in a calendar year including both endpoints; the length of the day axis in every matrix here.
YEAR_DAYS = 367

# Noise variance floor, so that no series is fitted as noise-free and dominates the factor.
MIN_NOISE = 0.02
MAX_PERSISTENCE = 0.995


def standardised_histories(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str], as_of: date
) -> DataFrame:
    """Collect each panel (at most a year) into one row of ``ages`` (days before ``as_of``) and z-scores ``z``.

    Each column is standardised over its non-null dates. Missing values and constant columns
    are null in ``z``, and panels in which every column is constant are dropped.
    """
    window = Window.partitionBy(*keys)
    scales = {
        name: power_of_two_scale(F.max(F.abs(name)).over(window)) for name in columns
    }
    shifted = panel.withColumns(
        {
            name: panel[name] * scale - F.min(name).over(window) * scale
            for name, scale in scales.items()
        }
    )
    z_scores = [
        F.try_divide(
            shifted[name] - F.avg(name).over(window), F.stddev_pop(name).over(window)
        )
        for name in columns
    ]
    daily_df = shifted.select(
        *keys,
        F.datediff(F.lit(as_of), "obs_date").alias("ages"),
        F.array(*z_scores).alias("z"),
    )
    return (
        daily_df.filter(F.isnotnull(F.array_max("z")))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("ages", "z")).alias("days"))
        .select(*keys, "days.ages", F.flatten("days.z").alias("z"))
    )


def fit_shared_factor(histories: DataFrame) -> dict[int, float]:
    """Return the leading right singular vector of the panels-by-days matrix, as age -> entry.

    ``histories`` holds one standardised series per panel; missing values count as 0. Each task
    computes a partial Gram matrix of its panels, so only a days-by-days matrix is collected.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((YEAR_DAYS, YEAR_DAYS))
        is_observed = np.zeros(YEAR_DAYS, bool)
        for batch in batches:
            matrix = densify_histories(batch["ages"], batch["z"], YEAR_DAYS)[:, :, 0]
            is_observed |= ~np.isnan(matrix).all(axis=0)
            matrix = np.nan_to_num(matrix)
            gram += matrix.T @ matrix
        row, column = np.nonzero(np.triu(np.outer(is_observed, is_observed)))
        yield pa.record_batch(
            {"cell": row * YEAR_DAYS + column, "product": gram[row, column]}
        )

    partials = histories.select("ages", "z").mapInArrow(
        compute_partial_gram, "cell BIGINT, product DOUBLE"
    )
    cells = partials.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    row, column = np.divmod(cells["cell"].to_numpy(), YEAR_DAYS)
    gram = np.zeros((YEAR_DAYS, YEAR_DAYS))
    gram[row, column] = gram[column, row] = cells["product"].to_numpy()
    factor = top_principal_components(gram[None], 1)[1][0, 0]
    return {YEAR_DAYS - 1 - int(day): float(factor[day]) for day in np.unique(row)}


def _smooth_factor(
    information: np.ndarray, precision: np.ndarray, persistence: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the posterior of a unit-variance AR(1) factor; arrays are days by panels.

    The precision matrix is tridiagonal and is solved by simultaneous forward and backward elimination. Returns the
    daily mean, variance and lag-1 covariance, and the log determinant ratio of posterior to prior precision.
    """
    innovation_precision = 1 / (1 - persistence**2)
    coupling = persistence * innovation_precision
    diagonal = precision + innovation_precision * (1 + persistence**2)
    diagonal[[0, -1]] -= innovation_precision * persistence**2
    pivots, rhs = (
        np.stack([array, array[::-1]], axis=1) for array in (diagonal, information)
    )
    for pivot, next_pivot, rhs_row, next_rhs_row in zip(
        pivots, pivots[1:], rhs, rhs[1:]
    ):
        multiplier = coupling / pivot
        next_pivot -= multiplier * coupling
        next_rhs_row += multiplier * rhs_row
    variance = 1 / (pivots[:, 0] + pivots[::-1, 1] - diagonal)
    mean = variance * (rhs[:, 0] + rhs[::-1, 1] - information)
    log_det_ratio = np.log(pivots[:, 0]).sum(axis=0) - (len(information) - 1) * np.log(
        innovation_precision
    )
    return mean, variance, variance[1:] * coupling / pivots[:-1, 0], log_det_ratio


def _fit_ar1_params(
    second_moments: np.ndarray, lag_moment_sum: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the AR(1) persistence (by bisection) and variance from the factor's second moments."""
    n_days = len(second_moments)
    total = second_moments.sum(axis=0)
    interior_total = second_moments[1:-1].sum(axis=0)
    persistence = np.full_like(total, MAX_PERSISTENCE / 2)
    for exponent in range(2, 48):
        residual_ss = total - persistence * (
            2 * lag_moment_sum - persistence * interior_total
        )
        innovation_ratio = 1 - persistence**2
        gradient = (
            n_days * (lag_moment_sum - persistence * interior_total) * innovation_ratio
            - persistence * residual_ss
        )
        persistence += np.sign(gradient) * (MAX_PERSISTENCE / 2**exponent)
    return persistence, residual_ss / (n_days * innovation_ratio)


def _em_step(
    values: np.ndarray, observed: np.ndarray, model: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one EM step. The columns of ``model`` are each panel's loadings, noise variances and persistence.

    Uses parameter expansion (PX-EM; Liu, Rubin and Wu, 1998), which converges much faster: the factor variance
    is also fitted and then absorbed into the loadings. Returns the updated model, and the input model's
    log likelihood, factor mean and factor variance.
    """
    loadings, noise = np.split(model[:, :-1], 2, axis=1)
    counts = observed.sum(axis=1)
    information = (values @ (loadings / noise)[:, :, None])[:, :, 0].T
    precision = (observed @ (loadings**2 / noise)[:, :, None])[:, :, 0].T
    mean, variance, lag_covariance, log_det_ratio = _smooth_factor(
        information, precision, model[:, -1]
    )
    log_likelihood = (
        (information * mean).sum(axis=0)
        - log_det_ratio
        - (counts * (np.log(noise) + 1 / noise)).sum(axis=1)
    ) / 2

    second_moments = mean**2 + variance
    cross_moments = (mean.T[:, None, :] @ values)[:, 0]
    loadings = cross_moments / np.maximum(
        (second_moments.T[:, None, :] @ observed)[:, 0], 1e-12
    )
    noise = np.maximum(1 - loadings * cross_moments / np.maximum(counts, 1), MIN_NOISE)
    persistence, factor_variance = _fit_ar1_params(
        second_moments, (mean[1:] * mean[:-1] + lag_covariance).sum(axis=0)
    )
    return (
        np.column_stack(
            [loadings * np.sqrt(factor_variance)[:, None], noise, persistence]
        ),
        log_likelihood,
        mean.T,
        variance.T,
    )


def _estimate_factors(
    z: np.ndarray, tolerance: float, max_cycles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a panels-by-days-by-series array, with NaN for missing values.

    Uses SQUAREM acceleration (Varadhan and Roland, 2008): each cycle extrapolates from two EM steps and accepts
    the result unless it lowers the likelihood. A panel has converged once a step changes no parameter by more
    than ``tolerance``. Returns the factor with its standard error, and a convergence flag per panel.
    """
    observed = (~np.isnan(z)).astype(float)
    values = np.nan_to_num(z)
    n_series = z.shape[2]
    loadings = top_principal_components(values.transpose(0, 2, 1) @ values, 1)[1][:, 0]
    model = np.column_stack(
        [loadings, np.full_like(loadings, 0.5), np.full(len(z), 0.9)]
    )
    bounds = np.repeat(
        [[-np.inf, MIN_NOISE, 0], [np.inf, 1, MAX_PERSISTENCE]],
        [n_series, n_series, 1],
        axis=1,
    )
    active = np.arange(len(z))
    max_step_size = np.ones((len(z), 1))
    for _ in range(max_cycles):
        step = partial(_em_step, values[active], observed[active])
        current = model[active]
        first_update = step(current)[0]
        second_update, log_likelihood = step(first_update)[:2]
        delta = first_update - current
        curvature = second_update - 2 * first_update + current
        step_size = np.linalg.norm(delta, axis=1, keepdims=True) / (
            np.linalg.norm(curvature, axis=1, keepdims=True) + 1e-100
        )
        step_size = np.clip(step_size, 1, max_step_size[active])
        candidate, new_log_likelihood = step(
            np.clip(current + 2 * step_size * delta + step_size**2 * curvature, *bounds)
        )[:2]
        is_accepted = (new_log_likelihood >= log_likelihood - 1e-9)[:, None]
        model[active] = np.where(is_accepted, candidate, second_update)
        max_step_size[active] = np.where(
            is_accepted,
            np.maximum(max_step_size[active], 2 * step_size),
            np.maximum(step_size / 2, 1),
        )
        active = active[np.abs(delta).max(axis=1) > tolerance]
        if not len(active):
            break
    _, _, mean, variance = _em_step(values, observed, model)
    sign = np.sign(
        np.take_along_axis(
            model, np.abs(model[:, :n_series]).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return np.stack([mean * sign, np.sqrt(variance)], axis=2), ~np.isin(
        np.arange(len(z)), active
    )


def dynamic_factor(
    wide_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    as_of: date,
    tolerance: float = 1e-7,
    max_cycles: int = 1000,
) -> DataFrame:
    """Estimate a daily ``factor`` and its ``std_error`` per panel, from its first date through ``as_of``.

    Each series is modelled as a loading times one AR(1) factor plus noise. Missing values do not
    contribute to the likelihood, so no imputation is needed (Shumway and Stoffer, 1982). The sign is
    chosen so that the largest absolute loading is positive. ``wide_df`` must cover at most one year.
    Each panel is iterated to ``tolerance``; ``converged`` is false if ``max_cycles`` is reached first.
    """

    @F.arrow_udf("STRUCT<days: ARRAY<ARRAY<DOUBLE>>, converged: BOOLEAN>")
    def estimate(ages: pa.Array, z: pa.Array) -> pa.Array:
        panel_chunks = (
            densify_histories(ages[chunk], z[chunk], YEAR_DAYS)
            for chunk in chunk_slices(len(z), 1024)
        )
        estimates, converged = map(
            np.concatenate,
            zip(
                *(
                    _estimate_factors(chunk, tolerance, max_cycles)
                    for chunk in panel_chunks
                )
            ),
        )
        return pa.StructArray.from_arrays(
            [to_list_array(estimates), converged], ["days", "converged"]
        )

    daily_df = (
        standardised_histories(wide_df, columns, keys, as_of)
        .select(
            *keys,
            F.array_max("ages").alias("first_age"),
            estimate("ages", "z").alias("fit"),
        )
        .select(*keys, "first_age", "fit.converged", F.posexplode("fit.days"))
        .withColumn("age", YEAR_DAYS - 1 - F.col("pos"))
    )
    return daily_df.filter("age <= first_age").select(
        *keys,
        F.date_sub(F.lit(as_of), "age").alias("obs_date"),
        F.get("col", 0).alias("factor"),
        F.get("col", 1).alias("std_error"),
        "converged",
    )
