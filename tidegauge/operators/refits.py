"""Indices that refit the model many times per panel: rolling windows, bootstrap and leave-one-out."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.arrays import (
    flatten_values,
    list_lengths,
    split_by_lengths,
    to_list_array,
)
from tidegauge.functions.components import (
    fit_models,
    inverse_std,
    top_principal_components,
    outer_products,
)
from tidegauge.functions.numbers import min_max_percent
from tidegauge.operators.align import join_per_panel, add_row_number
from tidegauge.operators.pca import (
    assign_batches,
    compute_batch_moments,
    fit_from_moments,
)
from tidegauge.operators.planning import spread_out
from tidegauge.operators.scale import scale_and_shift
from tidegauge.settings import BATCH_SIZE, N_COMPONENTS

# Each panel's history is split into chunks of this many windows to bound the memory used per refit.
WINDOWS_PER_CHUNK = 512

# Values whose base-2 exponent is within plus or minus this limit can be squared without rescaling.
MAX_SAFE_EXPONENT = 300


def _collect_rows_by_date(columns: Sequence[str]) -> Column:
    return F.sort_array(
        F.collect_list(F.struct("obs_date", F.array(*columns).alias("features")))
    ).alias("rows")


def _lists_to_matrices(lists: pa.Array, p: int) -> list[np.ndarray]:
    return np.split(
        flatten_values(lists).reshape(-1, p), np.cumsum(list_lengths(lists))[:-1]
    )


def _matrices_to_lists(matrices: list[np.ndarray]) -> pa.Array:
    return split_by_lengths(
        to_list_array(np.concatenate(matrices)),
        np.array([len(matrix) for matrix in matrices]),
    )


def _minmax_scale_rows(raw: np.ndarray) -> np.ndarray:
    """Min-max scale each row to [0, 100]. Constant rows become NaN."""
    value_range = np.ptp(raw, axis=1, keepdims=True)
    return (
        (raw - raw.min(axis=1, keepdims=True))
        / np.where(value_range > 0, value_range, np.nan)
        * 100
    )


def _normalise_magnitude(values: np.ndarray, axis: int) -> np.ndarray:
    """Scale each series by a power of two, which is lossless, so that squaring cannot overflow or underflow."""
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=axis, keepdims=True))[1])


def _score_windows(values: np.ndarray, window_size: int, k: int) -> np.ndarray:
    """Return the projections and score of the last row of each sliding window of ``window_size`` rows."""
    windows = sliding_window_view(values.T.copy(), window_size, axis=1).transpose(
        1, 0, 2
    )
    if np.abs(np.frexp(values)[1]).max() > MAX_SAFE_EXPONENT:
        windows = _normalise_magnitude(windows, axis=2)
    centred = np.subtract(windows, windows[:, :, -1:], order="C")
    centred -= centred.mean(axis=2, keepdims=True)
    covariance = centred @ centred.transpose(0, 2, 1) / window_size
    inverse_scale = inverse_std(np.diagonal(covariance, axis1=1, axis2=2))
    variances, components = top_principal_components(
        covariance * outer_products(inverse_scale), k
    )
    projections = (components * inverse_scale[:, None, :]) @ centred
    # Dividing the variances by their total would not change the rescaled index.
    scores = _minmax_scale_rows((variances[:, None, :] @ projections)[:, 0])
    return np.column_stack([projections[:, :, -1], scores[:, -1]])


def rolling_index(
    panel: DataFrame,
    columns: Sequence[str],
    window_size: int,
    keys: Sequence[str] = (),
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Score each row using a scaler, exact PCA and min-max range fitted only on its trailing window.

    Rows are dropped if their window is incomplete or every feature in it is constant.
    """
    p = len(columns)

    @F.arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def score_chunks(chunks: pa.Array) -> pa.Array:
        return _matrices_to_lists(
            [
                _score_windows(values, window_size, k)
                for values in _lists_to_matrices(chunks, p)
            ]
        )

    # Windows are assigned to chunks by their first row, so a row is replicated to every chunk that needs it.
    chunk_size = WINDOWS_PER_CHUNK
    chunk_ids = F.expr(
        f"sequence(greatest(row_no - {window_size}, 0) DIV {chunk_size}, (row_no - 1) DIV {chunk_size})"
    )
    chunks = (
        add_row_number(panel, keys)
        .withColumn("stretch", F.explode(chunk_ids))
        .groupBy(*keys, "stretch")
        .agg(_collect_rows_by_date(columns))
        .filter(F.size("rows") >= window_size)
        .transform(spread_out, [*keys, "stretch"])
        .select(
            *keys,
            F.slice("rows.obs_date", window_size, chunk_size).alias("obs_date"),
            score_chunks("rows.features").alias("result"),
        )
    )
    output_cols = [*(f"pc{i + 1}" for i in range(k)), "score"]
    return (
        chunks.select(*keys, F.inline(F.arrays_zip("obs_date", "result")))
        .select(
            *keys,
            "obs_date",
            *[F.get("result", i).alias(name) for i, name in enumerate(output_cols)],
        )
        .filter("score IS NOT NULL")
    )


def _score_bootstrap_refits(
    values: np.ndarray, sample_indices: np.ndarray, k: int, batch_size: int
) -> np.ndarray:
    """Fit one model per resample (a row of ``sample_indices``) and score the original rows with each."""
    n, p = values.shape
    shifted = _normalise_magnitude(values, axis=0)
    shifted -= shifted[0].copy()
    row_idx, col_idx = np.triu_indices(p)
    terms = np.column_stack(
        [np.ones(n), shifted, shifted[:, row_idx] * shifted[:, col_idx]]
    )
    n_batches = max(n - k, 0) // batch_size + 1
    batches = np.split(sample_indices, batch_size * np.arange(1, n_batches), axis=1)
    moments = np.stack(
        [terms.take(batch.T, axis=0).sum(axis=0) for batch in batches], axis=1
    )
    # A feature may be a non-zero constant in a resample. Zero its moments so rounding error isn't fitted as variance.
    varies = np.column_stack(
        [np.ptp(feature.take(sample_indices), axis=1) > 0 for feature in shifted.T]
    )
    moments[:, :, 1:] *= np.column_stack(
        [varies, varies[:, row_idx] & varies[:, col_idx]]
    )[:, None, :]
    models = fit_models(
        moments.reshape(-1, terms.shape[1]),
        np.full(len(sample_indices), n_batches),
        p,
        k,
    )
    weights = (models.shares[:, :, None] * models.components).sum(
        axis=1
    ) * models.inverse_scale
    return _minmax_scale_rows(weights @ shifted.T)


def bootstrap_bands(
    panel: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    resamples: int = 200,
    max_block_size: int = 20,
    coverage: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``score`` with its ``lower``, ``median`` and ``upper`` bootstrap quantiles.

    ``flipped_share`` is the fraction of the panel's refits that correlate negatively with the original
    scores. When it is high, wide bands indicate an unstable sign rather than a noisy level.

    Uses a circular block bootstrap (Politis and Romano, 1992): whole blocks of days are sampled
    because neighbouring days are not independent. Every refit follows the same procedure as the index,
    including its sign convention, so a panel whose sign could flip gets wide bands. Sampling
    depends only on ``seed`` and the panel key, so it is deterministic across task retries.
    """
    p = len(columns)
    quantiles = [(1 - coverage) / 2, 0.5, (1 + coverage) / 2]

    def compute_panel_bands(values: np.ndarray, panel_seed: int) -> np.ndarray:
        n = len(values)
        block_size = max(min(max_block_size, n // 4), 1)
        starts = np.random.default_rng(panel_seed % 2**64).integers(
            n, size=(resamples, -(-n // block_size), 1)
        )
        sample_indices = ((starts + np.arange(block_size)) % n).reshape(resamples, -1)[
            :, :n
        ]
        scores = _score_bootstrap_refits(
            values, np.vstack([np.arange(n), sample_indices]), N_COMPONENTS, BATCH_SIZE
        )
        # The original sample counts as one of the fits; resamples with only constant features are excluded.
        scores = scores[~np.isnan(scores[:, 0])]
        flipped_share = (scores @ (scores[0] - scores[0].mean()) < 0).mean()
        return np.column_stack(
            [
                scores[0],
                *np.quantile(scores, quantiles, axis=0),
                np.full(n, flipped_share),
            ]
        )

    @F.arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def compute_bands(panels: pa.Array, seeds: pa.Array) -> pa.Array:
        return _matrices_to_lists(
            list(
                map(
                    compute_panel_bands,
                    _lists_to_matrices(panels, p),
                    seeds.to_pylist(),
                )
            )
        )

    max_range = F.array_max(F.array(*[F.max(name) - F.min(name) for name in columns]))
    panels = (
        panel.groupBy(*keys)
        .agg(_collect_rows_by_date(columns), max_range.alias("widest"))
        .filter("widest > 0")
        .transform(spread_out, keys)
        .select(
            *keys,
            "rows.obs_date",
            compute_bands("rows.features", F.xxhash64(F.lit(seed), *keys)).alias(
                "result"
            ),
        )
    )
    output_cols = ["score", "lower", "median", "upper", "flipped_share"]
    return panels.select(*keys, F.inline(F.arrays_zip("obs_date", "result"))).select(
        *keys,
        "obs_date",
        *[F.get("result", i).alias(name) for i, name in enumerate(output_cols)],
    )


def leave_one_out(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Refit the index without each column in turn, and compare it with the full index.

    Returns one row per panel and ``left_out`` column, with the refit's ``last_score`` and its mean
    absolute difference from the full scores, ``mean_gap``. Moments are computed only once: zeroing a
    feature's moments makes it constant, and a constant feature does not contribute to the model.
    """
    p = len(columns)
    moment_features = [
        (),
        *((j,) for j in range(p)),
        *combinations_with_replacement(range(p), 2),
    ]
    variants = range(p + 1)  # The last variant is the full model.
    masks = ", ".join(
        f"array({', '.join(str(int(left_out not in features)) for features in moment_features)})"
        for left_out in variants
    )
    batches = (
        compute_batch_moments(assign_batches(panel, keys), columns, keys)
        .select("*", F.expr(f"posexplode(array({masks})) AS (variant, mask)"))
        .withColumn(
            "moments", F.zip_with("moments", "mask", lambda moment, mask: moment * mask)
        )
    )
    weighted_loading = " + ".join(
        f"shares[{i}] * components[{i}][place]" for i in range(N_COMPONENTS)
    )
    weights = F.expr(
        f"transform(inverse_scale, (factor, place) -> factor * ({weighted_loading})) AS weights"
    )
    all_weights = (
        fit_from_moments(batches, p, [*keys, "variant"])
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("variant", weights)))["weights"].alias(
                "weights"
            )
        )
    )

    joined = join_per_panel(
        scale_and_shift(panel, columns, keys).withColumn("x", F.array(*columns)),
        all_weights,
        keys,
    )
    dot_products = [
        " + ".join(f"x[{j}] * get(weights, {variant})[{j}]" for j in range(p))
        for variant in variants
    ]
    raw = joined.select(
        *keys,
        "obs_date",
        *[F.expr(f"{sql} AS raw{variant}") for variant, sql in enumerate(dot_products)],
    )
    window = Window.partitionBy(*keys)
    scores = [
        min_max_percent(raw[name], F.min(name).over(window), F.max(name).over(window))
        for name in raw.columns[-p - 1 :]
    ]
    scored = raw.select(*keys, "obs_date", F.array(*scores).alias("score")).filter(
        f"score[{p}] IS NOT NULL"
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("left_out"),
            F.expr(f"max_by(score[{variant}], obs_date) AS last_score"),
            F.expr(f"avg(abs(score[{variant}] - score[{p}])) AS mean_gap"),
        )
        for variant, name in enumerate(columns)
    ]
    return (
        scored.groupBy(*keys)
        .agg(F.array(*comparisons).alias("refits"))
        .select(*keys, F.inline("refits"))
    )
