"""Incremental PCA, with one model per panel.

The algorithm keeps only ``k`` components after each batch of rows, so its result differs from exact
PCA and MLlib's ``PCA`` is not a substitute. Spark aggregates each batch into its moments; a
vectorised UDF then merges them (about a dozen per panel-year), thousands of panels at a time.
The rows stay partitioned by panel throughout; only the models, one row each, are shuffled.
Model columns are joined onto the panel rows, so feature names must not collide with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.arrays import (
    flatten_values,
    list_lengths,
    iter_list_positions,
    split_by_lengths,
    to_struct_array,
)
from tidegauge.functions.components import (
    IndexModels,
    update_pca_states,
    init_pca_states,
    fit_models,
    top_principal_components,
    outer_products,
    unpack_moments,
)
from tidegauge.functions.text import quoted
from tidegauge.operators.align import join_per_panel, date_window
from tidegauge.operators.scale import scale_and_shift
from tidegauge.settings import BATCH_SIZE, N_COMPONENTS

_FIT_FIELDS = "mean ARRAY<DOUBLE>, inverse_scale ARRAY<DOUBLE>, components ARRAY<ARRAY<DOUBLE>>, shares ARRAY<DOUBLE>"
MODEL_FIELDS = f"gain ARRAY<DOUBLE>, origin ARRAY<DOUBLE>, {_FIT_FIELDS}"
STATE_FIELDS = (
    "n_seen DOUBLE, running_mean ARRAY<DOUBLE>, components ARRAY<ARRAY<DOUBLE>>, "
    "retained ARRAY<DOUBLE>, total_scatter DOUBLE"
)


def assign_batches(
    panel: DataFrame,
    keys: Sequence[str] = (),
    batch_size: int | None = BATCH_SIZE,
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Split each panel into batches in date order, adding a 1-based ``batch_no``.

    A final batch of fewer than ``k`` rows is merged into the previous one. If ``batch_size`` is None,
    the panel is a single batch, which makes the incremental fit equivalent to exact PCA.
    """
    if batch_size is None:
        return panel.withColumn("batch_no", F.lit(1))
    window = date_window(keys)
    n_rows = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_index = F.least(
        F.row_number().over(window) - 1, F.greatest(n_rows - k, F.lit(0))
    )
    return panel.withColumn("batch_no", (row_index / batch_size).cast("int") + 1)


def compute_batch_moments(
    batched: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return each panel batch's date range, row count and ``moments`` after applying ``gain`` and ``origin``."""

    def elementwise_min(name: str) -> Column:
        return F.array(*[F.min(F.get(name, i)) for i in range(len(columns))]).alias(
            name
        )

    return (
        scale_and_shift(batched, columns, keys)
        .groupBy(*keys, "batch_no")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").alias("n_rows"),
            elementwise_min("gain"),
            elementwise_min("origin"),
            moments_agg(columns).alias("moments"),
        )
    )


def moments_agg(columns: Sequence[str]) -> Column:
    """Aggregate into an array of the row count, the column sums and the sums of pairwise column products."""
    names = [quoted(name) for name in columns]
    terms = names + [f"{a} * {b}" for a, b in combinations_with_replacement(names, 2)]
    return F.expr(
        f"array(double(count(*)), {', '.join(f'sum({term})' for term in terms)})"
    )


def _collect_in_batch_order(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("batch_no", *columns)))


def fit_from_moments(
    batches: DataFrame, p: int, keys: Sequence[str] = (), k: int = N_COMPONENTS
) -> DataFrame:
    """Fit one model per panel from the output of ``compute_batch_moments`` for ``p`` features."""
    if not 1 <= k <= p:
        raise ValueError(f"cannot keep {k} components of {p} features")

    @F.arrow_udf(f"STRUCT<{_FIT_FIELDS}>")
    def fit(moments: pa.Array) -> pa.Array:
        n_batches = list_lengths(moments)
        return to_struct_array(
            fit_models(
                flatten_values(moments).reshape(n_batches.sum(), -1), n_batches, p, k
            )
        )

    # The moments include the sums of squares, which are all 0 only if every feature is constant.
    max_moment = F.max(F.array_max(F.slice("moments", p + 2, p * p)))
    panels = batches.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        max_moment.alias("largest"),
        F.min("gain").alias("gain"),
        F.min("origin").alias("origin"),
        _collect_in_batch_order("moments")["moments"].alias("moments"),
    )
    return (
        panels.filter(f"n_rows >= {max(k, 2)}")
        .select(
            *keys,
            "n_rows",
            F.expr("largest > 0 AS varies"),
            "gain",
            "origin",
            fit("moments").alias("model"),
        )
        .select(*keys, "n_rows", "varies", "gain", "origin", "model.*")
    )


def fit_incremental_pca(
    panel: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    k: int = N_COMPONENTS,
    batch_size: int | None = BATCH_SIZE,
) -> DataFrame:
    """Standardise each complete panel and fit its components. Panels under ``max(k, 2)`` rows are skipped.

    Each model is one row with ``n_rows``; whether any feature ``varies``; the scaler parameters ``gain``,
    ``origin``, ``mean`` and ``inverse_scale``, applied by ``zscore_sql_exprs``; the unit-length
    ``components``; and their explained variance ratios, ``shares``.
    """
    batches = compute_batch_moments(
        assign_batches(panel, keys, batch_size, k), columns, keys
    )
    return fit_from_moments(batches, len(columns), keys, k)


def fit_pooled_pca(
    standardised: DataFrame, columns: Sequence[str], k: int = N_COMPONENTS
) -> DataFrame:
    """Fit a single exact PCA model on the already standardised rows of any number of panels.

    The rows are aggregated map-side into one row of moments, and are not rescaled.
    """
    p = len(columns)

    @F.arrow_udf(f"STRUCT<{_FIT_FIELDS}>")
    def fit(moments: pa.Array) -> pa.Array:
        _, mean, scatter = unpack_moments(
            flatten_values(moments).reshape(len(moments), -1), p
        )
        eigenvalues, components = top_principal_components(scatter, k)
        variance_ratios = eigenvalues / np.trace(scatter, axis1=1, axis2=2)[:, None]
        return to_struct_array(
            IndexModels(mean, np.ones_like(mean), components, variance_ratios)
        )

    pooled = standardised.agg(moments_agg(columns).alias("moments")).filter(
        "moments[0] > 1"
    )
    identity_scaling = [
        F.lit([1.0] * p).alias("gain"),
        F.lit([0.0] * p).alias("origin"),
    ]
    return pooled.select(fit("moments").alias("model")).select(
        *identity_scaling, "model.*"
    )


def advance_states(
    states: DataFrame,
    batches: DataFrame,
    p: int,
    keys: Sequence[str],
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Resume each fit from its saved ``state`` and return every batch with the state after that batch.

    ``batches`` is the output of ``compute_batch_moments`` on standardised rows. A panel with no row in
    ``states`` starts from the initial state.
    """

    @F.arrow_udf(f"ARRAY<STRUCT<{STATE_FIELDS}>>")
    def partial_fit(
        saved_states: pa.Array, moments: pa.Array, gains: pa.Array
    ) -> pa.Array:
        current_states = init_pca_states(len(saved_states), p, k)
        has_state = saved_states.is_valid().to_numpy(zero_copy_only=False)
        for field, saved_field in zip(
            current_states, saved_states.drop_null().flatten()
        ):
            field[has_state] = flatten_values(saved_field).reshape(-1, *field.shape[1:])

        n_batches = list_lengths(moments)
        batch_moments = flatten_values(moments).reshape(n_batches.sum(), -1)
        inv_gains = 1 / flatten_values(gains).reshape(-1, p)
        history = init_pca_states(len(batch_moments), p, k)
        for panel_idx, batch_idx in iter_list_positions(n_batches):
            count, mean, scatter = unpack_moments(batch_moments[batch_idx], p)
            update_pca_states(
                current_states,
                panel_idx,
                count,
                mean * inv_gains[batch_idx],
                scatter * outer_products(inv_gains[batch_idx]),
            )
            for history_field, field in zip(history, current_states):
                history_field[batch_idx] = field[panel_idx]
        return split_by_lengths(to_struct_array(history), n_batches)

    sorted_batches = _collect_in_batch_order(
        "first_date", "last_date", "n_rows", "moments", "gain"
    )
    pending = batches.groupBy(*keys).agg(sorted_batches.alias("batch"))
    return (
        pending.join(states.select(*keys, "state"), list(keys), "left")
        .withColumn("state", partial_fit("state", "batch.moments", "batch.gain"))
        .select(*keys, F.inline(F.arrays_zip("batch", "state")))
        .select(*keys, "batch.*", "state")
        .drop("moments", "gain")
    )


def explained_variance(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per model and ``component`` (1-based), with its ``variance_share`` and ``loadings``.

    Shares are relative to the total variance, so they need not sum to 1.
    """
    exploded = models.select(*keys, F.posexplode(F.arrays_zip("shares", "components")))
    return exploded.select(
        *keys,
        F.expr("pos + 1 AS component"),
        F.expr("col.shares AS variance_share"),
        F.expr("col.components AS loadings"),
    )


def zscore_sql_exprs(columns: Sequence[str]) -> list[str]:
    """Build a SQL z-score expression for each column, for rows already joined to their model."""
    return [
        f"({quoted(name)} * gain[{i}] - origin[{i}] - mean[{i}]) * inverse_scale[{i}]"
        for i, name in enumerate(columns)
    ]


def project_components(
    panel: DataFrame,
    models: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Join each row to its model and add its projections ``pc1``, ``pc2``, ... onto the final components."""
    zscores = zscore_sql_exprs(columns)
    # Start the sum from 0 to avoid a negative zero, which would print as -0.00.
    projections = {
        f"pc{i + 1}": F.expr(
            "0D"
            + "".join(f" + {z} * components[{i}][{j}]" for j, z in enumerate(zscores))
        )
        for i in range(k)
    }
    return join_per_panel(panel, models, keys).withColumns(projections)
