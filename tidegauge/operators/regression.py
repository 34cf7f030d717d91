"""Ridge regression: many small per-panel models, and one large distributed model."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidegauge.functions.arrays import flatten_values, to_list_array
from tidegauge.functions.components import inverse_std, outer_products, unpack_moments
from tidegauge.functions.text import quoted
from tidegauge.operators.align import join_per_panel
from tidegauge.operators.pca import assign_batches, compute_batch_moments
from tidegauge.operators.planning import (
    replicate_per_salt,
    find_hot_keys,
    is_small,
    get_parallelism,
    add_salt,
)
from tidegauge.sinks.folders import IterationMaterializer, materialize

# A predictor with a standard deviation below this is treated as constant.
MIN_DEVIATION = 1e-9

MAX_ITERATIONS = 1000


def fit_ridge(
    examples: DataFrame,
    predictors: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit one ridge regression per panel, on standardised predictors and with an unpenalised intercept.

    Each model has ``n_rows``, the means of the predictors and the target in ``centre``, and the
    ``slopes`` in the predictors' original units.
    """
    p = len(predictors)

    @F.arrow_udf("STRUCT<centre: ARRAY<DOUBLE>, slopes: ARRAY<DOUBLE>>")
    def solve(gains: pa.Array, origins: pa.Array, moments: pa.Array) -> pa.Array:
        gain, origin = (
            flatten_values(column).reshape(-1, p + 1) for column in (gains, origins)
        )
        count, mean, scatter = unpack_moments(
            flatten_values(moments).reshape(len(moments), -1), p + 1
        )
        variance = np.diagonal(scatter, axis1=1, axis2=2)[:, :p] / count[:, None]
        scale = inverse_std(
            np.where(
                np.sqrt(np.abs(variance)) < MIN_DEVIATION * gain[:, :p], 0, variance
            )
        )
        normal_matrix = scatter[:, :p, :p] * outer_products(scale) + penalty * np.eye(p)
        slopes = (
            np.linalg.solve(normal_matrix, (scatter[:, :p, p] * scale)[:, :, None])[
                :, :, 0
            ]
            * scale
        )
        centre = (mean + origin) / gain
        slopes = slopes * gain[:, :p] / gain[:, p:]
        return pa.StructArray.from_arrays(
            [to_list_array(centre), to_list_array(slopes)], ["centre", "slopes"]
        )

    panel_moments = compute_batch_moments(
        assign_batches(examples, keys, batch_size=None), [*predictors, target], keys
    )
    return panel_moments.withColumn("model", solve("gain", "origin", "moments")).select(
        *keys, "n_rows", "model.*"
    )


def predict_ridge(
    examples: DataFrame,
    models: DataFrame,
    predictors: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``predicted`` to the examples whose panel has a model."""
    terms = [
        f"({quoted(name)} - centre[{i}]) * slopes[{i}]"
        for i, name in enumerate(predictors)
    ]
    predicted = F.expr(" + ".join([*terms, f"centre[{len(predictors)}]"]))
    return join_per_panel(examples, models, keys).select(
        *examples.columns, predicted.alias("predicted")
    )


def _conjugate_gradients(
    state: DataFrame, matvec: Callable[[DataFrame], DataFrame], max_residual: float
) -> DataFrame:
    """Solve a linear system whose solution sums to 0, using Jacobi-preconditioned conjugate gradients.

    Vectors are columns of ``state``, which starts with the matrix's ``diagonal`` and the right-hand
    side as ``residual``. ``matvec`` adds the product of the matrix and ``direction`` as ``image``.
    The solution is returned in ``effect``.
    """
    effect, residual, direction, image = map(
        F.col, ["effect", "residual", "direction", "image"]
    )
    preconditioned = residual / F.col("diagonal")
    state = state.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)})
    rho = math.inf
    materializer = IterationMaterializer()
    for _ in range(MAX_ITERATIONS):
        previous_rho = rho
        residual_norm, rho, preconditioned_mean = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * preconditioned),
            F.avg(preconditioned),
        ).first()
        if residual_norm is None or residual_norm <= max_residual:
            return state
        with_direction = state.withColumn(
            "direction",
            preconditioned - preconditioned_mean + rho / previous_rho * direction,
        )
        curvature = Observation()
        state = materializer.advance(
            matvec(with_direction).observe(
                curvature, F.sum(direction * image).alias("value")
            )
        )
        step_size = rho / curvature.get["value"]
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * image,
            }
        )
    raise RuntimeError(f"no convergence in {MAX_ITERATIONS} iterations")


def fit_ridge_effects(
    pairs: DataFrame, source: str, cell: Sequence[str], penalty: float, tolerance: float
) -> DataFrame:
    """Decompose values into an unpenalised level per cell and a ridge-penalised ``effect`` per source.

    ``pairs`` holds the count ``n`` and sum ``total`` of the values per source and cell; it is read twice.
    With the levels eliminated, the effects solve one sparse linear system: a graph Laplacian plus
    ``penalty`` on the diagonal. Its vectors are DataFrames, so it scales to any number of sources. For
    this matrix, a residual ``r`` bounds the error by ``max|r| / penalty``, which guarantees that every
    effect is within ``tolerance``. Also returns each source's ``n_records``.
    """
    cell = list(cell)
    hot_keys = find_hot_keys(pairs.groupBy(source).count(), [source])
    pairs = add_salt(
        pairs.select(source, *cell, "n", "total"), hot_keys, F.struct(*cell)
    )
    # Partitioning the edges by cell avoids reshuffling them as long as the sources can be broadcast.
    # Otherwise they are shuffled by source and salt, so a skewed source is spread over many tasks.
    edges = (
        pairs.repartition(get_parallelism(pairs), *cell)
        .sortWithinPartitions(cell)
        .persist()
    )

    def join_cell_levels(weighted: DataFrame, total_expr: str) -> DataFrame:
        cell_levels = weighted.groupBy(*cell).agg(
            F.sum("n").alias("cell_n"), F.expr(f"sum({total_expr}) / sum(n) AS level")
        )
        return edges.join(cell_levels.hint("merge"), cell)

    def matvec(join_hint: str, state: DataFrame) -> DataFrame:
        directions = replicate_per_salt(
            state.select(source, "direction"), hot_keys
        ).hint(join_hint)
        with_levels = join_cell_levels(
            edges.join(directions, [source, "_salt"]), "n * direction"
        )
        absorbed = with_levels.groupBy(source).agg(F.expr("sum(n * level) AS absorbed"))
        image = F.expr(f"(n_records + {penalty}D) * direction - absorbed")
        return state.join(absorbed, source).withColumn("image", image).drop("absorbed")

    try:
        initial_state = materialize(
            join_cell_levels(edges, "total")
            .groupBy(source)
            .agg(
                F.sum("n").alias("n_records"),
                F.expr(f"{penalty}D + sum(n - n * (n / cell_n)) AS diagonal"),
                F.expr("sum(total - n * level) AS residual"),
            )
        )
        join_hint = (
            "broadcast"
            if is_small(replicate_per_salt(initial_state, hot_keys))
            else "merge"
        )
        solution = _conjugate_gradients(
            initial_state, partial(matvec, join_hint), tolerance * penalty
        )
        return solution.select(source, "n_records", "effect")
    finally:
        edges.unpersist()
