"""The composite index: a weighted sum of principal components, scaled to a score from 0 to 100.

The model imposes no economic direction, so a high score is not inherently good or bad.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.components import fit_models
from tidegauge.functions.dates import format_time
from tidegauge.functions.numbers import format_decimal
from tidegauge.functions.text import quoted
from tidegauge.operators.align import add_row_number
from tidegauge.operators.pca import fit_incremental_pca, project_components
from tidegauge.operators.scale import minmax_score
from tidegauge.settings import BATCH_SIZE, N_COMPONENTS

# Number of one-year panels that a single task can sort in memory.
PANELS_PER_TASK = 2_000

# Short panels are fitted together in batches of about this many rows.
ROWS_PER_FIT = 50_000


def weighted_composite(projected_df: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Add ``raw_index``, the sum of the projections weighted by their explained variance ratios."""
    return projected_df.withColumn(
        "raw_index", F.expr(" + ".join(f"pc{i + 1} * shares[{i}]" for i in range(k)))
    )


def _rebatch_by_panel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows, sorted by panel and numbered by ``row_no``, so that no panel spans two batches."""
    buffered = []
    for batch in batches:
        panel_starts = np.flatnonzero(batch["row_no"].to_numpy() == 1)
        if len(panel_starts) and sum(map(len, buffered)) >= ROWS_PER_FIT:
            yield pa.Table.from_batches([*buffered, batch[: panel_starts[-1]]])
            buffered, batch = [], batch[panel_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _fit_and_score(
    values: np.ndarray, lengths: np.ndarray, k: int, batch_size: int
) -> list[np.ndarray]:
    """Compute the ``composite_index`` output columns from a features-by-rows array of concatenated panels."""
    n_features = len(values)
    panel_starts = np.cumsum(lengths) - lengths
    per_row = partial(np.repeat, repeats=lengths, axis=-1)
    exponent = (
        np.frexp(np.maximum.reduceat(np.abs(values), panel_starts, axis=1))[1] - 1
    )
    shifted = values * per_row(np.ldexp(1.0, -np.maximum(exponent, -1000)))
    shifted -= per_row(shifted[:, panel_starts])

    n_batches = (lengths - k) // batch_size + 1
    row_offsets = np.minimum(
        np.arange(lengths.sum()) - per_row(panel_starts), per_row(lengths - k)
    )
    batch_ids = per_row(np.cumsum(n_batches) - n_batches) + row_offsets // batch_size
    terms = chain(
        shifted, (a * b for a, b in combinations_with_replacement(shifted, 2))
    )
    # ``bincount`` sums in row order, so its rounding matches Spark's ``sum``.
    moments = np.column_stack(
        [np.bincount(batch_ids), *(np.bincount(batch_ids, term) for term in terms)]
    )
    models = fit_models(moments, n_batches, n_features, k)

    standardised = (shifted - per_row(models.mean.T)) * per_row(models.inverse_scale.T)
    projections = [
        sum(standardised * per_row(loadings))
        for loadings in models.components.transpose(1, 2, 0)
    ]
    raw_index = sum(
        projection * per_row(share)
        for projection, share in zip(projections, models.shares.T)
    )
    low, high = (
        ufunc.reduceat(raw_index, panel_starts) for ufunc in (np.minimum, np.maximum)
    )
    score = (
        (raw_index - per_row(low))
        / per_row(np.where(high > low, high - low, np.nan))
        * 100
    )
    varies = np.logical_or.reduceat(shifted.any(axis=0), panel_starts)
    return [per_row(lengths), per_row(varies), *projections, raw_index, score]


def _compute_index_single_pass(
    panel: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    k: int,
    batch_size: int | None,
) -> DataFrame:
    if not 1 <= k <= len(columns):
        raise ValueError(f"cannot keep {k} components of {len(columns)} features")
    features = {f"_x{i}": f"double({quoted(name)})" for i, name in enumerate(columns)}
    df = panel.selectExpr(
        *map(quoted, keys),
        "obs_date",
        *[f"{expr} AS {name}" for name, expr in features.items()],
    )
    for key in keys:
        df = df.filter(F.isnotnull(key))
    # The keys stay in the JVM. The date passes through the UDF so that date filters cannot be pushed below the fit.
    input_columns = ["row_no", "obs_date", *features]
    numeric_fields = dict.fromkeys(
        [*(f"pc{i + 1}" for i in range(k)), "raw_index", "score"], "DOUBLE"
    )
    output_fields = {
        "obs_date": dict(df.dtypes)["obs_date"],
        "n_rows": "BIGINT",
        "varies": "BOOLEAN",
        **numeric_fields,
    }
    output_ddl = ", ".join(f"{name} {dtype}" for name, dtype in output_fields.items())

    # ``mapInArrow`` would wrap the columns in a struct, whose size Spark recomputes after every row, which is slow.
    @F.arrow_udf(f"STRUCT<{output_ddl}>")
    def score_panels(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for panels in _rebatch_by_panel(
            pa.record_batch(list(batch), input_columns) for batch in batches
        ):
            lengths = np.diff(
                np.flatnonzero(panels["row_no"].to_numpy() == 1), append=len(panels)
            )
            has_model = lengths >= max(k, 2)
            is_scored = np.repeat(has_model, lengths)
            valid_rows = panels.filter(is_scored)
            values = np.stack([valid_rows[name].to_numpy() for name in features])
            results = _fit_and_score(
                values, lengths[has_model], k, batch_size or len(panels)
            )
            arrays = [
                valid_rows["obs_date"].combine_chunks(),
                *(pa.array(result, from_pandas=True) for result in results),
            ]
            indices = pa.array(np.cumsum(is_scored) - 1, mask=~is_scored)
            yield pa.StructArray.from_arrays(arrays, list(output_fields)).take(indices)

    # Mark the UDF as nondeterministic because a row's result depends on the rest of its panel.
    sorted_df = add_row_number(df, keys).sortWithinPartitions(*keys, "obs_date")
    scored_df = sorted_df.select(
        *keys, score_panels.asNondeterministic()(*input_columns).alias("_scored")
    )
    return scored_df.filter("_scored IS NOT NULL").select(*keys, "_scored.*")


def composite_index(
    panel: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    k: int = N_COMPONENTS,
    batch_size: int | None = BATCH_SIZE,
    short_panels: bool = False,
) -> DataFrame:
    """Score every row of each complete panel.

    The result has the panel's ``n_rows`` and ``varies``, the projections, ``raw_index`` and ``score``.
    The model is fitted on the whole panel, so one new row restates all scores. Panels with fewer than
    two rows are dropped. For constant panels, the projections are 0 and the index and score are null.

    Set ``short_panels`` only if each panel fits in memory, as a year of dates does. The result is the same,
    but it is computed in one pass within each partition, instead of a pass to fit and a join to project.
    """
    if short_panels:
        return _compute_index_single_pass(panel, columns, keys, k, batch_size)
    models = fit_incremental_pca(panel, columns, keys, k, batch_size)
    composite_df = weighted_composite(
        project_components(panel, models, columns, keys, k), k
    )
    index_df = composite_df.select(
        *keys,
        "obs_date",
        "n_rows",
        "varies",
        *[f"pc{i + 1}" for i in range(k)],
        "raw_index",
    )
    return minmax_score(index_df, "raw_index", keys).drop("low", "high")


def format_reading(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Format the date, the score and both components as strings, with numbers to two decimal places."""
    return scored_df.select(
        *keys,
        format_time(scored_df["obs_date"]).alias("date_text"),
        *[
            format_decimal(name, 2).alias(f"{name}_text")
            for name in ("score", "pc1", "pc2")
        ],
    )
