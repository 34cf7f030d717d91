"""Z-score and min-max scaling of features and indices.

All standard deviations are population standard deviations. MLlib's scalers are not a substitute:
they use the sample standard deviation and fit one model per table rather than one per panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.numbers import power_of_two_scale, is_finite, min_max_percent
from tidegauge.functions.text import quoted
from tidegauge.operators.align import date_window


def scale_and_shift(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Replace each column with ``column * gain - origin`` and add ``gain`` and ``origin`` as per-panel arrays.

    The gain is the power of two that scales the panel's largest magnitude to about 1. It adds no rounding
    error and keeps squares from overflowing or underflowing. The origin is the scaled first row, so sums
    stay accurate for a series with large values and low variance, and are exactly 0 for a constant one.
    """
    panel_window = date_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gains = F.array(
        *[power_of_two_scale(F.max(F.abs(name)).over(panel_window)) for name in columns]
    )
    return (
        panel.withColumns(
            {
                "gain": gains,
                "origin": F.array(
                    *[F.first(name).over(panel_window) for name in columns]
                ),
            }
        )
        .withColumn(
            "origin",
            F.expr(
                f"array({', '.join(f'origin[{i}] * gain[{i}]' for i in range(len(columns)))})"
            ),
        )
        .withColumns(
            {
                name: F.expr(f"{quoted(name)} * gain[{i}] - origin[{i}]")
                for i, name in enumerate(columns)
            }
        )
    )


def feature_moments(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, standard deviation and range per complete panel and ``feature`` (the column name)."""
    summaries = []
    for i, name in enumerate(columns):
        gain = F.min(F.get("gain", i))
        origin = F.min(F.get("origin", i))
        summaries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count(name).alias("n_rows"),
                ((origin + F.avg(name)) / gain).alias("mean_value"),
                (F.stddev_pop(name) / gain).alias("std_dev"),
                F.min(F.get("_values", i)).alias("min_value"),
                F.max(F.get("_values", i)).alias("max_value"),
            )
        )
    shifted = scale_and_shift(
        panel.withColumn("_values", F.array(*columns)), columns, keys
    )
    return (
        shifted.groupBy(*keys)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*keys, F.inline("summaries"))
    )


def _standard_score(centered: Column, stddev: Column) -> Column:
    return F.coalesce(F.try_divide(centered, stddev), F.lit(0.0))


def zscore(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Standardise the columns of complete panels, regardless of magnitude. A constant column becomes 0.

    Adds ``varies``, which is true if the panel has at least one non-constant column.
    """
    panel_window = Window.partitionBy(*keys)
    shifted = scale_and_shift(panel, columns, keys).drop("gain", "origin")
    with_stats = shifted.withColumns(
        {
            "_mean": F.array(*[F.avg(name).over(panel_window) for name in columns]),
            "_deviation": F.array(
                *[F.stddev_pop(name).over(panel_window) for name in columns]
            ),
        }
    )
    zscores = {
        name: _standard_score(
            with_stats[name] - F.get("_mean", i), F.get("_deviation", i)
        )
        for i, name in enumerate(columns)
    }
    return with_stats.withColumns(
        {**zscores, "varies": F.array_max("_deviation") > 0}
    ).drop("_mean", "_deviation")


def rolling_zscore(
    panel: DataFrame, columns: Sequence[str], window_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Standardise over a trailing window of ``window_size`` rows, dropping rows without a full window.

    Spark recomputes a sliding frame for every row. Here every ``window_size``-th row is a pivot, so each
    window contains exactly one, and its sums are a forward plus a backward running sum from that pivot.
    Values are never subtracted from a sum, so an outlier leaves no rounding error once it exits the window.
    Squares are also summed at a much smaller scale, as a fallback for windows in which they overflow.
    """
    quoted_cols = [quoted(name) for name in columns]
    headroom = 4 << window_size.bit_length()
    downscale = f"{2.0**-600!r}D"
    deltas = [
        f"({name} / {headroom} - _pivot[{i}] / {headroom})"
        for i, name in enumerate(quoted_cols)
    ]

    def add_running_sums(
        df: DataFrame, output_col: str, block_expr: str, order_by: Column
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*keys, "_stretch")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        terms = [
            term
            for delta in deltas
            for term in (delta, f"{delta} * {delta}", f"pow({delta} * {downscale}, 2)")
        ]
        sums = [F.sum(F.expr(term)).over(running_window) for term in terms]
        return (
            df.withColumn("_stretch", F.expr(block_expr))
            .withColumn(
                "_pivot",
                F.array(*[F.first(name).over(running_window) for name in quoted_cols]),
            )
            .withColumn(output_col, F.array(*sums))
        )

    def build_mean_sql(term_index: int) -> str:
        return f"(_before[{term_index}] + _after[{term_index}]) / {window_size}"

    def build_zscore(col_index: int) -> Column:
        mean, mean_square, scaled_mean_square = map(
            build_mean_sql, range(3 * col_index, 3 * col_index + 3)
        )
        stddev = F.when(
            is_finite(F.expr(mean_square)),
            F.expr(f"sqrt({mean_square} - pow({mean}, 2))"),
        ).otherwise(
            F.expr(
                f"sqrt({scaled_mean_square} - pow({mean} * {downscale}, 2)) / {downscale}"
            )
        )
        return _standard_score(F.expr(f"{deltas[col_index]} - {mean}"), stddev)

    numbered = panel.withColumn("_row", F.row_number().over(date_window(keys)) - 1)
    backward_sums = add_running_sums(
        numbered,
        "_before",
        f"(_row + {window_size - 1}) DIV {window_size}",
        F.desc("_row"),
    )
    lagged_sums = backward_sums.withColumn(
        "_before", F.lag("_before", window_size - 1).over(date_window(keys))
    )
    window_sums = add_running_sums(
        lagged_sums, "_after", f"_row DIV {window_size}", F.asc("_row")
    ).filter(f"_row >= {window_size - 1}")
    return window_sums.withColumns(
        {name: build_zscore(i) for i, name in enumerate(columns)}
    ).select(panel.columns)


def value_extent(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the minimum (``low``) and maximum (``high``) value per panel."""
    return df.groupBy(*keys).agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    )


def add_minmax_score(df: DataFrame, column: str) -> DataFrame:
    """Add ``score``: 0 at the row's ``low``, 100 at its ``high``, null if they are equal."""
    return df.withColumn("score", min_max_percent(df[column], df["low"], df["high"]))


def minmax_score(panel: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rescale a column to 0-100 within each panel, adding ``low``, ``high`` and ``score``."""
    panel_window = Window.partitionBy(*keys)
    bounds = {
        "low": F.min(column).over(panel_window),
        "high": F.max(column).over(panel_window),
    }
    return add_minmax_score(panel.withColumns(bounds), column)
