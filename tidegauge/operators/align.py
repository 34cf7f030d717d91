"""Align mixed-frequency series into a panel with one complete row per date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegauge.functions.text import quoted
from tidegauge.operators.series import lookback_years, usable


def date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by panel and ordered by date."""
    return Window.partitionBy(*keys).orderBy("obs_date")


def cumulative_date_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window from the panel's first row through the current row."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def join_per_panel(
    df: DataFrame, per_panel_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to a table with one row per panel, dropping unmatched panels.

    Both sides grow with the number of panels, so neither is broadcast. A sort-merge join is used because
    ``df`` is usually already sorted by panel. Without keys, the single row is added as a scalar subquery.
    """
    if keys:
        return df.join(per_panel_df.hint("merge"), list(keys))
    scalar_row = per_panel_df.select(F.struct("*")).scalar()
    return df.select("*", F.inline(F.array_compact(F.array(scalar_row))))


def date_spine(obs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct dates on which any series was observed."""
    return obs.select(*keys, "obs_date").distinct()


def daily_calendar(panels: DataFrame, as_of: date, periods: int = 365) -> DataFrame:
    """Build a dense date spine, repeating each row of ``panels`` for the ``periods`` days through ``as_of``."""
    end_date = F.lit(as_of)
    return panels.withColumn(
        "obs_date", F.explode(F.sequence(F.date_sub(end_date, periods - 1), end_date))
    )


def join_spine(spine: DataFrame, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left join ``df`` onto a date spine. Unmatched dates get nulls; rows outside the spine are dropped."""
    return spine.join(df, [*keys, "obs_date"], "left")


def feature_max_aggs(features: Mapping[str, str]) -> list[Column]:
    """Return a max aggregate for each series in ``features`` (code -> column name)."""
    series = F.col("series")
    value = F.col("obs_value")
    return [
        F.max(F.when(series == code, value)).alias(name)
        for code, name in features.items()
    ]


def pivot_max(
    obs: DataFrame, features: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Pivot from long to wide format in one shuffle. Conflicting values resolve to their maximum.

    Every date with a usable observation gets a row, even if it only has series outside ``features``.
    """
    return usable(obs).groupBy(*keys, "obs_date").agg(*feature_max_aggs(features))


def merge_maxima(
    wide_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial ``pivot_max`` results into the result for the whole feed."""
    return wide_df.groupBy(*keys, "obs_date").agg(
        *[F.max(name).alias(name) for name in columns]
    )


def forward_fill(
    panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each column with its last non-null value, with no age limit. Nothing is backfilled."""
    window = cumulative_date_window(keys)
    return panel.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    )


def drop_incomplete_rows(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return panel.dropna(subset=list(columns))


def fill_panel(
    wide_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill, then drop the leading dates on which some feature has no value yet."""
    return drop_incomplete_rows(forward_fill(wide_df, columns, keys), columns)


def align_panel(
    obs: DataFrame,
    features: Mapping[str, str],
    keys: Sequence[str] = (),
    as_of: date | None = None,
    spine: DataFrame | None = None,
) -> DataFrame:
    """Align series into a complete panel.

    With ``as_of``, the panel covers the calendar year through that date, and older values never
    seed the forward fill; without it, the panel covers the whole history. The output has the observed
    dates, or those of ``spine`` if given. Values observed between spine dates are forward-filled too.
    """
    columns = list(features.values())
    wide_df = pivot_max(
        obs if as_of is None else lookback_years(obs, as_of), features, keys
    )
    if spine is None:
        return fill_panel(wide_df, columns, keys)
    spine_dates = spine.select(*keys, "obs_date", F.lit(True).alias("_on_spine"))
    all_dates = wide_df.join(spine_dates, [*keys, "obs_date"], "full")
    return fill_panel(all_dates, columns, keys).filter("_on_spine").drop("_on_spine")


def add_row_number(panel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each panel in date order."""
    return panel.withColumn("row_no", F.row_number().over(date_window(keys)))


def get_latest_rows(panel: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest row of each panel. A null date is treated as the oldest."""
    sort_date = F.coalesce("obs_date", F.expr("DATE '0001-01-01'"))
    latest_aggs = [
        F.max_by(quoted(name), sort_date).alias(name)
        for name in panel.columns
        if name not in keys
    ]
    # Group by a constant if there are no keys: a global aggregate would return a row of nulls for empty input.
    return (
        panel.groupBy(*keys or [F.lit(True)])
        .agg(*latest_aggs)
        .select(*map(quoted, panel.columns))
    )
