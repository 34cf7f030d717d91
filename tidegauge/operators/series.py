"""Selecting, combining and condensing series in long form."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.dates import format_time, week_ending
from tidegauge.functions.numbers import is_finite
from tidegauge.operators.planning import broadcast_if_small


def usable(obs: DataFrame) -> DataFrame:
    """The observations that have a date and a finite value. NaN would win every ``max``."""
    return obs.filter(F.isnotnull("obs_date") & is_finite("obs_value"))


def filter_series(obs: DataFrame, *codes: str) -> DataFrame:
    """The observations of the given series. Codes match exactly."""
    return obs.filter(F.col("series").isin(*codes))


def lookback_days(obs: DataFrame, as_of: date | Column, days: int) -> DataFrame:
    """The rows dated from ``days`` before ``as_of`` through ``as_of``."""
    end = F.lit(as_of)
    return obs.filter(F.col("obs_date").between(F.date_sub(end, days), end))


def years_before(as_of: date | Column, years: int = 1) -> Column:
    """The same day some calendar years earlier; 29 February becomes the 28th where it must."""
    return F.add_months(F.lit(as_of), -12 * years)


def lookback_years(obs: DataFrame, as_of: date | Column, years: int = 1) -> DataFrame:
    """The rows dated from ``years`` calendar years before ``as_of`` through ``as_of``."""
    return obs.filter(
        F.col("obs_date").between(years_before(as_of, years), F.lit(as_of))
    )


def tag_series(
    df: DataFrame, name: str, date_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Present two columns of any table as the series ``name``."""
    return df.select(
        *keys,
        F.lit(name).alias("series"),
        F.to_date(date_col).alias("obs_date"),
        F.col(value_col).cast("double").alias("obs_value"),
    )


def union_series(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, matched by column name. Repeated rows stay."""
    return reduce(DataFrame.unionByName, frames)


def apply_catalog(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the catalogued series and add the catalog's columns, such as the published alias."""
    return obs.join(broadcast_if_small(catalog), "series")


def daily_max(obs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per series and date, holding the largest usable value."""
    return (
        usable(obs)
        .groupBy(*keys, "series", "obs_date")
        .agg(F.max("obs_value").alias("obs_value"))
    )


def resample(
    obs: DataFrame, keys: Sequence[str] = (), frequencies: Sequence[str] = ("d", "w")
) -> DataFrame:
    """Average series per day (``d``) and per week (``w``).

    ``obs`` carries each series' ``week_end``. A week is the plain mean of its daily means, so a
    busy day does not outweigh the others. Both frequencies come from one pass over the input.
    """
    daily = (
        usable(obs)
        .groupBy(*keys, "series", "week_end", F.col("obs_date").alias("period_end"))
        .agg(F.avg("obs_value").alias("mean_value"), F.count("*").alias("n_values"))
    )
    week = week_ending(daily["period_end"], daily["week_end"]).alias("period_end")
    # Counting ``n_values`` keeps both branches on the same columns, so that they share one shuffle.
    weekly = daily.groupBy(*keys, "series", week).agg(
        F.avg("mean_value").alias("mean_value"),
        F.count_if(daily["n_values"] > 0).alias("n_values"),
    )
    periods = {"d": daily.drop("week_end"), "w": weekly}
    labelled = [
        periods[frequency].withColumn("frequency", F.lit(frequency))
        for frequency in frequencies
    ]
    return union_series(*labelled).select(
        *keys, "series", "frequency", "period_end", "mean_value", "n_values"
    )


def nest_series(
    daily: DataFrame, keys: Sequence[str] = (), order_by: str = "obs_date"
) -> DataFrame:
    """One row per series with ``points``, its ordered list of ``{d, v}``."""
    point = F.struct(
        format_time(F.col("obs_date")).alias("d"), F.col("obs_value").alias("v")
    )
    ordered = F.sort_array(F.collect_list(F.struct(order_by, point.alias("point"))))
    return daily.groupBy(*keys, "series").agg(ordered["point"].alias("points"))
