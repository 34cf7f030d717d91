"""Resampling and alignment of the observation feed for downstream consumers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.operators import align
from tidegauge.operators.planning import broadcast_if_small, estimate_num_tasks
from tidegauge.operators.series import (
    apply_catalog,
    daily_max,
    lookback_days,
    lookback_years,
    filter_series,
    resample,
    usable,
    years_before,
)
from tidegauge.operators.smoothing import exponential_smoothing
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, FEATURES, INDEX_DAYS, MARKET_KEY
from tidegauge.sources.tables import read_table


def load_market_panel(
    spark: SparkSession, data_dir: str, as_of: date | None = AS_OF
) -> DataFrame:
    """Load the index input: each market's complete feature rows for one year, or all history if ``as_of`` is None."""
    return align.align_panel(
        read_table(spark, data_dir, "observations"), FEATURES, MARKET_KEY, as_of
    )


def load_market_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each market with a ``holidays`` array of its non-trading weekdays."""
    calendars = (
        read_table(spark, data_dir, "holidays")
        .filter(F.weekday("holiday_date") < 5)
        .groupBy("calendar")
        .agg(F.collect_set("holiday_date").alias("holidays"))
    )
    markets = read_table(spark, data_dir, "markets").join(
        broadcast_if_small(calendars, 5000), "calendar", "left"
    )
    return markets.select(
        "market_id", F.coalesce("holidays", F.array()).alias("holidays")
    )


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly means for every series in the catalog, after dropping duplicate rows."""
    observations = usable(read_table(spark, data_dir, "observations")).distinct()
    week_ends = read_table(spark, data_dir, "series_catalog").select(
        "series", "week_end"
    )
    return resample(apply_catalog(observations, week_ends), MARKET_KEY)


def pivot_max(
    spark: SparkSession, data_dir: str, rows_per_task: int = 500_000
) -> DataFrame:
    """Pivot to one row per market and observed date, with each feature's maximum and the distinct series count.

    Each task aggregates at most about ``rows_per_task`` observations, regardless of feed size. Each input
    partition is pivoted separately first, so the rows of a skewed date are not all shuffled to one task.
    """
    other_series = F.when(~F.col("series").isin(*FEATURES), F.col("series"))
    obs = read_table(spark, data_dir, "observations").withColumn(
        "other_series", other_series
    )
    n_series = (
        sum(map(F.count, FEATURE_COLUMNS), F.count("other_series"))
        .cast("int")
        .alias("n_series")
    )
    num_tasks = estimate_num_tasks(obs, rows_per_task)
    salted = (
        usable(obs)
        .withColumn("part", F.spark_partition_id())
        .repartition(num_tasks, *MARKET_KEY, "obs_date", "part")
    )
    partial_maxima = align.pivot_max(
        salted, FEATURES, [*MARKET_KEY, "other_series", "part"]
    )
    return (
        align.merge_maxima(
            partial_maxima.repartition(num_tasks, *MARKET_KEY, "obs_date"),
            FEATURE_COLUMNS,
            [*MARKET_KEY, "other_series"],
        )
        .groupBy(*MARKET_KEY, "obs_date")
        .agg(n_series, *[F.max(name).alias(name) for name in FEATURE_COLUMNS])
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the full history and add the age in days of each row's oldest value."""
    wide = align.pivot_max(
        read_table(spark, data_dir, "observations"), FEATURES, MARKET_KEY
    )
    obs_date_cols = {
        f"{name}_date": F.expr(f"if({name} IS NULL, NULL, obs_date)")
        for name in FEATURE_COLUMNS
    }
    filled = align.forward_fill(
        wide.withColumns(obs_date_cols), [*FEATURE_COLUMNS, *obs_date_cols], MARKET_KEY
    )
    max_age = F.datediff("obs_date", F.least(*obs_date_cols)).alias("max_age_days")
    return filled.select(*MARKET_KEY, "obs_date", *FEATURE_COLUMNS, max_age)


def align_panel(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Build each market's complete one-year panel on its observed dates, with row numbers."""
    numbered = align.add_row_number(
        load_market_panel(spark, data_dir, as_of), MARKET_KEY
    )
    return numbered.select(*MARKET_KEY, "obs_date", "row_no", *FEATURE_COLUMNS)


def daily_calendar_panel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = INDEX_DAYS
) -> DataFrame:
    """Build a forward-filled row per market for each of the last ``days`` days, including days with no observations."""
    calendar = align.daily_calendar(
        read_table(spark, data_dir, "markets").select(*MARKET_KEY), as_of, days
    )
    recent = lookback_days(read_table(spark, data_dir, "observations"), as_of, days - 1)
    wide = align.pivot_max(recent, FEATURES, MARKET_KEY).withColumn(
        "observed", F.lit(True)
    )
    dense = align.join_spine(calendar, wide, MARKET_KEY).fillna({"observed": False})
    return align.forward_fill(dense, FEATURE_COLUMNS, MARKET_KEY).select(
        *MARKET_KEY, "obs_date", "observed", *FEATURE_COLUMNS
    )


def trading_day_panel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build each market's complete one-year panel on its trading days. Weekend values are forward-filled to Monday."""
    weekdays = F.filter(
        F.sequence(years_before(as_of), F.lit(as_of)), lambda day: F.weekday(day) < 5
    )
    trading_days = F.explode(F.array_except(weekdays, "holidays")).alias("obs_date")
    spine = load_market_holidays(spark, data_dir).select(*MARKET_KEY, trading_days)
    return align.align_panel(
        read_table(spark, data_dir, "observations"), FEATURES, MARKET_KEY, as_of, spine
    )


def point_in_time_panel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build point-in-time features for each calendar day, for backtests without look-ahead bias.

    An observation is available from the later of its observation date and its arrival date. The available
    observation with the latest date is used, so late-arriving data for an older date has no effect.
    """
    available_obs = (
        lookback_years(read_table(spark, data_dir, "observations"), as_of)
        .withColumn("known_from", F.greatest("obs_date", F.to_date("received_at")))
        .filter(F.col("known_from") <= as_of)
    )
    arrivals = align.pivot_max(available_obs, FEATURES, [*MARKET_KEY, "known_from"])
    arrival_window = Window.partitionBy(*MARKET_KEY).orderBy("known_from", "obs_date")
    cumulative_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_values = {
        name: F.max(F.expr(f"if({name} IS NULL, NULL, struct(obs_date, {name}))")).over(
            cumulative_window
        )[name]
        for name in FEATURE_COLUMNS
    }
    known_until = F.coalesce(
        F.date_sub(F.lead("known_from").over(arrival_window), 1), F.lit(as_of)
    )
    intervals = align.drop_incomplete_rows(
        arrivals.withColumns({**latest_values, "known_until": known_until}),
        FEATURE_COLUMNS,
    )
    known_on = F.explode(F.sequence("known_from", "known_until")).alias("known_on")
    return intervals.filter("known_from <= known_until").select(
        *MARKET_KEY, known_on, *FEATURE_COLUMNS
    )


def liquidity_and_spread(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, years: int = 10
) -> DataFrame:
    """Compute net liquidity and the credit spread, the two metrics that the snapshot series are collected for."""
    series_columns = {
        code: code.lower()
        for code in ("ASSETS", "TREASURY", "REPO", "GOVYIELD", "CORPYIELD")
    }
    history = lookback_years(
        filter_series(read_table(spark, data_dir, "observations"), *series_columns),
        as_of,
        years,
    )
    filled = align.forward_fill(
        align.pivot_max(history, series_columns, MARKET_KEY),
        list(series_columns.values()),
        MARKET_KEY,
    )
    return filled.selectExpr(
        *MARKET_KEY,
        "obs_date",
        "assets - treasury - repo AS net_liquidity",
        "corpyield - govyield AS credit_spread",
    )


def smoothed_series(
    spark: SparkSession, data_dir: str, half_life_days: float = 10.0
) -> DataFrame:
    """Return the daily maximum of every series with its exponentially smoothed value."""
    daily = daily_max(read_table(spark, data_dir, "observations"), MARKET_KEY)
    return exponential_smoothing(daily, [*MARKET_KEY, "series"], half_life_days)
