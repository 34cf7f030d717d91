"""Data quality checks for issues in the observation feed that max aggregation and forward filling would mask."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import (
    seconds_between,
    count_weekdays_between,
    count_weekly_dates_between,
)
from tidegauge.operators.align import date_window, date_spine, forward_fill, pivot_max
from tidegauge.operators.outliers import robust_zscore
from tidegauge.operators.planning import hash_salt, with_column_evaluated_once
from tidegauge.operators.series import apply_catalog, lookback_years, usable
from tidegauge.plans.panels import load_market_holidays
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, FEATURES, MARKET_KEY
from tidegauge.sources.tables import read_table

MARKET_SERIES = [*MARKET_KEY, "series"]
GRID_TILES = 16


def latest_observation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest value and its age for every market and catalog series; null if there is no observation."""
    catalog = read_table(spark, data_dir, "series_catalog")
    latest = (
        usable(read_table(spark, data_dir, "observations"))
        .filter(F.col("obs_date") <= as_of)
        .groupBy(*MARKET_SERIES)
        .agg(F.max(F.struct("obs_date", "obs_value")).alias("latest"))
    )
    # Every market is expected to have every series. Salt both sides of this cross join so neither has to be small.
    all_salts = F.expr(f"explode(sequence(0L, {GRID_TILES - 1}))")
    markets = read_table(spark, data_dir, "markets").select(
        *MARKET_KEY, hash_salt("market_id", GRID_TILES).alias("row")
    )
    series = catalog.select(
        "series",
        hash_salt("series", GRID_TILES).alias("column"),
        all_salts.alias("row"),
    )
    expected = markets.withColumn("column", all_salts).join(series, ["row", "column"])
    return expected.join(latest, MARKET_SERIES, "left").select(
        *MARKET_SERIES,
        F.col("latest.obs_date").alias("last_date"),
        F.col("latest.obs_value").alias("latest_value"),
        F.datediff(F.lit(as_of), "latest.obs_date").alias("age_days"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between consecutive observations and count the expected observations missing from each.

    Weekly series are expected on the last day of their week, all others on their market's trading days.
    """
    schedule = read_table(spark, data_dir, "series_catalog").select(
        "series", "frequency", "week_end"
    )
    observed_dates = date_spine(
        usable(read_table(spark, data_dir, "observations")), MARKET_SERIES
    )
    intervals = observed_dates.select(
        *MARKET_SERIES,
        F.lag("obs_date").over(date_window(MARKET_SERIES)).alias("previous_date"),
        F.col("obs_date").alias("next_date"),
    )
    previous_date = F.col("previous_date")
    next_date = F.col("next_date")
    is_weekly = F.col("frequency") == "w"
    n_week_ends = count_weekly_dates_between(
        previous_date, next_date, F.col("week_end")
    )
    n_expected = F.when(is_weekly, n_week_ends).otherwise(
        count_weekdays_between(previous_date, next_date)
    )
    n_holidays = F.when(
        ~is_weekly,
        F.array_size(
            F.filter("holidays", lambda day: (day > previous_date) & (day < next_date))
        ),
    )
    gaps = (
        apply_catalog(
            intervals.filter(F.datediff(next_date, previous_date) > 1), schedule
        )
        .withColumn("n_due", n_expected)
        .filter("n_due > 0")
        .join(load_market_holidays(spark, data_dir), list(MARKET_KEY), "left")
    )
    gap_counts = with_column_evaluated_once(
        gaps, "n_missing", F.col("n_due") - F.coalesce(n_holidays, F.lit(0))
    )
    return gap_counts.filter("n_missing > 0").select(
        *MARKET_SERIES, previous_date, next_date, "n_missing"
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dates with conflicting values and flag those where the maximum, which the panel uses, is stale."""
    distinct_values = (
        usable(read_table(spark, data_dir, "observations"))
        .groupBy(*MARKET_SERIES, "obs_date", "obs_value")
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    date_stats = distinct_values.groupBy(*MARKET_SERIES, "obs_date").agg(
        F.count("*").alias("n_values"),
        F.min(F.struct("first_seen", "obs_value"))["obs_value"].alias("initial_value"),
        F.max(F.struct("last_seen", "obs_value"))["obs_value"].alias("latest_value"),
        F.max("obs_value").alias("max_value"),
    )
    return date_stats.filter("n_values > 1").withColumn(
        "max_is_stale", F.expr("max_value != latest_value")
    )


def outlier_screen(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Return observations whose absolute robust z-score within their series exceeds ``threshold``."""
    observations = usable(read_table(spark, data_dir, "observations")).select(
        *MARKET_SERIES, "obs_date", "obs_value"
    )
    scored = robust_zscore(
        observations.distinct(),
        "obs_value",
        MARKET_SERIES,
        observations.groupBy(*MARKET_SERIES).count(),
    )
    return scored.filter(F.abs("robust_z") > threshold)


def panel_readiness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report whether each market can be scored. The status is ``ready`` or the first failed check."""
    wide = pivot_max(
        lookback_years(read_table(spark, data_dir, "observations"), as_of),
        FEATURES,
        MARKET_KEY,
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS)
    )
    varies_exprs = [
        f"min({name}) FILTER (WHERE complete) < max({name}) FILTER (WHERE complete)"
        for name in FEATURE_COLUMNS
    ]
    panel_stats = (
        forward_fill(wide, FEATURE_COLUMNS, MARKET_KEY)
        .withColumn("complete", is_complete)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").cast("int").alias("n_dates"),
            F.count_if("complete").cast("int").alias("n_rows"),
            F.expr("min(obs_date) FILTER (WHERE complete) AS first_date"),
            F.concat_ws(
                ",",
                *[F.when(F.count(name) == 0, code) for code, name in FEATURES.items()],
            ).alias("missing"),
            F.expr(" OR ".join(varies_exprs)).alias("varies"),
        )
    )
    status = (
        F.when(F.expr("n_dates = 0"), "no_data")
        .when(F.expr("missing != ''"), "missing_feature")
        .when(F.expr("n_rows < 2"), "too_short")
        .when(F.expr("NOT varies"), "constant")
        .otherwise("ready")
    )
    return (
        read_table(spark, data_dir, "markets")
        .join(panel_stats, list(MARKET_KEY), "left")
        .fillna({"n_dates": 0, "n_rows": 0, "missing": ",".join(FEATURES)})
        .select(
            *MARKET_KEY,
            status.alias("status"),
            "n_dates",
            "n_rows",
            "first_date",
            F.expr("missing AS missing_features"),
        )
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per series, in seconds from the start of the observation date.

    Quantiles are approximated with mergeable sketches and have a relative rank error of about 1 in 10,000.
    """
    lags = usable(read_table(spark, data_dir, "observations")).select(
        "series", seconds_between(F.col("obs_date"), F.col("received_at")).alias("lag")
    )
    lag_stats = lags.groupBy("series").agg(
        F.count("*").alias("n_rows"),
        F.max("lag").alias("max_lag"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], 10_000).alias("q"),
    )
    return lag_stats.selectExpr(
        "series", "n_rows", "max_lag", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
    )
