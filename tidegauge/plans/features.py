"""Feature statistics and feature scaling jobs."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.numbers import safe_corr
from tidegauge.operators import scale
from tidegauge.operators.series import daily_max, lookback_years
from tidegauge.plans.panels import load_market_panel
from tidegauge.settings import (
    AS_OF,
    FEATURE_COLUMNS,
    FEATURES,
    MARKET_KEY,
    ROLLING_ROWS,
)
from tidegauge.sources.tables import read_table

_Z_COLUMNS = [f"{name} AS z_{name}" for name in FEATURE_COLUMNS]


def series_code(column_name: str) -> Column:
    """Map the feature column names stored in ``column_name`` to their series codes."""
    return F.create_map(
        *[F.lit(text) for code, name in FEATURES.items() for text in (name, code)]
    )[F.col(column_name)]


def load_standardised_panel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the standardised one-year panels of markets with at least one non-constant feature."""
    return (
        scale.zscore(
            load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
        )
        .filter("varies")
        .drop("varies")
    )


def feature_moments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the scaler statistics per market and feature: count, mean, population standard deviation and range."""
    moments = scale.feature_moments(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    return moments.withColumn("feature", series_code("feature"))


def zscore_panel(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Standardise each feature over its market's one-year panel."""
    standardised = scale.zscore(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    return standardised.selectExpr(*MARKET_KEY, "obs_date", *_Z_COLUMNS)


def rolling_zscore(
    spark: SparkSession, data_dir: str, window_size: int = ROLLING_ROWS
) -> DataFrame:
    """Standardise each feature over a trailing window of ``window_size`` rows, avoiding look-ahead bias."""
    standardised = scale.rolling_zscore(
        load_market_panel(spark, data_dir, as_of=None),
        FEATURE_COLUMNS,
        window_size,
        MARKET_KEY,
    )
    return standardised.selectExpr(*MARKET_KEY, "obs_date", *_Z_COLUMNS)


def minmax_series_score(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Min-max scale each series to 0-100 using its own one-year range."""
    daily = daily_max(
        lookback_years(read_table(spark, data_dir, "observations"), as_of), MARKET_KEY
    )
    return scale.minmax_score(daily, "obs_value", [*MARKET_KEY, "series"])


def feature_correlations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute pairwise feature correlations per market; null if either feature is constant."""
    shifted = scale.scale_and_shift(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    pairs = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.count("*").alias("n_rows"),
            safe_corr(FEATURES[a], FEATURES[b]).alias("correlation"),
        )
        for a, b in combinations(FEATURES, 2)
    ]
    return (
        shifted.groupBy(*MARKET_KEY)
        .agg(F.array(*pairs).alias("pairs"))
        .select(*MARKET_KEY, F.inline("pairs"))
    )
