"""Individual steps of the snapshot and index jobs, exposed for inspecting intermediate results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions import dates
from tidegauge.operators import align, index, pca, scale, series
from tidegauge.operators.payloads import RESPONSE_KEY
from tidegauge.plans import index_export, responses, snapshots, tone
from tidegauge.plans.panels import load_market_panel
from tidegauge.settings import (
    AS_OF,
    FEATURE_COLUMNS,
    FEATURES,
    INDEX_DAYS,
    MARKET_KEY,
    TONE,
)
from tidegauge.sinks.documents import parse_record_rows
from tidegauge.sinks.folders import resolve_output_folder
from tidegauge.sources.tables import read_table

LONG_COLUMNS = [*MARKET_KEY, "series", "obs_date", "obs_value"]


def lookback_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = INDEX_DAYS
) -> DataFrame:
    """Return the stored observations in the date range that the index job requests from the provider."""
    return series.lookback_days(
        read_table(spark, data_dir, "observations"), as_of, days
    )


def lookback_years(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, years: int = 1
) -> DataFrame:
    """Return the stored observations in a panel's calendar-year lookback, one day longer if it spans a leap day."""
    return series.lookback_years(
        read_table(spark, data_dir, "observations"), as_of, years
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded record's date string and its parsed date, which is null if the string is invalid."""
    records = responses.parse_observations(spark, data_dir)
    return records.select(
        *RESPONSE_KEY,
        "record_no",
        "date_text",
        dates.parse_date(records["date_text"]).alias("obs_date"),
    )


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's start time for reports (``date_text``) and for snapshots (``updated``)."""
    started_at = F.col("started_at")
    return read_table(spark, data_dir, "fetch_runs").select(
        "run_id",
        dates.format_time(started_at).alias("date_text"),
        dates.format_time(started_at, "timestamp").alias("updated"),
    )


def tag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily news tone as a long-format series named ``TONE``."""
    return series.tag_series(
        tone.weighted_tone(spark, data_dir), TONE, "news_date", "tone", MARKET_KEY
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored series into one long-format table, replacing the vendor's tone with the news-derived tone."""
    non_tone_obs = read_table(spark, data_dir, "observations").filter(
        F.col("series") != TONE
    )
    return series.usable(
        series.union_series(
            non_tone_obs.select(LONG_COLUMNS), tag_series(spark, data_dir)
        )
    )


def date_spine(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the dates in each market's one-year lookback on which any series was observed."""
    return align.date_spine(
        series.usable(lookback_years(spark, data_dir, as_of)), MARKET_KEY
    )


def epoch_millis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the observed dates with the epoch-millisecond values used in exports."""
    return date_spine(spark, data_dir, as_of).withColumn(
        "date_ms", dates.epoch_millis("obs_date")
    )


def daily_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = INDEX_DAYS
) -> DataFrame:
    """Return one row per market and day in the index job's news lookback window."""
    return align.daily_calendar(
        read_table(spark, data_dir, "markets").select(*MARKET_KEY), as_of, days
    )


def join_spine(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Left-join the news tone onto the daily calendar, leaving nulls on days without economic news."""
    daily_tone = tone.weighted_tone(spark, data_dir).withColumnRenamed(
        "news_date", "obs_date"
    )
    return align.join_spine(
        daily_calendar(spark, data_dir, as_of), daily_tone, MARKET_KEY
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's forward-filled history from the first date on which every feature has a value."""
    wide = align.pivot_max(
        read_table(spark, data_dir, "observations"), FEATURES, MARKET_KEY
    )
    return align.drop_incomplete_rows(
        align.forward_fill(wide, FEATURE_COLUMNS, MARKET_KEY), FEATURE_COLUMNS
    )


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's row number in its market's complete history, as used by rolling windows."""
    return align.add_row_number(complete_cases(spark, data_dir), MARKET_KEY).select(
        *MARKET_KEY, "obs_date", "row_no"
    )


def latest_row(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the feature values used for each market's latest index reading."""
    return align.get_latest_rows(load_market_panel(spark, data_dir, as_of), MARKET_KEY)


def assign_batches(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the incremental PCA batch number of each panel date."""
    return pca.assign_batches(
        load_market_panel(spark, data_dir, as_of), MARKET_KEY
    ).select(*MARKET_KEY, "obs_date", "batch_no")


def explained_variance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each component's explained variance ratio, which is its weight in the market's index."""
    models = pca.fit_incremental_pca(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    return pca.explained_variance(models.filter("varies"), MARKET_KEY).drop("loadings")


def _compute_raw_index(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    panel = load_market_panel(spark, data_dir, as_of)
    models = pca.fit_incremental_pca(panel, FEATURE_COLUMNS, MARKET_KEY)
    return index.weighted_composite(
        pca.project_components(panel, models, FEATURE_COLUMNS, MARKET_KEY)
    )


def project_components(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each panel row's features and PCA projections: ``pc1`` (macro trend) and ``pc2`` (divergence)."""
    return _compute_raw_index(spark, data_dir, as_of).select(
        *MARKET_KEY, "obs_date", *FEATURE_COLUMNS, "pc1", "pc2"
    )


def weighted_composite(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each panel row's raw index and the two component weights used to compute it."""
    return _compute_raw_index(spark, data_dir, as_of).selectExpr(
        *MARKET_KEY, "obs_date", "shares[0] AS w1", "shares[1] AS w2", "raw_index"
    )


def value_extent(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each market's minimum and maximum raw index, which are scaled to scores 0 and 100."""
    return scale.value_extent(
        _compute_raw_index(spark, data_dir, as_of), "raw_index", MARKET_KEY
    )


def write_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Export the index over the stored observations as one JSON array per market, and read it back."""
    store = index_export.export_store(spark, resolve_output_folder(spark, out_dir))
    index_export.write_records(
        index.composite_index(
            load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
        ),
        store,
    )
    return parse_record_rows(store.read(), *MARKET_KEY)


def publish_if_complete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the snapshot job and report whether each market's latest run passed the completeness check."""
    result = snapshots.publish_snapshots(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    )
    published_runs = result.published.select(
        *MARKET_KEY, "run_id", F.lit(True).alias("published")
    )
    return published_runs.unionByName(
        result.failed.withColumn("published", F.lit(False))
    )
