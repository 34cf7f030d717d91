"""Streaming jobs that incrementally update tables from news records.

Duplicates are dropped and late records are processed no matter how late they arrive. The streams
therefore keep the ID of every economic record in on-disk state and use no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import hours
from tidegauge.operators.align import feature_max_aggs
from tidegauge.operators.series import filter_series, usable
from tidegauge.operators.tone import (
    daily_economic_tone,
    mean_tone,
    merged_tone_totals,
    partial_tone_totals,
    get_weighted_records,
)
from tidegauge.plans.news_ingest import get_tone_table
from tidegauge.settings import FEATURES, MARKET_KEY
from tidegauge.sinks.folders import materialized, resolve_output_folder
from tidegauge.sinks.versioned import VersionedTable
from tidegauge.streaming.runner import (
    process_available_batches,
    read_inbox,
    replay_tables,
)


def maintain_daily_tone(
    spark: SparkSession, inbox: str, out_dir: str
) -> VersionedTable:
    """Update ``daily_tone`` with the economic tone per market and day.

    Late records are always accepted. Changed days are upserted with their new totals, so retries
    are idempotent.
    """
    daily_tone_df = daily_economic_tone(read_inbox(spark, inbox, "news"))
    table = get_tone_table(spark, out_dir)
    process_available_batches(
        daily_tone_df, out_dir, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return table


def maintain_wide_rows(spark: SparkSession, inbox: str, out_dir: str) -> VersionedTable:
    """Update ``wide`` with one row per market and day, containing each series' maximum and the news tone.

    The two streams are unioned and aggregated rather than joined, so either may run ahead of the other.
    """
    observed_features = {
        code: name for code, name in FEATURES.items() if name != "tone"
    }
    observations_df = filter_series(
        usable(read_inbox(spark, inbox, "observations")), *observed_features
    )
    news_df = get_weighted_records(
        read_inbox(spark, inbox, "news"),
        *MARKET_KEY,
        F.to_date("published_at").alias("obs_date"),
    )
    wide_df = (
        observations_df.unionByName(news_df, allowMissingColumns=True)
        .groupBy(*MARKET_KEY, "obs_date")
        .agg(*feature_max_aggs(observed_features), mean_tone().alias("tone"))
    )
    table = VersionedTable(
        spark, f"{out_dir}/wide", wide_df.schema, [*MARKET_KEY, "obs_date"]
    )
    process_available_batches(
        wide_df, out_dir, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return table


def maintain_sliding_tone(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    window_hours: int = 24,
    slide_hours: int = 6,
    late_hours: int = 48,
) -> VersionedTable:
    """Update ``sliding_tone`` with the economic tone over sliding windows.

    Records received more than ``late_hours`` after publication are routed to ``too_late`` instead.
    Lateness is determined per record, not by a watermark, so batch boundaries do not affect the result.
    """
    news_df = get_weighted_records(
        read_inbox(spark, inbox, "news"), *MARKET_KEY, "published_at", "received_at"
    )
    keys = [*MARKET_KEY, "window_start"]
    schema = "market_id BIGINT, window_start TIMESTAMP_NTZ, n_records BIGINT, total_volume BIGINT, tone DOUBLE"
    table = VersionedTable(
        spark, f"{out_dir}/sliding_tone", f"{schema}, weight DOUBLE", keys
    )
    late_records_table = VersionedTable(spark, f"{out_dir}/too_late", news_df.schema)
    is_late = F.col("received_at") > F.col("published_at") + hours(late_hours)
    window = F.window("published_at", f"{window_hours} hours", f"{slide_hours} hours")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with materialized(batch_df) as new_df:
            late_records_table.append(new_df.filter(is_late), tag)
            grouped = new_df.filter(~is_late).groupBy(
                *MARKET_KEY, window["start"].alias("window_start")
            )
            batch_totals_df = grouped.agg(*partial_tone_totals())
            stored_totals_df = table.lookup(batch_totals_df, MARKET_KEY, "window_start")
            table.upsert(
                stored_totals_df.unionByName(batch_totals_df)
                .groupBy(*keys)
                .agg(*merged_tone_totals()),
                tag,
            )

    process_available_batches(news_df, out_dir, write_batch)
    return table


def stream_daily_tone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream news into daily economic tone, dropping duplicates and including late records."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "news"):
        table = maintain_daily_tone(spark, inbox, output_path)
    return table.read()


def stream_sliding_tone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream news into economic tone over 24-hour windows that slide every six hours."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "news"):
        table = maintain_sliding_tone(spark, inbox, output_path)
    return table.read().drop("weight")


def stream_wide_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream observations and news into one wide row per market and day."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "observations", "news"):
        table = maintain_wide_rows(spark, inbox, output_path)
    return table.read()
