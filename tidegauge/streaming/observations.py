"""Streaming jobs that incrementally update tables from the observations feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import epoch_seconds, hours
from tidegauge.functions.numbers import is_finite
from tidegauge.operators.align import fill_panel, merge_maxima, pivot_max
from tidegauge.operators.index import composite_index
from tidegauge.operators.planning import hash_salt
from tidegauge.operators.series import (
    lookback_years,
    filter_series,
    usable,
    years_before,
)
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, FEATURES, MARKET_KEY
from tidegauge.sinks.folders import materialized, resolve_output_folder
from tidegauge.sinks.versioned import TOMBSTONE_COLUMN, VersionedTable
from tidegauge.sources.tables import SCHEMAS
from tidegauge.streaming.runner import (
    process_available_batches,
    read_inbox,
    replay_tables,
)

MARKET_SERIES = [*MARKET_KEY, "series"]
OBSERVATION_KEY = [*MARKET_SERIES, "obs_date"]

# The daily table is partitioned by a hash of the market ID, so a batch reads only the buckets it affects.
MARKET_BUCKETS = 32


def maintain_revisions(spark: SparkSession, inbox: str, out_dir: str) -> VersionedTable:
    """Upsert each observation's latest revision into ``revisions`` and append invalid rows to ``quarantine``.

    The table deduplicates each key by arrival time, so the stream is stateless and never reads the table.
    """
    schema = SCHEMAS["observations"]
    revisions = VersionedTable(
        spark,
        f"{out_dir}/revisions",
        schema,
        OBSERVATION_KEY,
        ["received_at", "obs_value"],
    )
    quarantine = VersionedTable(
        spark, f"{out_dir}/quarantine", f"{schema}, reason STRING"
    )
    rejection_reason = (
        F.when(F.isnull("obs_date"), "no_date")
        .when(F.isnull("obs_value"), "no_value")
        .when(~is_finite("obs_value"), "not_finite")
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        quarantine.append(
            batch_df.withColumn("reason", rejection_reason).filter(
                "reason IS NOT NULL"
            ),
            tag,
        )
        latest_df = (
            usable(batch_df)
            .groupBy(*OBSERVATION_KEY)
            .agg(F.max(F.struct(*revisions.newest)).alias("latest"))
        )
        revisions.upsert(latest_df.select(*OBSERVATION_KEY, "latest.*"), tag)

    process_available_batches(
        read_inbox(spark, inbox, "observations"), out_dir, write_batch
    )
    return revisions


def maintain_scores(
    spark: SparkSession, inbox: str, out_dir: str, as_of: date = AS_OF
) -> VersionedTable:
    """Incrementally update ``scores`` for the one-year window ending on ``as_of``.

    A single new observation changes a market's entire score history, so the table is keyed by market only:
    each batch recomputes all scores for the affected markets from the daily maxima stored in ``daily``.
    ``as_of`` may advance between runs, which triggers a full recompute of every market.
    """
    daily_schema = "market_id BIGINT, obs_date DATE, " + ", ".join(
        f"{name} DOUBLE" for name in FEATURE_COLUMNS
    )
    daily = VersionedTable(
        spark,
        f"{out_dir}/daily",
        f"{daily_schema}, bucket BIGINT",
        partition_by=["bucket"],
    )
    scores_schema = (
        "market_id BIGINT, obs_date DATE, pc1 DOUBLE, pc2 DOUBLE, score DOUBLE"
    )
    scores = VersionedTable(spark, f"{out_dir}/scores", scores_schema, MARKET_KEY)
    within_retention = F.col("obs_date") >= years_before(as_of)

    def compute_scores(daily_df: DataFrame) -> DataFrame:
        wide_df = merge_maxima(
            lookback_years(daily_df, as_of), FEATURE_COLUMNS, MARKET_KEY
        )
        return composite_index(
            fill_panel(wide_df, FEATURE_COLUMNS, MARKET_KEY),
            FEATURE_COLUMNS,
            MARKET_KEY,
        )

    def assign_buckets(daily_df: DataFrame) -> DataFrame:
        return daily_df.withColumn(
            "bucket", hash_salt("market_id", MARKET_BUCKETS)
        ).hint("rebalance", "bucket")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        daily.append(assign_buckets(pivot_max(batch_df, FEATURES, MARKET_KEY)), tag)
        daily.compact_if_due(
            lambda df: assign_buckets(
                merge_maxima(df.filter(within_retention), FEATURE_COLUMNS, MARKET_KEY)
            )
        )
        affected_markets_df = (
            lookback_years(daily.read_tagged(tag), as_of)
            .select(*MARKET_KEY, "bucket")
            .distinct()
        )
        pruned_df = daily.read().filter(
            F.col("bucket").isin(
                affected_markets_df.agg(F.collect_set("bucket")).first()[0]
            )
        )
        scores.upsert(
            compute_scores(
                pruned_df.join(affected_markets_df, list(MARKET_KEY), "left_semi")
            ),
            f"{as_of}_{tag}",
        )

    scored_as_of = date.fromisoformat(
        (scores.last_tag() or str(as_of)).partition("_")[0]
    )
    if as_of < scored_as_of:
        raise ValueError(f"the scores are already as of {scored_as_of}")
    if as_of > scored_as_of:
        scores.replace(compute_scores(daily.read()), str(as_of))
    process_available_batches(
        read_inbox(spark, inbox, "observations").filter(within_retention),
        out_dir,
        write_batch,
    )
    return scores


def maintain_latest_features(
    spark: SparkSession, inbox: str, out_dir: str
) -> VersionedTable:
    """Upsert each market's latest feature values into ``latest_features``.

    The streaming state holds one row per market. Each batch commits only the rows that changed.
    """
    observation = F.struct("obs_date", "obs_value")
    latest_df = (
        filter_series(usable(read_inbox(spark, inbox, "observations")), *FEATURES)
        .groupBy(*MARKET_KEY)
        .agg(
            *[
                F.max(F.when(F.col("series") == code, observation)).alias(name)
                for code, name in FEATURES.items()
            ]
        )
    )
    date_columns_sql = ", ".join(f"{name}.obs_date" for name in FEATURE_COLUMNS)
    features_df = latest_df.selectExpr(
        *MARKET_KEY,
        *[f"{name}.obs_value AS {name}" for name in FEATURE_COLUMNS],
        f"greatest({date_columns_sql}) AS newest_date",
        f"least({date_columns_sql}) AS oldest_date",
        " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS)
        + " AS is_complete",
    )
    table = VersionedTable(
        spark, f"{out_dir}/latest_features", features_df.schema, MARKET_KEY
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with materialized(batch_df) as updates_df:
            table.upsert(updates_df.subtract(table.read()), tag)

    process_available_batches(features_df, out_dir, write_batch, "update")
    return table


def _merge_sessions(intervals_df: DataFrame, max_gap: Column) -> DataFrame:
    """Sessionize each series by merging arrival intervals that are at most ``max_gap`` apart."""
    series_window = Window.partitionBy(*MARKET_SERIES).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_silence", F.col("first_at") > previous_end + max_gap
        )
        .withColumn("spell", F.count_if("after_silence").over(series_window))
        .groupBy(*MARKET_SERIES, "spell")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )


def _get_changed_alerts(
    alerts: VersionedTable, sessions_df: DataFrame, now: Column, max_gap: Column
) -> DataFrame:
    """Return the alert changes as of ``now`` for the series in ``sessions_df``.

    Includes new outages, outages whose end time changed, and tombstones for alerts invalidated by late data.
    """
    resumed_at = F.lead("first_at").over(
        Window.partitionBy(*MARKET_SERIES).orderBy("first_at")
    )
    gaps_df = sessions_df.select(
        *MARKET_SERIES,
        F.col("last_at").alias("silent_since"),
        resumed_at.alias("resumed_at"),
    )
    outages_df = gaps_df.withColumn(
        "is_due", F.coalesce("resumed_at", now) > F.col("silent_since") + max_gap
    ).filter("is_due")
    existing_alerts_df = alerts.read().join(sessions_df, MARKET_SERIES, "left_semi")
    stored_df = existing_alerts_df.select(
        *alerts.keys,
        F.col("resumed_at").alias("stored_end"),
        F.lit(True).alias("is_stored"),
    )
    changes_df = outages_df.join(stored_df, list(alerts.keys), "full").filter(
        "is_due IS NULL OR is_stored IS NULL OR resumed_at IS DISTINCT FROM stored_end"
    )
    return changes_df.withColumn(TOMBSTONE_COLUMN, F.isnull("is_due"))


def _detect_new_outages(
    last_seen_df: DataFrame, previous_time: Column, now: Column, max_gap: Column
) -> DataFrame:
    """Return the open gaps that first exceeded ``max_gap`` between ``previous_time`` and ``now``."""
    timed_out_df = last_seen_df.filter(
        (F.col("last_at") >= previous_time - max_gap)
        & (F.col("last_at") < now - max_gap)
    )
    return timed_out_df.selectExpr(
        *MARKET_SERIES,
        "last_at AS silent_since",
        "cast(NULL AS TIMESTAMP_NTZ) AS resumed_at",
    )


def _get_latest_arrival_time(last_seen_df: DataFrame) -> Column:
    """Return the maximum ``last_at`` as a literal column."""
    return F.lit(last_seen_df.agg(F.max("last_at").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )


def _end_of_day(day: date) -> Column:
    return F.lit(day + timedelta(days=1)).cast("timestamp_ntz")


def maintain_silences(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    last_day: date | None = None,
    is_over: bool = False,
    patience_hours: int = 240,
) -> VersionedTable:
    """Update ``alerts`` with outages, where a feature receives no data for more than ``patience_hours``.

    The current event time is the latest arrival across all features. If ``last_day`` is set, later arrivals
    are ignored; if ``is_over`` is also set, event time advances to the end of that day. State is stored in
    two tables: ``spells`` holds the first and last arrival of each session (a period with no outage), and
    ``last_heard`` holds each series' latest arrival. A batch recomputes sessions only for the series it contains.
    """
    max_gap = hours(patience_hours)
    sessions_schema = (
        "market_id BIGINT, series STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
    )
    sessions = VersionedTable(
        spark, f"{out_dir}/spells", sessions_schema, MARKET_SERIES
    )
    last_seen_schema = "market_id BIGINT, series STRING, last_at TIMESTAMP_NTZ"
    last_seen = VersionedTable(
        spark, f"{out_dir}/last_heard", last_seen_schema, MARKET_SERIES
    )
    alerts_schema = "market_id BIGINT, series STRING, silent_since TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ"
    alerts = VersionedTable(
        spark, f"{out_dir}/alerts", alerts_schema, [*MARKET_SERIES, "silent_since"]
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        # A time bucket of width max_gap cannot contain an outage, so only its first and last arrivals are needed.
        time_bucket = F.floor(
            epoch_seconds(batch_df["received_at"]) / (patience_hours * 3600)
        )
        intervals_df = batch_df.groupBy(*MARKET_SERIES, time_bucket).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        existing_df = sessions.read().join(intervals_df, MARKET_SERIES, "left_semi")
        sessions.upsert(
            _merge_sessions(
                existing_df.unionByName(intervals_df.select(existing_df.columns)),
                max_gap,
            ),
            tag,
        )
        updated_sessions_df = sessions.read_tagged(tag)
        last_seen_df = last_seen.read()
        latest_df = updated_sessions_df.groupBy(*MARKET_SERIES).agg(
            F.max("last_at").alias("last_at")
        )
        now = _get_latest_arrival_time(
            last_seen_df.union(updated_sessions_df.drop("first_at"))
        )
        idle_alerts_df = _detect_new_outages(
            last_seen_df, _get_latest_arrival_time(last_seen_df), now, max_gap
        ).join(latest_df, MARKET_SERIES, "left_anti")
        changes_df = _get_changed_alerts(alerts, updated_sessions_df, now, max_gap)
        alerts.upsert(
            changes_df.unionByName(idle_alerts_df, allowMissingColumns=True), tag
        )
        last_seen.upsert(latest_df, tag)

    arrivals_df = filter_series(
        usable(read_inbox(spark, inbox, "observations")), *FEATURES
    )
    if last_day:
        arrivals_df = arrivals_df.filter(F.col("received_at") < _end_of_day(last_day))
    process_available_batches(
        arrivals_df.select(*MARKET_SERIES, "received_at"), out_dir, write_batch
    )
    if last_day and is_over:
        final_last_seen_df = last_seen.read()
        alerts.upsert(
            _detect_new_outages(
                final_last_seen_df,
                _get_latest_arrival_time(final_last_seen_df),
                _end_of_day(last_day),
                max_gap,
            )
        )
    return alerts


def stream_observation_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the observations as a stream and return the latest revision per market, series and date."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "observations"):
        table = maintain_revisions(spark, inbox, output_path)
    return table.read()


def stream_index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Replay the observations as a stream and return the scores, recomputing the affected markets in each batch."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "observations"):
        table = maintain_scores(spark, inbox, output_path, as_of)
    return table.read()


def stream_latest_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the observations as a stream and return each market's latest feature values and their date range."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "observations"):
        table = maintain_latest_features(spark, inbox, output_path)
    return table.read()


def stream_feed_silences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Replay the observations as a stream and return feed outages, which forward filling would otherwise hide."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "observations"):
        maintain_silences(spark, inbox, output_path, as_of)
    return maintain_silences(spark, inbox, output_path, as_of, is_over=True).read()
