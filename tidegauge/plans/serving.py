"""Publish each market's current snapshot and index to a serving folder that applications can read without Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import epoch_micros
from tidegauge.operators.planning import split_into_range_buckets
from tidegauge.plans.index_export import (
    export_runs,
    export_store,
    nest_tone_by_market,
    load_tone_for_runs,
)
from tidegauge.plans.snapshots import DEFAULT_SOURCE, publish_snapshots, snapshot_store
from tidegauge.settings import MARKET_KEY, RUN_ORDER
from tidegauge.sinks.documents import SNAPSHOT_SCHEMA, DocumentStore
from tidegauge.sinks.folders import resolve_output_folder
from tidegauge.sinks.outcome import Outcome
from tidegauge.sources.tables import read_table


def publish_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
    runs: DataFrame | None = None,
    daily_tone: DataFrame | None = None,
) -> Outcome:
    """Update ``<job>/<market_id>.json`` to each market's latest successful run, validating only new runs.

    ``runs`` defaults to all stored runs. Failure reasons are recorded in ``failed_series`` and
    ``index_verdicts``. A (market, job) pair is reported as failed if its latest run is not the published one.
    Pass a precomputed ``daily_tone`` table to avoid re-aggregating the news feed.
    """
    runs = read_table(spark, data_dir, "fetch_runs") if runs is None else runs
    publish_snapshots(spark, data_dir, out_dir, source, runs)
    export_runs(runs.filter("job = 'index'"), data_dir, out_dir, daily_tone)

    snapshots, exports = (
        get_store(spark, out_dir).listing.read()
        for get_store in (snapshot_store, export_store)
    )
    published_ids = snapshots.select("run_id").union(exports.select("run_id"))
    latest_runs = runs.groupBy(*MARKET_KEY, "job").agg(
        F.max(F.struct(*RUN_ORDER))["run_id"].alias("run_id")
    )
    return Outcome(
        latest_runs.join(published_ids, "run_id", "left_semi"),
        latest_runs.join(published_ids, "run_id", "left_anti"),
    )


def _list_published_files(
    store: DocumentStore, job: str, n_entries: Column
) -> DataFrame:
    path = F.concat(F.lit(f"{job}/"), *MARKET_KEY, F.lit(".json")).alias("path")
    return store.read().select(
        *MARKET_KEY,
        F.lit(job).alias("job"),
        path,
        "run_id",
        n_entries.alias("n_entries"),
    )


def serving_folder_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increments: int = 3
) -> DataFrame:
    """Publish the stored runs in ``increments`` batches by start time and list each file with its point or record count."""
    output_dir = resolve_output_folder(spark, out_dir)
    runs = read_table(spark, data_dir, "fetch_runs")
    bucket_id, n_buckets = split_into_range_buckets(
        runs, epoch_micros("started_at"), increments
    )
    # The increments' one-year lookback windows mostly overlap, so aggregate the news once and reuse it.
    index_runs = runs.filter("job = 'index'")
    tone = load_tone_for_runs(index_runs, data_dir)
    daily_tone = None if tone is None else nest_tone_by_market(tone, index_runs)
    for max_bucket_id in range(n_buckets):
        publish_runs(
            spark,
            data_dir,
            output_dir,
            runs=runs.filter(bucket_id <= max_bucket_id),
            daily_tone=daily_tone,
        )

    points = F.flatten(F.map_values(F.from_json("document", SNAPSHOT_SCHEMA)["data"]))
    snapshots = _list_published_files(
        snapshot_store(spark, output_dir), "snapshot", F.size(points).cast("bigint")
    )
    exports = _list_published_files(
        export_store(spark, output_dir),
        "index",
        F.json_array_length("document").cast("bigint"),
    )
    return snapshots.union(exports)
