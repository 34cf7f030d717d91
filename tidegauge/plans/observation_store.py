"""Incremental merge of downloads into one observation table, and reconciliation against the vendor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import epoch_seconds, month_start
from tidegauge.operators.payloads import (
    RESPONSE_KEY,
    deduplicate_responses,
    parse_typed_records,
)
from tidegauge.operators.planning import split_into_range_buckets, estimate_num_tasks
from tidegauge.operators.series import daily_max
from tidegauge.plans.responses import load_responses
from tidegauge.plans.snapshots import RUN_ORDER
from tidegauge.settings import MARKET_KEY
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import TOMBSTONE_COLUMN, VersionedTable
from tidegauge.sources.tables import read_table

OBSERVATION_KEY = [*MARKET_KEY, "series", "obs_date"]
STORE_SCHEMA = "market_id BIGINT, series STRING, obs_date DATE, obs_value DOUBLE, run_id BIGINT, started_at TIMESTAMP_NTZ"

# Target sort size per task. A parsed row takes about twice as many bytes as the record in the response body.
BYTES_PER_TASK = 32 * 2**20
DECOMPRESSION_FACTOR = 2


def _get_latest_values(records: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the maximum value per observation key from the latest run containing it; null if that run has no value.

    If ``records`` is partitioned by columns derived from the key, pass them as ``partition_cols`` to avoid a shuffle.
    """
    latest = F.max(F.struct(*RUN_ORDER, "obs_value")).alias("newest")
    dated_records = records.filter("obs_date IS NOT NULL")
    return (
        dated_records.groupBy(*OBSERVATION_KEY, *partition_cols)
        .agg(latest)
        .select(*OBSERVATION_KEY, "newest.*")
    )


def get_observation_store(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the versioned table of merged observations under ``out_dir``."""
    # A commit has one row per series and date, so a series' size is bounded by its date range, not its download count.
    return VersionedTable(
        spark,
        f"{out_dir}/observations",
        STORE_SCHEMA,
        OBSERVATION_KEY,
        newest=RUN_ORDER,
        spread_by=[*MARKET_KEY, "series"],
    )


def merge_downloads(
    store: VersionedTable, downloads: DataFrame, num_tasks: int | None = None
) -> None:
    """Upsert responses into ``store`` as one batch. They must include their run's ``market_id`` and ``started_at``.

    Each date in a response is inserted or updated, or deleted if it no longer has a numeric value. The latest
    run always takes precedence, so the merge is idempotent and downloads can be applied in any order.
    ``num_tasks`` sets the merge parallelism and defaults to an estimate based on the size of the response bodies.
    """
    num_tasks = num_tasks or estimate_num_tasks(
        downloads, BYTES_PER_TASK // DECOMPRESSION_FACTOR, F.octet_length("body")
    )
    # Records stream from the parser into the shuffle. Partitioning by month compresses well and still splits large series.
    records = parse_typed_records(downloads).withColumn(
        "month", month_start("obs_date")
    )
    latest_values = _get_latest_values(
        records.repartition(num_tasks, *MARKET_KEY, "series", "month"), "month"
    )
    store.upsert(latest_values.withColumn(TOMBSTONE_COLUMN, F.isnull("obs_value")))


def observation_store_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increments: int = 3,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Incrementally merge unprocessed downloads into the ``observations`` table, oldest first.

    The ``applied`` table tracks the responses of every completed increment. Each task sorts about
    ``bytes_per_task`` of bodies or records, so the task count grows with the input while task size stays bounded.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    store = get_observation_store(spark, output_dir)
    applied_table = VersionedTable(
        spark, f"{output_dir}/applied", "run_id BIGINT, series STRING"
    )
    responses = read_table(spark, data_dir, "responses").filter("http_status = 200")
    new_requests = (
        responses.select(*RESPONSE_KEY)
        .distinct()
        .join(applied_table.read(), RESPONSE_KEY, "left_anti")
        .join(read_table(spark, data_dir, "fetch_runs"), "run_id")
    )
    # Resolve the pending keys first so that the bodies are shuffled only once for all increments.
    # Repartition before deduplicating; otherwise each scan task would sort all the bodies it decompresses.
    n_bytes = F.octet_length("body")
    deduped = deduplicate_responses(
        responses.repartition(
            estimate_num_tasks(responses, bytes_per_task, n_bytes), *RESPONSE_KEY
        )
    )
    pending = materialize(
        new_requests.join(deduped.hint("merge"), RESPONSE_KEY).withColumn(
            "n_bytes", n_bytes
        )
    )
    bucket_col, n_increments = split_into_range_buckets(
        pending, epoch_seconds(F.col("started_at")), increments
    )
    for bucket_id in range(n_increments):
        increment = pending.filter(bucket_col == bucket_id)
        merge_downloads(
            store,
            increment,
            estimate_num_tasks(
                increment, bytes_per_task // DECOMPRESSION_FACTOR, F.col("n_bytes")
            ),
        )
        applied_table.append(increment)
    return store.read().drop("started_at")


def feed_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6
) -> DataFrame:
    """Count, per market and series, the dates where the feed and provider match, differ, or only one has a value."""
    downloads = load_responses(spark, data_dir).join(
        read_table(spark, data_dir, "fetch_runs"), "run_id"
    )
    provider = _get_latest_values(
        parse_typed_records(downloads).filter("obs_value IS NOT NULL")
    )
    feed = daily_max(read_table(spark, data_dir, "observations"), MARKET_KEY)
    abs_diff = F.abs(F.col("provider") - F.col("feed"))
    return (
        provider.withColumnRenamed("obs_value", "provider")
        .join(feed.withColumnRenamed("obs_value", "feed"), OBSERVATION_KEY, "full")
        .groupBy(*MARKET_KEY, "series")
        .agg(
            F.count_if(abs_diff <= tolerance).alias("n_equal"),
            F.count_if(abs_diff > tolerance).alias("n_different"),
            F.count_if(F.isnull("feed")).alias("n_provider_only"),
            F.count_if(F.isnull("provider")).alias("n_feed_only"),
        )
    )
