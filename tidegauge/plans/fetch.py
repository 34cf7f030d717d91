"""Jobs that download series and news files and store the responses idempotently."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.align import daily_calendar
from tidegauge.operators.payloads import RESPONSE_KEY
from tidegauge.settings import MARKET_KEY
from tidegauge.sinks.folders import materialized, resolve_output_folder
from tidegauge.sinks.versioned import VersionedTable, publish_table
from tidegauge.sources.providers import (
    RESPONSE_SCHEMA,
    Provider,
    render_url_template,
    http_provider,
    recorded_provider,
    build_series_requests,
    with_api_key,
)
from tidegauge.sources.tables import SCHEMAS, read_table

# Recorded responses are replayed without network access, so the endpoint and API key are placeholders.
RECORDED_ENDPOINT = "https://provider.invalid/observations"
RECORDED_KEY = "placeholder-key"


def fetch_and_store_responses(
    requests: DataFrame,
    key_columns: list[str],
    provider: Provider,
    path: str,
    requests_per_commit: int,
) -> DataFrame:
    """Fetch the responses missing from the table at ``path`` using ``provider``, and return that table.

    Responses are persisted before they are read, since a lazy plan would resend the requests on every
    action. They are committed in batches, so an interruption loses at most the current batch. Batches are
    range-partitioned by market and key, so a provider that looks up stored responses scans only that range.
    """
    response_table = VersionedTable(
        requests.sparkSession, path, f"{requests.schema.toDDL()}, {RESPONSE_SCHEMA}"
    )
    with materialized(
        requests.join(response_table.read(), key_columns, "left_anti")
    ) as pending:
        n_batches = math.ceil(pending.count() / requests_per_commit)
        if n_batches == 1:
            response_table.append(provider(pending))
        elif n_batches:
            range_columns = [
                name for name in (*MARKET_KEY, *key_columns) if name in pending.columns
            ]
            partitioned = pending.repartitionByRange(
                n_batches, *range_columns
            ).withColumn("wave", F.spark_partition_id())
            with materialized(partitioned, partition_by=["wave"]) as batches:
                for batch_id in range(n_batches):
                    response_table.append(
                        provider(batches.filter(F.col("wave") == batch_id).drop("wave"))
                    )
    return response_table.read()


def series_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    api_key: str | None = RECORDED_KEY,
    requests_per_commit: int = 100_000_000,
) -> DataFrame:
    """Replay every run's requests against the recorded responses, and store the results in ``responses``."""
    provider = with_api_key(
        recorded_provider(read_table(spark, data_dir, "responses")), api_key
    )
    runs = read_table(spark, data_dir, "fetch_runs")
    catalog = read_table(spark, data_dir, "series_catalog")
    path = f"{resolve_output_folder(spark, out_dir)}/responses"
    responses = fetch_and_store_responses(
        build_series_requests(runs, catalog, RECORDED_ENDPOINT),
        RESPONSE_KEY,
        provider,
        path,
        requests_per_commit,
    )
    return responses.selectExpr(
        "run_id",
        *MARKET_KEY,
        "series",
        "observation_start",
        "frequency",
        "fetched_at IS NOT NULL AS answered",
        "http_status",
        "bigint(octet_length(body)) AS body_bytes",
        "error_text",
    )


def live_provider_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    series_url: str,
    news_url: str,
    api_key: str | None,
    started_at: datetime,
    news_days: int = 1,
    connections: int = 4,
    requests_per_commit: int = 10_000,
    provider: Provider | None = None,
) -> DataFrame:
    """Download every market's series and its last ``news_days`` news files, and return the request log.

    Both URL templates may contain ``{market_id}``, and ``news_url`` may also contain ``{file_date}``. At most
    ``connections`` requests run concurrently. ``started_at`` (UTC) identifies the download, so passing the
    same value resumes it. Afterwards, ``out_dir`` is a valid input for the snapshot, index and news jobs.
    Pass ``provider`` to override the default HTTP provider.
    """
    provider = provider or http_provider(connections)
    series_provider = with_api_key(provider, api_key)
    markets = read_table(spark, data_dir, "markets").select(*MARKET_KEY)
    catalog = publish_table(
        read_table(spark, data_dir, "series_catalog"),
        f"{out_dir}/landed/series_catalog",
    )
    start_ts = F.expr(f"TIMESTAMP_NTZ '{started_at.replace(tzinfo=None)}'")

    runs = (
        markets.withColumn("job", F.explode(F.lit(["snapshot", "index"])))
        .withColumn("started_at", start_ts)
        .withColumn("run_id", F.xxhash64(*MARKET_KEY, "job", start_ts))
    )
    runs_table = VersionedTable(
        spark, f"{out_dir}/landed/fetch_runs", SCHEMAS["fetch_runs"]
    )
    runs_table.append(runs, f"{started_at:%Y%m%dT%H%M%S%f}")
    series_requests = build_series_requests(runs, catalog, series_url)
    series_responses = fetch_and_store_responses(
        series_requests,
        RESPONSE_KEY,
        series_provider,
        f"{out_dir}/landed/responses",
        requests_per_commit,
    )

    news_requests = (
        daily_calendar(markets, started_at.date(), news_days)
        .withColumnRenamed("obs_date", "file_date")
        .withColumn("file_id", F.xxhash64(*MARKET_KEY, "file_date", start_ts))
        .withColumn("url", render_url_template(news_url, "market_id", "file_date"))
    )
    news_responses = fetch_and_store_responses(
        news_requests,
        ["file_id"],
        provider,
        f"{out_dir}/landed/news_answers",
        requests_per_commit,
    )
    news_files_table = VersionedTable(
        spark, f"{out_dir}/landed/news_files", SCHEMAS["news_files"]
    )
    new_files = news_responses.filter("http_status = 200").join(
        news_files_table.read(), "file_id", "left_anti"
    )
    news_files_table.append(
        new_files.withColumnsRenamed({"fetched_at": "received_at", "body": "csv_text"})
    )

    log_columns = [
        *MARKET_KEY,
        "url",
        "http_status",
        "bigint(octet_length(body)) AS body_bytes",
        "error_text",
    ]
    series_log = series_responses.join(runs, "run_id", "left_semi").selectExpr(
        "'series' AS feed", *log_columns
    )
    news_log = news_responses.join(news_requests, "file_id", "left_semi").selectExpr(
        "'news' AS feed", *log_columns
    )
    return series_log.unionByName(news_log)
