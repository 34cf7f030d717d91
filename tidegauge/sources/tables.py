"""Schemas and reader for the input tables.

A table is read from ``<data_dir>/landed/<name>`` if the download job has landed it there, and
otherwise from ``<data_dir>/<name>.parquet``, which can be a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sinks.folders import list_subfolders
from tidegauge.sinks.versioned import VersionedTable

SCHEMAS = {
    "series_catalog": (
        "series STRING, alias_name STRING, frequency STRING, week_end INT, snapshot_pos INT, index_pos INT"
    ),
    "holidays": "calendar STRING, holiday_date DATE, holiday_name STRING",
    "markets": "market_id BIGINT, market_name STRING, bloc_id BIGINT, calendar STRING, weight DOUBLE",
    "fetch_runs": "run_id BIGINT, market_id BIGINT, job STRING, started_at TIMESTAMP_NTZ",
    "responses": (
        "run_id BIGINT, series STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, error_text STRING"
    ),
    "observations": "market_id BIGINT, series STRING, obs_date DATE, obs_value DOUBLE, received_at TIMESTAMP_NTZ",
    "news": (
        "record_id BIGINT, market_id BIGINT, published_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "outlet STRING, themes STRING, tone DOUBLE, volume BIGINT"
    ),
    "news_files": "file_id BIGINT, market_id BIGINT, file_date DATE, received_at TIMESTAMP_NTZ, csv_text STRING",
    "stress_labels": "market_id BIGINT, label_date DATE, stressed INT",
    "lineitem": "l_shipdate TIMESTAMP_NTZ, l_extendedprice DOUBLE, l_quantity DOUBLE, l_discount DOUBLE",
    "orders": "o_orderdate TIMESTAMP_NTZ, o_totalprice DOUBLE",
    "events": "user_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if list_subfolders(spark, f"{data_dir}/landed/{name}"):
        return VersionedTable(spark, f"{data_dir}/landed/{name}", SCHEMAS[name]).read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
