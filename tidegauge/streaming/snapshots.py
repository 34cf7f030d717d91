"""Streaming job that publishes snapshots from provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.payloads import (
    RESPONSE_KEY,
    deduplicate_responses,
    filter_valid_responses,
)
from tidegauge.plans.snapshots import (
    DEFAULT_SOURCE,
    publish_if_complete,
    load_snapshot_runs,
    snapshot_store,
)
from tidegauge.settings import MARKET_KEY
from tidegauge.sinks.folders import resolve_output_folder
from tidegauge.sinks.versioned import VersionedTable
from tidegauge.sources.providers import get_requested_series
from tidegauge.sources.tables import read_table
from tidegauge.streaming.runner import (
    process_available_batches,
    read_inbox,
    replay_tables,
)

PENDING_RESPONSES_SCHEMA = (
    "run_id BIGINT, series STRING, market_id BIGINT, started_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, "
    "alias_name STRING, position INT, points ARRAY<STRUCT<d: STRING, v: DOUBLE>>"
)
COMPACT_AFTER = 8


def get_pending_responses_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table under ``out_dir`` that buffers valid responses for the completeness check."""
    keys = [*RESPONSE_KEY, "started_at"]
    return VersionedTable(
        spark,
        f"{out_dir}/arrived",
        PENDING_RESPONSES_SCHEMA,
        keys,
        compact_after=COMPACT_AFTER,
    )


def maintain_snapshots(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
) -> VersionedTable:
    """Publish a market's snapshot in the first batch in which every series of a run has a valid response.

    Valid responses are buffered in the ``arrived`` table until their run is complete, and are dropped at
    the next compaction after that run or a newer one is published. The runs and the catalog are read from
    ``data_dir``. Returns the listing table of published snapshots.
    """
    catalog_df = read_table(spark, data_dir, "series_catalog")
    requested_df = get_requested_series(load_snapshot_runs(spark, data_dir), catalog_df)
    pending_responses = get_pending_responses_table(spark, out_dir)
    store = snapshot_store(spark, out_dir)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        pending_responses.append(
            filter_valid_responses(
                requested_df.join(
                    deduplicate_responses(batch_df).hint("merge"), RESPONSE_KEY
                )
            ),
            tag,
        )
        run_responses_df = pending_responses.lookup(
            pending_responses.read_tagged(tag), ["run_id"], "started_at"
        )
        publish_if_complete(run_responses_df, catalog_df, store, source)
        pending_responses.compact_if_due(store.newer_than_published)

    process_available_batches(
        read_inbox(spark, inbox, "responses"), out_dir, write_batch
    )
    return store.listing


def stream_snapshot_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the responses as a stream, publish only complete runs, and return each market's published run."""
    output_path = resolve_output_folder(spark, out_dir)
    for inbox in replay_tables(spark, data_dir, output_path, "responses"):
        listing = maintain_snapshots(spark, inbox, output_path, data_dir)
    return listing.read().select(*MARKET_KEY, "run_id", "completed_at", "n_points")
