"""Helpers for streaming Parquet files from an inbox directory and replaying stored tables into it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import epoch_seconds
from tidegauge.operators.planning import split_into_range_buckets, get_parallelism
from tidegauge.sinks.folders import (
    is_written,
    make_folder,
    move_folder,
    list_subfolders,
)
from tidegauge.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3

# Approximate input size limit per micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

ARRIVAL_COLUMN = {
    "observations": "received_at",
    "news": "received_at",
    "responses": "fetched_at",
}

# Streaming state grows with the input, so store it on disk with RocksDB rather than on the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Read Parquet files recursively from ``<inbox>/<table>`` as a stream, using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    )
    return reader.parquet(f"{inbox}/{table}")


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream_df: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Process all available input not yet recorded in the checkpoint under ``out_dir``.

    ``write_batch`` is called with each micro-batch and its tag. It must be idempotent, because
    the last batch may be reprocessed with the same tag after a restart.
    """
    # Each shuffle partition has its own state store, and local mode gains nothing from the default of 200.
    sc = stream_df.sparkSession.sparkContext
    num_partitions = (
        sc.defaultParallelism
        if sc.master.startswith("local")
        else get_parallelism(stream_df)
    )
    with _apply_default_settings(
        stream_df.sparkSession,
        {**_ROCKSDB_STATE_CONFIG, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
            )
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _stage_pending_slices(
    spark: SparkSession, data_dir: str, staging_dir: str, table: str, num_batches: int
) -> list[str]:
    """Partition a table into slices by arrival time, unless already staged, and return the pending slice paths."""
    completed_dirs = [
        name
        for name in list_subfolders(spark, staging_dir)
        if is_written(spark, f"{staging_dir}/{name}")
    ]
    staged_path = (
        f"{staging_dir}/{completed_dirs[0] if completed_dirs else uuid.uuid4().hex}"
    )
    if not completed_dirs:
        source_df = read_table(spark, data_dir, table)
        slice_col, _ = split_into_range_buckets(
            source_df, epoch_seconds(F.col(ARRIVAL_COLUMN[table])), num_batches
        )
        source_df.withColumn("slice", slice_col).write.partitionBy("slice").parquet(
            staged_path
        )
    slice_ids = [
        int(name.removeprefix("slice="))
        for name in list_subfolders(spark, staged_path)
        if name.startswith("slice=")
    ]
    return [f"{staged_path}/slice={slice_id}" for slice_id in sorted(slice_ids)]


def replay_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *tables: str,
    batches: int = REPLAY_BATCHES,
) -> Iterator[str]:
    """Replay stored tables into an inbox, one slice per table at a time, yielding the inbox path after each step.

    After a restart, the replay resumes from the first slice not yet moved to the inbox.
    """
    inbox = f"{out_dir}/inbox"
    pending_slices = [
        _stage_pending_slices(
            spark, data_dir, f"{out_dir}/staged/{table}", table, batches
        )
        for table in tables
    ]
    for table in tables:
        make_folder(spark, f"{inbox}/{table}")
    for slice_paths in list(zip_longest(*pending_slices)) or [()]:
        for table, slice_path in zip(tables, slice_paths):
            if slice_path:
                move_folder(
                    spark,
                    slice_path,
                    f"{inbox}/{table}/slice{slice_path.rpartition('=')[2]}",
                )
        yield inbox
