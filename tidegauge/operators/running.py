"""Running aggregates over skewed keys that may be too large for a single task.

A plain window sends all rows of a key to one task. Here the sort order is split into range buckets:
one carry-in row per bucket holds the aggregate of all preceding buckets, so each bucket can be
processed independently.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import epoch_micros
from tidegauge.operators.planning import (
    NUM_SALTS,
    split_into_range_buckets,
    get_parallelism,
    quantile_boundaries,
    range_bucket_id,
)
from tidegauge.sinks.folders import materialize

BUCKETS_PER_TASK = 4


def time_bucket_id(df: DataFrame, time_col: str) -> Column:
    """Return a time-range bucket ID. Each bucket holds a small share of the rows, even if the data is skewed."""
    return split_into_range_buckets(
        df, epoch_micros(time_col), BUCKETS_PER_TASK * get_parallelism(df)
    )[0]


def running_aggregate(
    df: DataFrame,
    column: str,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_id: Column,
    include_current: bool = True,
) -> DataFrame:
    """Replace ``column`` with its running aggregate per key.

    ``agg_func`` must be able to merge its own partial results, as ``max`` and ``sum`` can, and
    ``bucket_id`` must be non-decreasing in ``order_by``. The input is read twice.
    """
    bucketed = df.withColumns({"_slice": bucket_id, "_is_row": F.lit(True)})
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        bucketed.groupBy(*keys, "_slice")
        .agg(agg_func(column).alias(column))
        .withColumns(
            {column: agg_func(column).over(preceding_buckets), "_is_row": F.lit(False)}
        )
        .filter(F.isnotnull(column))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        bucketed.unionByName(carry_in, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(running_window))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def asof_join_max(
    events: DataFrame,
    event_time_col: str,
    facts: DataFrame,
    valid_from_col: str,
    column: str,
    keys: Sequence[str],
) -> DataFrame:
    """Backward as-of join: add to each event the maximum ``column`` of the facts at or before its time.

    Make ``column`` a struct to rank facts by several fields. Uses a union and a running maximum,
    so event-fact pairs are never materialized.
    """
    combined = events.withColumns(
        {"_at": epoch_micros(event_time_col), "_is_event": F.lit(True)}
    ).unionByName(
        facts.select(
            *keys,
            column,
            epoch_micros(valid_from_col).alias("_at"),
            F.lit(False).alias("_is_event"),
        ),
        allowMissingColumns=True,
    )
    timeline = materialize(combined)
    timestamp = F.col("_at")
    boundary_counts = Counter(
        quantile_boundaries(
            timeline, timestamp, BUCKETS_PER_TASK * get_parallelism(timeline)
        )
    )

    # Salt timestamps with too many rows for one bucket: facts come first, in any order, then events.
    hot_timestamps = [
        boundary for boundary, n_buckets in boundary_counts.items() if n_buckets > 1
    ]
    salt = F.col("_is_event").cast("int") * NUM_SALTS + F.pmod(
        F.xxhash64(*timeline.columns), F.lit(NUM_SALTS)
    )
    range_id = range_bucket_id(
        timestamp, sorted({*boundary_counts, *(ts + 1 for ts in hot_timestamps)})
    ).cast("bigint")
    bucket_id = range_id * 2 * NUM_SALTS + F.when(
        timestamp.isin(hot_timestamps), salt
    ).otherwise(0)

    with_running_max = running_aggregate(
        timeline, column, F.max, keys, ["_at", "_is_event"], bucket_id
    )
    return with_running_max.filter("_is_event").drop("_at", "_is_event")


def rank_descending(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    tolerance: float,
    slice_width: Column,
) -> DataFrame:
    """Add ``rank``: 1 plus the number of values in the same key that are more than ``tolerance`` higher.

    Each row is exploded into a marker at its value, which is counted, and a probe ``tolerance`` above it,
    which reads the running count. Values are bucketed by ``slice_width``, which must be constant per key.
    """
    value = F.col(column)
    probe_and_marker = F.array(
        F.struct(
            (-value - tolerance).alias("_depth"),
            F.lit(False).alias("_is_mark"),
            F.lit(0).alias("rank"),
        ),
        F.struct(
            (-value).alias("_depth"),
            F.lit(True).alias("_is_mark"),
            F.lit(1).alias("rank"),
        ),
    )
    bucket_id = F.floor(F.col("_depth") / slice_width)
    counted = running_aggregate(
        df.select("*", F.inline(probe_and_marker)),
        "rank",
        F.sum,
        keys,
        ["_depth", "_is_mark"],
        bucket_id,
    )
    return (
        counted.filter("NOT _is_mark")
        .withColumn("rank", F.col("rank") + 1)
        .drop("_depth", "_is_mark")
    )
