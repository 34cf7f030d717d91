"""Helpers for broadcasting, partitioning and skew handling. They affect performance, never query results."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.sinks.folders import materialize

MAX_BROADCAST_ROWS = 100_000
NUM_SALTS = 1024
ROWS_PER_SALT = 256
BLOOM_FILTER_WORDS = 2**20


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows, stopping the scan once that limit is exceeded."""
    return df.offset(max_rows).isEmpty()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``. Matching rows are always kept.

    With ``anti``, return only the rows that would be dropped. The keys are broadcast as a Bloom filter
    of at most ``BLOOM_FILTER_WORDS`` integers, regardless of their cardinality.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BLOOM_FILTER_WORDS))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), hash_salt(key, 64).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (bitmask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown moves a later filter below a projection by inlining the expression, once per
    reference. Spark cannot push such a filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def quantile_boundaries(df: DataFrame, position: Column, count: int) -> list[int]:
    """Return the lower bounds of ``count`` similarly sized ranges of a non-null integer column.

    A value that spans several ranges is listed once for each. The list is empty if ``df`` is empty.
    """
    quantiles = F.expr(f"array({', '.join(f'{i / count}D' for i in range(count))})")
    return df.agg(F.percentile_approx(position, quantiles, 20 * count)).first()[0] or []


def range_bucket_id(position: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the index of the last one <= ``position``, or 0 if none is."""
    boundaries = F.expr(f"cast(array({', '.join(map(str, starts))}) AS ARRAY<BIGINT>)")
    strides = F.lit([2**power for power in range(len(starts).bit_length(), -1, -1)])

    def bisect(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, index + stride) <= position, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), bisect)


def split_into_range_buckets(
    df: DataFrame, position: Column, count: int
) -> tuple[Column, int]:
    """Split ``df`` into up to ``count`` contiguous, similarly sized ranges of a non-null integer column.

    Returns each row's 0-based bucket ID and the number of buckets, which is 0 if ``df`` is empty.
    """
    starts = sorted(set(quantile_boundaries(df, position, count)))
    return range_bucket_id(position, starts), len(starts)


def get_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's default parallelism and its number of shuffle partitions."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_tasks(
    df: DataFrame, size_per_task: int, size: Column | int = 1
) -> int:
    """Estimate the tasks needed for each to get at most about ``size_per_task`` of the rows' total ``size``.

    The result is rounded up to a multiple of the core count. Adaptive query execution (AQE) coalesces
    small partitions, but never splits the large ones of an aggregate or a window.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(
        (df.agg(F.sum(F.lit(size))).first()[0] or 1) / (size_per_task * cores)
    )


def spread_out(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores, as AQE would coalesce them into few tasks."""
    # Hash the keys: Spark would optimise away a repartition by keys the data is already partitioned by.
    return df.repartition(get_parallelism(df), F.xxhash64(F.lit(0), *keys))


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    agg_func: Callable[[Column | str], Column],
    **measures: Column,
) -> DataFrame:
    """Add each of ``measures``, aggregated over the row's group, without shuffling a group into one task.

    Groups are split by ``salt``, which must have low cardinality per group. Only the partial aggregates
    are merged, and the result is joined back on the salted key. Rows with a null key are dropped.
    """
    salted = df.withColumn("_salt", salt)
    partials = salted.groupBy(*keys, "_salt").agg(
        *[agg_func(measure).alias(name) for name, measure in measures.items()]
    )
    totals = partials.withColumns(
        {name: agg_func(name).over(Window.partitionBy(*keys)) for name in measures}
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def hash_salt(column: Column | str, num_salts: Column | int = NUM_SALTS) -> Column:
    """Hash ``column`` to a salt in ``[0, num_salts)``. The salt is deterministic, so task retries are safe."""
    return F.pmod(F.xxhash64(column), F.lit(num_salts))


def find_hot_keys(
    sizes: DataFrame, keys: Sequence[str], size: str = "count"
) -> DataFrame:
    """Return the skewed keys worth salting, with their number of ``_salts``, from a table of per-key sizes.

    Each holds more than ``1 / MAX_BROADCAST_ROWS`` of all rows, so there are few enough to broadcast.
    """
    size_threshold = sizes.agg(F.sum(size) / MAX_BROADCAST_ROWS).scalar()
    num_salts = F.least(
        F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(4 * get_parallelism(sizes))
    )
    hot = sizes.filter(F.col(size) > F.greatest(F.lit(ROWS_PER_SALT), size_threshold))
    return materialize(hot.select(*keys, num_salts.alias("_salts")).hint("rebalance"))


def _with_salt_counts(df: DataFrame, hot: DataFrame) -> DataFrame:
    return df.join(F.broadcast(hot), hot.columns[:-1], "left").fillna({"_salts": 1})


def add_salt(df: DataFrame, hot: DataFrame, spread_by: Column | str) -> DataFrame:
    """Add ``_salt``: a hash bucket of ``spread_by`` for keys in ``hot`` (see ``find_hot_keys``), otherwise 0."""
    return (
        _with_salt_counts(df, hot)
        .withColumn("_salt", hash_salt(spread_by, F.col("_salts")))
        .drop("_salts")
    )


def replicate_per_salt(lookup: DataFrame, hot: DataFrame) -> DataFrame:
    """Replicate each row once for every ``_salt`` that ``add_salt`` can assign to its key."""
    return (
        _with_salt_counts(lookup, hot)
        .withColumn("_salt", F.expr("explode(sequence(0, _salts - 1))"))
        .drop("_salts")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the keys in ``hot`` to spread each over several tasks."""
    return (
        add_salt(df, hot, spread_by)
        .join(replicate_per_salt(lookup, hot), [*keys, "_salt"], how)
        .drop("_salt")
    )
