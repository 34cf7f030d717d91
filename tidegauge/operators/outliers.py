"""Exact medians and robust z-scores, including for groups too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.operators.planning import broadcast_if_small
from tidegauge.sinks.folders import materialize

# Upper quartile of the standard normal distribution; makes the MAD comparable to a standard deviation.
MAD_TO_SIGMA = 0.6745

# Groups up to this size are sorted within one task.
ROWS_PER_TASK = 500_000


def exact_group_median(
    df: DataFrame, value: Column, keys: Sequence[str], max_group_size: int
) -> DataFrame:
    """Compute the exact ``median`` per group in two passes that shuffle only partial aggregates.

    A quantile sketch first finds lower and upper bounds on the median. Clamping all values to these
    bounds preserves the median and leaves few distinct values for the exact aggregate to count.
    Both passes hold about ``sqrt(max_group_size)`` values per group.
    """
    accuracy = max(math.isqrt(max_group_size), 16)
    margin = 4 / accuracy
    values = df.select(*keys, value.alias("value"))
    approx_bounds = F.percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy)
    # Use min and max for small groups, where the margin can be less than the step between two ranks.
    bounds = F.when(F.count("*") >= accuracy, approx_bounds).otherwise(
        F.array(F.min("value"), F.max("value"))
    )
    bounds_df = materialize(values.groupBy(*keys).agg(bounds.alias("bracket")))
    clamped = F.expr("least(greatest(value, bracket[0]), bracket[1])")
    median_in_bounds = F.expr(
        "2 * greatest(count_if(value < bracket[0]), count_if(value > bracket[1])) < count(*)"
    )
    median = F.when(median_in_bounds, F.median(clamped)).otherwise(
        F.raise_error("the sketch missed the median")
    )
    return (
        values.join(broadcast_if_small(bounds_df), list(keys))
        .groupBy(*keys)
        .agg(median.alias("median"))
    )


def robust_zscore(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    group_sizes: DataFrame,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each group's ``median_value`` and ``mad``, and the row's ``robust_z`` (null if the MAD is 0).

    ``group_sizes`` holds an upper bound on each group's row count in ``count``. Groups larger than
    ``task_rows`` use ``exact_group_median``, so they are never shuffled into a single task.
    """
    value = F.col(column)
    measures = {"median_value": value, "mad": F.abs(value - F.col("median_value"))}

    def add_window_medians(subset: DataFrame) -> DataFrame:
        for name, measure in measures.items():
            subset = subset.withColumn(
                name, F.median(measure).over(Window.partitionBy(*keys))
            )
        return subset

    def add_distributed_medians(subset: DataFrame, max_size: int) -> DataFrame:
        for name, measure in measures.items():
            medians = materialize(
                exact_group_median(subset, measure, keys, max_size).withColumnRenamed(
                    "median", name
                )
            )
            subset = subset.join(broadcast_if_small(medians), list(keys))
        return subset

    hot_groups = materialize(group_sizes.filter(F.col("count") > task_rows))
    if hot_groups.isEmpty():
        with_stats = add_window_medians(df)
    else:
        hot_keys = broadcast_if_small(hot_groups.select(*keys))
        hot_rows = materialize(df.join(hot_keys, list(keys), "left_semi"))
        hot_with_stats = add_distributed_medians(
            hot_rows, max_size=hot_groups.agg(F.max("count")).first()[0]
        )
        with_stats = add_window_medians(
            df.join(hot_keys, list(keys), "left_anti")
        ).unionByName(hot_with_stats)
    return with_stats.withColumn(
        "robust_z", F.try_divide(MAD_TO_SIGMA * (value - F.col("median_value")), "mad")
    )
