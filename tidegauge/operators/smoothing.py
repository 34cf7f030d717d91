"""Exponential smoothing of irregularly spaced time series."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import (
    flatten_values,
    list_lengths,
    iter_list_positions,
    split_by_lengths,
)


def exponential_smoothing(
    daily: DataFrame, keys: Sequence[str], half_life_days: float
) -> DataFrame:
    """Return ``obs_date``, ``obs_value`` and ``smoothed`` for series with one row per date.

    The weight of past values halves every ``half_life_days``, so a value after a long gap gets more
    weight. Window functions cannot express this recurrence, so it runs in a UDF vectorised across series.
    """

    @F.arrow_udf("ARRAY<DOUBLE>")
    def smooth(days: pa.Array, values: pa.Array) -> pa.Array:
        lengths = list_lengths(values)
        epoch_days = flatten_values(days)
        smoothed = flatten_values(values).copy()
        for _, indices in islice(iter_list_positions(lengths), 1, None):
            decay = 0.5 ** (
                (epoch_days[indices] - epoch_days[indices - 1]) / half_life_days
            )
            smoothed[indices] = (
                decay * smoothed[indices - 1] + (1 - decay) * smoothed[indices]
            )
        return split_by_lengths(pa.array(smoothed), lengths)

    history = F.sort_array(
        F.collect_list(F.struct(F.unix_date("obs_date").alias("day"), "obs_value"))
    )
    return (
        daily.groupBy(*keys)
        .agg(history.alias("reading"))
        .withColumn("smoothed", smooth("reading.day", "reading.obs_value"))
        .select(*keys, F.inline(F.arrays_zip("reading", "smoothed")))
        .select(
            *keys,
            F.date_from_unix_date("reading.day").alias("obs_date"),
            "reading.obs_value",
            "smoothed",
        )
    )
