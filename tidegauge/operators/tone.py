"""Aggregate scored news records into a tone series. All functions support both batch and streaming input."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.numbers import is_finite
from tidegauge.functions.text import has_theme
from tidegauge.settings import ECONOMIC_PREFIX


def filter_themes(news: DataFrame, prefix: str = ECONOMIC_PREFIX) -> DataFrame:
    """Keep records with a theme that starts with ``prefix``."""
    return news.filter(has_theme(news["themes"], prefix))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["record_id"], return_index=True)[1])


def deduplicate_records(news: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``record_id``, selecting ``columns`` before the shuffle. Assumes duplicates are identical."""
    if not news.isStreaming:
        return news.select("record_id", *columns).distinct()
    # Streaming deduplication keeps only the IDs in state. It has no partial aggregation, so deduplicate
    # each Arrow batch before the shuffle; otherwise all duplicates of a hot key would go to one task.
    records = news.select("record_id", *columns)
    return records.mapInArrow(
        _deduplicate_within_batches, records.schema
    ).dropDuplicates(["record_id"])


def has_valid_weight(volume_col: str = "volume") -> Column:
    """Check that a row has a finite tone and a positive volume. Only such rows count towards the mean tone."""
    return is_finite("tone") & (F.col(volume_col) > 0)


def filter_economic_news(news: DataFrame) -> DataFrame:
    """Keep economic records with a non-null market and publication time. Does not deduplicate."""
    return filter_themes(
        news.filter("market_id IS NOT NULL AND published_at IS NOT NULL")
    )


def get_weighted_records(news: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns``, ``tone`` and ``volume`` for deduplicated economic records with a valid weight."""
    return deduplicate_records(
        filter_economic_news(news).filter(has_valid_weight()),
        *columns,
        "tone",
        "volume",
    )


def mean_tone(volume_col: str = "volume", where: Column | None = None) -> Column:
    """Return an aggregate expression for the volume-weighted mean tone, null if no row has a valid weight.

    If all tones are equal, that exact value is returned. Otherwise floating-point error would look
    like real variation and be amplified by the z-score.
    """
    is_included = (
        has_valid_weight(volume_col)
        if where is None
        else has_valid_weight(volume_col) & where
    )
    tone = F.when(is_included, F.col("tone"))
    weight = F.when(is_included, F.col(volume_col).cast("double"))
    return F.when(F.min(tone) == F.max(tone), F.min(tone)).otherwise(
        F.sum(tone * weight) / F.sum(weight)
    )


def tone_totals() -> list[Column]:
    """Return aggregate expressions for ``n_records``, ``total_volume`` (null on overflow) and ``tone``."""
    volume = F.when(has_valid_weight(), F.col("volume")).otherwise(0)
    return [
        F.count("*").alias("n_records"),
        F.try_sum(volume).alias("total_volume"),
        mean_tone().alias("tone"),
    ]


def partial_tone_totals() -> list[Column]:
    """Return ``tone_totals`` plus a ``weight`` for merging them: the total volume, as a double to avoid overflow."""
    weight = F.when(has_valid_weight(), F.col("volume").cast("double")).otherwise(0.0)
    return [*tone_totals(), F.sum(weight).alias("weight")]


def merged_tone_totals() -> list[Column]:
    """Return aggregate expressions that merge rows of ``partial_tone_totals`` into overall totals."""
    has_overflowed = F.bool_or(F.isnull("total_volume") & F.isnotnull("weight"))
    return [
        F.sum("n_records").alias("n_records"),
        F.when(~has_overflowed, F.try_sum("total_volume")).alias("total_volume"),
        mean_tone("weight").alias("tone"),
        F.sum("weight").alias("weight"),
    ]


def weighted_tone(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the tone totals per key and ``news_date``."""
    return records.groupBy(*keys, "news_date").agg(*tone_totals())


def daily_economic_tone(news: DataFrame) -> DataFrame:
    """Compute the tone totals of deduplicated economic news per market and publication date."""
    news_date = F.to_date("published_at").alias("news_date")
    return weighted_tone(
        deduplicate_records(
            filter_economic_news(news), "market_id", news_date, "tone", "volume"
        ),
        ["market_id"],
    )
