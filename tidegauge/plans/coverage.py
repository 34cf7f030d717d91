"""Economic news coverage reports: outlet bias, tone distribution, theme reach and dominant outlets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import format_time, month_start
from tidegauge.functions.numbers import is_finite
from tidegauge.functions.text import matching_themes
from tidegauge.operators.planning import find_hot_keys, salted_join
from tidegauge.operators.regression import fit_ridge_effects
from tidegauge.operators.tone import (
    deduplicate_records,
    filter_economic_news,
    filter_themes,
    mean_tone,
    partial_tone_totals,
    get_weighted_records,
)
from tidegauge.settings import ECONOMIC_PREFIX, MARKET_KEY
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import publish_table
from tidegauge.sources.tables import read_table

# 2 ** 13 registers: 4 KB per sketch and a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13

MARKET_DAY = [*MARKET_KEY, "news_date"]


def _read_news_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_economic_news(read_table(spark, data_dir, "news")).filter(
        is_finite("tone")
    )


def _aggregate_outlet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tone per outlet, market and day: count (``n``), unweighted sum (``total``) and weighted mean."""
    news_date = F.to_date("published_at").alias("news_date")
    records = deduplicate_records(
        _read_news_with_tone(spark, data_dir),
        *MARKET_KEY,
        news_date,
        "outlet",
        "tone",
        "volume",
    )
    totals = records.groupBy("outlet", *MARKET_DAY).agg(
        F.sum("tone").alias("total"), *partial_tone_totals()
    )
    return materialize(totals.withColumnRenamed("n_records", "n"))


def _fit_outlet_biases(
    outlet_days: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    effects = fit_ridge_effects(
        outlet_days.filter("outlet IS NOT NULL"),
        "outlet",
        MARKET_DAY,
        penalty,
        tolerance,
    )
    return effects.withColumnRenamed("effect", "bias")


def outlet_bias(
    spark: SparkSession, data_dir: str, penalty: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each outlet's tone bias, controlling for market-day effects.

    The ridge ``penalty`` shrinks the bias of outlets with few records towards zero. Biases are within
    ``tolerance`` of the exact least-squares solution.
    """
    return _fit_outlet_biases(
        _aggregate_outlet_days(spark, data_dir), penalty, tolerance
    )


def bias_adjusted_tone(
    spark: SparkSession, data_dir: str, penalty: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Return the daily economic ``tone`` and an ``adjusted_tone`` that controls for changes in the outlet mix.

    Each record's tone is corrected for its outlet's bias; records with a null outlet are not adjusted.
    """
    outlet_days = _aggregate_outlet_days(spark, data_dir)
    biases = _fit_outlet_biases(outlet_days, penalty, tolerance)
    hot_keys = find_hot_keys(biases, ["outlet"], "n_records")
    with_bias = salted_join(
        outlet_days.filter("outlet IS NOT NULL"),
        biases,
        ["outlet"],
        hot_keys,
        F.struct(*MARKET_DAY),
    )
    mean_bias = F.sum(F.coalesce("bias", F.lit(0.0)) * F.col("weight")) / F.sum(
        "weight"
    )
    return (
        with_bias.unionByName(
            outlet_days.filter("outlet IS NULL"), allowMissingColumns=True
        )
        .filter("weight > 0")
        .groupBy(*MARKET_DAY)
        .agg(
            mean_tone("weight").alias("tone"),
            (mean_tone("weight") - mean_bias).alias("adjusted_tone"),
        )
    )


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p05, p50 and p95 of economic tone per market and month, with a rank error of about 0.1%."""
    month = month_start("published_at").alias("month_start")
    summaries = (
        deduplicate_records(
            _read_news_with_tone(spark, data_dir), *MARKET_KEY, month, "tone"
        )
        .groupBy(*MARKET_KEY, "month_start")
        .agg(
            F.count("*").alias("n_records"),
            F.percentile_approx("tone", [0.05, 0.5, 0.95], 1000).alias("q"),
        )
    )
    return summaries.selectExpr(
        *MARKET_KEY,
        "month_start",
        "n_records",
        "q[0] AS p05",
        "q[1] AS p50",
        "q[2] AS p95",
    )


def estimate_distinct_outlets(
    sketches: DataFrame, first_month: date = date.min, last_month: date = date.max
) -> DataFrame:
    """Estimate the distinct outlet count per theme over a range of months, using only the stored sketches."""
    in_range = sketches.filter(
        f"month_start BETWEEN DATE '{first_month}' AND DATE '{last_month}'"
    )
    return in_range.groupBy("theme").agg(
        F.hll_sketch_estimate(F.hll_union_agg("outlets")).alias("n_outlets")
    )


def approx_theme_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct outlets covering each economic theme, per month and overall.

    Writes one HyperLogLog sketch per theme and month to ``sketches``; see ``estimate_distinct_outlets``.
    """
    news = filter_themes(
        read_table(spark, data_dir, "news").dropna(subset=["outlet", "published_at"])
    )
    # Hash the outlet because HLL sketches ignore empty strings.
    monthly_sketches = (
        news.withColumn(
            "theme", F.explode(matching_themes(news["themes"], ECONOMIC_PREFIX))
        )
        .groupBy("theme", month_start("published_at").alias("month_start"))
        .agg(F.hll_sketch_agg(F.xxhash64("outlet"), HLL_LG_CONFIG_K).alias("outlets"))
    )
    sketches = publish_table(
        monthly_sketches, f"{resolve_output_folder(spark, out_dir)}/sketches"
    )
    period = F.substring_index(format_time(F.col("month_start")), "-", 2).alias(
        "period"
    )
    monthly_counts = sketches.select(
        "theme", period, F.hll_sketch_estimate("outlets").alias("n_outlets")
    )
    return monthly_counts.unionByName(
        estimate_distinct_outlets(sketches).withColumn("period", F.lit("all"))
    )


def approx_dominant_outlets(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the outlets that account for at least ``min_share`` of the volume in the tone series.

    The volumes are exact: after deduplication, summing per outlet is cheap enough that a sketch
    would not pay off.
    """
    records = get_weighted_records(
        read_table(spark, data_dir, "news").filter("outlet IS NOT NULL"), "outlet"
    )
    volumes = records.groupBy("outlet").agg(F.sum("volume").alias("est_volume"))
    with_total = volumes.withColumn(
        "total_volume", volumes.select(F.sum("est_volume")).scalar()
    )
    return with_total.filter(F.expr("est_volume / total_volume") >= min_share)
