"""Economic news tone aggregates and their relationship to the observed series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import hours, month_start, seconds_between
from tidegauge.functions.numbers import finite_or_null, safe_corr
from tidegauge.functions.text import matching_themes
from tidegauge.operators.align import pivot_max
from tidegauge.operators.running import asof_join_max
from tidegauge.operators.series import filter_series, usable
from tidegauge.operators.tone import (
    daily_economic_tone,
    deduplicate_records,
    filter_themes,
    mean_tone,
    merged_tone_totals,
    partial_tone_totals,
    tone_totals,
    get_weighted_records,
)
from tidegauge.settings import ECONOMIC_PREFIX, MARKET_KEY
from tidegauge.sources.tables import read_table

# A series whose range (max - min) is below this is effectively constant and has no meaningful correlation.
MIN_RANGE = 1e-9


def filter_econ_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated news records that have an economic theme, keeping only those themes in sorted order."""
    economic_themes = F.array_join(
        F.sort_array(matching_themes(F.col("themes"), ECONOMIC_PREFIX)), ";"
    )
    return deduplicate_records(
        filter_themes(read_table(spark, data_dir, "news")),
        *MARKET_KEY,
        F.to_date("published_at").alias("news_date"),
        economic_themes.alias("econ_themes"),
        finite_or_null(F.col("tone")).alias("tone"),
        "volume",
    )


def weighted_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted tone of economic news per market and day."""
    return daily_economic_tone(read_table(spark, data_dir, "news"))


def theme_tone_drivers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the ``top`` economic themes by volume per market and month, with their tone."""
    records = get_weighted_records(
        read_table(spark, data_dir, "news"),
        *MARKET_KEY,
        month_start("published_at").alias("month_start"),
        "themes",
    )
    rank_window = Window.partitionBy(*MARKET_KEY, "month_start").orderBy(
        F.desc("total_volume"), "theme"
    )
    return (
        records.withColumn(
            "theme", F.explode(matching_themes(records["themes"], ECONOMIC_PREFIX))
        )
        .groupBy(*MARKET_KEY, "month_start", "theme")
        .agg(*tone_totals())
        .withColumn("theme_rank", F.row_number().over(rank_window))
        .filter(F.col("theme_rank") <= top)
        .select(
            *MARKET_KEY,
            "month_start",
            "theme_rank",
            "theme",
            "n_records",
            "total_volume",
            "tone",
        )
    )


def tone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly economic tone to market, bloc and world level. Markets without a bloc are grouped as one bloc."""
    records = get_weighted_records(
        read_table(spark, data_dir, "news"),
        *MARKET_KEY,
        month_start("published_at").alias("month_start"),
    )
    blocs = read_table(spark, data_dir, "markets").select(*MARKET_KEY, "bloc_id")
    rollup_keys = ["month_start", "bloc_id", "market_id"]
    scope = (
        F.when(F.grouping("bloc_id") == 1, "world")
        .when(F.grouping("market_id") == 1, "bloc")
        .otherwise("market")
    )
    return (
        records.groupBy(*MARKET_KEY, "month_start")
        .agg(*partial_tone_totals())
        .join(blocs, list(MARKET_KEY), "left")
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(scope.alias("scope"), *merged_tone_totals())
        .select(
            "month_start",
            "scope",
            "bloc_id",
            *MARKET_KEY,
            "n_records",
            "total_volume",
            "tone",
        )
    )


def tone_lead_lag(
    spark: SparkSession, data_dir: str, max_lag_days: int = 14, min_pairs: int = 30
) -> DataFrame:
    """Compute the correlation between daily tone and the term spread ``lag_days`` later, per market.

    Both inputs are aggregated by day first and the lagged values are collected with a window function,
    so the exploded per-lag rows are never shuffled.
    """
    tone = daily_economic_tone(read_table(spark, data_dir, "news")).selectExpr(
        *MARKET_KEY, "news_date AS obs_date", "tone"
    )
    spread = pivot_max(
        filter_series(read_table(spark, data_dir, "observations"), "SPREAD"),
        {"SPREAD": "spread"},
        MARKET_KEY,
    )
    lag_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-max_lag_days, max_lag_days)
    )
    quote = F.expr("if(spread IS NULL, NULL, struct(obs_date AS quote_date, spread))")
    pairs = (
        tone.dropna()
        .unionByName(spread, allowMissingColumns=True)
        .withColumn("quotes", F.collect_list(quote).over(lag_window))
        .filter("tone IS NOT NULL")
        .select(*MARKET_KEY, "obs_date", "tone", F.inline("quotes"))
    )
    both_non_constant = (
        F.least(F.max("tone") - F.min("tone"), F.max("spread") - F.min("spread"))
        >= MIN_RANGE
    )
    return (
        pairs.groupBy(
            *MARKET_KEY, F.datediff("quote_date", "obs_date").alias("lag_days")
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(both_non_constant, safe_corr("tone", "spread")).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def release_tone_reaction(
    spark: SparkSession, data_dir: str, series: str = "CLAIMS", span_hours: int = 72
) -> DataFrame:
    """Compute economic tone in the ``span_hours`` before and after the first release of each ``series`` observation.

    The range join runs as an equi-join on market and day, so each record is compared only with nearby releases.
    """
    release_key = [*MARKET_KEY, "obs_date"]
    # Filter explicitly: otherwise the inner join infers this filter on its own branch only, preventing scan reuse.
    obs = read_table(spark, data_dir, "observations").filter("market_id IS NOT NULL")
    releases = (
        usable(filter_series(obs, series))
        .groupBy(*release_key)
        .agg(F.min("received_at").alias("released_at"))
    )
    released_at = F.col("released_at")
    published_at = F.col("published_at")
    window_start = released_at - hours(span_hours)
    window_end = released_at + hours(span_hours)

    records = get_weighted_records(
        read_table(spark, data_dir, "news"), *MARKET_KEY, "published_at"
    )
    is_before_release = published_at < released_at
    reactions = (
        releases.withColumn(
            "day", F.explode(F.sequence(F.to_date(window_start), F.to_date(window_end)))
        )
        .join(records.withColumn("day", F.to_date(published_at)), [*MARKET_KEY, "day"])
        .filter((published_at >= window_start) & (published_at < window_end))
        .groupBy(*release_key)
        .agg(
            F.count_if(is_before_release).alias("n_before"),
            F.count_if(~is_before_release).alias("n_after"),
            mean_tone(where=is_before_release).alias("tone_before"),
            mean_tone(where=~is_before_release).alias("tone_after"),
        )
    )
    return releases.join(reactions, release_key, "left").fillna(
        {"n_before": 0, "n_after": 0}
    )


def news_asof_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each news record to the latest-dated term spread that had been received by its publication time."""
    valid_news = read_table(spark, data_dir, "news").dropna(
        subset=[*MARKET_KEY, "published_at"]
    )
    records = deduplicate_records(valid_news, *MARKET_KEY, "published_at")
    quotes = usable(
        filter_series(read_table(spark, data_dir, "observations"), "SPREAD")
    ).withColumn("quote", F.struct("obs_date", "received_at", "obs_value"))
    return asof_join_max(
        records, "published_at", quotes, "received_at", "quote", MARKET_KEY
    ).select(
        "record_id",
        *MARKET_KEY,
        F.col("quote.obs_date").alias("quote_date"),
        F.col("quote.obs_value").alias("spread"),
        seconds_between(F.col("quote.received_at"), F.col("published_at")).alias(
            "age_seconds"
        ),
    )
