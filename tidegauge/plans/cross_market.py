"""Cross-market comparisons: rankings, common factor, correlation clusters and nearest neighbours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.numbers import is_finite
from tidegauge.operators.align import date_window, pivot_max
from tidegauge.operators.comovement import correlation_clusters
from tidegauge.operators.factors import (
    YEAR_DAYS,
    fit_shared_factor,
    standardised_histories,
)
from tidegauge.operators.neighbours import find_cross_panel_neighbours
from tidegauge.operators.planning import hash_salt, with_group_aggregate
from tidegauge.operators.running import rank_descending
from tidegauge.operators.series import lookback_years, filter_series
from tidegauge.plans.features import load_standardised_panel
from tidegauge.plans.scores import compute_market_scores
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, MARKET_KEY
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import publish_table
from tidegauge.sources.tables import read_table

# Scores within this tolerance are ranked as ties.
SCORE_TIE_TOLERANCE = 1e-6


def _load_spread_histories(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    spreads = lookback_years(
        filter_series(read_table(spark, data_dir, "observations"), "SPREAD"), as_of
    )
    return standardised_histories(
        pivot_max(spreads, {"SPREAD": "spread"}, MARKET_KEY),
        ["spread"],
        MARKET_KEY,
        as_of,
    )


def bloc_score_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    markets_per_task: int = 10_000,
) -> DataFrame:
    """Return each market's daily rank within its bloc, along with the bloc's size-weighted mean score.

    Blocs with more than ``markets_per_task`` markets are ranked in several range buckets of the 0-100 scale.
    """
    markets = read_table(spark, data_dir, "markets").select(
        *MARKET_KEY, "bloc_id", "weight"
    )
    with_bloc_size = with_group_aggregate(
        markets, ["bloc_id"], hash_salt("market_id"), F.sum, n_markets=F.lit(1)
    )
    scores = materialize(
        compute_market_scores(spark, data_dir, as_of)
        .select(*MARKET_KEY, "obs_date", "score")
        .join(with_bloc_size, "market_id")
    )

    bloc_day_keys = ["bloc_id", "obs_date"]
    n_buckets = F.ceil(F.col("n_markets") / markets_per_task)
    weight = F.when(is_finite("weight") & (F.col("weight") > 0), F.col("weight"))
    # Replicate each daily mean once per salt bucket to avoid join skew on large blocs.
    bloc_means = (
        scores.groupBy(*bloc_day_keys, "n_markets")
        .agg((F.sum(weight * F.col("score")) / F.sum(weight)).alias("bloc_score"))
        .select(
            *bloc_day_keys,
            "bloc_score",
            F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("part"),
        )
    )
    return (
        rank_descending(
            scores.drop("weight"),
            "score",
            bloc_day_keys,
            SCORE_TIE_TOLERANCE,
            slice_width=101 / n_buckets,
        )
        .withColumn("part", hash_salt("market_id", n_buckets))
        .join(bloc_means, [*bloc_day_keys, "part"])
        .selectExpr(
            "bloc_id",
            *MARKET_KEY,
            "obs_date",
            "score",
            "int(rank) AS bloc_rank",
            "bloc_score",
        )
    )


def common_factor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Fit the common factor of all term spreads, write it to ``factor`` and return each market's exposure."""
    histories = materialize(_load_spread_histories(spark, data_dir, as_of))
    factor_by_age = fit_shared_factor(histories)
    literals = ", ".join(
        f"{factor_by_age[age]!r}D" if age in factor_by_age else "double(NULL)"
        for age in range(YEAR_DAYS)
    )
    factor_array = F.expr(f"array({literals})")

    factor_rows = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(factor_array).alias("age", "factor"))
        .dropna()
    )
    factor_series = factor_rows.select(
        F.date_sub(F.lit(as_of), "age").alias("obs_date"), "factor"
    )
    publish_table(factor_series, f"{resolve_output_folder(spark, out_dir)}/factor")

    terms = F.zip_with("ages", "z", lambda age, z: F.get(factor_array, age) * z)
    loading = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    exposures = histories.select(
        *MARKET_KEY, F.size("ages").alias("n_dates"), loading.alias("loading")
    )
    return exposures.withColumn(
        "explained", F.expr("least(loading * loading / n_dates, 1D)")
    )


def comovement_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    threshold: float = 0.8,
    min_shared: int = 60,
) -> DataFrame:
    """Cluster the markets of each bloc into connected components, linking those with correlated term spreads."""
    markets = read_table(spark, data_dir, "markets")
    histories = _load_spread_histories(spark, data_dir, as_of)
    return correlation_clusters(
        histories, markets, "market_id", "bloc_id", threshold, min_shared
    )


def approx_analog_days(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, count: int = 10
) -> DataFrame:
    """Find the approximate nearest neighbours of each market's latest row among the days of all other markets."""
    is_current = F.isnull(F.lead("obs_date").over(date_window(MARKET_KEY)))
    panel = materialize(
        load_standardised_panel(spark, data_dir, as_of).withColumn(
            "is_current", is_current
        )
    )
    neighbours = find_cross_panel_neighbours(
        panel.filter("is_current"), panel, "market_id", list(FEATURE_COLUMNS), count
    )
    return neighbours.selectExpr(
        *MARKET_KEY,
        "rank AS analog_rank",
        "panel AS analog_market_id",
        "obs_date AS analog_date",
        "distance",
    )
