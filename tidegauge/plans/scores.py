"""The composite index and its variants, computed from stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import week_ending
from tidegauge.functions.numbers import finite_or_null
from tidegauge.operators import index
from tidegauge.operators.align import align_panel, join_per_panel, get_latest_rows
from tidegauge.operators.pca import fit_pooled_pca, project_components
from tidegauge.operators.refits import rolling_index
from tidegauge.operators.scale import add_minmax_score, value_extent
from tidegauge.operators.series import union_series
from tidegauge.plans.features import load_standardised_panel
from tidegauge.plans.panels import load_market_panel
from tidegauge.settings import (
    AS_OF,
    FEATURE_COLUMNS,
    FEATURES,
    MARKET_KEY,
    ROLLING_ROWS,
)
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import publish_table
from tidegauge.sources.tables import read_table

SCORE_COLUMNS = ("obs_date", "pc1", "pc2", "raw_index", "score")

SALES_SERIES = ("revenue", "units", "bookings", "order_count", "discount")
EVENT_TYPES = ("click", "error", "purchase", "signup", "view")
WEDNESDAY, SATURDAY = 3, 6


def compute_market_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score the one-year panel of each market that has at least one non-constant feature."""
    return index.composite_index(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    ).filter("varies")


def composite_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    features: Sequence[str] = tuple(FEATURES),
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Score every date in the year ending on ``as_of``, and overwrite the ``scores`` table with the result.

    ``features`` lists the series codes and ``keys`` the columns that identify a panel.
    """
    feature_columns = {
        code: f"feature{position}" for position, code in enumerate(features)
    }
    panel = align_panel(
        read_table(spark, data_dir, "observations"), feature_columns, keys, as_of
    )
    scored = index.composite_index(panel, list(feature_columns.values()), keys).select(
        *keys, *SCORE_COLUMNS
    )
    return publish_table(scored, f"{resolve_output_folder(spark, out_dir)}/scores")


def latest_reading_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Format each market's latest date, score and both principal components as text."""
    return index.format_reading(
        get_latest_rows(compute_market_scores(spark, data_dir, as_of), MARKET_KEY),
        MARKET_KEY,
    )


def exact_pca_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the index with exact PCA, as a baseline for measuring the error of the incremental fit."""
    scored = index.composite_index(
        load_market_panel(spark, data_dir, as_of),
        FEATURE_COLUMNS,
        MARKET_KEY,
        batch_size=None,
    )
    return scored.select(*MARKET_KEY, *SCORE_COLUMNS)


def rolling_pca_index(
    spark: SparkSession, data_dir: str, window_size: int = ROLLING_ROWS
) -> DataFrame:
    """Compute a score history without look-ahead bias by refitting the index on every trailing window of rows."""
    return rolling_index(
        load_market_panel(spark, data_dir, as_of=None),
        FEATURE_COLUMNS,
        window_size,
        MARKET_KEY,
    )


def pooled_pca_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute scores that are comparable across markets, using one pooled PCA model and a shared 0-100 scale."""
    standardised = materialize(load_standardised_panel(spark, data_dir, as_of))
    model = fit_pooled_pca(standardised, FEATURE_COLUMNS)
    composite = index.weighted_composite(
        project_components(standardised, model, FEATURE_COLUMNS)
    )
    scored = add_minmax_score(
        join_per_panel(composite, value_extent(composite, "raw_index"), keys=()),
        "raw_index",
    )
    return scored.select(*MARKET_KEY, *SCORE_COLUMNS)


def sales_series(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate shipments and orders into five series, scanning each table once.

    ``revenue`` and ``units`` are daily sums on weekdays only, and ``discount`` is a daily average.
    ``bookings`` uses weeks ending on Wednesday, ``order_count`` weeks ending on Saturday. If ``as_of`` is set,
    only the rows that can affect the year ending on that date are read.
    """

    def read_with_obs_date(table: str, time_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        if as_of:
            end = datetime.combine(as_of, time.max)
            df = df.filter(
                f"{time_column} BETWEEN TIMESTAMP_NTZ '{end - timedelta(weeks=54)}' AND TIMESTAMP_NTZ '{end}'"
            )
        return df.withColumn("obs_date", F.to_date(time_column))

    shipments = read_with_obs_date("lineitem", "l_shipdate")
    is_weekday = F.weekday("obs_date") < 5
    daily = shipments.groupBy("obs_date").agg(
        F.when(is_weekday, F.sum(finite_or_null(shipments["l_extendedprice"]))).alias(
            "revenue"
        ),
        F.when(is_weekday, F.sum(finite_or_null(shipments["l_quantity"]))).alias(
            "units"
        ),
        F.avg(finite_or_null(shipments["l_discount"])).alias("discount"),
    )
    orders = read_with_obs_date("orders", "o_orderdate")
    week_end = F.expr(f"if(series = 'bookings', {WEDNESDAY}, {SATURDAY})")
    weekly = (
        orders.groupBy("obs_date")
        .agg(
            F.sum(finite_or_null(orders["o_totalprice"])).alias("bookings"),
            F.count("*").alias("order_count"),
        )
        .unpivot("obs_date", None, "series", "obs_value")
        .groupBy("series", week_ending(F.col("obs_date"), week_end).alias("obs_date"))
        .agg(F.sum("obs_value").alias("obs_value"))
    )
    return union_series(
        weekly, daily.unpivot("obs_date", None, "series", "obs_value")
    ).dropna()


def business_activity_index(
    spark: SparkSession, data_dir: str, as_of: date = date(2001, 6, 30)
) -> DataFrame:
    """Compute daily business activity scores for one year, treating the sales series as a single panel."""
    sales = materialize(sales_series(spark, data_dir, as_of))
    panel = align_panel(sales, {name: name for name in SALES_SERIES}, as_of=as_of)
    return (
        index.composite_index(panel, SALES_SERIES)
        .filter("varies")
        .select("obs_date", "pc1", "pc2", "score")
    )


def event_panel_index(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 1, 30),
    batch_size: int = 10,
) -> DataFrame:
    """Compute the index on many small, sparse panels: one per user, with event types as features."""
    events = read_table(spark, data_dir, "events").filter("user_id IS NOT NULL")
    obs = events.selectExpr(
        "user_id", "event_type AS series", "date(ts) AS obs_date", "value AS obs_value"
    )
    panel = align_panel(obs, {name: name for name in EVENT_TYPES}, ["user_id"], as_of)
    scored = index.composite_index(
        panel, EVENT_TYPES, ["user_id"], batch_size=batch_size
    )
    return scored.filter("varies").select("user_id", *SCORE_COLUMNS)
