"""Diagnostics for market scores: feature attribution, sensitivity and uncertainty."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.numbers import safe_corr
from tidegauge.operators.align import join_per_panel, cumulative_date_window
from tidegauge.operators.index import composite_index
from tidegauge.operators.pca import (
    explained_variance,
    fit_incremental_pca,
    project_components,
    zscore_sql_exprs,
)
from tidegauge.operators.refits import bootstrap_bands, leave_one_out
from tidegauge.plans.features import series_code
from tidegauge.plans.panels import load_market_panel
from tidegauge.settings import (
    AS_OF,
    BATCH_SIZE,
    N_COMPONENTS,
    FEATURE_COLUMNS,
    FEATURES,
    MARKET_KEY,
)

# Components with a smaller explained variance ratio are negligible and not reported.
MIN_SHARE = 1e-9

# Minimum standard deviation of the second component for a divergence to be flagged.
MIN_DIVERGENCE = 1e-6


def incremental_pca_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the feature loadings and explained variance ratio of each market's principal components."""
    models = fit_incremental_pca(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    loadings = F.explode(F.map_from_arrays(F.lit(list(FEATURES)), "loadings")).alias(
        "feature", "loading"
    )
    components = explained_variance(models, MARKET_KEY).filter(
        F.col("variance_share") >= MIN_SHARE
    )
    return components.select(*MARKET_KEY, "component", loadings, "variance_share")


def score_contributions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each day's raw index into per-feature contributions (z-score times weight)."""
    panel = load_market_panel(spark, data_dir, as_of)
    models = fit_incremental_pca(panel, FEATURE_COLUMNS, MARKET_KEY).filter("varies")
    terms = []
    for feature_index, (code, z) in enumerate(
        zip(FEATURES, zscore_sql_exprs(FEATURE_COLUMNS))
    ):
        weight = " + ".join(
            f"components[{i}][{feature_index}] * shares[{i}]"
            for i in range(N_COMPONENTS)
        )
        terms.append(
            F.expr(f"struct('{code}' AS feature, {z} AS z, {weight} AS weight)")
        )
    feature_rows = join_per_panel(panel, models, MARKET_KEY).select(
        *MARKET_KEY, "obs_date", F.inline(F.array(*terms))
    )
    return feature_rows.withColumn(
        "contribution", feature_rows["z"] * feature_rows["weight"]
    )


def feature_sensitivity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how each market's scores change when each feature is left out in turn."""
    refits = leave_one_out(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    return refits.withColumn("left_out", series_code("left_out"))


def index_method_gap(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the difference between each market's incremental and exact PCA scores, in score points.

    The incremental fit discards variance between batches and may converge to different components. A
    ``correlation`` near 1 means this is harmless; a negative one means the index is inverted.
    """
    panel = load_market_panel(spark, data_dir, as_of)
    batched, exact = (
        composite_index(panel, FEATURE_COLUMNS, MARKET_KEY, batch_size=batch_size)
        .filter("varies")
        .select(*MARKET_KEY, "obs_date", F.col("score").alias(name))
        for name, batch_size in [("batched", BATCH_SIZE), ("exact", None)]
    )
    abs_diff = F.abs(F.col("batched") - F.col("exact"))
    return (
        batched.join(exact, [*MARKET_KEY, "obs_date"])
        .groupBy(*MARKET_KEY)
        .agg(
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
            safe_corr("batched", "exact").alias("correlation"),
        )
    )


def divergence_episodes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, deviations: float = 2.0
) -> DataFrame:
    """Find runs of consecutive rows where ``pc2`` is more than ``deviations`` standard deviations from zero."""
    panel = load_market_panel(spark, data_dir, as_of)
    projected = project_components(
        panel,
        fit_incremental_pca(panel, FEATURE_COLUMNS, MARKET_KEY),
        FEATURE_COLUMNS,
        MARKET_KEY,
    )
    pc2_stddev = F.col("usual")
    return (
        projected.select(*MARKET_KEY, "obs_date", "pc2")
        .withColumn("usual", F.stddev_pop("pc2").over(Window.partitionBy(*MARKET_KEY)))
        .withColumn(
            "warns",
            (pc2_stddev >= MIN_DIVERGENCE) & (F.abs("pc2") > deviations * pc2_stddev),
        )
        .withColumn(
            "calm_rows",
            F.count_if(~F.col("warns")).over(cumulative_date_window(MARKET_KEY)),
        )
        .filter("warns")
        .groupBy(*MARKET_KEY, "calm_rows")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").cast("int").alias("n_rows"),
            F.max(F.abs("pc2")).alias("peak"),
        )
        .drop("calm_rows")
    )


def score_confidence_bands(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    resamples: int = 200,
    block_rows: int = 20,
    coverage: float = 0.9,
) -> DataFrame:
    """Return each score with its block-bootstrap confidence interval at the ``coverage`` level."""
    panel = load_market_panel(spark, data_dir, as_of)
    return bootstrap_bands(
        panel, FEATURE_COLUMNS, MARKET_KEY, resamples, block_rows, coverage
    )
