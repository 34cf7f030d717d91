"""Models trained on the features: regime clustering, stress classification, a nowcast and a dynamic factor model."""

from __future__ import annotations

import uuid
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.arrays import to_list_array
from tidegauge.operators.align import drop_incomplete_rows, pivot_max
from tidegauge.operators.clustering import kmeans, squared_distances
from tidegauge.operators.factors import dynamic_factor
from tidegauge.operators.regression import fit_ridge, predict_ridge
from tidegauge.operators.scale import minmax_score, zscore
from tidegauge.operators.series import lookback_years, filter_series
from tidegauge.plans.features import load_standardised_panel
from tidegauge.plans.panels import load_market_panel
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, FEATURES, MARKET_KEY
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import publish_table
from tidegauge.sources.tables import read_table

# Supervised models train on dates before this cutoff and predict on dates on or after it.
HOLDOUT_FROM = date(2024, 4, 1)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))


def regime_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    n_regimes: int = 4,
) -> DataFrame:
    """Assign every market day to a regime, using k-means fitted across all markets.

    Regimes are numbered by ascending term spread, and their centroids are written to the ``centres`` table.
    """
    panel = materialize(load_standardised_panel(spark, data_dir, as_of))
    regime, centroids = kmeans(panel, FEATURE_COLUMNS, n_regimes)
    centroids_table = pa.table(
        {
            "regime": pa.array(range(1, len(centroids) + 1), pa.int32()),
            "centre": to_list_array(centroids),
        }
    )
    publish_table(
        spark.createDataFrame(centroids_table).coalesce(1),
        f"{resolve_output_folder(spark, out_dir)}/centres",
    )

    distance = F.sqrt(
        F.get(squared_distances(FEATURE_COLUMNS, centroids), F.col("regime") - 1)
    )
    return panel.withColumn("regime", regime).select(
        *MARKET_KEY, "obs_date", "regime", distance.alias("distance")
    )


def load_stress_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one label per market and ``label_date``. ``stressed`` is 1 if any analyst flagged stress."""
    labels = read_table(spark, data_dir, "stress_labels").filter("stressed IN (0, 1)")
    return labels.groupBy(*MARKET_KEY, "label_date").agg(
        F.max("stressed").alias("stressed")
    )


def stress_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Predict the probability that a market is under stress, training on analyst labels before ``holdout_from``.

    A single logistic regression is fitted across all markets and saved under ``models``. The ``evaluation``
    table records its path and its ROC AUC on the holdout labels.
    If the training labels have fewer than two classes, no model is fitted and probabilities are null.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    labels = load_stress_labels(spark, data_dir).selectExpr(
        *MARKET_KEY, "label_date AS obs_date", "double(stressed) label"
    )
    standardised = zscore(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    dataset = materialize(
        standardised.join(labels, [*MARKET_KEY, "obs_date"], "left")
        .withColumn("held_out", F.col("obs_date") >= holdout_from)
        .filter("held_out OR label IS NOT NULL")
    )
    n_classes = dataset.selectExpr(
        "size(collect_set(label) FILTER (WHERE NOT held_out)) AS in_training",
        "size(collect_set(label) FILTER (WHERE held_out)) AS in_holdout",
    ).first()

    holdout = dataset.filter("held_out")
    model_path = None
    auc = None
    if n_classes.in_training < 2:
        scored = holdout.withColumn("probability", F.lit(None).cast("double"))
    else:
        model_path = f"{output_folder}/models/{uuid.uuid4().hex}"
        LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            _with_feature_vector(dataset.filter("NOT held_out"))
        ).save(model_path)
        predictions = LogisticRegressionModel.load(model_path).transform(
            _with_feature_vector(holdout)
        )
        scored = predictions.withColumn(
            "probability", vector_to_array(predictions["probability"])[1]
        )
        if n_classes.in_holdout == 2:
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="probability"
            ).evaluate(scored.dropna(subset="label"))

    evaluation_columns = [
        F.lit(model_path).cast("string").alias("model_path"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    ]
    publish_table(
        spark.range(1, numPartitions=1).select(evaluation_columns),
        f"{output_folder}/evaluation",
    )
    return scored.select(*MARKET_KEY, "obs_date", "probability")


def claims_nowcast(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    min_examples: int = 20,
) -> DataFrame:
    """Estimate weekly jobless claims from the same week's daily series, using one ridge regression per market."""
    series_columns = {
        code: FEATURES[code] for code in ("SPREAD", "REPO", "TONE", "CLAIMS")
    }
    *predictors, target = series_columns.values()
    wide = pivot_max(
        filter_series(read_table(spark, data_dir, "observations"), *series_columns),
        series_columns,
        MARKET_KEY,
    )
    week_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-6, 0)
    )
    weekly_averages = wide.withColumns(
        {name: F.avg(name).over(week_window) for name in predictors}
    )
    examples = drop_incomplete_rows(weekly_averages, [*predictors, target])

    is_holdout = F.col("obs_date") >= holdout_from
    models = fit_ridge(
        examples.filter(~is_holdout), predictors, target, MARKET_KEY
    ).filter(F.col("n_rows") >= min_examples)
    predictions = predict_ridge(
        examples.filter(is_holdout), models, predictors, MARKET_KEY
    )
    return predictions.select(
        *MARKET_KEY, "obs_date", F.col(target).alias("actual"), "predicted"
    )


def dynamic_factor_index(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate a daily latent factor per market, with its standard error and a 0-100 score, without imputation."""
    recent_obs = lookback_years(
        filter_series(read_table(spark, data_dir, "observations"), *FEATURES), as_of
    )
    factors = dynamic_factor(
        pivot_max(recent_obs, FEATURES, MARKET_KEY), FEATURE_COLUMNS, MARKET_KEY, as_of
    )
    return minmax_score(factors, "factor", MARKET_KEY).drop("low", "high")
