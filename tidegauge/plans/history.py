"""Jobs that persist scores and models across runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.operators.align import (
    join_per_panel,
    fill_panel,
    get_latest_rows,
    merge_maxima,
    pivot_max,
)
from tidegauge.operators.index import (
    PANELS_PER_TASK,
    composite_index,
    weighted_composite,
)
from tidegauge.operators.pca import (
    MODEL_FIELDS,
    STATE_FIELDS,
    advance_states,
    assign_batches,
    compute_batch_moments,
    fit_incremental_pca,
    project_components,
)
from tidegauge.operators.planning import estimate_num_tasks
from tidegauge.operators.scale import add_minmax_score, value_extent, zscore
from tidegauge.operators.series import lookback_years, years_before
from tidegauge.plans.learning import load_stress_labels
from tidegauge.plans.panels import load_market_panel
from tidegauge.plans.scores import compute_market_scores
from tidegauge.settings import AS_OF, FEATURE_COLUMNS, FEATURES, MARKET_KEY
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import VersionedTable
from tidegauge.sources.tables import read_table

SCORES_SCHEMA = "market_id BIGINT, obs_date DATE, score DOUBLE"
READINGS_SCHEMA = (
    "market_id BIGINT, as_of DATE, n_rows BIGINT, last_date DATE, score DOUBLE"
)
FROZEN_MODELS_SCHEMA = (
    f"market_id BIGINT, trained_through DATE, {MODEL_FIELDS}, low DOUBLE, high DOUBLE"
)
STATES_SCHEMA = f"market_id BIGINT, batch_no INT, first_date DATE, last_date DATE, n_rows BIGINT, state STRUCT<{STATE_FIELDS}>"


def previous_month_end(day: date) -> date:
    """Return the last day of the month before ``day``."""
    return day.replace(day=1) - timedelta(days=1)


def month_ends(end_date: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``end_date``, oldest first."""
    dates = [previous_month_end(end_date + timedelta(days=1))]
    while len(dates) < count:
        dates.insert(0, previous_month_end(dates[0]))
    return dates


def score_table_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Replace last month's ``scores`` table with the version for ``as_of``, and return the row-level changes.

    Each run restates all history, so the table is replaced atomically and readers never see mixed versions.
    Last month's version is computed first if it was never committed.
    """
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/scores", SCORES_SCHEMA
    )
    previous_as_of = previous_month_end(as_of)
    if not table.has(str(previous_as_of)):
        table.replace(
            compute_market_scores(spark, data_dir, previous_as_of), str(previous_as_of)
        )
    table.replace(compute_market_scores(spark, data_dir, as_of), str(as_of))

    old_scores = table.read_tagged(str(previous_as_of)).withColumnRenamed(
        "score", "old_score"
    )
    new_scores = table.read().withColumnRenamed("score", "new_score")
    change_type = (
        F.when(F.isnull("old_score"), "insert")
        .when(F.isnull("new_score"), "delete")
        .otherwise("update")
    )
    return old_scores.join(new_scores, [*MARKET_KEY, "obs_date"], "full").withColumn(
        "change", change_type
    )


def compute_point_in_time_readings(
    obs: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute each market's point-in-time reading for each of ``as_of_dates`` in a single scan of ``obs``."""
    keys = [*MARKET_KEY, "as_of"]
    received_date = F.to_date("received_at")
    first_known = F.least(
        *[F.when(received_date <= day, F.lit(day)) for day in as_of_dates],
        F.lit(date.max),
    )
    obs_in_range = obs.filter(
        F.col("obs_date").between(years_before(min(as_of_dates)), max(as_of_dates))
        & (received_date <= max(as_of_dates))
    )
    available_obs = (
        pivot_max(
            obs_in_range.withColumn("first_known", first_known),
            FEATURES,
            [*MARKET_KEY, "first_known"],
        )
        .withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .filter("as_of >= first_known")
    )
    # The raw rows are already aggregated, so a single shuffle by panel key serves all downstream steps.
    wide = merge_maxima(
        lookback_years(available_obs, F.col("as_of")).repartition(*keys),
        FEATURE_COLUMNS,
        keys,
    )
    scored = composite_index(
        fill_panel(wide, FEATURE_COLUMNS, keys), FEATURE_COLUMNS, keys
    ).filter("varies")
    return get_latest_rows(scored, keys).select(
        *keys, "n_rows", F.col("obs_date").alias("last_date"), "score"
    )


def index_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    months: int = 6,
    months_per_pass: int = 3,
) -> DataFrame:
    """Backfill the index at past month ends, using only the data received by each date.

    The ``readings`` table is partitioned by ``as_of``. Several month ends share a scan and are
    committed together; a restart skips those already listed in a commit tag.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/readings",
        READINGS_SCHEMA,
        partition_by=["as_of"],
    )
    committed_dates = {day for tag in table.tags() for day in tag.split("_")}
    pending_dates = [
        day for day in month_ends(as_of, months) if str(day) not in committed_dates
    ]
    obs = read_table(spark, data_dir, "observations")
    for start in range(0, len(pending_dates), months_per_pass):
        batch_dates = pending_dates[start : start + months_per_pass]
        table.append(
            compute_point_in_time_readings(obs, batch_dates),
            "_".join(map(str, batch_dates)),
        )
    return table.read()


def _build_point_in_time_panels(obs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a one-year wide panel for each label from the observations received before its ``label_date``.

    An observation date gets a new version at each label date by which more of its data had arrived, and each
    label joins to the version valid at that time. Rows are partitioned by market before the join, so the
    per-label copies are never shuffled.
    """
    num_tasks = estimate_num_tasks(labels, PANELS_PER_TASK)
    labels = labels.repartition(num_tasks, *MARKET_KEY)
    label_dates = labels.groupBy(*MARKET_KEY).agg(
        F.collect_list("label_date").alias("label_dates")
    )
    obs_by_arrival = (
        pivot_max(
            obs.withColumn("arrived", F.to_date("received_at")),
            FEATURES,
            [*MARKET_KEY, "arrived"],
        )
        .repartition(num_tasks, *MARKET_KEY)
        .join(label_dates.hint("shuffle_hash"), list(MARKET_KEY))
        .withColumn(
            "first_known",
            F.expr(
                "array_min(filter(label_dates, label_date -> arrived < label_date))"
            ),
        )
    )
    version_window = Window.partitionBy(*MARKET_KEY, "obs_date").orderBy(
        F.asc_nulls_last("first_known")
    )
    cumulative_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    versions = merge_maxima(
        obs_by_arrival, FEATURE_COLUMNS, [*MARKET_KEY, "first_known"]
    ).withColumns(
        {"replaced": F.lead("first_known").over(version_window)}
        | {name: F.max(name).over(cumulative_window) for name in FEATURE_COLUMNS}
    )
    is_current = (
        "first_known <= label_date AND (replaced IS NULL OR label_date < replaced)"
    )
    current_versions = labels.join(versions.hint("merge"), list(MARKET_KEY)).filter(
        is_current
    )
    return lookback_years(current_versions, F.col("label_date")).drop(
        "first_known", "replaced"
    )


def stress_backtest(
    spark: SparkSession, data_dir: str, tie_tolerance: float = 1e-6
) -> DataFrame:
    """Backtest how well each market's index separates stressed from calm labels, using point-in-time data.

    ``auc`` is the fraction of (stressed, calm) label pairs in which the stressed label has the higher score;
    scores within ``tie_tolerance`` count as half. An AUC below 0.5 means the index falls under stress.
    """
    keys = [*MARKET_KEY, "label_date", "stressed"]
    wide = _build_point_in_time_panels(
        read_table(spark, data_dir, "observations"), load_stress_labels(spark, data_dir)
    )
    panels = fill_panel(wide, FEATURE_COLUMNS, keys)
    scored = composite_index(panels, FEATURE_COLUMNS, keys, short_panels=True).filter(
        "varies"
    )
    scores_by_class = (
        get_latest_rows(scored, keys)
        .groupBy(*MARKET_KEY)
        .agg(
            F.expr("collect_list(score) FILTER (WHERE stressed = 1) AS stressed"),
            F.expr("collect_list(score) FILTER (WHERE stressed = 0) AS calm"),
        )
    )

    def accumulate_pair_counts(acc: Column, score: Column) -> Column:
        lower_calm_scores = F.filter(
            "calm", lambda calm_score: score - calm_score > tie_tolerance
        )
        return (
            acc
            + F.size(lower_calm_scores)
            + F.size(
                F.filter(
                    "calm", lambda calm_score: score - calm_score >= -tie_tolerance
                )
            )
        )

    n_stressed, n_calm = (F.size(name).cast("bigint") for name in ("stressed", "calm"))
    auc = F.try_divide(
        F.aggregate("stressed", F.lit(0.0), accumulate_pair_counts),
        2 * n_stressed * n_calm,
    )
    return scores_by_class.select(
        *MARKET_KEY,
        n_stressed.alias("n_stressed"),
        n_calm.alias("n_calm"),
        auc.alias("auc"),
    )


def pca_batch_trace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    batches_per_pass: int = 4,
) -> DataFrame:
    """Fit each market's incremental PCA, and return the explained variance ratios after every batch.

    The state after each batch is checkpointed to the ``states`` table. Every pass resumes from the last
    checkpoint, so a restarted fit gives the same result as an uninterrupted one.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/{as_of}"
    standardised = zscore(
        load_market_panel(spark, data_dir, as_of), FEATURE_COLUMNS, MARKET_KEY
    )
    batch_moments = compute_batch_moments(
        assign_batches(standardised, MARKET_KEY), FEATURE_COLUMNS, MARKET_KEY
    ).filter("n_rows > 1")
    batches_table = VersionedTable(spark, f"{folder}/batches", batch_moments.schema)
    batches_table.append(batch_moments, "all")
    batches = batches_table.read()

    states_table = VersionedTable(spark, f"{folder}/states", STATES_SCHEMA)
    n_batches = batches.agg(F.max("batch_no")).first()[0] or 0
    for checkpoint_batch in range(
        max(map(int, states_table.tags()), default=0), n_batches, batches_per_pass
    ):
        end_batch = checkpoint_batch + batches_per_pass
        saved_states = states_table.read().filter(F.col("batch_no") == checkpoint_batch)
        next_batches = batches.filter(
            F.col("batch_no").between(checkpoint_batch + 1, end_batch)
        )
        states_table.append(
            advance_states(
                saved_states, next_batches, len(FEATURE_COLUMNS), MARKET_KEY
            ),
            str(end_batch),
        )

    variance_ratios = [
        f"try_divide(state.retained[{i}], state.total_scatter) AS share{i + 1}"
        for i in range(2)
    ]
    return states_table.read().selectExpr(
        *MARKET_KEY,
        "batch_no",
        "first_date",
        "last_date",
        "int(n_rows) AS n_rows",
        *variance_ratios,
    )


def fit_frozen_models(
    panel: DataFrame, train_from: date, train_through: date
) -> DataFrame:
    """Fit each market's scaler, principal components and raw index range on the training period."""
    training = panel.filter(F.col("obs_date").between(train_from, train_through))
    models = materialize(
        fit_incremental_pca(training, FEATURE_COLUMNS, MARKET_KEY).filter("varies")
    )
    fitted = weighted_composite(
        project_components(training, models, FEATURE_COLUMNS, MARKET_KEY)
    )
    ranges = value_extent(fitted, "raw_index", MARKET_KEY)
    return join_per_panel(models, ranges, MARKET_KEY).withColumn(
        "trained_through", F.lit(train_through)
    )


def score_with_frozen_models(panel: DataFrame, models: DataFrame) -> DataFrame:
    """Score the dates after each model's training period. Scores may fall outside the 0-100 range."""
    out_of_sample = project_components(
        panel, models, FEATURE_COLUMNS, MARKET_KEY
    ).filter("obs_date > trained_through")
    return add_minmax_score(weighted_composite(out_of_sample), "raw_index").select(
        *MARKET_KEY, "obs_date", "raw_index", "score"
    )


def frozen_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_from: date = date(2023, 1, 1),
    train_through: date = date(2023, 12, 31),
) -> DataFrame:
    """Score out-of-sample dates with saved models, so that new data never restates history.

    Models are fitted once per training period, saved to the ``models`` table and reused on later runs.
    """
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/models", FROZEN_MODELS_SCHEMA
    )
    period_tag = f"{train_from}_{train_through}"
    panel = load_market_panel(spark, data_dir, as_of=None)
    if not table.has(period_tag):
        panel = materialize(panel.filter(F.col("obs_date") >= train_from))
        table.replace(fit_frozen_models(panel, train_from, train_through), period_tag)
    return score_with_frozen_models(panel, table.read_tagged(period_tag))
