"""The index job: compute and export each market's score history from provider responses and news."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.align import align_panel
from tidegauge.operators.index import PANELS_PER_TASK, composite_index
from tidegauge.operators.payloads import join_responses, clean_coerce, coerce_responses
from tidegauge.operators.planning import estimate_num_tasks
from tidegauge.operators.series import (
    lookback_days,
    lookback_years,
    filter_series,
    tag_series,
    union_series,
)
from tidegauge.operators.tone import daily_economic_tone
from tidegauge.settings import (
    N_COMPONENTS,
    INDEX_DAYS,
    INDEX_SERIES,
    MARKET_KEY,
    RUN_ORDER,
    TONE,
)
from tidegauge.sinks.documents import (
    DocumentStore,
    parse_record_rows,
    build_records_document,
)
from tidegauge.sinks.folders import materialize, materialized, resolve_output_folder
from tidegauge.sinks.outcome import Outcome
from tidegauge.sinks.versioned import VersionedTable, publish_table
from tidegauge.sources.providers import get_latest_runs
from tidegauge.sources.tables import read_table

RUN_KEY = [*MARKET_KEY, *RUN_ORDER]
RUN_RESULTS_SCHEMA = "market_id BIGINT, run_id BIGINT, reason STRING"


class _ScoringInputs(NamedTuple):
    """Inputs for scoring runs. ``series`` holds panel column names, which ``codes`` maps to series codes."""

    codes: dict[str, str]
    downloads: DataFrame
    tone: DataFrame | None


def export_store(spark: SparkSession, out_dir: str) -> DocumentStore:
    """Return the store of score histories at ``<out_dir>/index/<market_id>.json``. Its listing has the latest readings."""
    return DocumentStore(
        spark, out_dir, "index", "last_date DATE, score DOUBLE, pc1 DOUBLE, pc2 DOUBLE"
    )


def index_verdicts(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of processed index runs. ``reason`` is set for runs that were omitted."""
    return VersionedTable(
        spark, f"{out_dir}/index_verdicts", RUN_RESULTS_SCHEMA, ["run_id"]
    )


def _build_documents(scored: DataFrame) -> DataFrame:
    latest_values = [
        F.max_by(name, "obs_date").alias(name) for name in ("score", "pc1", "pc2")
    ]
    return scored.groupBy(*RUN_KEY).agg(
        F.max("obs_date").alias("last_date"),
        *latest_values,
        build_records_document().alias("document"),
    )


def write_records(scored: DataFrame, store: DocumentStore) -> None:
    """Export scores that have no associated provider run as one JSON array per market."""
    null_run_columns = {
        "started_at": F.lit(None).cast("timestamp_ntz"),
        "run_id": F.lit(None).cast("bigint"),
    }
    store.publish(_build_documents(scored.withColumns(null_run_columns)))


def get_catalog_series_codes(catalog: DataFrame, job: str = "index") -> list[str]:
    """Return the series codes that ``job`` requests, in catalog order. They become the panel columns."""
    job_series = catalog.select(f"{job}_pos", "series").dropna()
    return [row.series for row in sorted(job_series.collect())]


def nest_tone_by_market(daily_tone: DataFrame, runs: DataFrame) -> DataFrame:
    """Materialize the tone as one ``days`` array per market in ``runs``, unless it is already nested.

    Each run then joins to a single tone row, as it does for each download, so no per-run copy is stored.
    """
    if daily_tone.columns == [*MARKET_KEY, "days"]:
        return daily_tone
    days = F.collect_list(F.struct("news_date", "tone")).alias("days")
    return materialize(
        daily_tone.join(runs, list(MARKET_KEY), "left_semi")
        .groupBy(*MARKET_KEY)
        .agg(days)
    )


def _build_scoring_inputs(
    runs: DataFrame,
    responses: DataFrame,
    basket: Sequence[str],
    daily_tone: DataFrame | None,
) -> _ScoringInputs:
    """Build each run's cleaned ``basket`` downloads and its tone for the year ending on the run date."""
    codes = {f"feature{position}": code for position, code in enumerate(basket)}
    runs = runs.select(*RUN_KEY)
    run_date = F.to_date("started_at")
    requests = runs.select(
        "*",
        F.posexplode(F.lit(list(basket)).cast("array<string>")).alias(
            "place", "series"
        ),
    )
    downloads = materialize(
        coerce_responses(
            join_responses(requests, filter_series(responses, *basket), "left")
        ).selectExpr(
            *RUN_KEY,
            "'feature' || place AS series",
            "readings",
            "if(fetched_at IS NULL, 'missing', failure) AS failure",
        )
    )
    if daily_tone is None:
        return _ScoringInputs(codes, downloads, None)
    tone_by_run = (
        nest_tone_by_market(daily_tone, runs)
        .join(runs, list(MARKET_KEY))
        .select(*RUN_KEY, F.inline("days"))
    )
    tone = tag_series(tone_by_run, "tone", "news_date", "tone", RUN_KEY)
    return _ScoringInputs(
        codes | {"tone": TONE}, downloads, lookback_days(tone, run_date, INDEX_DAYS - 1)
    )


def _to_long_observations(
    inputs: _ScoringInputs, preprocess: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each run's year of readings and tone in long format. ``preprocess`` runs before readings are exploded."""
    obs = lookback_years(
        clean_coerce(preprocess(inputs.downloads)), F.to_date("started_at")
    ).drop("record_no")
    return obs if inputs.tone is None else union_series(obs, preprocess(inputs.tone))


def _score_runs(inputs: _ScoringInputs) -> DataFrame:
    """Score each run. A basket with fewer series than components is padded with constants, which do not affect scores."""
    # Repartition by run first, so its readings are exploded, aligned and scored in the same task.
    num_tasks = estimate_num_tasks(
        inputs.downloads.select("run_id").distinct(), PANELS_PER_TASK
    )
    obs = _to_long_observations(inputs, lambda df: df.repartition(num_tasks, "run_id"))
    panel = (
        align_panel(obs, {name: name for name in inputs.codes}, RUN_KEY)
        if inputs.codes
        else obs
    )
    padding_columns = {
        f"constant{position}": F.lit(0.0)
        for position in range(len(inputs.codes), N_COMPONENTS)
    }
    return composite_index(
        panel.withColumns(padding_columns),
        [*inputs.codes, *padding_columns],
        RUN_KEY,
        short_panels=True,
    )


def _find_unscored_runs(
    runs: DataFrame, inputs: _ScoringInputs, scored: DataFrame
) -> DataFrame:
    """Return the runs missing from ``scored``, each with its failure ``reason``."""
    unscored_runs = runs.join(scored, "run_id", "left_anti")
    join_keys = ["run_id", "series"]
    obs = _to_long_observations(
        inputs, lambda df: df.join(unscored_runs, "run_id", "left_semi")
    )
    value_counts = obs.dropna().groupBy(join_keys).count()
    code_map = F.create_map(
        *[F.lit(text) for pair in inputs.codes.items() for text in pair]
    ).cast("map<string, string>")
    series_error = F.expr(
        "concat(code, ': ', coalesce(failure, if(count IS NULL, 'no_values', NULL)))"
    )
    error_summary = F.array_join(F.sort_array(F.collect_list(series_error)), "; ")
    return (
        unscored_runs.select(
            *MARKET_KEY, "run_id", F.explode_outer(code_map).alias("series", "code")
        )
        .join(inputs.downloads.select(*join_keys, "failure"), join_keys, "left")
        .join(value_counts, join_keys, "left")
        .groupBy(*MARKET_KEY, "run_id")
        .agg(
            F.when(error_summary == "", "fewer than two complete dates")
            .otherwise(error_summary)
            .alias("reason")
        )
    )


def load_tone_for_runs(runs: DataFrame, data_dir: str) -> DataFrame | None:
    """Load the daily news tone covering the lookback windows of all ``runs``, or ``None`` if there are no runs."""
    start_date = runs.agg(
        F.date_sub(F.to_date(F.min("started_at")), INDEX_DAYS)
    ).first()[0]
    if start_date is None:
        return None
    is_recent = F.col("published_at") >= F.lit(start_date).cast("timestamp_ntz")
    return daily_economic_tone(
        read_table(runs.sparkSession, data_dir, "news").filter(is_recent)
    )


def export_runs(
    runs: DataFrame,
    data_dir: str,
    out_dir: str,
    daily_tone: DataFrame | None = None,
    basket: Sequence[str] = INDEX_SERIES,
    restate: bool = False,
) -> None:
    """Score the unprocessed index ``runs``, and export the latest successful run for each market.

    The features are the series in ``basket`` plus the tone, from ``daily_tone`` if given or else the news feed.
    With ``restate``, already processed runs are rescored, for example to pick up late-arriving news.
    """
    spark = runs.sparkSession
    results_table = index_verdicts(spark, out_dir)
    with materialized(
        runs if restate else runs.join(results_table.read(), "run_id", "left_anti")
    ) as pending:
        if pending.filter("started_at IS NOT NULL").isEmpty():
            return
        if daily_tone is None:
            daily_tone = load_tone_for_runs(pending, data_dir)
        inputs = _build_scoring_inputs(
            pending, read_table(spark, data_dir, "responses"), basket, daily_tone
        )
        with materialized(_build_documents(_score_runs(inputs))) as documents:
            export_store(spark, out_dir).publish(documents)
            scored_runs = documents.select(*MARKET_KEY, "run_id")
            results_table.upsert(
                scored_runs.unionByName(
                    _find_unscored_runs(pending, inputs, scored_runs),
                    allowMissingColumns=True,
                )
            )


def publish_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    daily_tone: DataFrame | None = None,
    basket: Sequence[str] = INDEX_SERIES,
    restate: bool = False,
) -> Outcome:
    """Run the index job on each market's latest index run, as of that run's date; see ``export_runs``.

    If a market cannot be scored, the reason is recorded in ``index_verdicts`` and its previous export is kept.
    Other markets are unaffected.
    """
    runs = get_latest_runs(
        read_table(spark, data_dir, "fetch_runs").filter("job = 'index'")
    )
    export_runs(runs, data_dir, out_dir, daily_tone, basket, restate)
    omitted = index_verdicts(spark, out_dir).read().filter("reason IS NOT NULL")
    exported = export_store(spark, out_dir).listing.read()
    return Outcome(
        *(
            df.join(runs, [*MARKET_KEY, "run_id"], "left_semi")
            for df in (exported, omitted)
        )
    )


def catalog_basket_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog: DataFrame | None = None,
    daily_tone: DataFrame | None = None,
) -> DataFrame:
    """Score each market's latest snapshot and index runs, using the series that ``catalog`` lists for each job.

    If given, ``daily_tone`` is appended as the last feature. The result overwrites the ``basket_scores`` table.
    Runs that fail or have only constant features are written to ``basket_omissions`` with the reason.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    catalog = (
        read_table(spark, data_dir, "series_catalog") if catalog is None else catalog
    )
    scores, omissions = [], []
    for job in ("snapshot", "index"):
        runs = get_latest_runs(
            read_table(spark, data_dir, "fetch_runs").filter(F.col("job") == job)
        )
        inputs = _build_scoring_inputs(
            runs,
            read_table(spark, data_dir, "responses"),
            get_catalog_series_codes(catalog, job),
            daily_tone,
        )
        scored = materialize(_score_runs(inputs))
        job_column = F.lit(job).alias("job")
        scored_runs = scored.select(*MARKET_KEY, "run_id", "varies").distinct()
        constant_runs = scored_runs.filter("NOT varies").selectExpr(
            *MARKET_KEY, "run_id", "'nothing varies'"
        )
        scores.append(
            scored.filter("varies").select(
                *MARKET_KEY, job_column, "obs_date", "pc1", "pc2", "score"
            )
        )
        omissions.append(
            _find_unscored_runs(runs, inputs, scored_runs)
            .union(constant_runs)
            .select(*MARKET_KEY, job_column, "run_id", "reason")
        )
    publish_table(omissions[0].union(omissions[1]), f"{output_folder}/basket_omissions")
    return publish_table(scores[0].union(scores[1]), f"{output_folder}/basket_scores")


def index_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the index job and return every record of the exported score histories."""
    output_folder = resolve_output_folder(spark, out_dir)
    publish_index(spark, data_dir, output_folder)
    return parse_record_rows(export_store(spark, output_folder).read(), *MARKET_KEY)
