"""The snapshot job: publish ten years of the catalog's series, all-or-nothing per market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.text import redact_api_key
from tidegauge.operators import series
from tidegauge.operators.payloads import (
    RESPONSE_KEY,
    join_responses,
    deduplicate_responses,
    filter_valid_responses,
    classify_responses,
    validate_responses,
)
from tidegauge.operators.planning import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    spread_out,
    estimate_num_tasks,
    prefilter_by_key,
)
from tidegauge.operators.running import running_aggregate, time_bucket_id
from tidegauge.settings import AS_OF, MARKET_KEY, RUN_ORDER, SNAPSHOT_DAYS
from tidegauge.sinks.documents import (
    DocumentStore,
    build_snapshot_document,
    parse_snapshot_points,
)
from tidegauge.sinks.folders import materialize, materialized, resolve_output_folder
from tidegauge.sinks.outcome import Outcome
from tidegauge.sinks.versioned import VersionedTable, publish_table
from tidegauge.sources.providers import get_latest_runs, get_requested_series
from tidegauge.sources.tables import read_table

DEFAULT_SOURCE = "series provider"

_VALIDATION_FIELDS = "series STRING, reason STRING, http_status INT, server_answer STRING, error_text STRING"
VALIDATION_RESULTS_SCHEMA = f"run_id BIGINT, {_VALIDATION_FIELDS}"
FAILURES_SCHEMA = f"run_id BIGINT, market_id BIGINT, {_VALIDATION_FIELDS}"


def load_snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetch runs of the snapshot job."""
    return read_table(spark, data_dir, "fetch_runs").filter("job = 'snapshot'")


def snapshot_store(spark: SparkSession, out_dir: str) -> DocumentStore:
    """Return the document store for snapshots published at ``<out_dir>/snapshot/<market_id>.json``."""
    return DocumentStore(
        spark, out_dir, "snapshot", "completed_at TIMESTAMP_NTZ, n_points BIGINT"
    )


def _get_validation_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{out_dir}/snapshot_verdicts", VALIDATION_RESULTS_SCHEMA
    )


def _get_unvalidated_responses(
    requests: DataFrame, responses: DataFrame, out_dir: str
) -> DataFrame:
    """Return the requests that have a response but no validation result yet, joined to that response."""
    validated = _get_validation_table(requests.sparkSession, out_dir).read()
    return join_responses(requests.join(validated, RESPONSE_KEY, "anti"), responses)


def _to_validation_results(validated: DataFrame) -> DataFrame:
    """Replace each response's ``status`` and ``body`` with ``reason`` and ``server_answer``, redacting API keys."""
    result_columns = {
        "reason": F.col("status"),
        "server_answer": F.when(
            F.col("status") == "http_error", redact_api_key("body")
        ),
        "error_text": redact_api_key("error_text"),
    }
    return validated.withColumns(result_columns).drop("status", "body")


def _record_failed_series(
    requests: DataFrame, new_results: DataFrame, out_dir: str
) -> DataFrame:
    """Write the requests that block their run to ``failed_series``, each with its ``reason``, and return them.

    Each response is validated only once: ``new_results`` are upserted into ``snapshot_verdicts``. No result
    is stored for a missing response, since it may still arrive.
    """
    spark = requests.sparkSession
    validation_table = _get_validation_table(spark, out_dir)
    validation_table.upsert(new_results)
    request_results = requests.join(
        validation_table.read(), RESPONSE_KEY, "left"
    ).fillna({"reason": "missing"})
    failures_table = VersionedTable(spark, f"{out_dir}/failed_series", FAILURES_SCHEMA)
    failures_table.replace(request_results.filter("reason != 'ok'"))
    return failures_table.read()


def write_snapshot(series_points: DataFrame, store: DocumentStore, source: str) -> None:
    """Publish one document per market from the ``points`` of one run's series."""
    store.publish(
        series_points.repartition(*MARKET_KEY)
        .groupBy(*MARKET_KEY, *RUN_ORDER)
        .agg(
            F.max("fetched_at").alias("completed_at"),
            F.sum(F.size("points")).alias("n_points"),
            build_snapshot_document(F.col("started_at"), source).alias("document"),
        )
    )


def publish_if_complete(
    valid_responses: DataFrame, catalog: DataFrame, store: DocumentStore, source: str
) -> None:
    """Publish each market's latest run that has all required series, if it is newer than the published run.

    ``valid_responses`` has one row per run and requested series whose response passed validation.
    """
    n_required = catalog.select(F.count("snapshot_pos")).scalar()
    complete_runs = (
        valid_responses.groupBy(*MARKET_KEY, *RUN_ORDER)
        .count()
        .filter(F.col("count") == n_required)
    )
    pending_runs = store.newer_than_published(get_latest_runs(complete_runs))
    write_snapshot(
        valid_responses.join(pending_runs.select("run_id"), "run_id", "left_semi"),
        store,
        source,
    )


def _publish_pending_runs(
    pending_runs: DataFrame,
    parsed: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    store: DocumentStore,
    source: str,
) -> None:
    """Publish ``pending_runs`` from the ``parsed`` responses, re-reading only those validated by an earlier call."""
    n_pending, n_resumed = pending_runs.agg(F.count("*"), F.count_if("resumed")).first()
    if not n_pending:
        return
    run_ids = pending_runs.select("run_id")
    series_points = parsed.join(
        F.broadcast(run_ids) if n_pending <= MAX_BROADCAST_ROWS else run_ids,
        "run_id",
        "left_semi",
    )
    if n_resumed:
        resumed_requests = requests.join(
            pending_runs.filter("resumed"), "run_id", "left_semi"
        ).join(parsed, RESPONSE_KEY, "anti")
        series_points = series_points.unionByName(
            _to_validation_results(
                validate_responses(join_responses(resumed_requests, responses))
            )
        )
    write_snapshot(series_points, store, source)


def publish_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
    runs: DataFrame | None = None,
) -> Outcome:
    """Run the snapshot job on ``runs`` (default: all stored runs), recording blocking series in ``failed_series``.

    Only new responses are validated, and the same pass over their bodies extracts the points to publish.
    A market is reported as failed if its latest run is not the published one.
    """
    runs = (
        load_snapshot_runs(spark, data_dir)
        if runs is None
        else runs.filter("job = 'snapshot'")
    )
    catalog, responses = (
        read_table(spark, data_dir, name) for name in ("series_catalog", "responses")
    )
    requests = get_requested_series(runs, catalog)
    store = snapshot_store(spark, out_dir)
    # After an interruption or a late-arriving series, a pending run can have validation results from an earlier call.
    resumed_runs = (
        _get_validation_table(spark, out_dir)
        .read()
        .select("run_id", F.lit(True).alias("resumed"))
        .distinct()
    )
    with materialized(
        _to_validation_results(
            validate_responses(_get_unvalidated_responses(requests, responses, out_dir))
        )
    ) as parsed:
        complete_runs = runs.join(
            _record_failed_series(requests, parsed, out_dir), "run_id", "anti"
        )
        with materialized(
            store.newer_than_published(get_latest_runs(complete_runs)).join(
                resumed_runs, "run_id", "left"
            )
        ) as pending_runs:
            _publish_pending_runs(
                pending_runs, parsed, requests, responses, store, source
            )

    latest_runs = get_latest_runs(runs).drop("started_at")
    published_runs = store.listing.read()
    return Outcome(
        published_runs.join(latest_runs, "run_id", "left_semi"),
        latest_runs.join(published_runs, "run_id", "left_anti"),
    )


def snapshot_failure_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every series that blocked a snapshot run, with the reason and server response. API keys are redacted.

    This builds the snapshot job's ``failed_series`` table without publishing any snapshots.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    requests = get_requested_series(
        load_snapshot_runs(spark, data_dir),
        read_table(spark, data_dir, "series_catalog"),
    )
    unvalidated = _get_unvalidated_responses(
        requests, read_table(spark, data_dir, "responses"), output_dir
    )
    return _record_failed_series(
        requests, _to_validation_results(classify_responses(unvalidated)), output_dir
    )


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Run the snapshot job and return every point of the published documents."""
    output_dir = resolve_output_folder(spark, out_dir)
    publish_snapshots(spark, data_dir, output_dir, source)
    return parse_snapshot_points(
        snapshot_store(spark, output_dir).read(), *MARKET_KEY, "run_id"
    )


def snapshot_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the completeness check for all snapshot runs and write the run visible after each one to ``run_log``."""
    output_dir = resolve_output_folder(spark, out_dir)
    series_positions = read_table(spark, data_dir, "series_catalog").selectExpr(
        "series", "snapshot_pos AS position"
    )
    failures = (
        snapshot_failure_report(spark, data_dir, output_dir)
        .join(broadcast_if_small(series_positions), "series")
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("n_failed"),
            F.min(F.struct("position", "series"))["series"].alias("first_failed"),
        )
    )
    run_results = (
        load_snapshot_runs(spark, data_dir)
        .join(failures, "run_id", "left")
        .fillna({"n_failed": 0})
        .withColumn("visible", F.when(F.col("n_failed") == 0, F.struct(*RUN_ORDER)))
    )
    replayed = running_aggregate(
        run_results,
        "visible",
        F.max,
        MARKET_KEY,
        RUN_ORDER,
        time_bucket_id(run_results, "started_at"),
    )
    run_log = replayed.selectExpr(
        "run_id",
        *MARKET_KEY,
        "n_failed",
        "first_failed",
        "n_failed = 0 AS published",
        "visible.run_id AS visible_run_id",
    )
    return publish_table(run_log, f"{output_dir}/run_log")


def snapshot_diff(
    spark: SparkSession, data_dir: str, points_per_task: int = 500_000
) -> DataFrame:
    """Return the points added, removed or revised between consecutive valid snapshot downloads of each series.

    Each task handles about ``points_per_task`` downloaded points, so memory use does not grow with the download count.
    """
    runs = load_snapshot_runs(spark, data_dir)
    # Response bodies are only streamed through the parser; deduplication and pairing use a surrogate row ID.
    responses = prefilter_by_key(
        read_table(spark, data_dir, "responses").filter("series IS NOT NULL"),
        runs,
        "run_id",
    )
    with_row_id = spread_out(
        responses.withColumn("row_id", F.monotonically_increasing_id()), ["row_id"]
    )
    parsed = materialize(
        filter_valid_responses(with_row_id).select(
            *RESPONSE_KEY, "row_id", F.size("points").alias("n_points"), "points"
        )
    )
    downloads = materialize(
        deduplicate_responses(parsed.select(*RESPONSE_KEY, "row_id")).join(
            runs, "run_id"
        )
    )
    with_previous = running_aggregate(
        downloads.withColumn("old", F.struct(*RUN_ORDER, "row_id")),
        "old",
        F.max,
        [*MARKET_KEY, "series"],
        RUN_ORDER,
        time_bucket_id(downloads, "started_at"),
        include_current=False,
    )
    pair_sides = with_previous.filter("old IS NOT NULL").selectExpr(
        *MARKET_KEY,
        *RESPONSE_KEY,
        "old.run_id AS old_run_id",
        "posexplode(array(old.row_id, row_id)) AS (side, row_id)",
    )
    # Shuffle both downloads of a pair as whole arrays, then explode and compare their points once co-located.
    n_tasks = estimate_num_tasks(parsed, points_per_task, F.col("n_points"))
    point_arrays = parsed.select("row_id", "points").repartition(n_tasks, "row_id")
    compared = (
        point_arrays.join(
            pair_sides.repartition(n_tasks, "row_id").hint("shuffle_hash"), "row_id"
        )
        .repartition(n_tasks, *RESPONSE_KEY)
        .select("*", F.inline("points"))
        .groupBy(*MARKET_KEY, "run_id", "old_run_id", "series", "d")
        .agg(
            F.expr("max(v) FILTER (WHERE side = 0) AS old_v"),
            F.expr("max(v) FILTER (WHERE side = 1) AS new_v"),
        )
    )
    change_type = (
        F.when(F.isnull("old_v"), "added")
        .when(F.isnull("new_v"), "removed")
        .otherwise("revised")
    )
    return compared.filter("old_v IS DISTINCT FROM new_v").withColumn(
        "change", change_type
    )


def apply_catalog(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the snapshot's ten-year extract of the observation feed, labelled with each series' published alias."""
    extract = series.lookback_days(
        series.usable(read_table(spark, data_dir, "observations")), as_of, SNAPSHOT_DAYS
    )
    catalog = read_table(spark, data_dir, "series_catalog").filter(
        "snapshot_pos IS NOT NULL"
    )
    return series.apply_catalog(extract, catalog).select(
        *MARKET_KEY, "alias_name", "snapshot_pos", "obs_date", "obs_value"
    )


def nest_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every stored series to ``series`` as one JSON line, a layout that suits large catalogs."""
    nested = series.nest_series(
        series.daily_max(read_table(spark, data_dir, "observations"), MARKET_KEY),
        MARKET_KEY,
    )
    records = nested.select(
        *MARKET_KEY, "series", F.size("points").alias("n_points"), "points"
    )
    return publish_table(
        records, f"{resolve_output_folder(spark, out_dir)}/series", "json"
    )
