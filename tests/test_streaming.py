"""Tests that streaming jobs produce correct results despite out-of-order input, duplicates and restarts."""

from __future__ import annotations

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import SERIES_CATALOG, FEATURE_CODES, build_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    body,
    day,
    run_duckdb_query,
    make_timestamp,
    rows,
    read_output_rows,
    write_tables,
)
from tidegauge.plans.scores import composite_index
from tidegauge.settings import AS_OF
from tidegauge.sources.tables import SCHEMAS
from tidegauge.streaming import (
    news,
    news_sql,
    observations,
    observations_sql,
    snapshots,
    snapshots_sql,
)

# Each entry is (job, source tables, table whose write is interrupted, SQL for the expected result).
STREAMS = [
    (
        observations.maintain_revisions,
        ["observations"],
        "revisions",
        observations_sql.STREAM_OBSERVATION_UPSERT,
    ),
    (
        observations.maintain_scores,
        ["observations"],
        "scores",
        observations_sql.STREAM_INDEX_REFRESH,
    ),
    (
        observations.maintain_latest_features,
        ["observations"],
        "latest_features",
        observations_sql.STREAM_LATEST_FEATURES,
    ),
    (
        observations.maintain_silences,
        ["observations"],
        "spells",
        observations_sql.STREAM_FEED_SILENCES,
    ),
    (news.maintain_daily_tone, ["news"], "daily_tone", news_sql.STREAM_DAILY_TONE),
    (
        news.maintain_sliding_tone,
        ["news"],
        "sliding_tone",
        news_sql.STREAM_SLIDING_TONE,
    ),
    (
        news.maintain_wide_rows,
        ["observations", "news"],
        "wide",
        news_sql.STREAM_WIDE_MERGE,
    ),
    (
        snapshots.maintain_snapshots,
        ["responses"],
        "arrived",
        snapshots_sql.STREAM_SNAPSHOT_GATE,
    ),
]


def write_to_inbox(inbox: Path, table_name: str, records: list[tuple]) -> str:
    (inbox / table_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], records),
        inbox / table_name / f"{uuid.uuid4().hex}.parquet",
    )
    return str(inbox)


@pytest.mark.parametrize(
    ("job", "tables", "stopped_table", "sql"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_stream_handles_out_of_order_input_duplicates_and_restarts(
    spark, awkward_dir, tmp_path, out, stop_at_write, job, tables, stopped_table, sql
):
    kwargs_by_job = {
        snapshots.maintain_snapshots: {"data_dir": awkward_dir},
        observations.maintain_silences: {"last_day": AS_OF, "is_over": True},
    }
    shuffled_tables = {
        name: random.Random(1).sample(records, len(records))
        for name, records in build_edge_case_tables().items()
    }

    def run_job():
        return job(spark, str(tmp_path), out, **kwargs_by_job.get(job, {}))

    for name in tables:
        write_to_inbox(
            tmp_path, name, shuffled_tables[name][: len(shuffled_tables[name]) * 2 // 3]
        )
    run_job()
    for name in tables:
        write_to_inbox(
            tmp_path, name, shuffled_tables[name][len(shuffled_tables[name]) // 3 :]
        )
    with stop_at_write(stopped_table):
        run_job()
    run_job()
    # Simulate a crash between the table commit and the checkpoint commit, which makes Spark replay the batch.
    for commit_file in Path(out, "checkpoint", "commits").glob("*1*"):
        commit_file.unlink()
    expected = run_duckdb_query(awkward_dir, sql)
    assert_rows_equal(run_job().read().select(expected.column_names), expected, 1e-6)


def test_interrupted_replay_resumes_from_checkpoint(
    spark, awkward_dir, out, stop_at_write
):
    with stop_at_write("revisions", nth=2):
        observations.stream_observation_upsert(spark, awkward_dir, out)
    result_df = observations.stream_observation_upsert(spark, awkward_dir, out)
    assert_rows_equal(
        result_df,
        run_duckdb_query(awkward_dir, observations_sql.STREAM_OBSERVATION_UPSERT),
    )
    rejected_sql = """
        SELECT CASE WHEN obs_date IS NULL THEN 'no_date' WHEN obs_value IS NULL THEN 'no_value' ELSE 'not_finite' END
        FROM observations WHERE obs_date IS NULL OR isfinite(obs_value) IS NOT TRUE"""
    assert_rows_equal(
        read_output_rows(spark, f"{out}/quarantine", "reason STRING"),
        run_duckdb_query(awkward_dir, rejected_sql),
    )


def test_later_as_of_date_recomputes_all_scores(spark, awkward_dir, tmp_path, out):
    inbox = write_to_inbox(
        tmp_path, "observations", build_edge_case_tables()["observations"]
    )
    observations.maintain_scores(spark, inbox, out, day(30))
    recomputed_df = observations.maintain_scores(spark, inbox, out, AS_OF).read()
    assert_rows_equal(
        recomputed_df, composite_index(spark, awkward_dir).drop("raw_index")
    )
    with pytest.raises(ValueError, match="already as of"):
        observations.maintain_scores(spark, inbox, out, day(30))


def test_only_changed_markets_are_emitted(spark, tmp_path, out):
    inbox = write_to_inbox(
        tmp_path,
        "observations",
        [(market_id, "REPO", day(5), 1.0, make_timestamp(5)) for market_id in (1, 2)],
    )
    observations.maintain_latest_features(spark, inbox, out)
    write_to_inbox(
        tmp_path,
        "observations",
        [
            (1, "REPO", day(4), 9.0, make_timestamp(6)),
            (2, "REPO", day(6), 0.5, make_timestamp(6)),
        ],
    )
    table = observations.maintain_latest_features(spark, inbox, out)
    assert rows(table.read_tagged("batch1").select("market_id", "repo")) == [(2, 0.5)]


def test_silence_alert_opens_during_gap_and_closes_when_feed_resumes(
    spark, tmp_path, out
):
    def process_batch(*arrivals):
        inbox = write_to_inbox(
            tmp_path,
            "observations",
            [
                (1, code, day(0), 1.0, make_timestamp(arrival_day))
                for code, arrival_day in arrivals
            ],
        )
        return rows(observations.maintain_silences(spark, inbox, out).read())

    assert process_batch(("REPO", 0), ("TONE", 1), ("TONE", 11)) == [
        (1, "REPO", make_timestamp(0), None)
    ]
    assert process_batch(("REPO", 12)) == [
        (1, "REPO", make_timestamp(0), make_timestamp(12))
    ]


def test_silence_alert_opens_for_series_absent_from_batch(spark, tmp_path, out):
    for code, arrival_day in [("REPO", 0), ("TONE", 10), ("TONE", 11), ("TONE", 12)]:
        inbox = write_to_inbox(
            tmp_path,
            "observations",
            [(1, code, day(0), 1.0, make_timestamp(arrival_day))],
        )
        alerts = observations.maintain_silences(spark, inbox, out)
    assert (
        rows(alerts.read())
        == rows(alerts.read_tagged("batch2"))
        == [(1, "REPO", make_timestamp(0), None)]
    )
    assert rows(alerts.read_tagged("batch3")) == []


def test_small_batch_prunes_unaffected_daily_buckets(spark, tmp_path, out):
    def process_batch(market_ids, day_offsets):
        records = [
            (market_id, code, day(n), float(n), make_timestamp(n))
            for market_id in market_ids
            for code in FEATURE_CODES
            for n in day_offsets
        ]
        return observations.maintain_scores(
            spark, write_to_inbox(tmp_path, "observations", records), out
        )

    process_batch([1, 2], [0, 1])
    files = Path(out, "daily").rglob("*.parquet")
    (other_bucket_file,) = [
        file
        for file in files
        if set(pq.ParquetFile(file).read()["market_id"].to_pylist()) == {2}
    ]
    other_bucket_file.write_text("made unreadable by the test")
    scores = rows(
        process_batch([1], [2]).read().select("market_id", "obs_date", "score")
    )
    assert [score for *_, score in scores] == pytest.approx([0, 50, 100, 0, 100])


def test_compaction_evicts_published_and_superseded_runs_from_pending_responses(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(snapshots, "COMPACT_AFTER", 0)
    runs = [(run_id, 7, "snapshot", make_timestamp(run_id)) for run_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "static", series_catalog=SERIES_CATALOG, fetch_runs=runs
    )
    arrivals = [(1, "REPO"), (2, "REPO"), (2, "ASSETS"), (2, "TREASURY"), (3, "REPO")]
    responses = [
        (*arrival, make_timestamp(4), 200, body((day(0), "1")), None)
        for arrival in arrivals
    ]
    listing = snapshots.maintain_snapshots(
        spark, write_to_inbox(tmp_path, "responses", responses), out, data_dir
    )
    assert rows(listing.read().select("run_id")) == [(2,)]
    assert rows(
        snapshots.get_pending_responses_table(spark, out)
        .read()
        .select("run_id", "series")
    ) == [(3, "REPO")]


def test_daily_tone_counts_each_record_once_regardless_of_lateness(
    spark, tmp_path, out
):
    def make_record(record_id: int, arrival_day: int) -> tuple:
        return (
            record_id,
            1,
            make_timestamp(0),
            make_timestamp(arrival_day),
            None,
            "ECON_A",
            1.0,
            1,
        )

    for batch in [
        [make_record(1, 0), make_record(2, 900)],
        [make_record(1, 0), make_record(3, 0)],
    ]:
        table = news.maintain_daily_tone(
            spark, write_to_inbox(tmp_path, "news", batch), out
        )
    assert rows(table.read()) == [(1, day(0), 3, 3, 1.0)]


def test_sliding_tone_rejects_only_news_more_than_48_hours_late(spark, tmp_path, out):
    delay_hours = [48, 48.01, 48.01]
    inbox = write_to_inbox(
        tmp_path,
        "news",
        [
            (
                int(delay > 48),
                1,
                make_timestamp(0),
                make_timestamp(0, hours=delay),
                None,
                "ECON_A",
                1.0,
                1,
            )
            for delay in delay_hours
        ],
    )
    windows = rows(
        news.maintain_sliding_tone(spark, inbox, out)
        .read()
        .select("window_start", "n_records")
    )
    assert windows == [
        (make_timestamp(0, hours=start_hour), 1) for start_hour in (-18, -12, -6, 0)
    ]
    assert read_output_rows(spark, f"{out}/too_late", "record_id BIGINT") == [(1,)]
