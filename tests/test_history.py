"""Tests that incremental jobs produce the same result regardless of interruptions."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_rows_equal,
    body,
    day,
    run_duckdb_query,
    make_timestamp,
    rows,
    read_output_rows,
    write_tables,
)
from tidegauge.plans import history, history_sql
from tidegauge.plans.observation_store import (
    get_observation_store,
    observation_store_merge,
)


def test_month_ends():
    assert history.month_ends(date(2024, 3, 30), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_interrupted_refresh_preserves_previous_scores(
    spark, awkward_dir, out, stop_at_write
):
    expected = rows(run_duckdb_query(awkward_dir, history_sql.SCORE_TABLE_REFRESH))
    with stop_at_write("scores", nth=2):
        history.score_table_refresh(spark, awkward_dir, out)
    old_scores = [
        (market_id, obs_date, score)
        for market_id, obs_date, score, _, change_type in expected
        if change_type != "insert"
    ]
    assert_rows_equal(
        read_output_rows(spark, f"{out}/scores", history.SCORES_SCHEMA),
        old_scores,
        1e-6,
    )

    assert_rows_equal(
        history.score_table_refresh(spark, awkward_dir, out), expected, 1e-6
    )
    new_scores = [
        (market_id, obs_date, score)
        for market_id, obs_date, _, score, change_type in expected
        if change_type != "delete"
    ]
    assert_rows_equal(
        read_output_rows(spark, f"{out}/scores", history.SCORES_SCHEMA),
        new_scores,
        1e-6,
    )


def test_backfill_recomputes_only_incomplete_month_ends(
    spark, awkward_dir, out, stop_at_write
):
    with stop_at_write("readings", nth=2):
        history.index_backfill(spark, awkward_dir, out)
    assert_rows_equal(
        history.index_backfill(spark, awkward_dir, out),
        run_duckdb_query(awkward_dir, history_sql.INDEX_BACKFILL),
        1e-6,
    )
    written_partitions = [
        partition_dir.name for partition_dir in Path(out).glob("readings/*/as_of=*")
    ]
    assert (
        written_partitions.count("as_of=2024-01-31"),
        written_partitions.count("as_of=2024-06-30"),
    ) == (1, 2)


def test_resumed_fit_matches_uninterrupted_fit(spark, awkward_dir, out, stop_at_write):
    with stop_at_write("states", nth=3):
        history.pca_batch_trace(spark, awkward_dir, out, batches_per_pass=1)
    resumed_df = history.pca_batch_trace(spark, awkward_dir, out, batches_per_pass=99)
    assert_rows_equal(
        resumed_df,
        history.pca_batch_trace(spark, awkward_dir, batches_per_pass=99),
        1e-12,
    )


def test_frozen_models_ignore_training_period_revisions(
    spark, awkward_dir, tmp_path, out
):
    baseline_df = history.frozen_model_scoring(spark, awkward_dir, out)
    revised_observations = [
        *build_edge_case_tables()["observations"],
        (1, "SPREAD", day(-100), 500.0, make_timestamp(200)),
    ]
    assert_rows_equal(
        history.frozen_model_scoring(
            spark, write_tables(tmp_path, observations=revised_observations), out
        ),
        baseline_df,
    )


def test_merge_handles_out_of_order_responses_and_restarts(
    spark, tmp_path, out, stop_at_write
):
    runs = [(run_id, 7, "index", make_timestamp(run_id)) for run_id in (1, 2, 3)]
    oldest = (
        1,
        "a",
        make_timestamp(1),
        200,
        body((day(0), "1"), (day(1), "1"), (day(2), "1")),
        None,
    )
    middle = (2, "a", make_timestamp(2), 200, body((day(1), "9"), (day(2), "9")), None)
    newest = (
        3,
        "a",
        make_timestamp(3),
        200,
        body((day(1), "."), (day(2), "3"), (day(2), "2"), (day(3), "3")),
        None,
    )

    early_dir = write_tables(
        tmp_path / "early", fetch_runs=runs, responses=[middle, newest]
    )
    with stop_at_write("applied"):
        observation_store_merge(spark, early_dir, out)
    assert rows(
        get_observation_store(spark, out).read().select("obs_date", "obs_value")
    ) == [(day(1), 9.0), (day(2), 9.0)]
    observation_store_merge(spark, early_dir, out)

    late_dir = write_tables(
        tmp_path / "late", fetch_runs=runs, responses=[oldest, middle, newest]
    )
    merged = rows(observation_store_merge(spark, late_dir, out))
    assert merged == [
        (7, "a", day(0), 1.0, 1),
        (7, "a", day(2), 3.0, 3),
        (7, "a", day(3), 3.0, 3),
    ]
