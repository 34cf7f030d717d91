"""Tests that larger inputs increase the number of tasks while task size stays bounded."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import body, day, make_timestamp, rows, write_tables
from tidegauge.plans.observation_store import (
    get_observation_store,
    observation_store_merge,
)
from tidegauge.plans.panels import pivot_max
from tidegauge.plans.snapshots import snapshot_diff


def max_rows_per_task(df: DataFrame) -> int:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_snapshot_diff_bounds_rows_per_task(spark, tmp_path):
    runs = [
        (run_id, run_id // 2, "snapshot", make_timestamp(run_id))
        for run_id in range(400)
    ]
    responses = 2 * [
        (run_id, "A", make_timestamp(run_id), 200, body((day(0), str(run_id))), None)
        for run_id in range(400)
    ]
    changes_df = snapshot_diff(
        spark,
        write_tables(tmp_path, fetch_runs=runs, responses=responses),
        points_per_task=10,
    )
    expected = [
        (
            run_id // 2,
            run_id,
            run_id - 1,
            "A",
            "2024-01-01",
            run_id - 1,
            run_id,
            "revised",
        )
        for run_id in range(1, 400, 2)
    ]
    assert rows(changes_df) == expected
    assert max_rows_per_task(changes_df) < 20


def test_pivot_bounds_rows_per_task_for_long_feed(spark, tmp_path):
    series_values = [("REPO", 1.0), ("REPO", 2.0), ("OTHER", 3.0), ("OTHER", 3.0)]
    observations = [
        (1, series, day(offset), value, make_timestamp(offset))
        for offset in range(200)
        for series, value in series_values
    ]
    wide_df = pivot_max(
        spark, write_tables(tmp_path, observations=observations), rows_per_task=20
    )
    assert rows(wide_df) == [
        (1, day(offset), 2, None, 2.0, None, None, None) for offset in range(200)
    ]
    assert max_rows_per_task(wide_df) < 20


def test_merge_splits_skewed_series_across_tasks(spark, tmp_path, out):
    runs = [(run_id, 7, "index", make_timestamp(run_id)) for run_id in range(4)]
    payloads = [
        body(*[(day(offset), str(run_id)) for offset in range(2000)])
        for run_id in range(4)
    ]
    responses = [
        (run_id, "A", make_timestamp(run_id), 200, payload, None)
        for run_id, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, fetch_runs=runs, responses=responses)
    merged_df = observation_store_merge(
        spark, data_dir, out, increments=1, bytes_per_task=20_000
    )
    assert rows(merged_df) == [(7, "A", day(offset), 3.0, 3) for offset in range(2000)]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(out).glob("observations/*/*.parquet")
        )
        < 400
    )


def test_store_read_bounds_rows_per_task_and_sorts_only_after_shuffle(
    spark, tmp_path, out, capsys
):
    runs = [
        (run_id, run_id % 200, "index", make_timestamp(run_id // 200))
        for run_id in range(400)
    ]
    responses = [
        (run_id, "A", make_timestamp(run_id), 200, body((day(0), str(run_id))), None)
        for run_id in range(400)
    ]
    observation_store_merge(
        spark, write_tables(tmp_path, fetch_runs=runs, responses=responses), out
    ).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Sort") < plan.index("Exchange")
    current_df = replace(get_observation_store(spark, out), bytes_per_task=500).read()
    assert rows(current_df.select("market_id", "run_id")) == [
        (market_id, market_id + 200) for market_id in range(200)
    ]
    assert max_rows_per_task(current_df) < 20


def test_merge_of_edge_case_responses_is_independent_of_task_count(spark, tmp_path):
    runs = [
        (1, None, "index", make_timestamp(1)),
        (2, None, "index", make_timestamp(2)),
        (3, 7, "index", None),
    ]
    # The malformed dates and bodies are synthetic test data.
    payloads = [
        (1, "A", body((day(0), "1"), (day(40), "1"), (None, "1"), ("soon", "1"))),
        (2, "A", body((day(0), "."), (day(80), "2"), (day(80), "3"))),
        (2, None, body((day(0), "4"))),
        (3, "A", body((day(0), "5"))),
        (3, "B", None),
        (3, "C", ""),
        (4, "A", body((day(0), "6"))),
    ]
    responses = 2 * [
        (run_id, series, make_timestamp(run_id), 200, payload, None)
        for run_id, series, payload in payloads
    ]
    data_dir = write_tables(tmp_path / "odd", fetch_runs=runs, responses=responses)
    expected = [
        (7, "A", day(0), 5.0, 3),
        (None, "A", day(40), 1.0, 1),
        (None, "A", day(80), 3.0, 2),
    ]
    assert (
        rows(observation_store_merge(spark, data_dir, bytes_per_task=100)) == expected
    )
    assert (
        rows(
            observation_store_merge(
                spark, write_tables(tmp_path / "none", fetch_runs=runs, responses=[])
            )
        )
        == []
    )
