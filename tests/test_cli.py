"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import day, make_timestamp, read_output_rows, write_tables
from tidegauge.cli import API_KEY_ENV_VAR, main
from tidegauge.sinks.outcome import FAILURE, PARTIAL, SUCCESS

pytestmark = pytest.mark.usefixtures("spark")


def test_score_accepts_as_of_features_and_keys_options(spark, awkward_dir, out):
    args = ["score", "--input", awkward_dir, "--output", out, "--as-of", "2024-02-29"]
    assert main([*args, "--features", "SPREAD", "spread", "TONE ", "--keys"]) == SUCCESS
    dates = read_output_rows(spark, f"{out}/scores", "obs_date DATE")
    assert len(dates) == len(set(dates))
    assert dates[-1] == (date(2024, 2, 29),)


def test_index_reports_all_readings_and_returns_partial_for_omitted_markets(
    spark, sample_dir, out, capsys
):
    assert main(["index", "--input", sample_dir, "--output", out]) == PARTIAL
    assert f"{out}/readings" in capsys.readouterr().out
    readings = read_output_rows(
        spark, f"{out}/readings", "market_id BIGINT, date_text STRING"
    )
    assert {f"{market_id}.json" for market_id, _ in readings} == {
        file.name for file in Path(out, "index").iterdir()
    }


def test_run_executes_report_by_name(spark, awkward_dir, out):
    assert (
        main(["run", "panel_readiness", "--input", awkward_dir, "--output", out])
        == SUCCESS
    )
    statuses = {
        status
        for (status,) in read_output_rows(
            spark, f"{out}/panel_readiness", "status STRING"
        )
    }
    assert statuses == {"ready", "constant", "too_short", "missing_feature", "no_data"}


def test_follow_streams_files_from_inbox(spark, tmp_path, out):
    write_tables(
        tmp_path / "observations",
        observations=[(1, "REPO", day(0), 2.0, make_timestamp(0))],
    )
    assert (
        main(
            [
                "follow",
                "maintain_revisions",
                "--inbox",
                str(tmp_path),
                "--input",
                str(tmp_path),
                "--output",
                out,
            ]
        )
        == SUCCESS
    )
    assert read_output_rows(spark, f"{out}/revisions", "obs_value DOUBLE") == [(2.0,)]


def test_missing_input_or_api_key_returns_failure(
    awkward_dir, tmp_path, out, monkeypatch
):
    assert main(["snapshot", "--input", str(tmp_path), "--output", out]) == FAILURE
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    url_args = [
        "--series-url",
        "https://series.invalid",
        "--news-url",
        "https://news.invalid",
    ]
    assert (
        main(
            [
                "fetch",
                "--input",
                awkward_dir,
                "--output",
                out,
                *url_args,
                "--started-at",
                "2024-01-01",
            ]
        )
        == FAILURE
    )
