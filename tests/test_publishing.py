"""Tests for the snapshot and index jobs: documents, failure reports, crash recovery and idempotency."""

from __future__ import annotations

import json
import re
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from tests.awkward import SERIES_CATALOG
from tests.brute_force import compute_reference_index
from tests.support import (
    assert_rows_equal,
    body,
    day,
    make_df,
    make_timestamp,
    rows,
    read_output_rows,
    write_tables,
)
from tidegauge.operators.payloads import decode_records
from tidegauge.operators.tone import daily_economic_tone
from tidegauge.plans.index_export import (
    catalog_basket_index,
    export_store,
    publish_index,
)
from tidegauge.plans.serving import publish_runs, serving_folder_publish
from tidegauge.plans.snapshots import FAILURES_SCHEMA, publish_snapshots, snapshot_store
from tidegauge.sinks import folders
from tidegauge.sinks.outcome import FAILURE, PARTIAL, SUCCESS

SNAPSHOT_SERIES = ["TREASURY", "REPO", "ASSETS"]
INDEX_SERIES = ["SPREAD", "REPO", "ASSETS", "CLAIMS"]


def make_responses(run_id: int, series_codes: list[str], days: int = 1) -> list[tuple]:
    payloads = [
        body(
            *[(day(offset), str(run_id + offset ** (i + 1))) for offset in range(days)]
        )
        for i in range(len(series_codes))
    ]
    return [
        (run_id, code, make_timestamp(run_id), 200, payload, None)
        for code, payload in zip(series_codes, payloads)
    ]


def corrupt_responses(responses: list[tuple]) -> list[tuple]:
    """Replace each response body with a synthetic malformed one to detect a job that reparses it."""
    return [(*response[:4], "<html>", None) for response in responses]


def make_news_rows(market_ids) -> list[tuple]:
    return [
        (
            market_id,
            market_id,
            make_timestamp(0),
            make_timestamp(0),
            None,
            "ECON_A",
            1.5,
            2,
        )
        for market_id in market_ids
    ]


def get_file_mtimes(out: str) -> dict[str, int]:
    """Return the modification time of each published file, keyed by relative path."""
    files = [
        file for job in ("snapshot", "index") for file in Path(out).glob(f"{job}/*")
    ]
    return {str(file.relative_to(out)): file.stat().st_mtime_ns for file in files}


def documents(store) -> dict[int, str]:
    return dict(rows(store.read().select("market_id", "document")))


def test_snapshots_are_published_atomically(spark, tmp_path, out, stop_at_write):
    runs = [
        (1, 7, "snapshot", make_timestamp(1, seconds=1.5)),
        (2, 8, "snapshot", make_timestamp(1)),
    ]
    responses = make_responses(1, SNAPSHOT_SERIES) + make_responses(2, SNAPSHOT_SERIES)

    def publish():
        data_dir = write_tables(
            tmp_path / f"in{len(runs)}",
            series_catalog=SERIES_CATALOG,
            fetch_runs=runs,
            responses=responses,
        )
        return publish_snapshots(spark, data_dir, out, "a provider")

    store = snapshot_store(spark, out)
    assert publish().exit_code() == SUCCESS
    initial_docs = documents(store)
    snapshot_path = Path(out, "snapshot/7.json")
    expected_points = [{"d": "2024-01-01", "v": 1.0}]
    snapshot = json.loads(snapshot_path.read_text())
    assert snapshot.keys() == {"meta", "data"}
    assert snapshot["meta"] == {
        "updated": "2024-01-02 00:00:01 UTC",
        "source": "a provider",
    }
    assert list(snapshot["data"].items()) == [
        ("bank_assets", expected_points),
        ("reverse_repo", expected_points),
        ('treasury "account"', expected_points),
    ]

    runs += [
        (3, 7, "snapshot", make_timestamp(2)),
        (4, 8, "snapshot", make_timestamp(2)),
    ]
    # The API key is a dummy value.
    rate_limited_response = (
        3,
        "REPO",
        make_timestamp(2),
        429,
        "Too many for api_key=made-up&x=1",
        "GET /?api_key=made-up failed",
    )
    responses += [
        *make_responses(3, ["ASSETS"]),
        rate_limited_response,
        *make_responses(4, SNAPSHOT_SERIES),
    ]
    with stop_at_write("failed_series"):
        publish()
    assert documents(store) == initial_docs
    with stop_at_write("snapshot_listing"):
        publish()
    mtimes_before = get_file_mtimes(out)

    assert publish().exit_code() == PARTIAL
    updated_docs = documents(store)
    assert updated_docs[7] == initial_docs[7]
    assert json.loads(updated_docs[8])["data"]["bank_assets"][0]["v"] == 4.0
    expected_failures = [
        (
            3,
            7,
            "REPO",
            "http_error",
            429,
            "Too many for api_key=***&x=1",
            "GET /?api_key=*** failed",
        ),
        (3, 7, "TREASURY", "missing", None, None, None),
    ]
    assert (
        read_output_rows(spark, f"{out}/failed_series", FAILURES_SCHEMA)
        == expected_failures
    )

    responses = corrupt_responses(responses)
    assert publish().exit_code() == PARTIAL
    assert (
        read_output_rows(spark, f"{out}/failed_series", FAILURES_SCHEMA)
        == expected_failures
    )
    assert get_file_mtimes(out) == mtimes_before


def test_snapshot_job_fails_without_complete_run(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        series_catalog=SERIES_CATALOG,
        fetch_runs=[(1, 7, "snapshot", make_timestamp(1))],
        responses=[],
    )
    assert publish_snapshots(spark, data_dir, out).exit_code() == FAILURE
    assert documents(snapshot_store(spark, out)) == {}


def test_new_export_replaces_previous_unless_market_fails(
    spark, tmp_path, out, stop_at_write
):
    runs = [(1, 7, "index", make_timestamp(9)), (2, 8, "index", make_timestamp(9))]
    responses = make_responses(1, INDEX_SERIES, days=3) + make_responses(
        2, INDEX_SERIES, days=3
    )
    news = make_news_rows([7, 8, 9])

    def publish():
        return publish_index(
            spark,
            write_tables(
                tmp_path / f"in{len(runs)}",
                fetch_runs=runs,
                responses=responses,
                news=news,
            ),
            out,
        )

    store = export_store(spark, out)
    assert publish().exit_code() == SUCCESS
    initial_docs = documents(store)
    records = json.loads(initial_docs[7])
    assert [list(record) for record in records] == [["date", "score", "pc1", "pc2"]] * 3
    assert [record["date"] for record in records] == [
        1704067200000,
        1704153600000,
        1704240000000,
    ]
    assert len(re.findall(r":-?\d+\.\d{10}[,}]", initial_docs[7])) == 9

    runs += [
        (3, 7, "index", make_timestamp(10)),
        (4, 8, "index", make_timestamp(10)),
        (5, 9, "index", make_timestamp(10)),
        (6, 10, "index", make_timestamp(10)),
    ]
    responses += [
        *make_responses(3, ["SPREAD", "REPO"], days=4),
        (3, "ASSETS", make_timestamp(3), 200, body(("soon", "1")), None),
    ]
    responses += (
        make_responses(4, INDEX_SERIES, days=4)
        + make_responses(5, INDEX_SERIES)
        + make_responses(6, INDEX_SERIES, days=4)
    )
    with stop_at_write("index_listing"):
        publish()
    mtimes_before = get_file_mtimes(out)

    outcome = publish()
    assert outcome.exit_code() == PARTIAL
    assert rows(outcome.failed) == [
        (7, 3, "ASSETS: invalid_date; CLAIMS: missing"),
        (9, 5, "fewer than two complete dates"),
        (10, 6, "TONE: no_values"),
    ]
    updated_docs = documents(store)
    assert updated_docs[7] == initial_docs[7]
    assert len(json.loads(updated_docs[8])) == 4
    assert rows(store.listing.read().select("market_id", "last_date", "score")) == [
        (7, day(2), 100.0),
        (8, day(3), 100.0),
    ]

    responses = corrupt_responses(responses)
    assert rows(publish().failed) == rows(outcome.failed)
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize("n_markets", [3, 1500])
def test_publishes_json_files_at_fixed_paths_for_every_market(
    spark, tmp_path, out, n_markets
):
    market_ids = range(n_markets)
    jobs = [("snapshot", SNAPSHOT_SERIES), ("index", INDEX_SERIES)]
    runs = [
        (2 * market_id + i, market_id, job, make_timestamp(9))
        for market_id in market_ids
        for i, (job, _) in enumerate(jobs)
    ]
    responses = [
        response
        for run_id, *_ in runs
        for response in make_responses(run_id, jobs[run_id % 2][1], days=3)
    ]
    tables = {
        "series_catalog": SERIES_CATALOG,
        "fetch_runs": runs,
        "responses": responses,
        "news": make_news_rows(market_ids),
    }
    assert (
        publish_runs(spark, write_tables(tmp_path, **tables), out).exit_code()
        == SUCCESS
    )
    assert get_file_mtimes(out).keys() == {
        f"{job}/{market_id}.json" for market_id in market_ids for job, _ in jobs
    }
    with (
        open(f"{out}/snapshot/2.json") as snapshot_file,
        open(f"{out}/index/2.json") as export_file,
    ):
        assert [
            point["v"] for point in json.load(snapshot_file)["data"]["reverse_repo"]
        ] == [4, 5, 8]
        assert json.load(export_file)[-1]["score"] == 100


def test_news_is_aggregated_once_across_increments(spark, tmp_path, out):
    runs = [
        (run_id, run_id, "index", make_timestamp(8 + run_id)) for run_id in (1, 2, 3)
    ]
    responses = [
        response
        for run_id in (1, 2, 3)
        for response in make_responses(run_id, INDEX_SERIES, days=2 + run_id)
    ]
    tables = {
        "series_catalog": SERIES_CATALOG,
        "fetch_runs": runs,
        "responses": responses,
        "news": make_news_rows([1, 2, 3]),
    }
    with patch(
        "tidegauge.plans.index_export.daily_economic_tone", wraps=daily_economic_tone
    ) as daily_tone_spy:
        files_df = serving_folder_publish(
            spark, write_tables(tmp_path, **tables), out, increments=2
        )
    assert rows(files_df) == [
        (run_id, "index", f"index/{run_id}.json", run_id, 2 + run_id)
        for run_id in (1, 2, 3)
    ]
    assert len(list(Path(out, "index_verdicts").iterdir())) == 2
    assert daily_tone_spy.call_count == 1


def test_bodies_are_decoded_once_and_tone_is_materialized_once_per_market(
    spark, tmp_path, out
):
    runs = [
        (
            run_id,
            7,
            "index" if run_id < 3 else "snapshot",
            make_timestamp(50 + run_id % 2),
        )
        for run_id in (1, 2, 3, 4)
    ]
    responses = [
        row
        for run_id, *_ in runs
        for row in make_responses(
            run_id, INDEX_SERIES if run_id < 3 else SNAPSHOT_SERIES, days=3
        )
    ]
    news = [
        (i, 7, make_timestamp(i), make_timestamp(i), None, "ECON_A", 1.5, 2)
        for i in range(40)
    ]
    data_dir = write_tables(
        tmp_path,
        series_catalog=SERIES_CATALOG,
        fetch_runs=runs,
        responses=responses,
        news=news,
    )
    materialize, row_counts = folders._stored_in, []

    def materialize_and_count(*args):
        materialized_df = materialize(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    with (
        patch(
            "tidegauge.operators.payloads.decode_records", wraps=decode_records
        ) as decode_spy,
        patch.object(folders, "_stored_in", materialize_and_count),
    ):
        files_df = serving_folder_publish(spark, data_dir, out)
    assert rows(files_df) == [
        (7, "index", "index/7.json", 1, 40),
        (7, "snapshot", "snapshot/7.json", 3, 9),
    ]
    # Each of the two increments contains one run of each job.
    assert decode_spy.call_count == len(runs)
    assert max(row_counts) == len(INDEX_SERIES)


def test_late_series_completes_snapshot_despite_duplicate_and_empty_responses(
    spark, tmp_path, out
):
    runs = [
        (1, 7, "snapshot", make_timestamp(1)),
        (2, 8, "snapshot", make_timestamp(1)),
        (3, 9, "snapshot", make_timestamp(1)),
    ]
    invalid_responses = [
        (1, None, make_timestamp(1), 200, body(), None),
        (3, "REPO", make_timestamp(1), 200, None, None),
    ]
    early_responses = (
        invalid_responses + 2 * make_responses(1, SNAPSHOT_SERIES, days=2)[:2]
    )
    all_responses = (
        early_responses
        + make_responses(1, SNAPSHOT_SERIES, days=2)
        + 2 * make_responses(2, SNAPSHOT_SERIES)
    )
    for name, responses, expected_exit_code in [
        ("early", early_responses, FAILURE),
        ("late", all_responses, PARTIAL),
    ]:
        data_dir = write_tables(
            tmp_path / name,
            series_catalog=SERIES_CATALOG,
            fetch_runs=runs,
            responses=responses,
        )
        assert publish_snapshots(spark, data_dir, out).exit_code() == expected_exit_code
    listing_df = snapshot_store(spark, out).listing.read()
    assert rows(listing_df.select("market_id", "run_id", "n_points")) == [
        (7, 1, 6),
        (8, 2, 3),
    ]


def test_basket_index_uses_series_listed_in_catalog(spark, tmp_path, out):
    series_codes = ["DGS 10", "TONE", "it's.`odd`"]
    catalog = [
        (code, code, "d", 5, 1 if i == 1 else None, i)
        for i, code in enumerate(series_codes)
    ]
    runs = [
        (1, 7, "index", make_timestamp(9)),
        (2, 7, "snapshot", make_timestamp(9)),
        (3, 8, "index", make_timestamp(9)),
    ]
    runs += [(4, 8, "snapshot", make_timestamp(9))]
    constant_response = (
        4,
        "TONE",
        make_timestamp(9),
        200,
        body((day(0), "1"), (day(1), "1")),
        None,
    )
    responses = [
        *make_responses(1, series_codes, days=4),
        *make_responses(2, ["TONE"], days=2),
        *make_responses(3, series_codes[1:], days=4),
        constant_response,
    ]
    data_dir = write_tables(
        tmp_path, series_catalog=catalog, fetch_runs=runs, responses=responses
    )
    base_features = np.arange(4.0)[:, None] ** [1, 2, 3]

    def build_expected_rows(features: np.ndarray) -> list[tuple]:
        return [
            (7, "index", day(offset), *row)
            for offset, row in enumerate(
                compute_reference_index(features)[:, [0, 1, 3]]
            )
        ]

    single_series_rows = [
        (7, "snapshot", day(0), -1.0, 0.0, 0.0),
        (7, "snapshot", day(1), 1.0, 0.0, 100.0),
    ]
    assert_rows_equal(
        catalog_basket_index(spark, data_dir, out),
        build_expected_rows(base_features) + single_series_rows,
    )
    omissions = read_output_rows(
        spark, f"{out}/basket_omissions", "market_id BIGINT, job STRING, reason STRING"
    )
    assert omissions == [
        (8, "index", "DGS 10: missing"),
        (8, "snapshot", "nothing varies"),
    ]

    tone_df = make_df(
        spark,
        "market_id BIGINT, news_date DATE, tone DOUBLE",
        [(7, day(0), 2.0), (7, day(2), -1.0)],
    )
    index_with_tone_df = catalog_basket_index(
        spark, data_dir, out, daily_tone=tone_df
    ).filter("job = 'index'")
    assert_rows_equal(
        index_with_tone_df,
        build_expected_rows(np.column_stack([base_features, [2, 2, -1, -1]])),
    )
