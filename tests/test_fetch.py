"""Offline tests for the fetch jobs. The API key and URLs are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.response
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import SERIES_CATALOG
from tests.support import (
    assert_rows_equal,
    day,
    run_duckdb_query,
    make_df,
    make_timestamp,
    rows,
    write_tables,
)
from tidegauge.cli import main
from tidegauge.plans.fetch import (
    fetch_and_store_responses,
    live_provider_fetch,
    series_fetch,
)
from tidegauge.plans.fetch_sql import SERIES_FETCH
from tidegauge.plans.news_ingest import news_tone_ingest
from tidegauge.plans.snapshots import snapshot_run_log
from tidegauge.sinks.outcome import PARTIAL, SUCCESS
from tidegauge.sources.providers import http_provider, recorded_provider, with_api_key
from tidegauge.sources.tables import SCHEMAS

FAKE_API_KEY = "made-up-secret"


def make_fake_opener(request_log: Path):
    """Return a fake URL opener that logs every request. Market 2 gets HTTP 429 and market 3 times out."""

    def opener(request, timeout):
        url = request.full_url
        with request_log.open("a") as log_file:
            log_file.write(f"{url} {timeout}\n")
        if "/2/" in url:
            raise urllib.error.HTTPError(
                url,
                429,
                "slow down",
                {},
                io.BytesIO(json.dumps({"refused": url}).encode()),
            )
        if "/3/" in url:
            raise TimeoutError(f"no answer from {url} in time")
        series_json = '{"observations": [{"date": "2024-01-01", "value": "1"}, {"date": "2024-01-02", "value": "3"}]}'
        payload = (
            "date,themes,tone,volume\n2024-01-01,ECON_A,2,1"
            if url.endswith(".csv")
            else series_json
        )
        return urllib.response.addinfourl(io.BytesIO(payload.encode()), {}, url, 200)

    return opener


@pytest.mark.parametrize("key", [None, "", " "])
def test_fetch_fails_fast_without_api_key(spark, awkward_dir, out, key):
    with pytest.raises(ValueError, match="API key"):
        series_fetch(spark, awkward_dir, out, api_key=key)
    assert not Path(out).exists()


def test_api_key_is_not_exposed_in_query_plan(spark, capsys):
    with_api_key(http_provider(), FAKE_API_KEY)(
        make_df(spark, "url STRING", [("https://provider.invalid/?a=1",)])
    ).explain(True)
    assert FAKE_API_KEY not in capsys.readouterr().out


def test_restart_stores_each_response_exactly_once(
    spark, awkward_dir, out, stop_at_write
):
    with stop_at_write("responses", nth=2):
        series_fetch(spark, awkward_dir, out, requests_per_commit=50)
    assert_rows_equal(
        series_fetch(spark, awkward_dir, out),
        run_duckdb_query(awkward_dir, SERIES_FETCH),
    )


def test_requests_are_batched_by_market_range(spark, out):
    requests_df = spark.range(90).selectExpr(
        "xxhash64(id) AS run_id", "id AS market_id", "'A' AS series"
    )
    batches = []

    def provider(batch_df):
        batches.append(
            [market_id for (market_id,) in rows(batch_df.select("market_id"))]
        )
        return recorded_provider(make_df(spark, SCHEMAS["responses"], []))(batch_df)

    assert (
        fetch_and_store_responses(
            requests_df, ["run_id", "series"], provider, out, 30
        ).count()
        == 90
    )
    assert batches == [list(range(start, start + 30)) for start in (0, 30, 60)]


def test_live_fetch_with_provider_series_codes_feeds_downstream_jobs(
    spark, tmp_path, out
):
    catalog = [(f"X{code}", *rest) for code, *rest in SERIES_CATALOG]
    data_dir = write_tables(
        tmp_path,
        series_catalog=catalog,
        markets=[(market_id, "M", None, None, None) for market_id in (1, 2, 3)],
    )
    request_log = tmp_path / "journal"

    def run_fetch():
        series_url = "https://series.invalid/{market_id}/data"
        news_url = "https://news.invalid/{market_id}/{file_date}.csv"
        provider = http_provider(opener=make_fake_opener(request_log))
        return live_provider_fetch(
            spark,
            data_dir,
            out,
            series_url,
            news_url,
            FAKE_API_KEY,
            make_timestamp(1),
            2,
            provider=provider,
        )

    assert rows(run_fetch().groupBy("market_id", "http_status").count()) == [
        (1, 200, 9),
        (2, 429, 9),
        (3, None, 9),
    ]
    assert run_fetch().count() == 27
    requests = request_log.read_text().splitlines()
    assert len(requests) == len(set(requests)) == 27
    url_prefix = "https://series.invalid/1/data?series_id=XASSETS&file_type=json&observation_start="
    assert f"{url_prefix}2023-01-02&frequency=w&api_key={FAKE_API_KEY} 60" in requests
    assert f"{url_prefix}2014-01-01&api_key={FAKE_API_KEY} 60" in requests
    assert "https://news.invalid/1/2024-01-01.csv 60" in requests
    assert all(
        FAKE_API_KEY not in str(pq.read_table(file).to_pylist())
        for file in Path(out).rglob("part-*.parquet")
    )

    assert rows(snapshot_run_log(spark, out).select("market_id", "published")) == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert rows(news_tone_ingest(spark, out, out)) == [(1, day(0), 2, 2, 2.0)]

    assert main(["news", "--input", out, "--output", out]) == SUCCESS
    assert main(["index", "--input", out, "--output", out, "--tone", out]) == PARTIAL
    assert [
        record["score"] for record in json.loads(Path(out, "index/1.json").read_text())
    ] == [0, 100]
