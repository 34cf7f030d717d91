"""Build data provider requests and fetch their responses over HTTP or from a recording.

A *provider* takes a DataFrame of requests with a ``url`` and adds the columns of ``RESPONSE_SCHEMA``.
A failed request produces a regular response row and never aborts the remaining requests.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.text import redact_api_key
from tidegauge.operators.payloads import RESPONSE_KEY, deduplicate_responses
from tidegauge.operators.planning import broadcast_if_small
from tidegauge.settings import INDEX_DAYS, MARKET_KEY, RUN_ORDER, SNAPSHOT_DAYS

RESPONSE_SCHEMA = (
    "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING, error_text STRING"
)
TIMEOUT_SECONDS = 60

Provider = Callable[[DataFrame], DataFrame]


def render_url_template(template: str, *columns: str) -> Column:
    """Build a URL by replacing each ``{name}`` placeholder with the value of the matching column."""
    url = F.lit(template)
    for name in columns:
        url = F.replace(url, F.lit(f"{{{name}}}"), F.col(name).cast("string"))
    return url


def get_latest_runs(runs_df: DataFrame) -> DataFrame:
    """Return the ``started_at`` and ``run_id`` of each market's latest run."""
    return (
        runs_df.groupBy(*MARKET_KEY)
        .agg(F.max(F.struct(*RUN_ORDER)).alias("run"))
        .select(*MARKET_KEY, "run.*")
    )


def get_requested_series(runs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per run and series its job requests, with ``position``, ``alias_name`` and ``frequency``."""
    job_series_df = catalog_df.selectExpr(
        "series",
        "alias_name",
        "frequency",
        "stack(2, 'snapshot', snapshot_pos, 'index', index_pos) AS (job, position)",
    )
    return runs_df.join(
        broadcast_if_small(job_series_df.filter("position IS NOT NULL")), "job"
    )


def build_series_requests(
    runs_df: DataFrame, catalog_df: DataFrame, endpoint: str
) -> DataFrame:
    """Build the requests for the given runs, each with a ``url`` that does not yet include the API key.

    ``{market_id}`` in ``endpoint`` is replaced with the run's market. Only index runs specify a frequency.
    """
    requests_df = get_requested_series(runs_df, catalog_df).selectExpr(
        "run_id",
        "market_id",
        "series",
        f"date_sub(date(started_at), if(job = 'snapshot', {SNAPSHOT_DAYS}, {INDEX_DAYS})) AS observation_start",
        "if(job = 'index', frequency, NULL) AS frequency",
    )
    query_params = {
        "series_id": F.url_encode("series"),
        "file_type": F.lit("json"),
        "observation_start": requests_df["observation_start"].cast("string"),
        "frequency": F.url_encode("frequency"),
    }
    query_string = F.concat_ws(
        "&",
        *[F.concat(F.lit(f"{name}="), value) for name, value in query_params.items()],
    )
    base_url = render_url_template(
        endpoint + ("&" if "?" in endpoint else "?"), "market_id"
    )
    return requests_df.withColumn("url", F.concat(base_url, query_string))


def with_api_key(provider: Provider, api_key: str | None) -> Provider:
    """Wrap a provider to add ``api_key`` to requests and redact it from responses. Raise if the key is empty.

    The key is appended in a UDF because a literal would be exposed in query plans and event logs.
    """
    if not api_key or not api_key.strip():
        raise ValueError("the series provider needs an API key")
    api_key_param = urllib.parse.urlencode({"api_key": api_key})

    @F.arrow_udf("STRING")
    def append_api_key(url: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(url, api_key_param, "&")

    def fetch(requests_df: DataFrame) -> DataFrame:
        responses_df = provider(requests_df.withColumn("url", append_api_key("url")))
        return responses_df.withColumns(
            {name: redact_api_key(name) for name in ("url", "error_text")}
        )

    return fetch


def recorded_provider(responses_df: DataFrame) -> Provider:
    """Return a provider that replays stored responses. Unmatched requests get null response columns."""
    recorded_df = deduplicate_responses(responses_df).select(
        *RESPONSE_KEY, "fetched_at", "http_status", "body", "error_text"
    )
    return lambda requests_df: requests_df.join(recorded_df, RESPONSE_KEY, "left")


def _redact_api_key(message: str, url: str) -> str:
    """Redact the API key in ``url`` from ``message``, since a provider's error response may echo it."""
    for key in urllib.parse.parse_qs(url.partition("?")[2]).get("api_key", []):
        message = message.replace(urllib.parse.quote_plus(key), "***").replace(
            key, "***"
        )
    return message


def _download(url: str, opener: Callable, timeout: float) -> dict:
    try:
        try:
            response = opener(
                urllib.request.Request(url, headers={"User-Agent": "tidegauge"}),
                timeout=timeout,
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            return {
                "http_status": response.status,
                "body": _redact_api_key(body, url) if response.status >= 300 else body,
            }
    except (OSError, ValueError, http.client.HTTPException) as exc:
        return {"error_text": _redact_api_key(f"{type(exc).__name__}: {exc}", url)}


def http_provider(
    connections: int = 4,
    timeout: float = TIMEOUT_SECONDS,
    opener: Callable = urllib.request.urlopen,
) -> Provider:
    """Return a provider that fetches over HTTP in ``connections`` tasks, each sending one request at a time."""
    response_schema = pa.schema(
        {
            "fetched_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "body": pa.string(),
            "error_text": pa.string(),
        }
    )

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                response = {
                    **_download(url, opener, timeout),
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                }
                response_batch = pa.RecordBatch.from_pylist([response], response_schema)
                yield pa.record_batch(
                    [*batch.slice(row_index, 1).columns, *response_batch.columns],
                    [*batch.schema.names, *response_schema.names],
                )

    def fetch(requests_df: DataFrame) -> DataFrame:
        return requests_df.repartition(connections).mapInArrow(
            download_batches, f"{requests_df.schema.toDDL()}, {RESPONSE_SCHEMA}"
        )

    return fetch
