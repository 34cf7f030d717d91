"""Command-line interface: ``python -m tidegauge <command> --input <folder> --output <folder>``.

The exit code is 0 on success and 1 on failure. The publishing jobs and the fetch job exit with 3
on partial success, when only some markets or requests succeeded.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidegauge import plans, streaming
from tidegauge.operators.index import format_reading
from tidegauge.plans.fetch import live_provider_fetch
from tidegauge.plans.index_export import get_catalog_series_codes, publish_index
from tidegauge.plans.news_ingest import ingest_deliveries, get_tone_table
from tidegauge.plans.scores import composite_index
from tidegauge.plans.serving import publish_runs
from tidegauge.plans.snapshots import DEFAULT_SOURCE, publish_snapshots
from tidegauge.session import build_session
from tidegauge.settings import FEATURES, MARKET_KEY
from tidegauge.sinks.outcome import FAILURE, SUCCESS, Outcome
from tidegauge.sinks.versioned import publish_table
from tidegauge.sources.news_files import read_delivery_folder
from tidegauge.sources.tables import read_table

API_KEY_ENV_VAR = "TIDEGAUGE_API_KEY"

_RUNNABLE_SIGNATURES = [
    ["spark", "data_dir"],
    ["spark", "inbox", "out_dir"],
    ["spark", "inbox", "out_dir", "data_dir"],
]

log = logging.getLogger("tidegauge")


def discover_jobs(return_type: str) -> dict[str, Callable]:
    """Find public jobs in ``plans`` and ``streaming`` that return ``return_type`` and need only a session and paths."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(job)
                required = [
                    key
                    for key, param in signature.parameters.items()
                    if param.default is param.empty
                ]
                is_public = job.__module__ == module_info.name and not name.startswith(
                    "_"
                )
                if (
                    is_public
                    and signature.return_annotation == return_type
                    and required in _RUNNABLE_SIGNATURES
                ):
                    jobs[name] = job
    return jobs


def _call_job(job: Callable, spark: SparkSession, input_dir: str, **kwargs):
    job_params = list(inspect.signature(job).parameters)[2:]
    return job(
        spark,
        input_dir,
        **{
            name: value
            for name, value in kwargs.items()
            if name in job_params and value
        },
    )


def _publish_report(report: DataFrame, path: str) -> None:
    print(
        f"{publish_table(report, path).count()} rows of {', '.join(report.columns)} are in {path}"
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    requests_df = live_provider_fetch(
        spark,
        args.input,
        args.output,
        args.series_url,
        args.news_url,
        os.environ.get(API_KEY_ENV_VAR),
        args.started_at,
        args.news_days,
        args.connections,
    )
    succeeded = requests_df["http_status"].eqNullSafe(200)
    return Outcome(
        requests_df.filter(succeeded), requests_df.filter(~succeeded)
    ).exit_code()


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> int:
    return publish_snapshots(spark, args.input, args.output, args.source).exit_code()


def _index(spark: SparkSession, args: argparse.Namespace) -> int:
    tone = get_tone_table(spark, args.tone).read() if args.tone else None
    series_codes = args.series or get_catalog_series_codes(
        read_table(spark, args.input, "series_catalog")
    )
    result = publish_index(
        spark, args.input, args.output, tone, series_codes, args.restate
    )
    readings = format_reading(
        result.published.withColumnRenamed("last_date", "obs_date"), MARKET_KEY
    )
    _publish_report(readings, f"{args.output}/readings")
    return result.exit_code()


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    return publish_runs(spark, args.input, args.output, args.source).exit_code()


def _news(spark: SparkSession, args: argparse.Namespace) -> int:
    deliveries = (
        read_delivery_folder(spark, args.input)
        if args.raw
        else read_table(spark, args.input, "news_files")
    )
    ingest_deliveries(deliveries, args.output)
    return SUCCESS


def _score(spark: SparkSession, args: argparse.Namespace) -> int:
    scores = composite_index(
        spark, args.input, args.output, args.as_of, args.features, args.keys
    )
    return FAILURE if scores.isEmpty() else SUCCESS


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    job = discover_jobs("VersionedTable")[args.name]
    _call_job(
        job,
        spark,
        args.inbox,
        out_dir=args.output,
        data_dir=args.input,
        as_of=args.as_of,
    )
    return SUCCESS


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    result = _call_job(
        discover_jobs("DataFrame")[args.name],
        spark,
        args.input,
        out_dir=args.output,
        as_of=args.as_of,
    )
    _publish_report(result, f"{args.output}/{args.name}")
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that this job writes to"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    fetch = add_command(
        "fetch",
        _fetch,
        f"download series and news files, with the key in {API_KEY_ENV_VAR}",
    )
    fetch.add_argument("--series-url", required=True, help="may hold {market_id}")
    fetch.add_argument(
        "--news-url", required=True, help="may hold {market_id} and {file_date}"
    )
    fetch.add_argument(
        "--started-at",
        required=True,
        type=datetime.fromisoformat,
        help="UTC; repeat it to resume",
    )
    fetch.add_argument("--news-days", type=int, default=1)
    fetch.add_argument("--connections", type=int, default=4)

    snapshot = add_command(
        "snapshot",
        _snapshot,
        "publish each market's snapshot, completely or not at all",
    )
    snapshot.add_argument(
        "--source",
        default=DEFAULT_SOURCE,
        help="the label in each snapshot's meta data",
    )

    index = add_command(
        "index", _index, "export each market's score history from responses and news"
    )
    index.add_argument(
        "--tone",
        help="output folder of the news job, to use in place of the input's news feed",
    )
    index.add_argument(
        "--series",
        nargs="+",
        help="the codes to score; by default the catalog's index list",
    )
    index.add_argument(
        "--restate",
        action="store_true",
        help="score runs again that were already judged",
    )

    publish = add_command(
        "publish",
        _publish,
        "keep each market's newest good snapshot and index at fixed paths",
    )
    publish.add_argument(
        "--source",
        default=DEFAULT_SOURCE,
        help="the label in each snapshot's meta data",
    )

    news = add_command(
        "news", _news, "update the daily tone table from delivered CSV files"
    )
    news.add_argument(
        "--raw",
        action="store_true",
        help="the input holds market_id=*/file_date=*/*.csv",
    )

    score = add_command("score", _score, "score the stored observations")
    score.add_argument("--as-of", required=True, type=date.fromisoformat)
    score.add_argument(
        "--features", nargs="+", default=list(FEATURES), help="series codes"
    )
    score.add_argument(
        "--keys",
        nargs="*",
        default=list(MARKET_KEY),
        help="columns that identify a panel",
    )

    follow = add_command(
        "follow", _follow, "bring a streamed table up to date with its inbox"
    )
    follow.add_argument("name", choices=sorted(discover_jobs("VersionedTable")))
    follow.add_argument(
        "--inbox",
        required=True,
        help="has a folder of Parquet files per streamed table",
    )
    follow.add_argument("--as-of", type=date.fromisoformat)

    run = add_command("run", _run, "run any job or report by name and store its result")
    run.add_argument(
        "name",
        choices=sorted(discover_jobs("DataFrame")),
        metavar="name",
        help="one of: %(choices)s",
    )
    run.add_argument("--as-of", type=date.fromisoformat)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    try:
        return args.handler(build_session(), args)
    except (AnalysisException, ValueError) as exc:
        log.error("%s failed: %s", args.command, exc)
        return FAILURE
    except Exception:
        log.exception("%s failed", args.command)
        return FAILURE
