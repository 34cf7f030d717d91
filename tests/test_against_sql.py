"""Tests that every job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

import importlib
import pkgutil

import pyarrow as pa
import pytest

from tests.support import assert_rows_equal, run_duckdb_query
from tidegauge import plans, streaming


def _discover_jobs_with_sql() -> dict[str, tuple]:
    """Pair each SQL constant in module ``x_sql`` with the job in module ``x`` that has its lowercased name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                module = importlib.import_module(module_info.name.removesuffix("_sql"))
                for name, sql in vars(
                    importlib.import_module(module_info.name)
                ).items():
                    job = getattr(module, name.lower(), None)
                    if (
                        name.isupper()
                        and getattr(job, "__module__", None) == module.__name__
                    ):
                        jobs[job.__name__] = (job, sql)
    return jobs


JOBS = _discover_jobs_with_sql()


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert result.column_names == expected.column_names
    assert [dtype.id for dtype in result.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(expected) > 0
    assert_rows_equal(
        result,
        expected,
        tolerance=1e-6 if "z_spread" in sql or "corr(" in sql else 1e-9,
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, awkward_dir).toArrow(), awkward_dir, sql)


@pytest.mark.parametrize(
    "name", ["composite_index", "index_publish", "snapshot_publish", "news_tone_ingest"]
)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, sample_dir).toArrow(), sample_dir, sql)
