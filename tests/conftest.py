"""Shared fixtures."""

from __future__ import annotations

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tidegauge.session import build_session
from tidegauge.sinks.versioned import VersionedTable


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to catch any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the generated data directory, at a scale factor large enough to include every kind of dirty row."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a context manager that interrupts a job's ``nth`` write to a table, just before the commit."""

    @contextmanager
    def inject_write_failure(table_name: str, nth: int = 1):
        original_write = VersionedTable._write
        write_counter = itertools.count(1)

        def failing_write(table, *args):
            original_write(table, *args)
            if Path(table.path).name == table_name and next(write_counter) == nth:
                (max(Path(table.path).iterdir()) / "_SUCCESS").unlink()
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedTable, "_write", failing_write)
            yield

    return inject_write_failure
