"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tidegauge.sinks.versioned import VersionedTable
from tidegauge.sources.tables import SCHEMAS

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=int(number))


def make_timestamp(days: float, **timedelta_kwargs: float) -> datetime:
    """Return midnight on 2024-01-01 offset by ``days`` and any other ``timedelta`` arguments."""
    return datetime(2024, 1, 1) + timedelta(days=days, **timedelta_kwargs)


def body(*records: tuple) -> str:
    """Build a provider's JSON response body with one observation per (date, value) pair."""
    return json.dumps(
        {"observations": [{"date": d and str(d), "value": v} for d, v in records]}
    )


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a flat Spark DDL schema."""
    column_types = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(column_types, record, strict=True)) for record in records],
        pa.schema(column_types),
    )


def make_df(spark, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a flat Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given input tables to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples, sorted by non-float columns first and float columns last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    records = [tuple(row) for row in result]
    float_indices = {
        i for row in records for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, str(value) if isinstance(value, (list, dict)) else value)

    return sorted(
        records,
        key=lambda row: [
            sort_key(row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ],
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, ignoring order."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def read_output_rows(spark, path: str, schema: str) -> list[tuple]:
    """Read the columns in ``schema`` from a job's output table as sorted tuples."""
    return rows(VersionedTable(spark, path, schema).read())
