"""Helpers for order-insensitive result comparison and running reference SQL on a data directory."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from dexloom import plain_sql

JSON_COLUMNS = {"published", "event_data", "record_value"}
SPARK_TYPES = {"varchar": "string", "integer": "int"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection.sql(sql)


def to_records(result: DataFrame | duckdb.DuckDBPyRelation) -> list[dict]:
    """Collect a result's rows as dictionaries, with timestamps in UTC."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    return table.to_pylist()


def _normalize_value(name: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if name in JSON_COLUMNS and value is not None:
        return json.loads(value)
    return value


def _normalize_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row) if name not in JSON_COLUMNS]
        non_floats = [str(value) for value in values if not isinstance(value, float)]
        return non_floats, [value for value in values if isinstance(value, float)]

    normalized = (
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in rows
    )
    return sorted(normalized, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring order, floating-point rounding and JSON formatting."""
    actual_rows, expected_rows = (
        _normalize_rows(to_records(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a result matches the named reference SQL query in columns, types and rows."""
    expected = run_sql(data_dir, plain_sql.statement(query_name))
    dtypes = (str(dtype).lower() for dtype in expected.types)
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert_same_rows(result, to_records(expected))
