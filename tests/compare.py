"""Helpers for comparing Spark results with DuckDB results over the same Parquet files."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from comptoir.model import TABLES


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(statement).fetchall()


def collect_tuples(result: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in result.collect()]


def collect_column(result: DataFrame, name: str) -> list:
    return [row[name] for row in result.collect()]


def plan_of(result: DataFrame) -> str:
    """Return the formatted ``explain`` plan without capturing stdout, which threads share."""
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(result._jdf.queryExecution(), "formatted")


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal ignoring order, with a rounding tolerance for floats."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_equals_sql(result: DataFrame, statement: str, data_dir) -> None:
    with connect(data_dir) as connection:
        cursor = connection.execute(statement)
        assert result.columns == [column[0] for column in cursor.description]
        assert_same_rows(collect_tuples(result), cursor.fetchall())
