"""Helpers for comparing a Spark result with a DuckDB reference query over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that schema and rows match the query's, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        expected_rows = expected.fetchall()
    assert_same_rows(result.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""

    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
