"""Helpers for comparing Spark results with DuckDB results or rows computed in Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar": "string",
    "varchar[]": "array<string>",
}


def connect(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in the warehouse."""
    conn = duckdb.connect()
    for path in Path(warehouse_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return conn


def assert_matches_sql(df: DataFrame, sql: str, warehouse_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with connect(warehouse_dir) as conn:
        expected = conn.sql(sql)
        duckdb_types = (str(column_type).lower() for column_type in expected.types)
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_rows(df, expected_rows)
    return len(expected_rows)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match ``expected`` in any order, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or _is_close(got, want), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (float, int)):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(got, (tuple, list)) and isinstance(want, (tuple, list)):
        return len(got) == len(want) and all(map(_is_close, got, want))
    return got == want
