"""Helpers for order-insensitive DataFrame comparison and running reference SQL against a warehouse directory."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a sorted list of tuples."""
    return _sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert dict(zip(df.columns, actual_row)) == dict(
                zip(df.columns, map(_approx_if_float, expected_row))
            )


def run_sql(sql: str, warehouse_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as conn:
        for table_path in Path(warehouse_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        result = conn.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(duckdb_type, duckdb_type)
            for duckdb_type in map(str, result.types)
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, warehouse_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, warehouse_dir)
    assert df.dtypes == expected_dtypes
    assert_rows(df, expected_rows)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
