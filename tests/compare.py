"""Helpers for comparing Spark results with each other and with DuckDB, as multisets of rows."""

import math
from collections.abc import Collection, Iterable

import duckdb
from pyspark.sql import DataFrame

from fleetpulse.queries.extract import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{extract_dir}/{name}.parquet").create_view(name)
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
):
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame,
    sql: str,
    extract_dir: str,
    ignored_columns: Collection[str] = (),
):
    """Assert that the result matches the DuckDB query's schema and rows, excluding `ignored_columns`."""
    with connect_duckdb(extract_dir) as connection:
        expected = connection.sql(sql)
        actual_df = result_df.drop(*ignored_columns)
        assert actual_df.dtypes == [
            (name, _SPARK_TYPES[str(data_type)])
            for name, data_type in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual_df, expected.fetchall())
