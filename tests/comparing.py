"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math

import duckdb

from leadhouse.definitions import expand_shared_tables
from leadhouse.sources.dataset import SOURCE_SCHEMAS

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir):
    """Return a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_sql(data_dir, sql):
    """Run a query, which may reference the shared CTEs, and return its rows."""
    return connect(data_dir).sql(expand_shared_tables(sql)).fetchall()


def _sort_key(row):
    """Sort by non-float values first so that rows with small floating-point differences still align."""
    exact = [None if isinstance(value, float) else value for value in row]
    return repr(exact), [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order. Either may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    """Assert that the result matches the query's column names, types and rows."""
    expected = connect(data_dir).sql(sql)
    types = [
        SPARK_TYPE_NAMES.get(name, name)
        for name in (str(dtype).lower() for dtype in expected.types)
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result, expected.fetchall())
