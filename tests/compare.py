"""Helpers for comparing results regardless of row order."""

import math

import duckdb

from tastetrail.sources.store import SCHEMAS

DUCKDB_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(result, expected, tolerance=1e-8):
    """Assert that a DataFrame or list of rows contains exactly the expected rows, in any order."""
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_sql(query, store):
    """Run a DuckDB query against a store and return its rows and ``(column name, Spark type)`` pairs."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{store}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return result.fetchall(), list(zip(result.columns, types))


def assert_matches_sql(df, query, store):
    rows, columns = run_sql(query, store)
    assert df.dtypes == columns, (df.dtypes, columns)
    assert_rows_equal(df, rows)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
