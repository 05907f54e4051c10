"""Helpers for comparing DataFrames with expected rows, ignoring row order and allowing a float tolerance."""

from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        (tuple(map(_normalize_value, row)) for row in _to_tuples(table)), key=_sort_key
    )


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual = collect_rows(df)
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=tolerance, abs=tolerance)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(sql, data_dir):
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns and rows as the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
