"""Helpers for running the DuckDB reference SQL and comparing results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from harvane.catalog import build_duckdb_sql
from harvane.schemas import TABLES


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def run_reference_sql(data_dir, query_name):
    return run_sql(data_dir, build_duckdb_sql(query_name))


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = _to_utc_table(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_result(actual, expected):
    actual = _to_utc_table(actual)
    expected = _to_utc_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _to_utc_table(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(value):
    if isinstance(value, float):
        value = float(f"{value:.6g}")
    return (value is not None, value)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    return a == b
