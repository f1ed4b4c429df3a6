"""Helpers for running SQL in DuckDB and comparing results row by row."""

from datetime import UTC, datetime
from math import isclose

import duckdb
from pyspark.sql import DataFrame

from scoreloom.schema import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [
            _to_utc(dict(zip(result.columns, row, strict=True)))
            for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [_to_utc(row) for row in df.toArrow().to_pylist()]


def _to_utc(row: dict) -> dict:
    timestamps = {
        column: value for column, value in row.items() if isinstance(value, datetime)
    }
    return row | {
        c: t.replace(tzinfo=t.tzinfo or UTC).astimezone(UTC)
        for c, t in timestamps.items()
    }


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that the rows match within a float tolerance, ignoring order unless `ordered`."""
    actual, expected = (
        collect_rows(s) if isinstance(s, DataFrame) else s for s in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in expected_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    values = [row[column] for column in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [value for value in values if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
