"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from swipelake.sources.archive import FEED_SCHEMAS, feed_path


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples, normalizing timestamps to timezone-aware UTC datetimes."""
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in frame.toArrow().columns
            )
        )
    )


def collect_dicts(frame: DataFrame) -> list[dict]:
    return [dict(zip(frame.columns, row)) for row in collect_rows(frame)]


def plan_of(frame: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def run_sql(archive: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the archive's feeds and return the column names and rows."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = feed_path(archive, feed)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {feed} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return result.columns, [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def run_sql_as_dicts(archive: str, sql: str) -> list[dict]:
    columns, rows = run_sql(archive, sql)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(frame: DataFrame, archive: str, sql: str) -> None:
    columns, expected = run_sql(archive, sql)
    assert frame.columns == list(columns)
    assert_same_rows(frame, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}; {len(actual_rows)} rows against {len(expected_rows)} expected"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
