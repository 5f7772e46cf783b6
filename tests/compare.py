"""Helpers for comparing a DataFrame with the result of a reference SQL query on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(pattern)).create_view(table_path.stem)
    return connection


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that both inputs contain the same rows, comparing floats with a small tolerance."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert_same_rows(_iter_rows(actual), _iter_rows(expected), ordered)


def _column_names_and_types(table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _iter_rows(table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
