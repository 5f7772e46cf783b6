"""Helpers for handling column arguments and exploding columns into rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    isnan,
    isnotnull,
    lit,
    sequence,
    struct,
)

ColumnLike = Column | str


def to_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def is_number(column: ColumnLike) -> Column:
    """Check that a value is neither null nor NaN.

    Spark orders NaN above every number, so ``x > 0`` alone does not filter it out.
    """
    return isnotnull(column) & ~isnan(column)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of the DDL ``element_type``.

    Uses JSON because ``lit`` would make one JVM call per element.
    """
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per record. Values can be column expressions or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def explode_range(count: int) -> Column:
    """Generate one row per integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0), lit(count - 1)))


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, with each one's key in ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
