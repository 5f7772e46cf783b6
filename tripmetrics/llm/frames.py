"""The DataFrame steps that the corpus operators share.

Python sees rows in blocks of about a megabyte, so a worker's memory follows the longest single
text and not the size of a partition. No text is ever cut.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tripmetrics.llm.arrays import run_offsets

BLOCK_BYTES = 2**20

Columns = Mapping[str, Any]
BlockTask = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def per_block(function: Callable[..., Columns], *arguments: Any) -> BlockTask:
    """A task that treats each block on its own, as ``function(block, *arguments)``."""
    return lambda blocks: (function(block, *arguments) for block in blocks)


def map_blocks(
    rows: DataFrame, task: BlockTask, columns: str | StructType
) -> DataFrame:
    """Turn blocks of rows into any number of rows with these columns."""
    fields = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in task(_split_into_blocks(batches)):
            yield pa.RecordBatch.from_pydict(result, schema)

    return rows.mapInArrow(run, fields)


def with_computed_columns(
    rows: DataFrame, task: BlockTask, columns: str, **inputs: Column
) -> DataFrame:
    """Add the columns that a task computes, row for row, from the named ``inputs``.

    They replace columns of the same names. All other columns stay in the JVM, as they are.
    """
    fields = StructType.fromDDL(columns)
    schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in task(
            _split_into_blocks(map(pa.RecordBatch.from_struct_array, batches))
        ):
            yield pa.RecordBatch.from_pydict(result, schema).to_struct_array()

    given = struct(*(value.alias(name) for name, value in inputs.items()))
    return rows.drop(*fields.names).select(
        "*", inline(array(arrow_udf(run, fields)(given)))
    )


def left_join_null_safe(rows: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Left-join a table by expressions over ``rows``, with null equal to null.

    The table's other columns replace those of the same names, and nothing else can clash.
    """
    hidden = {name: temp_column_name(name) for name in keys}
    added = [name for name in table.columns if name not in keys]
    matches = [key.eqNullSafe(col(hidden[name])) for name, key in keys.items()]
    joined = rows.drop(*added).join(table.withColumnsRenamed(hidden), matches, "left")
    return joined.drop(*hidden.values())


def temp_column_name(stem: str) -> str:
    """A name for a helper column that none of the caller's columns has."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def text_column() -> Column:
    """A document's text. A column that holds nothing but nulls may have been stored untyped."""
    return col("text").cast("string")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id."""
    texts = docs.select(col("doc_id").cast("long"), text_column())
    return texts.where(col("doc_id").isNotNull())


def deterministic_uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that looks random but depends only on the keys, so that retries agree."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def bounded_sample(rows: DataFrame, max_rows: int, ticket: Column) -> DataFrame:
    """The ``max_rows`` rows with the lowest ``uniform`` tickets, in that order.

    A filter comes first, so that tasks pass on little more than the sample, however many they are.
    """
    share = (1.2 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(ticket < share).orderBy(ticket).limit(max_rows)


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(map(_bytes_per_row, batch.columns))
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // BLOCK_BYTES)):
            yield batch.slice(start, end - start)


def _bytes_per_row(column: pa.Array) -> np.ndarray:
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    return np.full(len(column), 8)
