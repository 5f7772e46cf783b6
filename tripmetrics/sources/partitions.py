"""Partition-level reads and overwrites for plain partitioned Parquet tables.

Readers that ignore names with a leading underscore or dot, as Spark and Arrow do, see exactly the
table's rows. A partition is identified by its relative path, such as ``pickup_date=2024-01-01``.
Concurrent writes to a table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, concat, concat_ws, count, lit
from pyspark.sql.types import StructType

from tripmetrics.functions.columns import ColumnLike, to_column
from tripmetrics.session import settings
from tripmetrics.sources import files

# Spark's placeholder for a null partition value.
_NULL = "__HIVE_DEFAULT_PARTITION__"

# An empty table has no data files to infer a schema from, so the schema is kept in a sidecar file.
_COLUMNS = "_columns.ddl"

# After this many partitions, a task falls back to sorting its remaining rows, spilling if needed.
MAX_OPEN_FILES = 64

_WRITE_SETTINGS = {
    # File creation dominates the runtime of a small batch, so avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Write rows directly to their partition's file. Otherwise each task first buffers and sorts
    # all rows uncompressed, which takes many times the size of its input.
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
}


def build_partition_path(**values: ColumnLike) -> Column:
    """Build a partition path expression from date or integer partition column values."""
    segments = [
        concat(lit(f"{name}="), coalesce(to_column(value).cast("string"), lit(_NULL)))
        for name, value in values.items()
    ]
    return concat_ws("/", *segments)


def collect_partition_paths(rows: DataFrame, by: Sequence[str]) -> set[str]:
    """Collect the distinct partition paths of ``rows``. The date range bounds the result size."""
    return {
        name
        for (name,) in rows.select(*by)
        .distinct()
        .select(_build_row_partition_path(by))
        .collect()
    }


def repartition_for_write(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rebalance rows into few files per partition, splitting skewed partitions across tasks."""
    return rows.hint("rebalance", *by)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the table has been written to, even if only with an empty batch."""
    return files.exists(spark, files.join(path, _COLUMNS))


def read_partitions(
    spark: SparkSession, path: str, only: Iterable[str] | None = None
) -> DataFrame:
    """Read a whole table, or just the partitions in ``only`` without listing the others."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"nothing has been written to {path}")
    schema = _read_stored_schema(spark, path)
    requested_dirs = (
        [path] if only is None else [files.join(path, name) for name in sorted(only)]
    )
    existing_dirs = [
        directory for directory in requested_dirs if files.exists(spark, directory)
    ]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_dirs)
        .select(schema.names)
    )


def read_target_partitions(
    rows: DataFrame, path: str, only: Iterable[str]
) -> DataFrame:
    """Read the given partitions of the target table, after recovering any interrupted overwrite.

    If the table does not exist yet, return an empty DataFrame with the schema of ``rows``.
    """
    spark = rows.sparkSession
    recover_interrupted_overwrite(spark, path)
    return (
        read_partitions(spark, path, only)
        if table_exists(spark, path)
        else rows.filter("false")
    )


def write_table(rows: DataFrame, path: str, by: Sequence[str]) -> int:
    """Overwrite a whole table and return the number of rows written."""
    metrics = _write(rows, path, by, "overwrite", partitionOverwriteMode="static")
    _validate_schema(rows, path)
    return metrics["rows"]


def append_rows(rows: DataFrame, path: str, by: Sequence[str]) -> int:
    """Append to a table and return the number of rows written."""
    _validate_schema(rows, path)
    recover_interrupted_overwrite(rows.sparkSession, path)
    return _write(rows, path, by, "append", **files.unique_attempt_options())["rows"]


def replace_partitions(
    rows: DataFrame, path: str, by: Sequence[str], replacing: Iterable[str] = ()
) -> int:
    """Overwrite the partitions present in ``rows`` and return the number of rows written.

    Partitions in ``replacing`` that receive no rows are truncated. ``rows`` may be derived from the
    target table. Spark stages the output first, so a failed job changes nothing. It then swaps
    partitions one at a time, so a job killed mid-commit leaves each partition either old or new
    and must be rerun.
    """
    _validate_schema(rows, path)
    written_partitions = collect_set(_build_row_partition_path(by)).alias("filled")
    metrics = _write(
        rows,
        path,
        by,
        "overwrite",
        written_partitions,
        partitionOverwriteMode="dynamic",
    )
    for name in sorted(set(replacing) - set(metrics["filled"])):
        if files.exists(rows.sparkSession, partition_dir := files.join(path, name)):
            rows.filter("false").drop(*by).write.parquet(partition_dir, "overwrite")
    return metrics["rows"]


def recover_interrupted_overwrite(spark: SparkSession, path: str) -> None:
    """Move fully staged partitions into place where a killed job had deleted the old versions.

    A job that derives a table's new rows from its existing rows must call this before reading them.
    """
    for marker in files.glob_paths(spark, path, ".spark-staging-*/_SUCCESS"):
        staging_dir = marker.removesuffix("_SUCCESS")
        for source in sorted(files.glob_paths(spark, staging_dir, "{*=*,*=*/*=*}")):
            if not files.exists(
                spark, target := files.join(path, source.removeprefix(staging_dir))
            ):
                files.rename(spark, source, target)


def _build_row_partition_path(by: Sequence[str]) -> Column:
    return build_partition_path(**{name: name for name in by})


def _write(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str,
    *metrics: Column,
    **options: Any,
) -> dict[str, Any]:
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"), *metrics)
    with settings(rows.sparkSession, _WRITE_SETTINGS):
        observed_df.write.partitionBy(*by).options(**options).parquet(path, mode)
    return observation.get


def _read_stored_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromDDL(files.read_text(spark, files.join(path, _COLUMNS)))


def _validate_schema(rows: DataFrame, path: str) -> None:
    spark = rows.sparkSession
    if not table_exists(spark, path):
        files.create_text_atomically(
            spark, files.join(path, _COLUMNS), rows.schema.toNullable().toDDL()
        )
    mismatched_fields = {
        field.simpleString() for field in _read_stored_schema(spark, path)
    }
    mismatched_fields ^= {field.simpleString() for field in rows.schema}
    if mismatched_fields:
        raise ValueError(f"the rows do not fit {path}: {sorted(mismatched_fields)}")
