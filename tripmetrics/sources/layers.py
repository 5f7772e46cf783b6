"""Plain Parquet I/O for raw data, the bronze, silver and gold layers, alerts and quarantines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct
from pyspark.sql.types import StructType

from tripmetrics.session import settings
from tripmetrics.sources import files

# Name of the struct column that holds a row's source file and row index.
SOURCE_POSITION_COLUMN = "source_position"

_COMPLETION_MARKERS = ("_SUCCESS", "_spark_metadata")
_PART_FILE_PATTERN = re.compile(r"part-(\d{5,})-")


class IncompleteOutputError(RuntimeError):
    """Raised when a write to a directory is still in progress or was interrupted."""


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` exists and has been completely written.

    Spark batch jobs leave a success marker, and streaming sinks keep a log of committed files.
    Without either, only a single file or files not named like Spark part files are accepted.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    if not files.exists(spark, files.join(path, "_temporary")):
        if any(
            files.exists(spark, files.join(path, marker))
            for marker in _COMPLETION_MARKERS
        ):
            return
        names = [
            name
            for name in files.child_names(spark, path)
            if not name.startswith(("_", "."))
        ]
        is_file = len(names) == 1 and str(path).endswith(names[0])
        if is_file or (names and not any(map(_PART_FILE_PATTERN.match, names))):
            return
    raise IncompleteOutputError(f"{path} holds the output of an unfinished write")


def read_layer(
    spark: SparkSession, path: str, if_empty: StructType | None = None
) -> DataFrame:
    """Read the output of an upstream stage after checking that it is complete.

    A directory without data files is an error unless ``if_empty`` provides a fallback schema.
    """
    require_complete(spark, path)
    if if_empty and all(
        name.startswith(("_", ".")) for name in files.child_names(spark, path)
    ):
        return spark.read.schema(if_empty).parquet(path)
    return spark.read.parquet(path)


def write_layer(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Overwrite ``path`` with ``rows`` and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("overwrite").format(file_format).options(**options).save(
        path
    )
    return observation.get["rows"]


def write_in_source_order(rows: DataFrame, path: str) -> int:
    """Like ``write_layer`` for filtered ``read_raw`` output, numbering part files in input order.

    The rows are not sorted or shuffled. Each task reads one split of one file, which preserves row
    order, but Spark numbers tasks by split size. The part files are therefore renamed before the
    success marker is written.
    """
    spark = rows.sparkSession
    single_split_conf = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    with settings(spark, single_split_conf):
        split_starts = rows.groupBy(
            spark_partition_id(), f"{SOURCE_POSITION_COLUMN}.file_path"
        )
        split_starts = split_starts.agg(
            F.min(f"{SOURCE_POSITION_COLUMN}.row_index")
        ).collect()
        no_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
        }
        row_count = write_layer(
            rows.drop(SOURCE_POSITION_COLUMN), path, **no_marker_options
        )
    partition_ranks = {
        row[0]: rank
        for rank, row in enumerate(sorted(split_starts, key=lambda row: row[1:]))
    }
    for name in files.child_names(spark, path):
        if (match := _PART_FILE_PATTERN.match(name)) and int(
            match[1]
        ) in partition_ranks:
            new_name = (
                f"part-{partition_ranks[int(match[1])]:09d}-{name[match.end() :]}"
            )
            files.rename(spark, files.join(path, name), files.join(path, new_name))
    files.create_text_atomically(spark, files.join(path, "_SUCCESS"), "")
    return row_count


def append_if_absent(rows: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Idempotently append the rows that match no existing row on ``key_columns``.

    Every call scans all existing keys, so this is best suited to low-volume data such as alerts.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        existing_df = spark.read.schema(rows.schema).parquet(path)
        rows = rows.join(existing_df, list(key_columns), "anti").select(rows.columns)
    rows.hint("rebalance").write.options(**files.unique_attempt_options()).parquet(
        path, "append"
    )


def with_source_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file and row index to a batch or streaming Parquet scan.

    Raw records have no primary key. The position distinguishes duplicates and, unlike a generated
    ID, is stable across task retries, restarts and changes in how the files are split.
    """
    fields = ("file_path", "row_index", "file_name", "file_size")
    return scan_df.withColumn(
        SOURCE_POSITION_COLUMN, struct(*(f"_metadata.{name}" for name in fields))
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trip data in either schema and add the source position of each row."""
    return with_source_position(spark.read.parquet(path))
