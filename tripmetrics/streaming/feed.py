"""The file source and exactly-once write helpers shared by all streaming jobs.

No job sets a watermark. Records arrive weeks late and some timestamps are off by decades, so a
single future-dated row would advance the watermark and drop all subsequent data. Aggregations keep
state per zone or window, which is bounded by the date range. State that grows with trip volume is
kept in Spark's state store, where a batch touches only its own keys, or in partitioned tables,
where it touches only its own dates.

Each job stores its checkpoint inside its output directory. Restarting a job with the same paths
resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmetrics.sources import files, partitions
from tripmetrics.sources.layers import with_source_position
from tripmetrics.sources.scratch import cached

BatchHandler = Callable[[DataFrame, int], None]

# Spark would otherwise skip a file that lands a week or more after it was written.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads complete Parquet files from a landing directory.

    With a ``poll_interval``, such as '1 minute', the job runs indefinitely. Without one, it
    processes the available files and stops. ``schema`` overrides the job's default schema.
    """

    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None
    schema: StructType | str | None = None

    def read(self, spark: SparkSession, default_schema: StructType) -> DataFrame:
        """Return a streaming DataFrame of incoming rows with their source positions."""
        reader = spark.readStream.schema(self.schema or default_schema)
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return with_source_position(reader.parquet(self.folder))

    def append_to(self, df: DataFrame, output_path: str) -> StreamingQuery:
        """Append each row to a Parquet directory exactly once."""
        return self._start(
            df.writeStream.format("parquet").option("path", output_path), output_path
        )

    def for_each_batch(
        self, df: DataFrame, output_path: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. A restart may replay the last one."""
        return self._start(df.writeStream.foreachBatch(handler), output_path)

    def for_each_change(
        self,
        totals_df: DataFrame,
        output_path: str,
        handler: BatchHandler,
        mode: str = "update",
    ) -> StreamingQuery:
        """Call ``handler`` with the groups updated by each batch, or all groups in 'complete' mode.

        ``handler`` must consume every row, or Spark will not commit the state updates.
        """

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                handler(batch_df, batch_id)

        return self._start(
            totals_df.writeStream.outputMode(mode).foreachBatch(process_cached_batch),
            output_path,
        )

    def _start(self, writer: DataStreamWriter, output_path: str) -> StreamingQuery:
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option(
            "checkpointLocation", files.join(output_path, "_checkpoint")
        ).start()


def append_once(batch_df: DataFrame, output_path: str, batch_id: int) -> None:
    """Append a batch to a Parquet directory exactly once, even if ``batch_id`` is replayed.

    The whole batch is staged before its files are moved into place, so a retry only moves files
    left over from an interrupted attempt. Existing output rows are never read.
    """
    spark = batch_df.sparkSession
    staging_dir = files.join(output_path, "_batches", str(batch_id))
    if not files.exists(spark, staging_dir):
        with files.drafted(spark, staging_dir) as temp_dir:
            batch_df.hint("rebalance").write.parquet(temp_dir, "append")
    for name in files.child_names(spark, staging_dir):
        if name.endswith(".parquet"):
            files.rename(
                spark, files.join(staging_dir, name), files.join(output_path, name)
            )


def merge_batch(
    batch_df: DataFrame,
    table: str,
    partition_column: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions a batch touches with ``merge_fn(existing_df, batch_df)``.

    The batch may be replayed after a restart, so ``merge_fn`` must be idempotent.
    """
    existing_df = partitions.read_target_partitions(
        batch_df,
        table,
        partitions.collect_partition_paths(batch_df, [partition_column]),
    )
    partitions.replace_partitions(
        partitions.repartition_for_write(
            merge_fn(existing_df, batch_df), [partition_column]
        ),
        table,
        [partition_column],
    )


def make_upsert(
    key_columns: Sequence[str],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that upserts a batch into the existing rows on ``key_columns``."""
    return lambda existing_df, batch_df: batch_df.unionByName(
        existing_df.join(batch_df, list(key_columns), "anti")
    )
