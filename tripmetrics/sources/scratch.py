"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmetrics.session import settings
from tripmetrics.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STEP_SETTINGS = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions default to a temporary one."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmetrics-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), "tripmetrics", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Like a checkpoint, this truncates the lineage. Unlike one, it gives the optimizer accurate size
    statistics for planning downstream joins. Pass ``into`` to read the result in another session.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession, "step"), into)


def materialize_with_metrics(
    frame: DataFrame, into: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(_observe_metrics(frame, observation, metrics), into),
        observation.get,
    )


class Workspace:
    """Storage for one job's intermediate tables, backed by a ``temporary_folder``."""

    def __init__(self, folder: str):
        self._folder = folder

    def save(self, frame: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result can be read only while the workspace is open."""
        return _write_and_reload(frame, files.join(self._folder, uuid.uuid4().hex))

    def save_with(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save a DataFrame and compute aggregate metrics in the same pass."""
        observation = Observation()
        return self.save(_observe_metrics(frame, observation, metrics)), observation.get


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace for a job's intermediate results and delete it on exit.

    Adaptive skew join optimization is enabled inside the block. Use ``materialize`` for results
    that must outlive the block.
    """
    with temporary_folder(spark, label) as folder, settings(spark, _STEP_SETTINGS):
        yield Workspace(folder)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and delete anything written there on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        files.remove_work_dir(spark, folder)


def make_rolling_materializer(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant that deletes each result once the next one is written."""
    scratch_paths: list[str] = []

    def materialize_next(frame: DataFrame) -> DataFrame:
        scratch_paths.append(new_scratch_path(spark, label))
        materialized_df = _write_and_reload(frame, scratch_paths[-1])
        if len(scratch_paths) > 1:
            files.remove_work_dir(spark, scratch_paths.pop(0))
        return materialized_df

    return materialize_next


def measure(frame: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute aggregate metrics over a DataFrame in a single pass without a shuffle."""
    observation = Observation()
    _observe_metrics(frame, observation, metrics).write.format("noop").mode(
        "overwrite"
    ).save()
    return observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block.

    Lineage is preserved, so lost partitions are recomputed, and no files are left in the checkpoint
    directory. This suits work that repeats indefinitely, such as streaming micro-batches.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_reload(
    frame: DataFrame, folder: str, into: SparkSession | None = None
) -> DataFrame:
    frame.write.parquet(folder)
    return (into or frame.sparkSession).read.schema(frame.schema).parquet(folder)


def _observe_metrics(
    frame: DataFrame, observation: Observation, metrics: dict[str, Column]
) -> DataFrame:
    return frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
