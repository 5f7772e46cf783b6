"""Runs the five pipeline stages as a single job that can be resumed after a failure."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripmetrics.conventions import DEFAULT_DATABASE
from tripmetrics.functions.columns import union_with_label
from tripmetrics.plans import serving, stages
from tripmetrics.plans.report import JobReport
from tripmetrics.sources import files
from tripmetrics.sources.journal import ConcurrentRunError, Journal
from tripmetrics.sources.layers import read_layer

log = logging.getLogger(__name__)

# Pipeline output paths, relative to the ``layers`` root directory.
BRONZE_PATH = "bronze/trips"
SILVER_PATH = "silver/trips"
GOLD_PATH = "gold/trips_enriched"
AGGREGATES_PATH = "gold/agg"
PROGRESS_PATH = "_progress"

MAX_ATTEMPTS_PER_RUN = 2

Stage = Callable[[], JobReport]


@dataclass(frozen=True)
class StageOutcome:
    """A completed stage's attempt count, across all restarts, and its job report."""

    attempts: int
    report: JobReport


def run_chain(
    spark: SparkSession,
    raw: str,
    zones: str,
    layers: str,
    store: str,
    centroids: str | None = None,
    database: str = DEFAULT_DATABASE,
    resume: bool = False,
    take_over: bool = False,
) -> dict[str, StageOutcome]:
    """Process raw trips through bronze, silver, gold and aggregates, then publish the collections.

    With ``resume``, stages completed by the previous run are skipped. Only one run may be active
    on ``layers`` at a time. Pass ``take_over`` if the previous run was killed and is still marked
    as active.
    """
    pipeline_stages = build_pipeline_stages(
        spark, raw, zones, layers, store, centroids, database
    )
    config = build_pipeline_config(raw, zones, layers, store, centroids, database)
    return run_stages(
        spark,
        pipeline_stages,
        files.join(layers, PROGRESS_PATH),
        resume,
        take_over,
        config,
    )


def build_pipeline_config(
    raw: str,
    zones: str,
    layers: str,
    store: str,
    centroids: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> dict[str, str | None]:
    """Build the config a resumed run must match. ``store`` is hashed as it may contain a password."""
    digest = f"sha256:{hashlib.sha256(store.encode()).hexdigest()[:16]}"
    inputs = {"raw": raw, "zones": zones, "centroids": centroids}
    return {**inputs, "layers": layers, "store": digest, "database": database}


def build_pipeline_stages(
    spark: SparkSession,
    raw: str,
    zones: str,
    layers: str,
    store: str,
    centroids: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> dict[str, Stage]:
    """Return the stages keyed by name in execution order, each bound to its paths."""
    bronze, silver, gold, aggregates = (
        files.join(layers, layer)
        for layer in (BRONZE_PATH, SILVER_PATH, GOLD_PATH, AGGREGATES_PATH)
    )
    return {
        "ingest": partial(stages.ingest, spark, raw, bronze, centroids),
        "clean": partial(stages.clean, spark, bronze, silver),
        "enrich": partial(stages.enrich, spark, silver, zones, gold),
        "analysis": partial(stages.analyse, spark, gold, aggregates),
        "publish": partial(stages.publish, spark, aggregates, store, database),
    }


def run_stages(
    spark: SparkSession,
    pipeline_stages: Mapping[str, Stage],
    progress_dir: str,
    resume: bool = False,
    take_over: bool = False,
    config: Mapping[str, str | None] | None = None,
) -> dict[str, StageOutcome]:
    """Run stages in order, recording each attempt and completion in ``progress_dir``.

    A failed stage is retried once. If it fails again, downstream stages do not run. Resuming
    requires the same ``config`` that the completed stages were run with.
    """
    journal = Journal(spark, progress_dir)
    if journal.state.get("active") and not take_over:
        raise ConcurrentRunError(
            f"a run is active in {progress_dir}; take over only if it is dead"
        )
    if resume and journal.entries:
        for name, value in (config or {}).items():
            if (previous := journal.state.get("setup", {}).get(name)) != value:
                raise ValueError(
                    f"the run to resume was started on {name} {previous}, not {value}"
                )
        journal.record(active=True)
    else:
        journal.record(active=True, setup=config or {}, attempts={}, finished={})
    try:
        for name, stage in pipeline_stages.items():
            if name not in journal.state["finished"]:
                finished = {name: asdict(_run_with_retries(journal, name, stage))}
                journal.record(finished=journal.state["finished"] | finished)
    finally:
        journal.record(active=False)
    return {
        name: StageOutcome(journal.state["attempts"][name], JobReport(**finished))
        for name, finished in journal.state["finished"].items()
    }


def chain_status(
    spark: SparkSession, layers: str, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the attempt count and output row count for each stage of the latest run.

    ``rows_out`` is null for unfinished stages, whose output may be incomplete or stale.
    """
    progress = Journal(spark, files.join(layers, PROGRESS_PATH)).state

    def load_layer(path: str) -> DataFrame:
        return read_layer(spark, files.join(layers, path))

    def load_aggregates() -> DataFrame:
        return spark.read.parquet(
            files.join(layers, AGGREGATES_PATH), recursiveFileLookup=True
        )

    output_loaders = {
        "ingest": partial(load_layer, BRONZE_PATH),
        "clean": partial(load_layer, SILVER_PATH),
        "enrich": partial(load_layer, GOLD_PATH),
        "analysis": load_aggregates,
        "publish": lambda: union_with_label(
            serving.load_collections(spark, store, database), "collection"
        ),
    }

    def get_stage_status(stage: str) -> DataFrame:
        attempts = lit(progress.get("attempts", {}).get(stage, 0)).alias("attempts")
        if stage in progress.get("finished", {}):
            return output_loaders[stage]().agg(attempts, count("*").alias("rows_out"))
        return spark.range(1).select(attempts, lit(None).cast("long").alias("rows_out"))

    return union_with_label(
        {stage: get_stage_status(stage) for stage in output_loaders}, "stage"
    )


def _run_with_retries(
    journal: Journal, name: str, stage: Stage, attempts_left: int = MAX_ATTEMPTS_PER_RUN
) -> JobReport:
    attempts = journal.state["attempts"]
    journal.record(attempts=attempts | {name: attempts.get(name, 0) + 1})
    try:
        return stage()
    except Exception:
        if attempts_left == 1:
            raise
        log.exception("stage %s failed and is tried again", name)
    return _run_with_retries(journal, name, stage, attempts_left - 1)
