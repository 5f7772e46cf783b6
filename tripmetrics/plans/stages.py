"""The five pipeline stages from raw files to published collections.

Each stage reads the previous stage's output and overwrites its own. Row counts are observed during
the write or read from Parquet footers, so each stage scans its data only once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tripmetrics.conventions import DEFAULT_DATABASE
from tripmetrics.operators import cleaning
from tripmetrics.operators.aggregates import AGGREGATE_SPECS, compute_aggregates
from tripmetrics.operators.ingest import RawLayout, to_bronze
from tripmetrics.operators.zones import to_gold
from tripmetrics.plans.report import JobReport, report
from tripmetrics.sources import files
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.layers import read_layer, read_raw, write_layer
from tripmetrics.sources.lookups import read_location_centroids, read_zones

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# A delivery with few input splits is written as one file per core, so downstream stages run at
# full parallelism. This lower bound on rows per file avoids creating small files.
MIN_ROWS_PER_FILE = 50_000


def ingest(
    spark: SparkSession, raw: str, bronze: str, centroids: str | None = None
) -> JobReport:
    """Ingest raw trips of either layout into the bronze layer.

    Trips with location ids get coordinates from the ``centroids`` CSV file, or fallback coordinates
    if it is absent. A delivery missing a required column is rejected before anything is written.
    """
    files.require_disjoint_paths(spark, bronze, raw, centroids)
    return ingest_reports(read_raw(spark, raw), bronze, centroids)


def ingest_reports(
    raw_trips: DataFrame, bronze: str, centroids: str | None = None
) -> JobReport:
    """Ingest a DataFrame of raw trips into the bronze layer. See ``ingest``."""
    layout = RawLayout.of(raw_trips.columns)
    if layout.missing_optional:
        log.warning(
            "the delivery lacks optional columns: %s",
            ", ".join(layout.missing_optional),
        )
    coordinate_source = layout.coordinate_source
    centroids_df = load_centroids_if_needed(raw_trips, centroids)
    if coordinate_source == "centroids" and centroids_df is None:
        coordinate_source = "substitute"
    trips = to_bronze(raw_trips, centroids_df)
    row_count = raw_trips.count()
    return report(
        "ingest",
        row_count,
        _write_first_layer(trips, bronze, row_count),
        coordinate_source=coordinate_source,
    )


def clean(spark: SparkSession, bronze: str, silver: str) -> JobReport:
    """Enforce column types on bronze trips and write the valid rows to the silver layer."""
    files.require_disjoint_paths(spark, silver, bronze)
    observation = Observation()
    typed_trips = cleaning.enforce_types(read_layer(spark, bronze)).observe(
        observation,
        count("*").alias("rows"),
        count_if(cleaning.has_required_values()).alias("complete"),
    )
    rows_written = write_layer(cleaning.to_silver(typed_trips), silver)
    row_count = observation.get["rows"]
    complete_count = observation.get["complete"]
    return report(
        "clean",
        row_count,
        rows_written,
        incomplete=row_count - complete_count,
        outliers=complete_count - rows_written,
    )


def enrich(spark: SparkSession, silver: str, zones: str, gold: str) -> JobReport:
    """Write silver trips to the gold layer with pickup and dropoff zones from a zone CSV file."""
    files.require_disjoint_paths(spark, gold, silver, zones)
    trips = read_layer(spark, silver)
    rows_written = write_layer(to_gold(trips, read_zones(spark, zones)), gold)
    return report("enrich", trips.count(), rows_written)


def refine(
    spark: SparkSession,
    raw: str,
    output: str,
    centroids: str | None = None,
    zones: str | None = None,
) -> JobReport:
    """Transform raw trips to silver, or to gold if a zone file is given, in a single pass.

    The output matches running the stages separately. Writes dominate a stage's cost, so prefer
    this job when the intermediate layers have no consumers.
    """
    files.require_disjoint_paths(spark, output, raw, centroids, zones)
    raw_trips = read_raw(spark, raw)
    trips = cleaning.to_silver(
        to_bronze(raw_trips, load_centroids_if_needed(raw_trips, centroids))
    )
    if zones:
        trips = to_gold(trips, read_zones(spark, zones))
    row_count = raw_trips.count()
    return report("refine", row_count, _write_first_layer(trips, output, row_count))


def analyse(spark: SparkSession, gold: str, aggregates: str) -> JobReport:
    """Write each business aggregate as one sorted file, in a directory named after it."""
    trips = read_layer(spark, gold)
    tables = compute_aggregates(trips)

    def write_aggregate(name: str) -> int:
        table_path = files.join(aggregates, name)
        files.require_disjoint_paths(spark, table_path, gold)
        # One row per hour, weekday, payment type or zone: small enough for a single file.
        return write_layer(tables[name].coalesce(1), table_path)

    row_counts = for_each_aggregate(spark, write_aggregate)
    return report("analysis", trips.count(), sum(row_counts.values()), **row_counts)


def publish(
    spark: SparkSession, aggregates: str, store: str, database: str = DEFAULT_DATABASE
) -> JobReport:
    """Replace each aggregate's collection, unless its table is empty or missing.

    ``store`` is a directory for JSON documents or a MongoDB connection string. The report details
    include each collection's status: 'replaced', 'skipped_empty' or 'skipped_missing'.
    """
    if not files.exists(spark, aggregates):
        raise FileNotFoundError(aggregates)
    document_store = open_store(spark, store, database)

    def publish_aggregate(name: str) -> dict[str, str | int]:
        table_path = files.join(aggregates, name)
        if not files.exists(spark, table_path):
            log.warning("%s is missing: its collection stays as it was", table_path)
            return {"status": "skipped_missing", "documents": 0}
        table = read_layer(spark, table_path, if_empty=AGGREGATE_SPECS[name].schema)
        document_count = document_store.replace(name, table, AGGREGATE_SPECS[name].keys)
        return {
            "status": "replaced" if document_count else "skipped_empty",
            "documents": document_count,
        }

    results = for_each_aggregate(spark, publish_aggregate)
    total_documents = sum(result["documents"] for result in results.values())
    return report("publish", total_documents, total_documents, **results)


def load_centroids_if_needed(
    raw_trips: DataFrame, centroids: str | None
) -> DataFrame | None:
    """Read the centroid lookup, or return None if it is missing or the layout does not need it."""
    needs_centroids = RawLayout.of(raw_trips.columns).coordinate_source == "centroids"
    return (
        read_location_centroids(raw_trips.sparkSession, centroids)
        if needs_centroids
        else None
    )


def for_each_aggregate(
    spark: SparkSession, func: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``func`` with each aggregate's name. The jobs are small, so they run concurrently."""
    with ThreadPoolExecutor(len(AGGREGATE_SPECS)) as pool:
        # Wrap each call separately: a wrapper holds a single copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), name)
            for name in AGGREGATE_SPECS
        ]
        return {name: future.result() for name, future in zip(AGGREGATE_SPECS, futures)}


def _write_first_layer(trips: DataFrame, path: str, raw_row_count: int) -> int:
    rows_per_core = math.ceil(
        raw_row_count / trips.sparkSession.sparkContext.defaultParallelism
    )
    return write_layer(
        trips, path, maxRecordsPerFile=max(MIN_ROWS_PER_FILE, rows_per_core)
    )
