"""Incrementally maintained silver and gold history tables: Parquet partitioned by date or month."""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tripmetrics.conventions import TRIP_ENDPOINTS
from tripmetrics.functions.amounts import rounded_sum
from tripmetrics.functions.clock import (
    calendar_date,
    truncate_to_month,
    timestamp_literal,
)
from tripmetrics.operators.aggregates import (
    metric_columns,
    merge_totals_exprs,
    aggregate_trip_totals,
)
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import RawLayout, to_bronze
from tripmetrics.operators.joins import Lookup
from tripmetrics.operators.zone_index import ZoneIndex
from tripmetrics.operators.zones import assign_zones
from tripmetrics.plans.report import JobReport, report
from tripmetrics.plans.stages import load_centroids_if_needed
from tripmetrics.sources import files, partitions
from tripmetrics.sources.layers import read_raw
from tripmetrics.sources.lookups import read_zones
from tripmetrics.sources.partitions import (
    collect_partition_paths,
    read_partitions,
    replace_partitions,
)
from tripmetrics.sources.scratch import materialize

BY_DATE = ["pickup_date"]
BY_MONTH = ["pickup_month"]


def load_delivery(
    spark: SparkSession, raw: str, silver: str, name: str, centroids: str | None = None
) -> JobReport:
    """Append a raw delivery to the silver history, skipping it if ``name`` is already loaded.

    Existing data is never rewritten. Trip ids identify the source file and row, so rows already
    written by an interrupted run, or by a backfill from the same files, are skipped.
    """
    return load_reports(read_raw(spark, raw), silver, name, centroids)


def load_reports(
    raw_trips: DataFrame, silver: str, name: str, centroids: str | None = None
) -> JobReport:
    """Load a DataFrame from ``sources.layers.read_raw`` as a delivery. See ``load_delivery``."""
    spark = raw_trips.sparkSession
    marker_prefix = files.join(
        silver, "_deliveries", hashlib.sha256(name.encode()).hexdigest()
    )
    if files.exists(spark, f"{marker_prefix}.loaded"):
        return report("load_delivery", 0, 0, delivery=name, skipped=True)
    trips = _to_silver_history(raw_trips, centroids, name)
    if files.exists(spark, f"{marker_prefix}.started"):
        overlapping_partitions = collect_partition_paths(trips, BY_DATE)
    else:
        files.create_text_atomically(spark, f"{marker_prefix}.started", name)
        backfilled_partitions = {
            path.rpartition("/")[2]
            for path in files.glob_paths(spark, silver, "_rebuilt/*")
        }
        overlapping_partitions = (
            backfilled_partitions
            and backfilled_partitions & collect_partition_paths(trips, BY_DATE)
        )
    if overlapping_partitions:
        trips = trips.join(
            partitions.read_target_partitions(trips, silver, overlapping_partitions),
            "trip_id",
            "anti",
        )
    rows_written = partitions.append_rows(
        partitions.repartition_for_write(trips, BY_DATE), silver, BY_DATE
    )
    files.rename(spark, f"{marker_prefix}.started", f"{marker_prefix}.loaded")
    return report(
        "load_delivery", raw_trips.count(), rows_written, delivery=name, skipped=False
    )


def backfill(
    spark: SparkSession,
    raw: str,
    silver: str,
    first_date: str,
    last_date: str,
    centroids: str | None = None,
) -> JobReport:
    """Rebuild an inclusive range of pickup dates in the silver history from raw trips.

    ``raw`` must contain every trip for those dates. Other partitions are left untouched. If any of
    the raw files are later loaded as a delivery, load them from the same path.
    """
    first, last = map(datetime.date.fromisoformat, (first_date, last_date))
    if first > last:
        raise ValueError(f"the first date {first} lies after the last date {last}")
    *dates, end_exclusive = (
        str(first + datetime.timedelta(offset))
        for offset in range((last - first).days + 2)
    )
    pickup = col("pickup_datetime")
    target_partitions = [f"pickup_date={date}" for date in dates]
    raw_trips = read_raw(spark, raw)
    trips = _to_silver_history(raw_trips, centroids, f"backfill {first} {last}")
    trips = trips.filter(
        (pickup >= timestamp_literal(dates[0]))
        & (pickup < timestamp_literal(end_exclusive))
    )
    for marker_path in (
        files.join(silver, "_rebuilt", partition) for partition in target_partitions
    ):
        if not files.exists(spark, marker_path):
            files.create_text_atomically(spark, marker_path, "")
    rows_written = replace_partitions(
        partitions.repartition_for_write(trips, BY_DATE),
        silver,
        BY_DATE,
        target_partitions,
    )
    return report("backfill", raw_trips.count(), rows_written, dates=len(dates))


def daily_totals(spark: SparkSession, silver: str) -> DataFrame:
    """Return the trip count, revenue and delivery count for each date in the silver history.

    The result is materialized, so later changes to the history do not affect it.
    """
    by_date = read_partitions(spark, silver).groupBy("pickup_date")
    return materialize(
        by_date.agg(
            count("*").alias("trips"),
            rounded_sum("fare_amount").alias("total_fare"),
            count_distinct("delivery").cast("int").alias("deliveries"),
        )
    )


def with_added_trips(totals: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Add ``added_trips``, the change in each date's trip count since ``previous_totals``."""
    previous_counts = previous_totals.select(
        "pickup_date", col("trips").alias("_former")
    )
    added_trips = (col("trips") - coalesce("_former", lit(0))).alias("added_trips")
    return totals.join(previous_counts, "pickup_date", "left").select(
        *totals.columns, added_trips
    )


def build_gold_history(
    spark: SparkSession,
    raw: Sequence[str],
    zones: str,
    gold: str,
    centroids: str | None = None,
) -> JobReport:
    """Rebuild the gold history, partitioned by pickup month, from raw files of either layout.

    ``has_own_points`` is true where coordinates came from the source rather than from a lookup.
    """
    files.require_disjoint_paths(spark, gold, *raw, zones, centroids)
    raw_dfs = [read_raw(spark, path) for path in raw]
    bronze_dfs = []
    for raw_trips in raw_dfs:
        has_coordinates = RawLayout.of(raw_trips.columns).coordinate_source == "present"
        bronze = to_bronze(raw_trips, load_centroids_if_needed(raw_trips, centroids))
        bronze_dfs.append(bronze.withColumn("has_own_points", lit(has_coordinates)))
    bronze = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), bronze_dfs
    )
    trips = assign_zones(to_silver(bronze), read_zones(spark, zones))
    trips = trips.withColumn("pickup_month", truncate_to_month("pickup_datetime"))
    # Raw files are in arrival order, so each task writes to few partitions without a shuffle.
    rows_written = partitions.write_table(trips, gold, BY_MONTH)
    return report(
        "build_gold_history",
        sum(raw_trips.count() for raw_trips in raw_dfs),
        rows_written,
    )


def rezone(spark: SparkSession, gold: str, zones: str) -> DataFrame:
    """Apply a revised zone file to the gold history and return totals per pickup zone change.

    A single scan of coordinates, zones and fares finds both the reassignments and the months with
    a changed pickup or dropoff zone. Only those partitions are rewritten.
    """
    partitions.recover_interrupted_overwrite(spark, gold)
    zone_index = ZoneIndex.of(read_zones(spark, zones))
    zone_assignment = struct(
        *(
            f"{endpoint}_{suffix}"
            for endpoint in TRIP_ENDPOINTS
            for suffix in ("zone", "zone_id")
        )
    )
    rezoned_trips = (
        zone_index.assign(
            read_partitions(spark, gold).withColumn("_before", zone_assignment)
        )
        .withColumn("has_changed", col("_before") != zone_assignment)
        .withColumns(
            {"old_zone": col("_before.pickup_zone"), "new_zone": col("pickup_zone")}
        )
    )
    totals = materialize(
        aggregate_trip_totals(
            rezoned_trips, *BY_MONTH, "has_changed", "old_zone", "new_zone"
        )
    )
    if affected_partitions := collect_partition_paths(
        totals.filter("has_changed"), BY_MONTH
    ):
        replace_partitions(
            zone_index.assign(read_partitions(spark, gold, affected_partitions)),
            gold,
            BY_MONTH,
        )
    reassignments = totals.filter("old_zone != new_zone").groupBy(
        "old_zone", "new_zone"
    )
    return reassignments.agg(*merge_totals_exprs()).select(
        "old_zone", "new_zone", *metric_columns("trips", "total_fare")
    )


def count_rows_and_files(spark: SparkSession, silver: str) -> DataFrame:
    """Return a snapshot of the row and data file counts per date in the silver history."""
    row_counts = (
        read_partitions(spark, silver).groupBy(*BY_DATE).agg(count("*").alias("rows"))
    )
    data_files = spark.read.format("binaryFile").load(silver, recursiveFileLookup=True)
    date = regexp_extract("path", "pickup_date=([^/]+)/[^/]+$", 1).try_cast("date")
    file_counts = data_files.groupBy(date.alias("pickup_date")).agg(
        count("*").alias("files")
    )
    return materialize(row_counts.join(file_counts, BY_DATE))


def compact(
    spark: SparkSession, silver: str, rows_per_file: int = 500_000
) -> JobReport:
    """Compact small files in the silver history partitions that exceed their target file count."""
    partitions.recover_interrupted_overwrite(spark, silver)
    target_file_count = ceil(col("rows") / rows_per_file)
    fragmented = count_rows_and_files(spark, silver).filter(
        col("files") > target_file_count
    )
    dates = collect_partition_paths(fragmented, BY_DATE)
    rows_written = 0
    if dates:
        file_count_lookup = Lookup.measured(
            fragmented.select(*BY_DATE, target_file_count.alias("_files"))
        )
        trips = file_count_lookup.join_to(
            read_partitions(spark, silver, dates), BY_DATE, "inner"
        )
        num_partitions = fragmented.agg(F.sum(target_file_count)).first()[0]
        trips = trips.repartition(
            num_partitions, *BY_DATE, pmod(xxhash64("trip_id"), col("_files"))
        )
        rows_written = replace_partitions(trips.drop("_files"), silver, BY_DATE)
    return report("compact", rows_written, rows_written, dates=len(dates))


def compact_and_summarize(spark: SparkSession, silver: str) -> DataFrame:
    """Compact the silver history and return daily totals with file counts before and after."""
    before = count_rows_and_files(spark, silver).select(
        *BY_DATE, col("files").alias("files_before")
    )
    compact(spark, silver)
    after = count_rows_and_files(spark, silver).select(
        *BY_DATE, col("files").alias("files_after")
    )
    return daily_totals(spark, silver).join(before, BY_DATE).join(after, BY_DATE)


def _to_silver_history(
    raw_trips: DataFrame, centroids: str | None, delivery: str
) -> DataFrame:
    return to_silver(
        to_bronze(raw_trips, load_centroids_if_needed(raw_trips, centroids))
    ).withColumns(
        {"delivery": lit(delivery), "pickup_date": calendar_date("pickup_datetime")}
    )
