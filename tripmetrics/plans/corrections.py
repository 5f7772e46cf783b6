"""Upsert trip corrections into a current-trips table and keep a revenue table in sync.

Trips are stored as Parquet, partitioned by ``pickup_date`` and ``piece``. A correction can move a
trip to any date, so a narrow index, bucketed by trip id, tracks each trip's partition and version.
A merge shuffles only the batch side of the index join and rewrites only the affected partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnull, pmod, struct, xxhash64

from tripmetrics import schemas
from tripmetrics.operators import versions
from tripmetrics.operators.aggregates import metric_columns, aggregate_trip_totals
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.joins import Lookup
from tripmetrics.plans.report import JobReport, report
from tripmetrics.sources import files, partitions
from tripmetrics.sources.layers import append_if_absent, write_layer

_PARTITION_COLUMNS = ("pickup_date", "piece")
_INDEX_COLUMNS = {
    "trip_id": "string",
    "revised_at": "timestamp_ntz",
    "record_id": "bigint",
    "pickup_date": "date",
    "piece": "int",
}


def merge_versions(
    records: DataFrame,
    table: str,
    pieces: int = 1,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    on_change: Callable[[set[str]], None] = lambda dates: None,
) -> int:
    """Upsert the latest version of each trip and return the number of trips changed.

    Changed trips are hashed into ``pieces`` subpartitions per date. Use about one per million daily
    trips; the value can be increased at any time. ``transform`` maps versions to stored rows and
    may filter some out. ``on_change`` is called with the rewritten date partitions.

    Records no newer than the stored version are ignored, so batches can be replayed or arrive out
    of order. Changes are staged first, so an interrupted merge is completed by the next one.
    """
    spark = records.sparkSession
    staging_path = files.join(table, "_staged")
    applied_marker = files.join(staging_path, "_APPLIED")
    with open_index(spark, table) as index_table:

        def apply_staged_changes() -> None:
            changes = spark.read.parquet(files.join(staging_path, "*.parquet"))
            rewritten_partitions = _rewrite_partitions(
                changes, transform(changes.drop("former")), table
            )
            on_change({path.partition("/")[0] for path in rewritten_partitions})
            changes.select(*_INDEX_COLUMNS).repartition("trip_id").write.insertInto(
                index_table
            )
            files.create_text_atomically(spark, applied_marker, "")

        if files.exists(
            spark, files.join(staging_path, "_SUCCESS")
        ) and not files.exists(spark, applied_marker):
            apply_staged_changes()
        subpartition = pmod(xxhash64("trip_id"), pieces).cast("int")
        incoming = versions.get_latest_versions(records).withColumn(
            "piece", subpartition
        )
        changed_count = write_layer(
            versions.filter_newer_versions(
                incoming, spark.table(index_table), _PARTITION_COLUMNS
            ),
            staging_path,
        )
        apply_staged_changes()
    return changed_count


@contextmanager
def open_index(spark: SparkSession, table: str) -> Iterator[str]:
    """Temporarily register a table's index in the catalog and yield its name.

    Spark reads bucketing metadata only from the catalog. A new index gets one bucket per shuffle
    partition of the session.
    """
    index_table = f"trip_index_{uuid.uuid4().hex}"
    bucket_count_path = files.join(table, "_index", "buckets.txt")
    if not files.exists(spark, bucket_count_path):
        files.create_text_atomically(
            spark, bucket_count_path, spark.conf.get("spark.sql.shuffle.partitions")
        )
    columns_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in _INDEX_COLUMNS.items()
    )
    spark.sql(
        f"CREATE TABLE {index_table} ({columns_ddl}) USING parquet CLUSTERED BY (trip_id) "
        f"INTO {int(files.read_text(spark, bucket_count_path))} BUCKETS LOCATION {{folder}}",
        folder=files.ensure_directory(spark, files.join(table, "_index", "entries")),
    )
    try:
        yield index_table
    finally:
        spark.sql(f"DROP TABLE {index_table}")


def upsert(
    spark: SparkSession, updates: str, trips: str, quarantine: str, pieces: int = 1
) -> JobReport:
    """Upsert a batch of trip records into the current-trips table.

    Records without a trip id are deduplicated and appended to ``quarantine``. Each date is split
    into ``pieces`` subpartitions, of which a correction rewrites one. Use about one per million
    daily trips.
    """
    return upsert_records(spark.read.parquet(updates), trips, quarantine, pieces)


def upsert_records(
    records: DataFrame, trips: str, quarantine: str, pieces: int = 1
) -> JobReport:
    """Upsert a DataFrame of trip records. See ``upsert``."""
    schemas.require_columns("the batch", records.columns, versions.VERSION_COLUMNS)
    null_key_records = records.filter(isnull("trip_id")).dropDuplicates(["record_id"])
    append_if_absent(null_key_records, quarantine, ["record_id"])
    return report("upsert", records.count(), merge_versions(records, trips, pieces))


def refresh_revenue(
    spark: SparkSession, updates: str, trips: str, revenue: str, pieces: int = 1
) -> JobReport:
    """Upsert a batch of trip records, then recompute daily revenue for the affected dates.

    Each date is recomputed from its current trips, which removes the contributions of superseded
    versions and any groups left empty. A new revenue table is initialized from all stored trips.
    After that, every batch for the trips table must go through this job.
    """
    return refresh_revenue_from_records(
        spark.read.parquet(updates), trips, revenue, pieces
    )


def refresh_revenue_from_records(
    records: DataFrame, trips: str, revenue: str, pieces: int = 1
) -> JobReport:
    """Upsert a DataFrame of trip records and refresh daily revenue. See ``refresh_revenue``."""
    schemas.require_columns("the batch", records.columns, versions.VERSION_COLUMNS)
    spark = records.sparkSession
    partition_columns = ["pickup_date"]
    refreshed_dates = set()

    def compute_daily_revenue(dates: set[str] | None) -> DataFrame:
        current_trips = to_silver(partitions.read_partitions(spark, trips, dates))
        totals = aggregate_trip_totals(
            current_trips, *partition_columns, "payment_type"
        )
        daily_revenue = totals.select(
            *partition_columns, "payment_type", *metric_columns("trips", "total_fare")
        )
        return partitions.repartition_for_write(daily_revenue, partition_columns)

    def refresh_partitions(dates: set[str]) -> None:
        if partitions.table_exists(spark, revenue):
            partitions.replace_partitions(
                compute_daily_revenue(dates), revenue, partition_columns, dates
            )
        else:
            partitions.write_table(
                compute_daily_revenue(None), revenue, partition_columns
            )
        refreshed_dates.update(dates)

    changed_count = merge_versions(records, trips, pieces, on_change=refresh_partitions)
    return report(
        "refresh_revenue",
        records.count(),
        changed_count,
        refreshed_dates=len(refreshed_dates),
    )


def _rewrite_partitions(
    changes: DataFrame, new_rows: DataFrame, table: str
) -> set[str]:
    """Replace the changed trips with ``new_rows`` and return the affected partition paths."""
    affected_partitions = partitions.collect_partition_paths(
        changes.select(inline(array(struct(*_PARTITION_COLUMNS), "former"))),
        _PARTITION_COLUMNS,
    )
    changed_ids = Lookup.measured(changes.select("trip_id"))
    unchanged_rows = changed_ids.join_to(
        partitions.read_target_partitions(new_rows, table, affected_partitions),
        ["trip_id"],
        "anti",
        salts=1,
    )
    partitions.replace_partitions(
        partitions.repartition_for_write(
            new_rows.unionByName(unchanged_rows), _PARTITION_COLUMNS
        ),
        table,
        _PARTITION_COLUMNS,
        affected_partitions,
    )
    return affected_partitions
