"""Deduplication and change tracking for versioned trip records, which may arrive out of order.

The current version of a trip is the one with the greatest ``revised_at`` (nulls sort lowest), with
ties broken by the greatest ``record_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tripmetrics import schemas
from tripmetrics.functions.amounts import rounded_sum
from tripmetrics.functions.clock import calendar_date
from tripmetrics.functions.columns import is_number
from tripmetrics.operators.cleaning import BRONZE_FIELDS, to_silver

VERSION_COLUMNS = (*schemas.BRONZE.names, "record_id", "revised_at")


def get_latest_versions(
    records: DataFrame, columns: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the latest version of each trip, with its ``pickup_date``.

    Records with a null ``trip_id`` are dropped. Partial aggregation keeps one version per trip in
    each task, so a heavily revised trip does not skew the shuffle.
    """
    return (
        records.filter(isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(max_by(struct(*columns), _version_sort_key()).alias("version"))
        .select(
            "version.*", calendar_date("version.pickup_datetime").alias("pickup_date")
        )
    )


def filter_newer_versions(
    incoming: DataFrame, index: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` versions that are new, or newer than their trip's ``index`` entries.

    ``former`` holds the stored trip's ``partition_cols`` values, or the incoming ones for a new trip.
    A bucketed index is the streamed side of the hash join, so it is neither shuffled nor sorted.
    """
    entry = struct(
        _version_sort_key().alias("recency"), struct(*partition_cols).alias("place")
    )
    existing = index.join(incoming.select("trip_id").hint("shuffle_hash"), "trip_id")
    existing = existing.groupBy("trip_id").agg(F.max(entry).alias("stored"))
    return (
        incoming.join(existing, "trip_id", "left")
        .filter(isnull("stored") | (_version_sort_key() > col("stored.recency")))
        .select(
            *incoming.columns,
            coalesce("stored.place", struct(*partition_cols)).alias("former"),
        )
    )


def summarize_corrections(records: DataFrame) -> DataFrame:
    """Count, per ``field``, the trips whose value differs between the first and current versions.

    ``first_fare`` and ``current_fare`` are those trips' total fares before and after correction. A
    trip corrected in several fields is counted once per field.
    """
    fields = (*BRONZE_FIELDS, "payment_type")
    changed_fields = [
        when(~col(f"first.{name}").eqNullSafe(col(f"current.{name}")), name)
        for name in fields
    ]

    def sum_fares(version: str) -> Column:
        fare = col(f"{version}.fare_amount")
        valid_fare = when(is_number(fare) & (fare > 0), fare).otherwise(0.0)
        return rounded_sum(valid_fare).alias(f"{version}_fare")

    return (
        records.filter(isnotnull("trip_id"))
        .groupBy("trip_id")
        .agg(
            min_by(struct(*fields), _version_sort_key()).alias("first"),
            max_by(struct(*fields), _version_sort_key()).alias("current"),
        )
        .withColumn("field", explode(array(*changed_fields)))
        .filter(isnotnull("field"))
        .groupBy("field")
        .agg(
            count("*").alias("corrected_trips"),
            sum_fares("first"),
            sum_fares("current"),
        )
    )


def compute_restatements(records: DataFrame, closing_days: int = 1) -> DataFrame:
    """Compare each date's valid trip count and revenue at close with their current values.

    A date closes at the end of the day ``closing_days`` later, using the versions current then. A
    trip whose date changes after close counts as closed under its old date and current under its
    new one. Only a trip's latest version per day is kept, which bounds the size of its history.
    """
    received_date = col("received")
    trip_window = Window.partitionBy("trip_id").orderBy("received")
    version = struct(_version_sort_key().alias("recency"), *BRONZE_FIELDS)
    version_history = (
        records.filter(isnotnull("trip_id"))
        .groupBy("trip_id", calendar_date("received_at").alias("received"))
        .agg(F.max(version).alias("version"))
        .withColumn("version", F.max("version").over(trip_window))
        .select(
            "version.*",
            received_date,
            lead(received_date).over(trip_window).alias("until"),
        )
    )
    close_date = date_add("pickup_date", closing_days)
    is_current = isnull("until")
    was_current_at_close = (received_date <= close_date) & (
        is_current | (close_date < col("until"))
    )
    agg_exprs = []
    for prefix, condition in {
        "closed": was_current_at_close,
        "current": is_current,
    }.items():
        fare = when(condition, col("fare_amount")).otherwise(0.0)
        agg_exprs.append(count_if(condition).alias(f"{prefix}_trips"))
        agg_exprs.append(rounded_sum(fare).alias(f"{prefix}_fare"))
    valid_versions = to_silver(version_history).withColumn(
        "pickup_date", calendar_date("pickup_datetime")
    )
    return (
        valid_versions.filter(was_current_at_close | is_current)
        .groupBy("pickup_date")
        .agg(*agg_exprs)
    )


def _version_sort_key() -> Column:
    return struct("revised_at", "record_id")
