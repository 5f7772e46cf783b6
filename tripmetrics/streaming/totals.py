"""Streaming aggregations of trip counts and revenue by zone and time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from tripmetrics import schemas
from tripmetrics.conventions import DEFAULT_DATABASE
from tripmetrics.functions.clock import truncate_to_month
from tripmetrics.functions.columns import explode_records, union_with_label
from tripmetrics.operators.aggregates import (
    AGGREGATE_SPECS,
    metric_columns,
    aggregate_trip_totals,
)
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.operators.zones import assign_zones, assign_zones_by_location
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.lookups import read_locations, read_zones
from tripmetrics.sources.scratch import materialize
from tripmetrics.streaming.feed import FileStreamSource, merge_batch, make_upsert

TOP_ZONE_COLLECTIONS = ("top_zones_origin", "top_zones_destination")


def keep_hourly_demand(
    spark: SparkSession, feed: FileStreamSource, centroids: str, zones: str, table: str
) -> StreamingQuery:
    """Maintain a table of trip counts and revenue per pickup zone in hourly tumbling windows."""
    trips_df = assign_zones_by_location(
        to_silver(normalize_raw_trips(feed.read(spark, schemas.RAW_WITH_LOCATIONS))),
        materialize(read_locations(spark, centroids)),
        read_zones(spark, zones),
        ["pickup"],
    )
    totals_df = aggregate_trip_totals(
        trips_df, window("pickup_datetime", "1 hour"), "pickup_zone"
    )
    return _upsert_window_totals(feed, totals_df, ["hour_start", "pickup_zone"], table)


def keep_sliding_revenue(
    spark: SparkSession,
    feed: FileStreamSource,
    table: str,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain a table of revenue per payment type over sliding windows of dropoff time."""
    trips_df = to_silver(
        normalize_raw_trips(feed.read(spark, schemas.RAW_WITH_LOCATIONS))
    )
    totals_df = aggregate_trip_totals(
        trips_df, window("dropoff_datetime", length, step), "payment_type"
    )
    return _upsert_window_totals(
        feed, totals_df, ["window_start", "payment_type"], table
    )


def keep_top_zones_published(
    spark: SparkSession,
    feed: FileStreamSource,
    zones: str,
    progress: str,
    store: str,
    database: str = DEFAULT_DATABASE,
) -> StreamingQuery:
    """Replace both top-ten collections after each batch of trips with coordinates.

    Totals for all zones are checkpointed under ``progress``, so any zone can enter the top ten
    later.
    """
    trips_df = to_silver(
        normalize_raw_trips(feed.read(spark, schemas.RAW_WITH_COORDINATES))
    )
    trips_df = assign_zones(trips_df, read_zones(spark, zones))
    exploded_zones = explode_records(
        {"collection": name, "zone": col(*AGGREGATE_SPECS[name].keys)}
        for name in TOP_ZONE_COLLECTIONS
    )
    document_store = open_store(spark, store, database)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for name in TOP_ZONE_COLLECTIONS:
            spec = AGGREGATE_SPECS[name]
            collection_df = batch_df.filter(
                col("collection") == name
            ).withColumnRenamed("zone", *spec.keys)
            document_store.replace(name, spec.of_totals(collection_df), spec.keys)

    totals_df = aggregate_trip_totals(
        trips_df.select("*", exploded_zones), "collection", "zone"
    ).drop("seconds", "km")
    return feed.for_each_change(totals_df, progress, process_batch, "complete")


def read_top_zones(
    spark: SparkSession, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Read both top-ten collections into a single DataFrame."""
    read_collection = open_store(spark, store, database).read_if_published
    collection_dfs = {
        name: read_collection(name, AGGREGATE_SPECS[name].schema).withColumnRenamed(
            *AGGREGATE_SPECS[name].keys, "zone_name"
        )
        for name in TOP_ZONE_COLLECTIONS
    }
    return union_with_label(collection_dfs, "collection_name")


def _upsert_window_totals(
    feed: FileStreamSource, totals_df: DataFrame, key_columns: Sequence[str], table: str
) -> StreamingQuery:
    """Upsert the groups updated by each batch. The first key column holds the window start."""
    output_df = totals_df.withColumn(key_columns[0], col("window.start")).select(
        *key_columns,
        *metric_columns("trips", "total_fare"),
        truncate_to_month(key_columns[0]).alias("month"),
    )
    return feed.for_each_change(
        output_df,
        table,
        lambda batch_df, _batch_id: merge_batch(
            batch_df, table, "month", make_upsert(key_columns)
        ),
    )
