"""Streaming jobs that enrich, deduplicate and upsert individual trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmetrics import schemas
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import to_bronze
from tripmetrics.operators.zone_index import ZoneIndex
from tripmetrics.operators.zones import to_gold
from tripmetrics.plans.corrections import merge_versions
from tripmetrics.sources.layers import SOURCE_POSITION_COLUMN
from tripmetrics.sources.lookups import read_location_centroids, read_zones
from tripmetrics.sources.scratch import materialize
from tripmetrics.streaming.feed import FileStreamSource


def enrich_arrivals(
    spark: SparkSession,
    feed: FileStreamSource,
    zones: str,
    gold: str,
    centroids: str | None = None,
) -> StreamingQuery:
    """Ingest, clean and enrich raw files as they land, appending each trip once to ``gold``.

    The job uses a snapshot of the lookup files taken at startup.
    """
    centroids_df = read_location_centroids(spark, centroids)
    centroids_df = None if centroids_df is None else materialize(centroids_df)
    bronze_df = to_bronze(feed.read(spark, schemas.RAW_WITH_LOCATIONS), centroids_df)
    return feed.append_to(to_gold(to_silver(bronze_df), read_zones(spark, zones)), gold)


def drop_redeliveries(
    spark: SparkSession, feed: FileStreamSource, records: str
) -> StreamingQuery:
    """Deduplicate trips by ``record_id`` with no time limit and append them to a Parquet directory.

    Seen IDs are kept in the state store, so batches never read or rewrite existing records.
    """
    updates_df = feed.read(spark, schemas.TRIP_UPDATES).drop(SOURCE_POSITION_COLUMN)
    return feed.append_to(updates_df.dropDuplicates(["record_id"]), records)


def keep_gold_current(
    spark: SparkSession, feed: FileStreamSource, zones: str, gold: str, pieces: int = 1
) -> StreamingQuery:
    """Maintain a table of trips whose latest version is valid, enriched with their zones.

    The table's index tracks the latest version of every trip, valid or not. This prevents a
    late-arriving older version from restoring a trip that a correction has invalidated. ``pieces``
    is the number of buckets per date; a correction rewrites only one of them.
    """
    zone_index = ZoneIndex.of(read_zones(spark, zones))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_versions(
            batch_df,
            gold,
            pieces,
            lambda changed_df: zone_index.assign(to_silver(changed_df)),
        )

    updates_df = feed.read(spark, schemas.TRIP_UPDATES).drop(SOURCE_POSITION_COLUMN)
    return feed.for_each_batch(updates_df, gold, process_batch)
