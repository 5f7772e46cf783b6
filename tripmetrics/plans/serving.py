"""Dashboard serving layer: load and reconcile aggregates, and publish drill-down data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DateType

from tripmetrics import schemas
from tripmetrics.conventions import DEFAULT_DATABASE
from tripmetrics.functions.columns import union_with_label
from tripmetrics.operators.aggregates import AGGREGATE_SPECS, compute_aggregates
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.dashboard import (
    build_location_day_documents,
    build_chart_data,
    compute_kpis_from_aggregates,
)
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.plans.report import JobReport, report
from tripmetrics.plans.stages import for_each_aggregate
from tripmetrics.sources import files
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.layers import read_layer
from tripmetrics.sources.lookups import read_markers
from tripmetrics.sources.scratch import materialize

log = logging.getLogger(__name__)

LOCATION_DAYS_COLLECTION = "location_days"
LOCATION_DAYS_SCHEMA = schemas.build_schema(
    pulocationid=schemas.LONG,
    pickup_date=DateType(),
    trips=schemas.LONG,
    total_fare=schemas.DOUBLE,
    trips_by_hour=ArrayType(schemas.LONG),
)


class LoadedAggregate(NamedTuple):
    """An aggregate's rows and their source, either 'table' or 'collection'."""

    rows: DataFrame
    source: str


def load_aggregates(
    spark: SparkSession, aggregates: str, store: str, database: str = DEFAULT_DATABASE
) -> dict[str, LoadedAggregate]:
    """Load each aggregate from its table, or from its collection if the table is missing."""
    document_store = open_store(spark, store, database)

    def load_aggregate(name: str) -> LoadedAggregate:
        table_path = files.join(aggregates, name)
        schema = AGGREGATE_SPECS[name].schema
        if files.exists(spark, table_path):
            return LoadedAggregate(
                read_layer(spark, table_path, if_empty=schema), "table"
            )
        return LoadedAggregate(document_store.read_or_empty(name, schema), "collection")

    return for_each_aggregate(spark, load_aggregate)


def load_collections(
    spark: SparkSession, store: str, database: str = DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """Load each aggregate's collection. Unpublished collections are empty; corrupt ones raise."""
    read_collection = open_store(spark, store, database).read_if_published
    return for_each_aggregate(
        spark, lambda name: read_collection(name, AGGREGATE_SPECS[name].schema)
    )


def collection_totals(
    spark: SparkSession, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the document count and total trip count for each published collection."""
    total_trips = coalesce(F.sum("trips"), lit(0)).alias("trips")
    totals = {
        name: documents.agg(count("*").alias("documents"), total_trips)
        for name, documents in load_collections(spark, store, database).items()
    }
    return union_with_label(totals, "collection_name")


def aggregate_shapes(
    spark: SparkSession, aggregates: str, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the source, row count and column count of each aggregate."""
    shapes = {
        name: df.agg(
            lit(source).alias("loaded_from"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, (df, source) in load_aggregates(
            spark, aggregates, store, database
        ).items()
    }
    return union_with_label(shapes, "aggregate_name")


def overview(
    spark: SparkSession, aggregates: str, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Compute the dashboard KPIs from the stored aggregates, without reading trip-level data."""
    loaded = load_aggregates(spark, aggregates, store, database)
    return compute_kpis_from_aggregates(
        {name: aggregate.rows for name, aggregate in loaded.items()}
    )


def serve_dashboard(
    spark: SparkSession, markers: str, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Build dashboard chart data from the published collections and a CSV file of map markers.

    Logs the KPIs and reads no trip-level data. If a collection is empty, unreadable or times out
    after three seconds, a warning is logged and only that collection's data is omitted.
    """
    document_store = open_store(spark, store, database)

    def load_collection(name: str) -> DataFrame:
        documents = document_store.read_or_empty(name, AGGREGATE_SPECS[name].schema)
        if documents.isEmpty():
            log.warning(
                "collection %s gives no documents: its figures are left out", name
            )
        return documents

    published = for_each_aggregate(spark, load_collection)
    log.info("headlines: %s", compute_kpis_from_aggregates(published).first().asDict())
    return build_chart_data(published, read_markers(spark, markers))


def reconcile(
    spark: SparkSession, gold: str, store: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the documents that differ between the published collections and the gold layer.

    Publishing skips empty or missing tables, so a collection can silently go stale. A document is
    'missing' if it is only in the gold aggregates, 'extra' if it is only published, and 'stale' if
    any field differs. A missing collection is treated as empty, and a corrupt one raises an error.
    """
    gold_aggregates = compute_aggregates(read_layer(spark, gold))

    def to_keyed_documents(name: str, df: DataFrame) -> DataFrame:
        fare = (
            col("total_fare")
            if "total_fare" in df.columns
            else lit(None).cast("double")
        )
        content = to_json(struct(*AGGREGATE_SPECS[name].schema.names)).alias("content")
        return df.select(
            col(*AGGREGATE_SPECS[name].keys).cast("string").alias("group_key"),
            struct("trips", fare.alias("fare"), content).alias("document"),
        )

    combined_by_collection = {
        name: union_with_label(
            {
                "published": to_keyed_documents(name, documents),
                "gold": to_keyed_documents(name, gold_aggregates[name]),
            },
            "side",
        )
        for name, documents in load_collections(spark, store, database).items()
    }
    published, expected = (
        F.max(when(col("side") == side, col("document")))
        for side in ("published", "gold")
    )
    is_stale = (published != expected) | (count("*") > 2)
    difference = when(published.isNull(), "missing").when(expected.isNull(), "extra")
    return (
        union_with_label(combined_by_collection, "collection_name")
        .groupBy("collection_name", "group_key")
        .agg(
            difference.when(is_stale, "stale").alias("difference"),
            published["trips"].alias("published_trips"),
            expected["trips"].alias("gold_trips"),
            published["fare"].alias("published_fare"),
            expected["fare"].alias("gold_fare"),
        )
        .filter(isnotnull("difference"))
    )


def publish_location_days(
    spark: SparkSession, raw: str, store: str, database: str = DEFAULT_DATABASE
) -> JobReport:
    """Publish one document per pickup location and day, from raw trips with location ids."""
    raw_trips = spark.read.parquet(raw)
    documents = materialize(
        build_location_day_documents(to_silver(normalize_raw_trips(raw_trips)))
    )
    document_store = open_store(spark, store, database)
    document_count = document_store.replace(
        LOCATION_DAYS_COLLECTION, documents, ["pulocationid", "pickup_date"]
    )
    return report("publish_location_days", raw_trips.count(), document_count)
