"""Queries that run batch jobs on the source tables and read their output from scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tripmetrics.functions.amounts import rounded_sum
from tripmetrics.functions.columns import union_with_label
from tripmetrics.operators.aggregates import AGGREGATE_SPECS
from tripmetrics.plans import history, inspection, screening, stages
from tripmetrics.plans.chain import run_chain
from tripmetrics.queries import views
from tripmetrics.queries.business import REVENUE_BY_ZONE_SQL
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import LAYER_CTES
from tripmetrics.sources import files
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.layers import read_layer
from tripmetrics.sources.partitions import read_partitions
from tripmetrics.sources.scratch import new_scratch_path


def run_full_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five pipeline stages and return the published revenue by zone."""
    tables = SourceTables(spark, data_dir)
    store_path = new_scratch_path(spark, "store")
    run_chain(
        spark,
        raw=tables.path("raw_trips"),
        zones=tables.as_csv("zone_boxes"),
        layers=new_scratch_path(spark, "layers"),
        store=store_path,
        centroids=tables.as_csv("location_centroids"),
    )
    revenue_spec = AGGREGATE_SPECS["revenue_by_zone"]
    published = open_store(spark, store_path).read_if_published(
        "revenue_by_zone", revenue_spec.schema
    )
    return revenue_spec.ordered(published)


RUN_FULL_CHAIN_SQL = REVENUE_BY_ZONE_SQL


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze layer from reports with location IDs, adding each location's centroid."""
    return read_layer(spark, _build_bronze(SourceTables(spark, data_dir), "raw_trips"))


# The SQL for this and the other layers omits the generated ``trip_id``.
INGEST_TRIPS_SQL = f"{LAYER_CTES} SELECT {views.BRONZE_COLUMNS} FROM bronze"


def ingest_gps_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze layer from GPS reports, preserving their coordinates."""
    return read_layer(spark, _build_bronze(SourceTables(spark, data_dir), "gps_trips"))


INGEST_GPS_TRIPS_SQL = f"{LAYER_CTES} SELECT {views.BRONZE_COLUMNS} FROM gps_bronze"


def ingest_without_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze layer without a centroid file, using fallback coordinates per location."""
    bronze_path = new_scratch_path(spark, "bronze")
    missing_path = new_scratch_path(spark, "location_centroids")
    stages.ingest(
        spark,
        SourceTables(spark, data_dir).path("raw_trips"),
        bronze_path,
        missing_path,
    )
    return read_layer(spark, bronze_path)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer: valid trips with their duration, hour and day of week."""
    bronze_path = _build_bronze(SourceTables(spark, data_dir), "raw_trips")
    return read_layer(spark, _build_silver(spark, bronze_path))


CLEAN_TRIPS_SQL = f"{LAYER_CTES} SELECT {views.SILVER_COLUMNS} FROM silver"


def clean_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from all-string input that contains some malformed values."""
    return read_layer(
        spark, _build_silver(spark, SourceTables(spark, data_dir).path("text_trips"))
    )


CLEAN_TEXT_TRIPS_SQL = f"""
WITH typed AS (
    SELECT * REPLACE ({", ".join(f"{sql} AS {name}" for name, sql in views.CAST_EXPRESSIONS.items())})
    FROM text_trips)
SELECT trip_id, {views.SILVER_COLUMNS} FROM ({views.cleaned_trips_sql("typed")})"""


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer from location ID reports: valid trips with pickup and dropoff zones."""
    return read_layer(spark, _build_gold(SourceTables(spark, data_dir), "raw_trips"))


ENRICH_TRIPS_SQL = f"{LAYER_CTES} SELECT {views.GOLD_COLUMNS} FROM gold"


def enrich_gps_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold layer from GPS reports."""
    return read_layer(spark, _build_gold(SourceTables(spark, data_dir), "gps_trips"))


ENRICH_GPS_TRIPS_SQL = f"{LAYER_CTES} SELECT {views.GOLD_COLUMNS} FROM gps_gold"


def build_aggregate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight business aggregates from the gold layer and return their union."""
    tables = SourceTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "aggregates")
    stages.analyse(
        spark,
        _build_refined_layer(tables, "raw_trips", tables.as_csv("zone_boxes")),
        output_dir,
    )
    aggregates = {
        name: spark.read.schema(spec.schema)
        .parquet(files.join(output_dir, name))
        .withColumn("group_key", col(*spec.keys).cast("string"))
        for name, spec in AGGREGATE_SPECS.items()
    }
    metric_columns = (
        "trips",
        "total_fare",
        "avg_fare",
        "avg_duration_min",
        "avg_distance_km",
    )
    return union_with_label(aggregates, "aggregate_name").select(
        "aggregate_name", "group_key", *metric_columns
    )


BUILD_AGGREGATE_SUITE_SQL = (
    f"{LAYER_CTES} SELECT * FROM ({views.union_aggregates_sql()})"
)


def combine_raw_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one gold history from both raw schemas and aggregate it by month and pickup zone."""
    tables = SourceTables(spark, data_dir)
    gold_path = new_scratch_path(spark, "gold")
    history.build_gold_history(
        spark,
        [tables.path("raw_trips"), tables.path("gps_trips")],
        tables.as_csv("zone_boxes"),
        gold_path,
        tables.as_csv("location_centroids"),
    )
    by_month_and_zone = read_partitions(spark, gold_path).groupBy(
        "pickup_month", "pickup_zone"
    )
    return by_month_and_zone.agg(
        count("*").alias("trips"),
        rounded_sum("fare_amount").alias("total_fare"),
        count_if("has_own_points").alias("coordinate_trips"),
    )


COMBINE_RAW_LAYOUTS_SQL = f"""{LAYER_CTES}
SELECT date_trunc('month', pickup_date)::DATE AS pickup_month, pickup_zone, count(*) AS trips,
    {views.TOTAL_FARE}, count(*) FILTER (own_points) AS coordinate_trips
FROM (SELECT pickup_date, pickup_zone, fare_amount, false AS own_points FROM gold
    UNION ALL SELECT pickup_date, pickup_zone, fare_amount, true FROM gps_gold)
GROUP BY 1, 2"""


def sample_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 5% of the raw reports, for development runs."""
    output_path = new_scratch_path(spark, "sample")
    screening.sample(
        spark, SourceTables(spark, data_dir).path("raw_trips"), output_path
    )
    return read_layer(spark, output_path)


def inspect_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and first five rows of the bronze, silver and gold layers."""
    tables = SourceTables(spark, data_dir)
    gold_path = new_scratch_path(spark, "gold")
    bronze_path = _build_bronze(tables, "raw_trips")
    layer_paths = {
        "bronze": bronze_path,
        "silver": _build_silver(spark, bronze_path),
        "gold": gold_path,
    }
    stages.enrich(spark, layer_paths["silver"], tables.as_csv("zone_boxes"), gold_path)
    summaries = {
        name: inspection.inspect_layer(spark, path)
        for name, path in layer_paths.items()
    }
    return union_with_label(summaries, "layer")


def _build_bronze(tables: SourceTables, table: str) -> str:
    bronze_path = new_scratch_path(tables.spark, "bronze")
    stages.ingest(
        tables.spark, tables.path(table), bronze_path, _centroids_path(tables, table)
    )
    return bronze_path


def _build_silver(spark: SparkSession, bronze: str) -> str:
    silver_path = new_scratch_path(spark, "silver")
    stages.clean(spark, bronze, silver_path)
    return silver_path


def _build_gold(tables: SourceTables, table: str) -> str:
    gold_path = new_scratch_path(tables.spark, "gold")
    stages.enrich(
        tables.spark,
        _build_refined_layer(tables, table),
        tables.as_csv("zone_boxes"),
        gold_path,
    )
    return gold_path


def _build_refined_layer(
    tables: SourceTables, table: str, zones: str | None = None
) -> str:
    layer_path = new_scratch_path(tables.spark, "gold" if zones else "silver")
    stages.refine(
        tables.spark,
        tables.path(table),
        layer_path,
        _centroids_path(tables, table),
        zones,
    )
    return layer_path


def _centroids_path(tables: SourceTables, table: str) -> str | None:
    return tables.as_csv("location_centroids") if table == "raw_trips" else None
