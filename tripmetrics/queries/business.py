"""Business aggregates for demand, trip duration and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators.aggregates import REVENUE_BY_ZONE_AND_DAY, AGGREGATE_SPECS
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import (
    AVG_DISTANCE,
    AVG_DURATION,
    AVG_FARE,
    TOTAL_FARE,
    LAYER_CTES,
)


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean fare by hour of day."""
    return AGGREGATE_SPECS["demand_by_hour"].of(SourceTables(spark, data_dir).trips())


DEMAND_BY_HOUR_SQL = f"""{LAYER_CTES}
SELECT hour_of_day, count(*) AS trips, {AVG_FARE} FROM silver GROUP BY 1 ORDER BY 1"""


def demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean fare by day of week, with the day name and a weekend flag."""
    return AGGREGATE_SPECS["demand_by_day"].of(SourceTables(spark, data_dir).trips())


DEMAND_BY_DAY_SQL = f"""{LAYER_CTES}
SELECT day_of_week, count(*) AS trips, {AVG_FARE},
    ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][day_of_week + 1]
        AS day_name,
    day_of_week >= 5 AS is_weekend
FROM silver GROUP BY 1 ORDER BY 1"""


def top_zones_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by trip count, with their revenue."""
    return AGGREGATE_SPECS["top_zones_origin"].of(
        SourceTables(spark, data_dir).trips("pickup")
    )


TOP_ZONES_ORIGIN_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, count(*) AS trips, {TOTAL_FARE}
FROM gold GROUP BY 1 ORDER BY trips DESC, 1 LIMIT 10"""


def top_zones_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dropoff zones by trip count, with their revenue."""
    return AGGREGATE_SPECS["top_zones_destination"].of(
        SourceTables(spark, data_dir).trips("dropoff")
    )


TOP_ZONES_DESTINATION_SQL = f"""{LAYER_CTES}
SELECT dropoff_zone, count(*) AS trips, {TOTAL_FARE}
FROM gold GROUP BY 1 ORDER BY trips DESC, 1 LIMIT 10"""


def revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean fare by pickup zone, highest total first."""
    return AGGREGATE_SPECS["revenue_by_zone"].of(
        SourceTables(spark, data_dir).trips("pickup")
    )


REVENUE_BY_ZONE_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, {TOTAL_FARE}, {AVG_FARE}, count(*) AS trips
FROM gold GROUP BY 1 ORDER BY total_fare DESC, 1"""


def avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean duration and distance by hour of day."""
    return AGGREGATE_SPECS["avg_duration_by_hour"].of(
        SourceTables(spark, data_dir).trips()
    )


AVG_DURATION_BY_HOUR_SQL = f"""{LAYER_CTES}
SELECT hour_of_day, {AVG_DURATION}, {AVG_DISTANCE}, count(*) AS trips
FROM silver GROUP BY 1 ORDER BY 1"""


def avg_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean duration and distance by pickup zone, longest duration first."""
    return AGGREGATE_SPECS["avg_duration_by_zone"].of(
        SourceTables(spark, data_dir).trips("pickup")
    )


AVG_DURATION_BY_ZONE_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, {AVG_DURATION}, {AVG_DISTANCE}, count(*) AS trips
FROM gold GROUP BY 1 ORDER BY avg_duration_min DESC, 1"""


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean fare by payment type, highest total first. Tips are excluded."""
    return AGGREGATE_SPECS["revenue_by_payment_type"].of(
        SourceTables(spark, data_dir).trips()
    )


REVENUE_BY_PAYMENT_TYPE_SQL = f"""{LAYER_CTES}
SELECT payment_type, {TOTAL_FARE}, {AVG_FARE}, count(*) AS trips
FROM silver GROUP BY 1 ORDER BY total_fare DESC, 1"""


def revenue_by_zone_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean fare by pickup zone and day of week."""
    return REVENUE_BY_ZONE_AND_DAY.of(SourceTables(spark, data_dir).trips("pickup"))


REVENUE_BY_ZONE_AND_DAY_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, day_of_week, {TOTAL_FARE}, {AVG_FARE}, count(*) AS trips
FROM gold GROUP BY 1, 2 ORDER BY 1, 2"""
