"""Fleet utilization queries: concurrent trips, shifts, idle time and ride pooling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import demand, routes, shifts
from tripmetrics.operators.zones import assign_zones
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import (
    TOTAL_FARE,
    LAYER_CTES,
    great_circle_km,
    in_city,
    epoch_seconds,
)


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and passengers at each minute, to size the fleet for peak load."""
    return demand.compute_fleet_load(SourceTables(spark, data_dir).trips())


TRIPS_IN_PROGRESS_SQL = f"""{LAYER_CTES}
SELECT minute_start, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers
FROM (SELECT pickup_datetime, passenger_count,
        unnest(range(date_trunc('minute', pickup_datetime), dropoff_datetime, INTERVAL 1 MINUTE))
            AS minute_start
    FROM silver)
WHERE minute_start >= pickup_datetime GROUP BY 1"""


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup location that could be pooled with another on the same route."""
    return routes.count_poolable_trips(
        SourceTables(spark, data_dir).trips(), "vendorid"
    )


POOLABLE_TRIPS_SQL = f"""{LAYER_CTES},
rides AS MATERIALIZED (
    SELECT row_number() OVER () AS ride, pulocationid, dolocationid, pickup_datetime AS pickup
    FROM routed GROUP BY vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
SELECT a.pulocationid, count(DISTINCT a.ride) AS trips,
    count(DISTINCT a.ride) FILTER (a.ride <> b.ride) AS poolable_trips,
    poolable_trips / trips AS poolable_share
FROM rides a JOIN rides b ON a.pulocationid = b.pulocationid AND a.dolocationid = b.dolocationid
    AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 300000000
GROUP BY 1"""


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's trips into shifts, with revenue and occupied time."""
    return shifts.sessionize_shifts(SourceTables(spark, data_dir).trips(), "vendorid")


DRIVER_SHIFTS_SQL = f"""{LAYER_CTES},
spans AS (
    SELECT vendorid, fare_amount, {epoch_seconds("pickup_datetime")} AS begins,
        begins + seconds AS ends,
        max(ends) OVER (PARTITION BY vendorid ORDER BY begins
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM silver WHERE vendorid IS NOT NULL)
SELECT vendorid, make_timestamp(min(begins) * 1000000) AS shift_start,
    make_timestamp(max(ends) * 1000000) AS shift_end, count(*) AS trips, {TOTAL_FARE},
    sum(greatest(0, ends - greatest(begins, reached)))::BIGINT AS occupied_seconds
FROM (SELECT *, count(*) FILTER (begins - reached > 4 * 3600)
        OVER (PARTITION BY vendorid ORDER BY begins) AS shift
    FROM spans)
GROUP BY vendorid, shift"""


def double_booked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose trips overlap in time, which may indicate a shared or cloned account."""
    return shifts.detect_overlapping_trips(
        SourceTables(spark, data_dir).trips(), "vendorid"
    )


DOUBLE_BOOKED_ACCOUNTS_SQL = f"""{LAYER_CTES},
rides AS (
    SELECT DISTINCT vendorid, pickup_datetime, dropoff_datetime FROM silver
    WHERE vendorid IS NOT NULL),
changes AS (
    SELECT vendorid, {epoch_seconds("pickup_datetime")} AS moment, 1 AS step FROM rides
    UNION ALL SELECT vendorid, {epoch_seconds("dropoff_datetime")}, -1 FROM rides),
stretches AS (
    SELECT vendorid, step, sum(step) OVER in_time AS meters,
        lead(moment) OVER in_time - moment AS seconds
    FROM changes WINDOW in_time AS (PARTITION BY vendorid ORDER BY moment))
SELECT vendorid, count(*) FILTER (step = 1) AS trips,
    sum(meters * seconds)::BIGINT AS metered_seconds,
    sum(greatest(meters - 1, 0) * seconds)::BIGINT AS overlap_seconds,
    overlap_seconds / metered_seconds AS overlap_share
FROM stretches GROUP BY 1 HAVING overlap_seconds > 0"""


def idle_time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate idle time between consecutive trips by dropoff zone."""
    tables = SourceTables(spark, data_dir)
    return shifts.aggregate_idle_periods(
        tables.with_zones(
            shifts.compute_idle_periods(tables.trips(), "vendorid"), "dropoff"
        )
    )


IDLE_TIME_BY_ZONE_SQL = f"""{LAYER_CTES}
SELECT dropoff_zone, count(*) AS waits, avg(gap) / 60 AS avg_wait_min
FROM (SELECT dropoff_zone,
        lead({epoch_seconds("pickup_datetime")}) OVER (PARTITION BY vendorid
            ORDER BY pickup_datetime, dropoff_datetime, dolocationid NULLS LAST)
        - {epoch_seconds("dropoff_datetime")} AS gap
    FROM gold WHERE vendorid IS NOT NULL)
WHERE gap BETWEEN 0 AND 240 * 60 GROUP BY 1"""


def empty_running_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the great-circle distance from each dropoff to the next pickup by dropoff zone."""
    tables = SourceTables(spark, data_dir)
    empty_runs = shifts.compute_empty_runs(tables.gps_trips(), "vendorid")
    return shifts.aggregate_empty_runs(
        assign_zones(empty_runs, tables.read("zone_boxes"), ["dropoff"])
    )


EMPTY_RUNNING_BY_ZONE_SQL = f"""{LAYER_CTES},
placed AS (
    SELECT vendorid, dropoff_zone, {epoch_seconds("pickup_datetime")} AS start,
        {epoch_seconds("dropoff_datetime")} AS stop,
        if({in_city("pickup")}, pickup_longitude, NULL) AS a_longitude,
        if({in_city("pickup")}, pickup_latitude, NULL) AS a_latitude,
        if({in_city("dropoff")}, dropoff_longitude, NULL) AS b_longitude,
        if({in_city("dropoff")}, dropoff_latitude, NULL) AS b_latitude
    FROM gps_gold WHERE vendorid IS NOT NULL),
followed AS (
    SELECT *, lead(start) OVER cab - stop AS wait,
        lead(a_longitude) OVER cab AS next_longitude, lead(a_latitude) OVER cab AS next_latitude
    FROM placed
    WINDOW cab AS (PARTITION BY vendorid
        ORDER BY start, stop, a_longitude, a_latitude, b_longitude, b_latitude))
SELECT dropoff_zone, count(*) AS empty_runs, sum(km) AS empty_km, avg(km) AS avg_empty_km
FROM (SELECT *, {great_circle_km("b_", "next_")} AS km FROM followed)
WHERE km IS NOT NULL AND wait BETWEEN 0 AND 240 * 60 GROUP BY 1"""
