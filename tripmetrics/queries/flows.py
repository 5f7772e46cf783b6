"""Origin-destination flow and travel time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.conventions import TRIP_ENDPOINTS
from tripmetrics.operators import flows, routes
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import (
    AVG_DISTANCE,
    AVG_DURATION,
    TOTAL_FARE,
    LAYER_CTES,
    in_box,
)


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean duration by pickup and dropoff zone."""
    return flows.build_od_matrix(SourceTables(spark, data_dir).trips(*TRIP_ENDPOINTS))


ORIGIN_DESTINATION_MATRIX_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, dropoff_zone, count(*) AS trips, {TOTAL_FARE}, {AVG_DURATION},
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS origin_share
FROM gold GROUP BY 1, 2"""


def airport_trip_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean duration and distance of airport trips with the overall means."""
    tables = SourceTables(spark, data_dir)
    centroids = tables.read("location_centroids")
    zones = tables.read("zone_boxes")
    return flows.compare_airport_trips(tables.trips(), centroids, zones)


AIRPORT_TRIP_COMPARISON_SQL = f"""{LAYER_CTES}
SELECT CASE WHEN leaves AND reaches THEN 'between_airports' WHEN leaves THEN 'from_airport'
        WHEN reaches THEN 'to_airport' ELSE 'city' END AS trip_kind,
    count(*) AS trips, {AVG_DURATION}, {AVG_DISTANCE},
    avg(seconds) / (SELECT avg(seconds) FROM silver) AS duration_ratio,
    avg(trip_distance_km) / (SELECT avg(trip_distance_km) FROM silver) AS distance_ratio
FROM (SELECT *,
        EXISTS (FROM zone_boxes WHERE priority = 1 AND {in_box("pickup")}) AS leaves,
        EXISTS (FROM zone_boxes WHERE priority = 1 AND {in_box("dropoff")}) AS reaches
    FROM silver)
GROUP BY 1"""


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow (arrivals minus departures) per zone, with a daily running total."""
    return flows.compute_net_flows(SourceTables(spark, data_dir).trips(*TRIP_ENDPOINTS))


ZONE_NET_FLOW_BY_HOUR_SQL = f"""{LAYER_CTES}
SELECT zone_name, hour_start, count(*) FILTER (step < 0) AS departures,
    count(*) FILTER (step > 0) AS arrivals, sum(step)::BIGINT AS net_flow,
    sum(sum(step)) OVER (PARTITION BY zone_name, hour_start::DATE ORDER BY hour_start)::BIGINT
        AS day_balance
FROM (SELECT pickup_zone AS zone_name, date_trunc('hour', pickup_datetime) AS hour_start, -1 AS step
    FROM gold UNION ALL SELECT dropoff_zone, date_trunc('hour', dropoff_datetime), 1 FROM gold)
GROUP BY 1, 2"""


def top_destinations_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations per location, for weekdays and for weekends."""
    return routes.rank_top_destinations(SourceTables(spark, data_dir).trips())


TOP_DESTINATIONS_PER_LOCATION_SQL = f"""{LAYER_CTES}
SELECT pulocationid, is_weekend,
    row_number() OVER (origin ORDER BY trips DESC, dolocationid)::INT AS place,
    dolocationid, trips, trips / sum(trips) OVER origin AS trip_share
FROM (SELECT pulocationid, dolocationid, day_of_week >= 5 AS is_weekend, count(*) AS trips
    FROM routed GROUP BY 1, 2, 3)
WINDOW origin AS (PARTITION BY pulocationid, is_weekend)
QUALIFY place <= 3"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations by route and six-hour time band."""
    return routes.compute_duration_percentiles(SourceTables(spark, data_dir).trips())


ROUTE_DURATION_PERCENTILES_SQL = f"""{LAYER_CTES}
SELECT pulocationid, dolocationid, time_band, trips,
    sorted[(trips * 50 + 99) // 100] AS p50_seconds,
    sorted[(trips * 90 + 99) // 100] AS p90_seconds,
    sorted[(trips * 99 + 99) // 100] AS p99_seconds
FROM (SELECT pulocationid, dolocationid, hour_of_day // 6 AS time_band, count(*) AS trips,
        list_sort(list(seconds)) AS sorted
    FROM routed GROUP BY 1, 2, 3)"""


def congestion_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median speed by zone and hour, and slowdown relative to the zone's fastest hour."""
    return flows.compute_congestion(SourceTables(spark, data_dir).trips("pickup"))


CONGESTION_BY_ZONE_HOUR_SQL = f"""{LAYER_CTES}
SELECT *, max(speed_kmh) OVER (PARTITION BY pickup_zone) / speed_kmh AS slowdown
FROM (SELECT pickup_zone, hour_of_day, count(*) AS trips,
        quantile_disc(ceil(trip_distance_km * 36000 / seconds) / 10, 0.5) AS speed_kmh
    FROM gold GROUP BY 1, 2)"""


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all locations, using routes with enough trips."""
    return routes.build_travel_time_matrix(SourceTables(spark, data_dir).trips())


def flow_rank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by PageRank on the passenger flow graph."""
    return flows.compute_cell_page_rank(SourceTables(spark, data_dir).gps_trips())


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected locations in the trip graph."""
    tables = SourceTables(spark, data_dir)
    return flows.detect_location_communities(
        tables.trips(), tables.read("location_centroids")
    )
