"""Spatial queries: zone assignment, nearest locations, heat maps, detours and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.conventions import ROUTE_COLUMNS
from tripmetrics.operators import spatial, zones
from tripmetrics.plans.screening import review_zones
from tripmetrics.queries import views
from tripmetrics.queries.tables import REPORT_COLUMNS, SourceTables
from tripmetrics.queries.views import LAYER_CTES, great_circle_km, in_city
from tripmetrics.schemas import COORDINATES


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the service areas from CSV as the jobs do, and flag invalid bounding boxes."""
    return review_zones(spark, SourceTables(spark, data_dir).as_csv("service_areas"))


LOAD_ZONE_CSV_SQL = """
SELECT zone_id, nullif(zone_name, '') AS zone_name, min_longitude, max_longitude, min_latitude,
    max_latitude, priority,
    CASE WHEN (isnan(min_longitude) OR isnan(max_longitude)
            OR isnan(min_latitude) OR isnan(max_latitude)) IS NOT false THEN 'missing_bound'
        WHEN min_longitude >= max_longitude OR min_latitude >= max_latitude THEN 'empty_box'
    END AS problem
FROM service_areas"""


def assign_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup and dropoff its best match among thousands of overlapping areas."""
    tables = SourceTables(spark, data_dir)
    trips = tables.gps_trips().select(*REPORT_COLUMNS, *COORDINATES.names)
    return zones.assign_zones(trips, tables.read("service_areas"))


ASSIGN_SERVICE_AREAS_SQL = f"""{LAYER_CTES}
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, pickup_zone, pickup_zone_id, dropoff_zone, dropoff_zone_id
FROM ({views.zoned_trips_sql("gps_silver", "service_areas")})"""


def service_area_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs assigned to each service area to find unused or shadowed areas."""
    tables = SourceTables(spark, data_dir)
    areas = zones.flag_invalid_boxes(
        zones.with_usage_counts(tables.read("service_areas"), tables.gps_trips())
    )
    return areas.select(
        "zone_id", "zone_name", "priority", "problem", "pickups", "dropoffs"
    )


SERVICE_AREA_USAGE_SQL = f"""
WITH placed AS MATERIALIZED ({ASSIGN_SERVICE_AREAS_SQL}),
problems AS (SELECT zone_id, problem FROM ({LOAD_ZONE_CSV_SQL})),
starts AS (SELECT pickup_zone_id AS zone_id, count(*) AS trips FROM placed GROUP BY 1),
stops AS (SELECT dropoff_zone_id AS zone_id, count(*) AS trips FROM placed GROUP BY 1)
SELECT zone_id, zone_name, priority, problem, coalesce(starts.trips, 0) AS pickups,
    coalesce(stops.trips, 0) AS dropoffs
FROM service_areas JOIN problems USING (zone_id)
LEFT JOIN starts USING (zone_id) LEFT JOIN stops USING (zone_id)"""


def recover_swapped_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix swapped longitude and latitude values, then assign zones to the trips."""
    tables = SourceTables(spark, data_dir)
    repaired = spatial.fix_swapped_coordinates(tables.gps_trips())
    return zones.assign_zones(repaired, tables.read("zone_boxes")).select(
        *REPORT_COLUMNS,
        *COORDINATES.names,
        "pickup_zone",
        "dropoff_zone",
        "repaired_ends",
    )


RECOVER_SWAPPED_POINTS_SQL = f"""{LAYER_CTES},
mirrored AS (
    SELECT * EXCLUDE ({", ".join(COORDINATES.names)}),
        pickup_latitude AS a_longitude, pickup_longitude AS a_latitude,
        dropoff_latitude AS b_longitude, dropoff_longitude AS b_latitude,
        {in_city("a")} IS true AS a_fits, {in_city("b")} IS true AS b_fits
    FROM gps_silver),
repaired AS (
    SELECT *, a_fits::INT + b_fits::INT AS repaired_ends,
        if(a_fits, a_longitude, a_latitude) AS pickup_longitude,
        if(a_fits, a_latitude, a_longitude) AS pickup_latitude,
        if(b_fits, b_longitude, b_latitude) AS dropoff_longitude,
        if(b_fits, b_latitude, b_longitude) AS dropoff_latitude
    FROM mirrored)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
    dropoff_longitude, dropoff_latitude, pickup_zone, dropoff_zone, repaired_ends
FROM ({views.zoned_trips_sql("repaired")})"""


def zone_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip endpoints by match outcome: unmatched (by reason), single, by priority or tied."""
    tables = SourceTables(spark, data_dir)
    return zones.count_match_outcomes(tables.gps_trips(), tables.read("zone_boxes"))


ZONE_MATCH_AUDIT_SQL = f"""{LAYER_CTES},
ends AS (
    SELECT 'pickup' AS trip_end, pickup_longitude AS end_longitude, pickup_latitude AS end_latitude
    FROM gps_silver
    UNION ALL SELECT 'dropoff', dropoff_longitude, dropoff_latitude FROM gps_silver)
SELECT trip_end,
    CASE WHEN (isnan(end_longitude) OR isnan(end_latitude)) IS NOT false THEN 'no_point'
        WHEN end_longitude = 0 AND end_latitude = 0 THEN 'zero_point'
        WHEN priorities IS NULL THEN 'outside'
        WHEN len(priorities) = 1 THEN 'single'
        WHEN priorities[1] < priorities[2] THEN 'by_priority' ELSE 'tie' END AS outcome,
    count(*) AS trips, count(*) / (SELECT count(*) FROM gps_silver) AS trip_share
FROM (SELECT *, (SELECT list_sort(list(priority)) FROM zone_boxes WHERE {views.in_box("end")})
        AS priorities
    FROM ends)
GROUP BY 1, 2"""


def overlapping_area_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of service areas whose overlap is ambiguous because they have equal priority."""
    return zones.find_ambiguous_overlaps(
        SourceTables(spark, data_dir).read("service_areas")
    )


OVERLAPPING_AREA_PAIRS_SQL = f"""
WITH boxes AS (SELECT * FROM ({LOAD_ZONE_CSV_SQL}) WHERE problem IS NULL)
SELECT a.zone_id AS zone_id_a, b.zone_id AS zone_id_b, a.priority,
    greatest(a.min_longitude, b.min_longitude) AS min_longitude,
    least(a.max_longitude, b.max_longitude) AS max_longitude,
    greatest(a.min_latitude, b.min_latitude) AS min_latitude,
    least(a.max_latitude, b.max_latitude) AS max_latitude
FROM boxes a JOIN boxes b ON a.zone_id < b.zone_id AND a.priority IS NOT DISTINCT FROM b.priority
    AND a.min_longitude < b.max_longitude AND b.min_longitude < a.max_longitude
    AND a.min_latitude < b.max_latitude AND b.min_latitude < a.max_latitude"""


def snap_to_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the nearest location IDs to GPS records so that the two schemas are comparable."""
    tables = SourceTables(spark, data_dir)
    snapped = spatial.snap_to_locations(
        tables.read("gps_trips"), tables.read("location_centroids")
    )
    return snapped.select(
        *REPORT_COLUMNS, *ROUTE_COLUMNS, "pickup_offset_km", "dropoff_offset_km"
    )


SNAP_TO_NEAREST_LOCATION_SQL = f"""
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, a.id AS pulocationid,
    b.id AS dolocationid, a.km AS pickup_offset_km, b.km AS dropoff_offset_km
FROM (SELECT *,
        (SELECT min({{km: {great_circle_km("pickup_", "")}, id: location_id}})
         FROM location_centroids WHERE {in_city("pickup")}) AS a,
        (SELECT min({{km: {great_circle_km("dropoff_", "")}, id: location_id}})
         FROM location_centroids WHERE {in_city("dropoff")}) AS b
    FROM gps_trips)"""


def pickup_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and revenue into heat map cells at three zoom levels."""
    return spatial.build_density_grid(SourceTables(spark, data_dir).gps_trips())


PICKUP_DENSITY_GRID_SQL = f"""{LAYER_CTES}
SELECT cells_per_degree, floor(pickup_longitude * cells_per_degree)::INT AS cell_x,
    floor(pickup_latitude * cells_per_degree)::INT AS cell_y, count(*) AS trips, {views.TOTAL_FARE}
FROM (SELECT *, unnest([64, 256, 1024]) AS cells_per_degree FROM gps_silver)
WHERE {in_city("pickup")} GROUP BY 1, 2, 3"""


def detour_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of metered to straight-line distance per pickup zone."""
    return spatial.compute_detour_ratios(
        SourceTables(spark, data_dir).gps_trips("pickup")
    )


DETOUR_BY_ZONE_SQL = f"""{LAYER_CTES}
SELECT pickup_zone, count(*) AS trips, sum(trip_distance_km) / sum(straight) AS detour_ratio,
    count(*) FILTER (trip_distance_km > 2 * straight) AS long_way_trips
FROM (SELECT *, {great_circle_km("pickup_", "dropoff_")} AS straight
    FROM gps_gold WHERE {in_city("pickup")} AND {in_city("dropoff")})
WHERE straight >= 0.5 GROUP BY 1"""


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high pickup density as candidates for new zones."""
    return spatial.detect_hotspots(SourceTables(spark, data_dir).gps_trips())


PICKUP_HOTSPOTS_SQL = f"""{LAYER_CTES},
dense AS (
    SELECT floor(pickup_longitude * 512)::INT AS cell_x,
        floor(pickup_latitude * 512)::INT AS cell_y, count(*) AS trips
    FROM gps_silver WHERE {in_city("pickup")} GROUP BY 1, 2
    QUALIFY count(*) >= avg(count(*)) OVER ()),
touching AS MATERIALIZED (
    SELECT [a.cell_x, a.cell_y] AS cell, [b.cell_x, b.cell_y] AS other
    FROM dense a JOIN dense b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1),
reached AS (
    SELECT cell, cell AS origin FROM touching GROUP BY cell HAVING cell = min(other)
    UNION SELECT other, origin FROM reached JOIN touching USING (cell))
SELECT dense.*, lowest[1] AS hotspot_x, lowest[2] AS hotspot_y,
    count(*) OVER (PARTITION BY lowest) AS hotspot_cells,
    sum(trips) OVER (PARTITION BY lowest)::BIGINT AS hotspot_trips
FROM dense JOIN (SELECT cell, min(origin) AS lowest FROM reached GROUP BY 1)
    ON cell = [cell_x, cell_y]"""
