"""Spatial analyses of trips with pickup and dropoff coordinates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from tripmetrics.conventions import (
    CITY_LATITUDES,
    CITY_LONGITUDES,
    TRIP_ENDPOINTS,
    LOCATION_COLUMNS,
)
from tripmetrics.functions import geo
from tripmetrics.functions.columns import explode_range
from tripmetrics.operators.aggregates import (
    metric_columns,
    merge_totals_exprs,
    aggregate_trip_totals,
)
from tripmetrics.operators.graphs import connected_components
from tripmetrics.operators.joins import Lookup
from tripmetrics.sources.scratch import materialize, workspace

_CITY_BOUNDS = (CITY_LONGITUDES, CITY_LATITUDES)

# The nearest-neighbour search grid is refined by this factor per axis on each iteration, until it
# has this many cells per location. Most cells then have only one or two candidates.
_GRID_REFINEMENT_FACTOR = 4
_CELLS_PER_LOCATION = 64

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def snap_to_locations(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest location id and ``<endpoint>_offset_km`` for each endpoint in the city.

    Uses great-circle distance and breaks ties by lowest id. Each endpoint is compared only with
    the candidates for its grid cell. These always include the nearest, so the result is exact.
    """
    grid_size, candidates = _build_candidate_grid(centroids)
    index = Lookup.materialized(candidates)
    for endpoint, location_col in LOCATION_COLUMNS.items():
        coords = geo.point(endpoint)
        x, y = (
            least(
                floor((coordinate - low) / (high - low) * grid_size), lit(grid_size - 1)
            )
            for coordinate, (low, high) in zip(coords, _CITY_BOUNDS)
        )
        trips = trips.withColumn("_cell", when(geo.in_city(coords), x * grid_size + y))
        nearest_cols = {
            location_col: col("_nearest.id"),
            f"{endpoint}_offset_km": col("_nearest.km"),
        }
        trips = (
            index.join_to(trips, ["_cell"])
            .withColumn("_nearest", _nearest_location(coords, col("_candidates")))
            .withColumns(nearest_cols)
            .drop("_cell", "_candidates", "_nearest")
        )
    return trips


def fix_swapped_coordinates(trips: DataFrame) -> DataFrame:
    """Swap longitude and latitude where the swapped point falls within the city bounds.

    Adds ``repaired_ends``, the number of endpoints corrected for each trip.
    """
    corrected_cols, repair_flags = {}, []
    for endpoint in TRIP_ENDPOINTS:
        coords = geo.point(endpoint)
        swapped = geo.Point(coords.latitude, coords.longitude)
        was_swapped = geo.in_city(swapped)
        repair_flags.append(when(was_swapped, 1).otherwise(0))
        for axis, original, replacement in zip(coords._fields, coords, swapped):
            corrected_cols[f"{endpoint}_{axis}"] = when(
                was_swapped, replacement
            ).otherwise(original)
    return trips.withColumns({**corrected_cols, "repaired_ends": sum(repair_flags)})


def build_density_grid(
    trips: DataFrame, levels: Sequence[int] = (64, 256, 1024)
) -> DataFrame:
    """Aggregate pickups and revenue per grid cell at each resolution level (cells per degree).

    Trips are aggregated once at the finest level, then rolled up to the coarser levels.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"every level must divide the finest one: {levels}")
    pickup = geo.point("pickup")
    rollup_keys = [
        floor(col(name) / (finest_level / col("cells_per_degree")))
        .cast("int")
        .alias(name)
        for name in ("cell_x", "cell_y")
    ]
    return (
        aggregate_trip_totals(
            trips.filter(geo.in_city(pickup)), *geo.grid_cell(pickup, finest_level)
        )
        .withColumn("cells_per_degree", explode(lit(list(levels))))
        .groupBy("cells_per_degree", *rollup_keys)
        .agg(*merge_totals_exprs())
        .select(
            "cells_per_degree",
            "cell_x",
            "cell_y",
            *metric_columns("trips", "total_fare"),
        )
    )


def compute_detour_ratios(
    trips: DataFrame, min_km: float = 0.5, detour_threshold: float = 2.0
) -> DataFrame:
    """Compute the ratio of metered to straight-line distance per pickup zone.

    ``long_way_trips`` counts trips whose ratio exceeds ``detour_threshold``. Trips whose endpoints
    are less than ``min_km`` apart are excluded, as their ratio is unreliable.
    """
    metered_km = col("trip_distance_km")
    straight_km = col("straight_km")
    is_eligible = straight_km >= min_km
    # Aggregate conditionally: a filter would be pushed down and compute the distance twice.
    return (
        trips.withColumn("straight_km", geo.straight_line_km())
        .groupBy("pickup_zone")
        .agg(
            count_if(is_eligible).alias("trips"),
            (
                F.sum(when(is_eligible, metered_km))
                / F.sum(when(is_eligible, straight_km))
            ).alias("detour_ratio"),
            count_if(is_eligible & (metered_km > detour_threshold * straight_km)).alias(
                "long_way_trips"
            ),
        )
        .filter(col("trips") > 0)
    )


def find_frequent_corridors(
    trips: DataFrame, cells_per_degree: int = 64, min_share: float = 0.002
) -> DataFrame:
    """Return pickup/dropoff cell pairs that account for at least ``min_share`` of in-city trips.

    The grid bounds the number of corridors, so map-side aggregation is as cheap as a frequency
    sketch, and ``estimated_trips`` is exact.
    """
    pickup_cell = geo.grid_cell(geo.point("pickup"), cells_per_degree, "from")
    dropoff_cell = geo.grid_cell(geo.point("dropoff"), cells_per_degree, "to")
    corridors = trips.filter(geo.endpoints_in_city()).groupBy(
        *pickup_cell, *dropoff_cell
    )
    counts = corridors.agg(count("*").alias("estimated_trips"))
    total_trips = counts.agg(F.sum("estimated_trips")).scalar()
    return counts.filter(col("estimated_trips") / total_trips >= min_share)


def detect_hotspots(trips: DataFrame, cells_per_degree: int = 512) -> DataFrame:
    """Return dense pickup cells, each labelled with its hotspot.

    A cell is dense if its trip count is at least the mean over non-empty cells. A hotspot is an
    8-connected component of dense cells, identified by its cell with the lowest x, then y.
    """
    pickup = geo.point("pickup")
    trips_by_cell = trips.filter(geo.in_city(pickup)).groupBy(
        *geo.grid_cell(pickup, cells_per_degree)
    )
    counts = trips_by_cell.agg(count("*").alias("trips"))
    dense_cells = counts.filter(col("trips") >= counts.agg(avg("trips")).scalar())
    dense_cells = materialize(
        dense_cells.withColumn("node", geo.cell_id("cell_x", "cell_y"))
    )

    neighbour_ids = [
        geo.cell_id(col("cell_x") + x, col("cell_y") + y) for x, y in _NEIGHBOUR_OFFSETS
    ]
    candidate_edges = dense_cells.select(
        col("node").alias("source"), explode(array(*neighbour_ids)).alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("target")), "target", "semi"
    )
    with workspace(trips.sparkSession, "hotspots") as scratch:
        members = dense_cells.join(connected_components(edges, scratch), "node", "left")
        members = materialize(
            members.withColumn("component", coalesce("component", "node"))
        )
    totals = members.groupBy("component").agg(
        count("*").alias("hotspot_cells"), F.sum("trips").alias("hotspot_trips")
    )
    hotspot_cols = geo.cell_from_id("component", "hotspot")
    return members.join(totals, "component").select(
        "cell_x", "cell_y", "trips", *hotspot_cols, "hotspot_cells", "hotspot_trips"
    )


def _build_candidate_grid(centroids: DataFrame) -> tuple[int, DataFrame]:
    """Build a square city grid; return its cells per side and nearest-location candidates per cell.

    By the triangle inequality, a location cannot be nearest anywhere in a cell if its distance to
    the centre exceeds the minimum by more than the cell's diagonal. Each iteration subdivides the
    cells and tests only the parent cell's candidates.
    """
    target_cell_count = _CELLS_PER_LOCATION * centroids.count()
    # Deduplicate locations by coordinates, since ties always resolve to the lowest id.
    locations = centroids.groupBy("longitude", "latitude").agg(
        F.min("location_id").alias("id")
    )
    grid_size, candidates = 1, locations.withColumns(
        {"x": lit(0).cast("long"), "y": lit(0)}
    )
    while grid_size**2 < target_cell_count:
        grid_size *= _GRID_REFINEMENT_FACTOR
        for axis in ("x", "y"):
            candidates = candidates.withColumn(
                "part", explode_range(_GRID_REFINEMENT_FACTOR)
            )
            candidates = candidates.withColumn(
                axis, col(axis) * _GRID_REFINEMENT_FACTOR + col("part")
            )
        width, height = ((high - low) / grid_size for low, high in _CITY_BOUNDS)
        centre = geo.Point(
            CITY_LONGITUDES[0] + (col("x") + 0.5) * width,
            CITY_LATITUDES[0] + (col("y") + 0.5) * height,
        )
        diagonal_km = geo.EARTH_RADIUS_KM * math.radians(math.hypot(width, height))
        candidates = (
            candidates.withColumn("km", geo.great_circle_km(centre, geo.point()))
            .withColumn("least_km", F.min("km").over(Window.partitionBy("x", "y")))
            .filter(col("km") <= col("least_km") + diagonal_km)
        )
    cells = candidates.groupBy((col("x") * grid_size + col("y")).alias("_cell"))
    return grid_size, cells.agg(
        collect_list(struct(*locations.columns)).alias("_candidates")
    )


def _nearest_location(coords: geo.Point, candidates: Column) -> Column:
    def to_distance_struct(candidate: Column) -> Column:
        centroid = geo.Point(candidate["longitude"], candidate["latitude"])
        return struct(
            geo.great_circle_km(coords, centroid).alias("km"),
            candidate["id"].alias("id"),
        )

    # Higher-order functions are interpreted, so skip them in the common single-candidate case.
    nearest = array_min(transform(candidates, to_distance_struct))
    return when(
        size(candidates) == 1, to_distance_struct(get(candidates, 0))
    ).otherwise(nearest)
