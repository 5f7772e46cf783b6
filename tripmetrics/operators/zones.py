"""Silver-to-gold enrichment: assigns zones to trip endpoints and validates zone files.

See ``zone_index`` for the precedence rules between overlapping boxes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tripmetrics import schemas
from tripmetrics.conventions import TRIP_ENDPOINTS, LOCATION_COLUMNS, UNKNOWN_ZONE
from tripmetrics.functions.geo import explode_endpoints, has_coordinates, point
from tripmetrics.operators.joins import Lookup
from tripmetrics.operators.tiles import (
    AXES,
    Tiling,
    box_invalid_reason,
    filter_valid_boxes,
    repartition_by_bounds,
)
from tripmetrics.operators.zone_index import ZoneIndex, priority_level
from tripmetrics.sources.scratch import materialize


def assign_zones(
    trips: DataFrame, zones: DataFrame, endpoints: Sequence[str] = TRIP_ENDPOINTS
) -> DataFrame:
    """Add or replace ``<endpoint>_zone`` and ``<endpoint>_zone_id`` based on coordinates.

    Unmatched endpoints get ``UNKNOWN_ZONE`` and a null id. No trips are dropped or duplicated.
    """
    return ZoneIndex.of(zones).assign(trips, endpoints)


def assign_zones_by_location(
    trips: DataFrame,
    centroids: DataFrame,
    zones: DataFrame,
    endpoints: Sequence[str] = TRIP_ENDPOINTS,
) -> DataFrame:
    """Assign zones like ``assign_zones``, but by location id, resolving each location only once."""
    location_zones = ZoneIndex.of(zones).with_zone(centroids, point(), "_zone")
    zone_lookup = Lookup.measured(
        location_zones.selectExpr("location_id AS _at", "_zone", "_zone_id")
    )
    for endpoint in endpoints:
        trips = zone_lookup.join_to(
            trips.withColumn("_at", col(LOCATION_COLUMNS[endpoint])), ["_at"]
        )
        zone_name = coalesce("_zone", lit(UNKNOWN_ZONE))
        trips = trips.withColumns(
            {f"{endpoint}_zone": zone_name, f"{endpoint}_zone_id": col("_zone_id")}
        )
        trips = trips.drop("_at", "_zone", "_zone_id")
    return trips


def to_gold(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich silver trips with pickup and dropoff zones, in the gold schema's column order."""
    schemas.require_columns(
        "the silver input", silver.columns, schemas.COORDINATES.names
    )
    gold = assign_zones(silver, zones)
    return gold.select([name for name in schemas.GOLD.names if name in gold.columns])


def count_match_outcomes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trip endpoints by zone match outcome.

    The outcomes are 'no_point', 'zero_point', 'outside', 'single', 'by_priority' and 'tie'. Three
    lookups avoid listing every box that contains a point: a match is unique if the same box ranks
    first and last, and is a tie if reversing the tie-breaker selects a different box.
    """
    priority = priority_level()
    zone_id = col("zone_id")
    orderings = {
        "best": (priority, zone_id),
        "rival": (priority, bitwise_not(zone_id)),
        "worst": (-priority, bitwise_not(zone_id)),
    }
    endpoints = trips.select(explode_endpoints())
    coords = point()
    for name, order_by in orderings.items():
        endpoints = ZoneIndex.of(zones, order_by).with_zone(endpoints, coords, name)
    outcome = (
        when(~has_coordinates(coords), "no_point")
        .when((coords.longitude == 0) & (coords.latitude == 0), "zero_point")
        .when(isnull("best_id"), "outside")
        .when(col("best_id") == col("worst_id"), "single")
        .when(col("best_id") == col("rival_id"), "by_priority")
        .otherwise("tie")
    )
    counts = endpoints.groupBy("trip_end", outcome.alias("outcome")).agg(
        F.count("*").alias("trips")
    )
    total_trips = F.sum("trips").over(Window.partitionBy("trip_end"))
    return counts.withColumn("trip_share", col("trips") / total_trips)


def flag_invalid_boxes(zones: DataFrame) -> DataFrame:
    """Add ``problem``, the reason a box is invalid, or null if it is valid."""
    return zones.withColumn("problem", box_invalid_reason())


def with_usage_counts(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of ``pickups`` and ``dropoffs`` assigned to each box, or 0 if it is unused."""
    endpoints = ZoneIndex.of(zones).with_zone(
        trips.select(explode_endpoints()), point(), "zone"
    )
    counts = {
        f"{endpoint}s": count_if(col("trip_end") == endpoint)
        for endpoint in TRIP_ENDPOINTS
    }
    zone_usage = endpoints.groupBy("zone_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return zones.join(materialize(zone_usage), "zone_id", "left").fillna(
        0, list(counts)
    )


def find_ambiguous_overlaps(zones: DataFrame) -> DataFrame:
    """Return pairs of overlapping boxes with equal priority, and the bounds of their intersection.

    Each pair is matched only in the tile containing the south-west corner of its intersection. In
    that tile, either one box has its own south-west corner, or the west edge of one crosses the
    south edge of the other. Boxes that merely span the same tile are never compared, so the cost
    scales with the number of overlaps and each is found once.
    """
    boxes = filter_valid_boxes(zones).select(
        "zone_id", "priority", *schemas.BOUNDS.names
    )
    on_west_edge = col("leads_longitude")
    on_south_edge = col("leads_latitude")
    box_tiles = Tiling.fitted_to(boxes).pieces(repartition_by_bounds(boxes))
    box_tiles = box_tiles.withColumns(
        {"corner": on_west_edge & on_south_edge, "level": priority_level()}
    )
    box = struct(*boxes.columns, "corner")
    join_keys = ["_tile", "level", "at_corner"]

    left_df = (
        box_tiles.filter(on_west_edge)
        .withColumn("at_corner", on_south_edge)
        .select(*join_keys, box.alias("a"))
    )
    corner_flags = when(on_south_edge & ~on_west_edge, lit([True, False])).otherwise(
        lit([True])
    )
    right_df = box_tiles.withColumn("at_corner", explode(corner_flags)).select(
        *join_keys, box.alias("b")
    )
    pairs = Lookup.measured(right_df).join_to(left_df, join_keys, "inner")

    intersection_bounds = [
        bound_fn(f"a.{side}_{axis}", f"b.{side}_{axis}").alias(f"{side}_{axis}")
        for axis in AXES
        for side, bound_fn in (("min", greatest), ("max", least))
    ]
    return (
        pairs.filter(~col("b.corner") | (col("a.zone_id") < col("b.zone_id")))
        .select(
            least("a.zone_id", "b.zone_id").alias("zone_id_a"),
            greatest("a.zone_id", "b.zone_id").alias("zone_id_b"),
            "a.priority",
            *intersection_bounds,
        )
        .filter(box_invalid_reason().isNull())
    )
