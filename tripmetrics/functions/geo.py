"""Expressions for points, bounding boxes, distances and grid cells. Coordinates are in degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat,
    cos,
    floor,
    lit,
    pmod,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    when,
)

from tripmetrics.conventions import CITY_LATITUDES, CITY_LONGITUDES, TRIP_ENDPOINTS
from tripmetrics.functions.columns import (
    ColumnLike,
    explode_records,
    to_column,
    is_number,
)

EARTH_RADIUS_KM = 6371.0

# Number of possible positions per axis for a fallback point.
_FALLBACK_STEPS = 1_000_000


class Point(NamedTuple):
    """A pair of coordinate expressions."""

    longitude: Column
    latitude: Column


def point(end: str | None = None) -> Point:
    """Return the ``pickup`` or ``dropoff`` point, defaulting to ``longitude`` and ``latitude``."""
    prefix = f"{end}_" if end else ""
    return Point(col(f"{prefix}longitude"), col(f"{prefix}latitude"))


def explode_endpoints() -> Column:
    """Generate one row per trip endpoint, with ``trip_end``, ``longitude`` and ``latitude``."""
    return explode_records(
        {"trip_end": end, **point(end)._asdict()} for end in TRIP_ENDPOINTS
    )


def has_coordinates(coords: Point) -> Column:
    """Check that neither coordinate is null or NaN."""
    return is_number(coords.longitude) & is_number(coords.latitude)


def in_city(coords: Point) -> Column:
    """Check whether a point is within the city's bounding box. Never true for null or NaN."""
    return _in_range(coords.longitude, *CITY_LONGITUDES) & _in_range(
        coords.latitude, *CITY_LATITUDES
    )


def endpoints_in_city() -> Column:
    """Check whether both trip endpoints are within the city's bounding box."""
    return in_city(point("pickup")) & in_city(point("dropoff"))


def in_box(coords: Point, bbox: Column) -> Column:
    """Check whether a point is in a bounding box struct: minimum inclusive, maximum exclusive."""
    in_lon_range = _in_range(
        coords.longitude, bbox["min_longitude"], bbox["max_longitude"]
    )
    return in_lon_range & _in_range(
        coords.latitude, bbox["min_latitude"], bbox["max_latitude"]
    )


def great_circle_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    cos_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    return (
        2
        * EARTH_RADIUS_KM
        * asin(sqrt(sin_half_dlat**2 + cos_product * sin_half_dlon**2))
    )


def straight_line_km() -> Column:
    """Return a trip's great-circle distance if both endpoints are in the city, otherwise null."""
    return when(endpoints_in_city(), great_circle_km(point("pickup"), point("dropoff")))


def grid_cell(
    coords: Point, cells_per_degree: int, prefix: str = "cell"
) -> tuple[Column, Column]:
    """Return a point's cell in a global grid as columns ``<prefix>_x`` and ``<prefix>_y``."""
    x, y = (floor(coordinate * cells_per_degree).cast("int") for coordinate in coords)
    return x.alias(f"{prefix}_x"), y.alias(f"{prefix}_y")


def cell_id(x: ColumnLike, y: ColumnLike) -> Column:
    """Pack cell coordinates into a 64-bit id that sorts by x, then y."""
    return shiftleft(to_column(x).cast("long"), 32) + to_column(y) + 2**31


def cell_from_id(packed_id: ColumnLike, prefix: str = "cell") -> tuple[Column, Column]:
    """Unpack a ``cell_id`` into columns ``<prefix>_x`` and ``<prefix>_y``."""
    x = shiftright(packed_id, 32)
    y = to_column(packed_id).bitwiseAND(2**32 - 1) - 2**31
    return x.cast("int").alias(f"{prefix}_x"), y.cast("int").alias(f"{prefix}_y")


def fallback_point(location_id: ColumnLike) -> Point:
    """Hash a location id with unknown coordinates to a deterministic point in the city."""
    id_string = to_column(location_id).cast("string")

    def hash_to_coordinate(bounds: tuple[float, float], salt: str) -> Column:
        bucket = pmod(F.hash(concat(id_string, lit(salt))), _FALLBACK_STEPS)
        return bucket / _FALLBACK_STEPS * (bounds[1] - bounds[0]) + bounds[0]

    return Point(
        hash_to_coordinate(CITY_LONGITUDES, "lon"),
        hash_to_coordinate(CITY_LATITUDES, "lat"),
    )


def _in_range(value: Column, low: Column | float, high: Column | float) -> Column:
    return (value >= low) & (value < high)
