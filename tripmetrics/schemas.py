"""Schemas for the source feeds, lookup files and layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


COORDINATES = build_schema(
    pickup_longitude=DOUBLE,
    pickup_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
)

_METER_REPORT = build_schema(
    vendorid=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
)
RAW_WITH_LOCATIONS = build_schema(
    _METER_REPORT, pulocationid=LONG, dolocationid=LONG, payment_type=INT
)
RAW_WITH_COORDINATES = build_schema(_METER_REPORT, COORDINATES, payment_type=DOUBLE)

BRONZE = build_schema(
    build_schema(
        trip_id=STRING, pickup_datetime=TIMESTAMP_NTZ, dropoff_datetime=TIMESTAMP_NTZ
    ),
    COORDINATES,
    passenger_count=INT,
    trip_distance_km=DOUBLE,
    fare_amount=DOUBLE,
    payment_type=STRING,
    driver_id=STRING,
)
SILVER = build_schema(
    BRONZE, trip_duration_min=DOUBLE, hour_of_day=INT, day_of_week=INT
)
GOLD = build_schema(
    SILVER,
    pickup_zone=STRING,
    pickup_zone_id=LONG,
    dropoff_zone=STRING,
    dropoff_zone_id=LONG,
)

TRIP_UPDATES = build_schema(
    BRONZE, record_id=LONG, revised_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ
)

CENTROIDS = build_schema(location_id=LONG, longitude=DOUBLE, latitude=DOUBLE)
LOCATIONS = build_schema(CENTROIDS, zone_name=STRING, borough=STRING)
BOUNDS = build_schema(
    min_longitude=DOUBLE, max_longitude=DOUBLE, min_latitude=DOUBLE, max_latitude=DOUBLE
)
ZONES = build_schema(build_schema(zone_id=LONG, zone_name=STRING), BOUNDS, priority=INT)
MARKERS = build_schema(zone_name=STRING, lon=DOUBLE, lat=DOUBLE)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns. ``missing`` lists all of them."""

    def __init__(self, input_name: str, missing: Iterable[str]):
        self.missing = tuple(sorted(missing))
        super().__init__(
            f"{input_name} lacks required columns: {', '.join(self.missing)}"
        )


def find_missing_columns(
    columns: Iterable[str], required: Iterable[str]
) -> tuple[str, ...]:
    """Return the sorted ``required`` names that are missing from the lowercased ``columns``."""
    return tuple(sorted(set(required) - {name.lower() for name in columns}))


def require_columns(
    input_name: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Validate required columns up front, reporting all missing columns in a single error."""
    if missing := find_missing_columns(columns, required):
        raise MissingColumnsError(input_name, missing)
