"""Map raw trip records of either layout to the bronze schema, without filtering any rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tripmetrics import schemas
from tripmetrics.conventions import (
    KM_PER_MILE,
    LOCATION_COLUMNS,
    OTHER_PAYMENT,
    PAYMENT_LABELS,
    ROUTE_COLUMNS,
)
from tripmetrics.functions.clock import format_compact_timestamp
from tripmetrics.functions.geo import fallback_point
from tripmetrics.functions.parsing import parse_field, identifier_to_string
from tripmetrics.operators.joins import Lookup
from tripmetrics.sources.layers import SOURCE_POSITION_COLUMN

REQUIRED_COLUMNS = ("vendorid", "tpep_pickup_datetime", "trip_distance", "payment_type")
OPTIONAL_COLUMNS = ("tpep_dropoff_datetime", "passenger_count", "fare_amount")

# Raw names of the bronze timestamp columns. Other copied columns keep their names in bronze.
RAW_TIMESTAMP_COLUMNS = {
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
}


@dataclass(frozen=True)
class RawLayout:
    """Missing columns and coordinate source of a raw dataset. Names match case-insensitively.

    ``coordinate_source`` is 'present' if the rows contain coordinates, 'centroids' if they can be
    looked up by location ID, and 'none' otherwise.
    """

    missing_required: tuple[str, ...]
    missing_optional: tuple[str, ...]
    coordinate_source: str

    @classmethod
    def of(cls, columns: Sequence[str]) -> RawLayout:
        """Infer the layout of a raw dataset from its column names."""
        if not schemas.find_missing_columns(columns, ["pickup_longitude"]):
            source = "present"
            location_columns = schemas.COORDINATES.names
        else:
            source = (
                "none"
                if schemas.find_missing_columns(columns, ROUTE_COLUMNS)
                else "centroids"
            )
            location_columns = ROUTE_COLUMNS
        return cls(
            schemas.find_missing_columns(columns, REQUIRED_COLUMNS),
            schemas.find_missing_columns(
                columns, [*OPTIONAL_COLUMNS, *location_columns]
            ),
            source,
        )


def normalize_raw_trips(raw: DataFrame) -> DataFrame:
    """Normalize raw records to the bronze column names, types, units and payment labels.

    Other raw columns are kept with lowercase names so that reports can still use the location IDs.
    """
    schemas.require_columns("the raw delivery", raw.columns, REQUIRED_COLUMNS)
    raw = raw.toDF(*(name.lower() for name in raw.columns))
    raw_fields = {field.name: field for field in raw.schema}
    target_types = {field.name: field.dataType for field in schemas.BRONZE}
    target_types.update(dict.fromkeys(ROUTE_COLUMNS, schemas.LONG))
    columns = {
        name: parse_field(raw_fields[raw_name], data_type)
        for name, data_type in target_types.items()
        if (raw_name := RAW_TIMESTAMP_COLUMNS.get(name, name)) in raw_fields
        and (raw_name, raw_fields[raw_name].dataType) != (name, data_type)
    }
    columns.update(
        trip_distance_km=parse_field(raw_fields["trip_distance"], schemas.DOUBLE)
        * KM_PER_MILE,
        payment_type=_payment_label(
            parse_field(raw_fields["payment_type"], schemas.DOUBLE)
        ),
        driver_id=identifier_to_string(raw_fields["vendorid"]),
    )
    return raw.withColumns(columns)


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add a unique ``trip_id`` built from the account, pickup time and a row ID, skipping nulls.

    With source position metadata, the row ID is deterministic and unique across datasets and
    micro-batches. Without it, the row ID is only unique within this DataFrame.
    """
    if SOURCE_POSITION_COLUMN in trips.columns:
        # The file ID is always 19 digits, so the row index can be appended without a separator.
        file_id = (
            shiftrightunsigned(xxhash64(f"{SOURCE_POSITION_COLUMN}.file_path"), 2)
            + 2**62
        )
        row_id = concat(file_id.cast("string"), f"{SOURCE_POSITION_COLUMN}.row_index")
    else:
        row_id = monotonically_increasing_id()
    return trips.withColumn(
        "trip_id",
        concat_ws(
            "_", "driver_id", format_compact_timestamp("pickup_datetime"), row_id
        ),
    )


def with_coordinates(trips: DataFrame, centroids: DataFrame | None) -> DataFrame:
    """Add pickup and dropoff coordinates to trips that only have location IDs.

    IDs missing from ``centroids`` get nulls. If ``centroids`` is None, every ID gets a fallback
    point. Trips that already have coordinates, or have no location IDs, are returned unchanged.
    """
    if RawLayout.of(trips.columns).coordinate_source != "centroids":
        return trips
    if centroids is None:
        return trips.withColumns(
            {
                f"{endpoint}_{axis}": coordinate
                for endpoint, location_column in LOCATION_COLUMNS.items()
                for axis, coordinate in fallback_point(location_column)
                ._asdict()
                .items()
            }
        )
    # Both joins use the same relation and column names, so Spark builds it only once.
    centroid_lookup = Lookup.measured(
        centroids.select(schemas.CENTROIDS.names).toDF("_id", "_x", "_y")
    )
    for endpoint, location_column in LOCATION_COLUMNS.items():
        trips = centroid_lookup.join_to(
            trips.withColumn("_id", col(location_column)), ["_id"]
        )
        trips = trips.withColumnsRenamed(
            {"_x": f"{endpoint}_longitude", "_y": f"{endpoint}_latitude"}
        )
    return trips.drop("_id")


def to_bronze(raw: DataFrame, centroids: DataFrame | None = None) -> DataFrame:
    """Convert each raw row to a bronze row, omitting optional columns missing from the input."""
    trips = with_coordinates(with_trip_id(normalize_raw_trips(raw)), centroids)
    return trips.select(
        [name for name in schemas.BRONZE.names if name in trips.columns]
    )


def _payment_label(code: Column) -> Column:
    label_exprs = [
        when(code == known_code, label) for known_code, label in PAYMENT_LABELS.items()
    ]
    return coalesce(*label_exprs, lit(OTHER_PAYMENT))
