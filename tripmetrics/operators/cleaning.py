"""Bronze-to-silver cleaning: trip validation rules and derived columns."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, hour, isnotnull, weekday, when

from tripmetrics import schemas
from tripmetrics.conventions import (
    MAX_PLAUSIBLE_FARE,
    MAX_PLAUSIBLE_KM,
    MAX_TRIP_MINUTES,
)
from tripmetrics.functions.clock import MINUTE, seconds_between
from tripmetrics.functions.columns import is_number
from tripmetrics.functions.parsing import parse_field


class MeterFields(NamedTuple):
    """Names of the columns checked by the validation rules."""

    pickup: str
    dropoff: str
    distance: str
    fare: str = "fare_amount"
    passengers: str = "passenger_count"


BRONZE_FIELDS = MeterFields("pickup_datetime", "dropoff_datetime", "trip_distance_km")
RAW_FIELDS = MeterFields(
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"
)


def completeness_rules(fields: MeterFields = BRONZE_FIELDS) -> dict[str, Column]:
    """Return the checks for required values, keyed by rejection reason."""
    return {
        "missing_time": isnotnull(fields.pickup) & isnotnull(fields.dropoff),
        "missing_distance": is_number(fields.distance),
        "missing_fare": is_number(fields.fare),
    }


def validity_rules(fields: MeterFields = BRONZE_FIELDS) -> dict[str, Column]:
    """Return the completeness rules followed by the range checks, keyed by rejection reason."""
    duration_seconds = seconds_between(fields.pickup, fields.dropoff)
    return completeness_rules(fields) | {
        "bad_distance": col(fields.distance) > 0,
        "bad_fare": col(fields.fare) > 0,
        "bad_duration": duration_seconds > 0,
        "too_long": duration_seconds <= MAX_TRIP_MINUTES * MINUTE,
        "bad_passengers": col(fields.passengers) > 0,
    }


def has_required_values() -> Column:
    """Return whether a typed bronze trip has both timestamps, a distance and a fare."""
    return reduce(and_, completeness_rules().values())


def is_valid() -> Column:
    """Return true if a typed bronze trip passes every rule, otherwise false or null."""
    return reduce(and_, validity_rules().values())


def is_plausible() -> Column:
    """Return whether a valid trip is free of outliers that would dominate a rate or a model fit."""
    km = col("trip_distance_km")
    fare = col("fare_amount")
    return (km <= MAX_PLAUSIBLE_KM) & (fare <= MAX_PLAUSIBLE_FARE)


def rejection_reason(fields: MeterFields = BRONZE_FIELDS) -> Column:
    """Return the name of the first rule that a trip fails, or null for a valid trip."""
    rules = validity_rules(fields)
    return coalesce(
        *(when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items())
    )


def typed_columns(bronze: DataFrame) -> dict[str, Column]:
    """Return expressions that cast the timestamp and numeric columns present in ``bronze``."""
    return {
        field.name: parse_field(bronze.schema[field.name], field.dataType)
        for field in schemas.BRONZE
        if field.dataType != schemas.STRING and field.name in bronze.columns
    }


def enforce_types(bronze: DataFrame) -> DataFrame:
    """Cast timestamp and numeric columns to their schema types. Unparseable values become null."""
    schemas.require_columns("the bronze input", bronze.columns, BRONZE_FIELDS)
    return bronze.withColumns(typed_columns(bronze))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Keep valid trips and add duration, hour and weekday (Monday is 0). Does not deduplicate."""
    derived_columns = {
        "trip_duration_min": seconds_between("pickup_datetime", "dropoff_datetime")
        / MINUTE,
        "hour_of_day": hour("pickup_datetime"),
        "day_of_week": weekday("pickup_datetime"),
    }
    return enforce_types(bronze).filter(is_valid()).withColumns(derived_columns)
