"""Time series analysis of trip demand.

Trips are pre-aggregated per period before any shuffle, so the size of each window partition is
bounded by the number of periods, however skewed the trips are towards one zone or location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    try_element_at,
    unix_date,
)

from tripmetrics.functions import clock
from tripmetrics.functions.columns import explode_records, explode_range
from tripmetrics.operators.aggregates import aggregate_trip_totals

HOURS_PER_WEEK = 7 * 24
_MINUTES_PER_DAY = 24 * 60


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute trips, mean duration and a peak flag per pickup zone for all 168 hours of the week."""
    hour_of_week = (col("day_of_week") * 24 + col("hour_of_day")).alias("slot")
    map_entry = struct("slot", struct("trips", "seconds"))
    slot = col("slot")
    slot_totals = try_element_at("week", slot)
    return (
        aggregate_trip_totals(trips, "pickup_zone", hour_of_week)
        .groupBy("pickup_zone")
        .agg(
            map_from_entries(collect_list(map_entry)).alias("week"),
            max_by(slot, struct("trips", -slot)).alias("peak"),
        )
        .withColumn("slot", explode_range(HOURS_PER_WEEK))
        .select(
            "pickup_zone",
            floor(slot / 24).cast("int").alias("day_of_week"),
            (slot % 24).alias("hour_of_day"),
            coalesce(slot_totals["trips"], lit(0)).alias("trips"),
            (slot_totals["seconds"] / clock.MINUTE / slot_totals["trips"]).alias(
                "avg_duration_min"
            ),
            (slot == col("peak")).alias("is_peak"),
        )
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily trips per zone, with the 7-day moving average and week-over-week change."""
    daily_window = Window.partitionBy("pickup_zone").orderBy(unix_date("pickup_date"))
    trips_week_ago = F.sum("trips").over(daily_window.rangeBetween(-7, -7))
    pickup_date = clock.calendar_date("pickup_datetime").alias("pickup_date")
    return aggregate_trip_totals(trips, "pickup_zone", pickup_date).select(
        "pickup_zone",
        "pickup_date",
        "trips",
        (F.sum("trips").over(daily_window.rangeBetween(-6, 0)) / 7).alias(
            "trips_7d_mean"
        ),
        (col("trips") / trips_week_ago - 1).alias("week_change"),
    )


def detect_spikes(
    trips: DataFrame, z_threshold: int = 4, min_trips: int = 3
) -> DataFrame:
    """Find hours whose pickup z-score for that location and hour of day exceeds ``z_threshold``.

    The mean and population standard deviation cover every date with a pickup at any location. Dates
    on which the location had no pickups implicitly count as zero, without generating rows for them.
    """
    hourly_counts = (
        trips.filter(isnotnull("pulocationid"))
        .groupBy(
            "pulocationid",
            clock.time_bucket("pickup_datetime", clock.HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("trips"))
    )
    # Summing trips per date keeps both ``hourly_counts`` subplans identical, so it is computed once.
    daily_counts = hourly_counts.groupBy(floor(col("hour") / 24)).agg(
        F.sum("trips").alias("trips")
    )
    num_days = daily_counts.agg(count_if(col("trips") > 0)).scalar()
    hour_of_day_window = Window.partitionBy("pulocationid", pmod("hour", lit(24)))
    # Scaling by the number of days keeps all values integral, so the threshold comparison is exact.
    count = col("trips").cast("decimal(19,0)")
    stats = hourly_counts.withColumns(
        {
            "days": num_days,
            "total": F.sum(count).over(hour_of_day_window),
            "squares": F.sum(count * count).over(hour_of_day_window),
        }
    )
    deviation = col("days") * count - col("total")
    variance = col("days") * col("squares") - col("total") * col("total")
    is_spike = (
        (count >= min_trips)
        & (deviation > 0)
        & (deviation * deviation > z_threshold**2 * variance)
    )
    return stats.filter(is_spike).select(
        "pulocationid",
        clock.time_bucket_start("hour", clock.HOUR).alias("hour_start"),
        "trips",
        (col("total").cast("double") / col("days")).alias("usual_trips"),
        (deviation.cast("double") / sqrt(variance)).alias("z_score"),
    )


def compute_fleet_load(trips: DataFrame) -> DataFrame:
    """Count active trips and passengers at each whole minute, omitting minutes with no trips.

    Each trip emits a +1 event at its first minute and a -1 event after its last. Trips are split at
    midnight, so each day's running sum is independent and covers at most 1441 rows.
    """
    start, stop, day, minute = map(col, ("start", "stop", "day", "minute"))
    intervals = trips.select(
        _ceil_to_minute("pickup_datetime").alias("start"),
        _ceil_to_minute("dropoff_datetime").alias("stop"),
        "passenger_count",
    ).filter(start < stop)
    days = sequence(
        floor(start / _MINUTES_PER_DAY), floor((stop - 1) / _MINUTES_PER_DAY)
    )
    events = explode_records(
        [
            {"minute": greatest(start, day * _MINUTES_PER_DAY), "step": 1},
            {"minute": least(stop, (day + 1) * _MINUTES_PER_DAY), "step": -1},
        ]
    )
    day_window = Window.partitionBy("day").orderBy("minute")
    return (
        intervals.withColumn("day", explode(days))
        .select("day", "passenger_count", events)
        .groupBy("day", "minute")
        .agg(
            F.sum("step").alias("trips"),
            F.sum(col("step") * col("passenger_count")).alias("passengers"),
        )
        .select(
            "minute",
            lead("minute").over(day_window).alias("next_change"),
            F.sum("trips").over(day_window).alias("trips"),
            F.sum("passengers").over(day_window).alias("passengers"),
        )
        .filter(col("trips") > 0)
        .withColumn("minute", explode(sequence(minute, col("next_change") - 1)))
        .select(
            clock.time_bucket_start(minute, clock.MINUTE).alias("minute_start"),
            "trips",
            "passengers",
        )
    )


def _ceil_to_minute(timestamp_col: str) -> Column:
    """Return the index of the first minute bucket that starts at or after the timestamp."""
    minute = clock.time_bucket(timestamp_col, clock.MINUTE)
    return minute + (
        col(timestamp_col) > clock.time_bucket_start(minute, clock.MINUTE)
    ).cast("int")
