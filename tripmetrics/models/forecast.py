"""Forecast each zone's hourly pickups for the coming week.

A zone's weekly volume is distributed by the citywide hour-of-week profile, then multiplied by a
zone-specific hourly adjustment factor. The factor shrinks towards 1 when data is sparse, so
low-volume zones follow the citywide seasonality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    hour,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    try_element_at,
    weekday,
)

from tripmetrics.functions import clock
from tripmetrics.functions.columns import explode_range
from tripmetrics.operators.demand import HOURS_PER_WEEK

# Expected trip count at which a zone's profile and the citywide profile have equal weight.
_PRIOR_TRIPS = 10


def forecast_week(
    trips: DataFrame, start_date: str, history_weeks: int = 12
) -> DataFrame:
    """Return hourly ``forecast_trips`` and ``actual_trips`` per zone for a week from ``start_date``.

    Training uses only the preceding ``history_weeks``, and zones with no trips in that period are
    omitted. A shorter history is averaged over the weeks it spans, including partial ones.
    ``baseline_trips`` is the zone's hourly mean over all ``history_weeks``, including empty hours.
    """
    start = clock.timestamp_literal(start_date)
    pickup = col("pickup_datetime")
    week = clock.seconds_interval(clock.WEEK)
    hour_offset = clock.time_bucket(pickup, clock.HOUR) - clock.time_bucket(
        start, clock.HOUR
    )
    map_entry = struct("slot", struct("past", "actual"))
    slot_counts = try_element_at("slots", col("slot"))
    hourly_counts = (
        trips.filter((pickup >= start - week * history_weeks) & (pickup < start + week))
        .groupBy(
            "pickup_zone", pmod(hour_offset, HOURS_PER_WEEK).cast("int").alias("slot")
        )
        .agg(
            count_if(hour_offset < 0).alias("past"),
            count_if(hour_offset >= 0).alias("actual"),
            F.max(ceil(-hour_offset / HOURS_PER_WEEK)).alias("weeks"),
        )
        .groupBy("pickup_zone")
        .agg(
            map_from_entries(collect_list(map_entry)).alias("slots"),
            F.sum("past").alias("zone_trips"),
            F.max("weeks").alias("weeks"),
        )
        .filter(col("zone_trips") > 0)
        .withColumn("slot", explode_range(HOURS_PER_WEEK))
        .select(
            "pickup_zone",
            "zone_trips",
            "weeks",
            (start + clock.seconds_interval(col("slot") * clock.HOUR)).alias(
                "hour_start"
            ),
            coalesce(slot_counts["past"], lit(0)).alias("past"),
            coalesce(slot_counts["actual"], lit(0)).alias("actual_trips"),
        )
    )
    city_window = Window.partitionBy("hour_start")
    city_share = F.sum("past").over(city_window) / F.sum("zone_trips").over(city_window)
    hourly_counts = hourly_counts.withColumns(
        {
            "expected": col("zone_trips") * city_share,
            "weeks": F.max("weeks").over(city_window),
        }
    )
    zone_hour_window = Window.partitionBy(
        "pickup_zone", clock.is_weekend(weekday("hour_start")), hour("hour_start")
    )
    observed, expected = (
        F.sum(name).over(zone_hour_window) + _PRIOR_TRIPS
        for name in ("past", "expected")
    )
    forecast = col("expected") / col("weeks") * observed / expected
    baseline = col("zone_trips") / (history_weeks * HOURS_PER_WEEK)
    prediction_cols = (
        forecast.alias("forecast_trips"),
        baseline.alias("baseline_trips"),
    )
    return hourly_counts.select(
        "pickup_zone", "hour_start", "actual_trips", *prediction_cols
    )


def evaluate(forecast: DataFrame) -> dict[str, float | None]:
    """Return the root mean squared error of the forecast and of the baseline."""
    rmse_exprs = [
        sqrt(avg((col("actual_trips") - col(prediction_col)) ** 2)).alias(name)
        for name, prediction_col in {
            "error": "forecast_trips",
            "baseline_error": "baseline_trips",
        }.items()
    ]
    return forecast.agg(*rmse_exprs).first().asDict()
