"""Metrics per route, an ordered pair of location IDs. Trips missing either ID are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    col,
    count,
    desc,
    floor,
    isnotnull,
    lag,
    lead,
    rint,
    row_number,
    when,
)

from tripmetrics.conventions import ROUTE_COLUMNS
from tripmetrics.functions import clock
from tripmetrics.operators.graphs import shortest_paths
from tripmetrics.operators.joins import Lookup
from tripmetrics.operators.percentiles import exact_percentiles
from tripmetrics.sources.scratch import materialize


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff location IDs."""
    return trips.filter(isnotnull("pulocationid") & isnotnull("dolocationid"))


def rank_top_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the most frequent destinations per origin, separately for weekdays and weekends."""
    origin_window = Window.partitionBy("pulocationid", "is_weekend")
    return (
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_COLUMNS, clock.is_weekend().alias("is_weekend"))
        .agg(count("*").alias("trips"))
        .select(
            "pulocationid",
            "is_weekend",
            row_number()
            .over(origin_window.orderBy(desc("trips"), "dolocationid"))
            .alias("place"),
            "dolocationid",
            "trips",
            (col("trips") / F.sum("trips").over(origin_window)).alias("trip_share"),
        )
        .filter(col("place") <= top_n)
    )


def compute_duration_percentiles(trips: DataFrame, band_hours: int = 6) -> DataFrame:
    """Compute the exact p50, p90 and p99 trip duration per route and time-of-day band."""
    trip_durations = filter_trips_with_route(trips).withColumns(
        {
            "time_band": floor(col("hour_of_day") / band_hours).cast("int"),
            "seconds": clock.duration_seconds(),
        }
    )
    percentiles = {f"p{percent}_seconds": percent for percent in (50, 90, 99)}
    return exact_percentiles(
        trip_durations, [*ROUTE_COLUMNS, "time_band"], "seconds", percentiles
    )


def detect_fare_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` IQRs outside their route's quartiles.

    Adds ``q1_fare``, ``q3_fare`` and ``side`` ('low' or 'high'). Routes with fewer than
    ``min_trips`` are skipped. Fares are compared in fixed point, so a fare exactly on a Tukey fence
    is not an outlier.
    """
    trips = filter_trips_with_route(trips)
    quartiles = exact_percentiles(
        trips,
        ROUTE_COLUMNS,
        "fare_amount",
        {"q1_fare": 25, "q3_fare": 75},
        band=floor(cbrt("fare_amount") * 64),
    )
    eligible_routes = materialize(
        quartiles.filter(col("trips") >= min_trips).drop("trips")
    )
    fare, q1, q3 = map(_to_fixed_point, ("fare_amount", "q1_fare", "q3_fare"))
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = when(q1 - fare > margin, "low").when(fare - q3 > margin, "high")
    trips_with_quartiles = Lookup.measured(eligible_routes).join_to(
        trips, ROUTE_COLUMNS, "inner"
    )
    return trips_with_quartiles.withColumn("side", outlier_side).filter(
        isnotnull("side")
    )


def count_poolable_trips(
    trips: DataFrame, account_column: str = "driver_id", within_minutes: int = 5
) -> DataFrame:
    """Count trips per origin that start within ``within_minutes`` of another on the same route.

    Trips are deduplicated, then counted per route and time bucket of ``within_minutes``. Trips that
    share a bucket are poolable, and a single trip only needs checking against adjacent buckets.
    This avoids a self-join and leaves at most one row per route and bucket, regardless of volume.
    """
    bucket_seconds = within_minutes * clock.MINUTE
    buckets = (
        filter_trips_with_route(trips)
        .select(account_column, "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS)
        .distinct()
        .groupBy(
            *ROUTE_COLUMNS,
            clock.time_bucket("pickup_datetime", bucket_seconds).alias("slot"),
        )
        .agg(
            count("*").alias("trips"),
            F.min("pickup_datetime").alias("earliest"),
            F.max("pickup_datetime").alias("latest"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("slot")
    max_gap = clock.seconds_interval(bucket_seconds)
    is_poolable = (
        (col("trips") > 1)
        | (lag("latest").over(route_window) + max_gap >= col("earliest"))
        | (col("latest") + max_gap >= lead("earliest").over(route_window))
    )
    return (
        buckets.withColumn("poolable", when(is_poolable, col("trips")).otherwise(0))
        .groupBy("pulocationid")
        .agg(F.sum("trips").alias("trips"), F.sum("poolable").alias("poolable_trips"))
        .withColumn("poolable_share", col("poolable_trips") / col("trips"))
    )


def build_travel_time_matrix(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between all location pairs connected by observed routes.

    Each route with at least ``min_trips`` is an edge, weighted by its median duration.
    """
    trip_durations = filter_trips_with_route(trips).withColumn(
        "seconds", clock.duration_seconds()
    )
    medians = exact_percentiles(trip_durations, ROUTE_COLUMNS, "seconds", {"cost": 50})
    edges = medians.filter(col("trips") >= min_trips).select(*ROUTE_COLUMNS, "cost")
    paths = shortest_paths(edges.toDF("source", "target", "cost"))
    return paths.toDF("origin_id", "destination_id", "travel_seconds", "legs")


def _to_fixed_point(amount: str) -> Column:
    return rint(col(amount) * 1e9)
