"""Sessionization of trips into shifts, periods of continuous work and idle periods.

These operators sort each account's trips, and a shared fleet account can be heavily skewed. To
bound the size of each window partition, trips are pre-aggregated to one row per account and second,
then sorted within each week. Trips with a null account are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tripmetrics.conventions import TRIP_ENDPOINTS, MAX_TRIP_MINUTES
from tripmetrics.functions import amounts, clock, geo


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column | int, *sum_columns: str
) -> DataFrame:
    """Merge (``start``, ``stop``) intervals that are at most ``max_gap`` apart within each group.

    Sums ``trips``, the ``fare`` total and ``sum_columns``. The merge is associative: merging
    subsets and then their results is equivalent to merging everything at once.
    """
    group_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("start") > prev_max_stop + max_gap)
        .withColumn("number", count_if("opens").over(group_window))
        .groupBy(*keys, "number")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            amounts.merge_totals("fare").alias("fare"),
            *(F.sum(name).alias(name) for name in ("trips", *sum_columns)),
        )
        .drop("number")
    )


def sessionize_shifts(
    trips: DataFrame, account_column: str = "driver_id", rest_hours: int = 4
) -> DataFrame:
    """Sessionize each account's trips into shifts, splitting on gaps longer than ``rest_hours``.

    ``occupied_seconds`` is the time covered by at least one trip.
    """
    max_gap = rest_hours * clock.HOUR
    weekly_shifts = merge_intervals(
        _build_weekly_intervals(trips, account_column),
        [account_column, "week"],
        max_gap,
        "occupied_seconds",
    )
    return merge_intervals(
        weekly_shifts, [account_column], max_gap, "occupied_seconds"
    ).select(
        account_column,
        clock.from_epoch_seconds("start").alias("shift_start"),
        clock.from_epoch_seconds("stop").alias("shift_end"),
        "trips",
        amounts.rounded_total("fare").alias("total_fare"),
        "occupied_seconds",
    )


def detect_overlapping_trips(
    trips: DataFrame, account_column: str = "driver_id"
) -> DataFrame:
    """Return accounts with overlapping trips, which are impossible for a single cab.

    ``overlap_seconds`` is the total metered time minus the time covered by at least one trip.
    Records are first deduplicated by account, pickup time and dropoff time.
    """
    metered_seconds = F.sum("metered_seconds")
    overlap_seconds = metered_seconds - F.sum("occupied_seconds")
    deduplicated_trips = trips.dropDuplicates(
        ["pickup_datetime", "dropoff_datetime", account_column]
    )
    return (
        _build_weekly_intervals(deduplicated_trips, account_column)
        .groupBy(account_column)
        .agg(
            F.sum("trips").alias("trips"),
            metered_seconds.alias("metered_seconds"),
            overlap_seconds.alias("overlap_seconds"),
            (overlap_seconds / metered_seconds).alias("overlap_share"),
        )
        .filter(col("overlap_seconds") > 0)
    )


def compute_idle_periods(
    trips: DataFrame, account_column: str = "driver_id", max_minutes: int = 240
) -> DataFrame:
    """Return each gap between a dropoff and the account's next pickup, with its ``dolocationid``.

    Trips are ordered by pickup time, dropoff time and destination.
    """
    sort_key = struct(
        "pickup_datetime", "dropoff_datetime", isnull("dolocationid"), "dolocationid"
    )
    gaps = _compute_trip_gaps(trips, sort_key, account_column, max_minutes)
    return gaps.select(
        account_column, "trip.dropoff_datetime", "trip.dolocationid", "wait_seconds"
    )


def compute_empty_runs(
    trips: DataFrame, account_column: str = "driver_id", max_minutes: int = 240
) -> DataFrame:
    """Return each empty run from a dropoff to the account's next pickup, with its ``empty_km``.

    Both points must be in the city. Trips with missing or out-of-city points still take part in
    the ordering, which is by pickup time, dropoff time and coordinates, with such points last.
    """
    dropoff_seconds = clock.epoch_seconds("dropoff_datetime")
    sort_fields = [clock.from_epoch_seconds(dropoff_seconds).alias("dropoff_datetime")]
    for end in TRIP_ENDPOINTS:
        valid_point = when(geo.in_city(geo.point(end)), struct(*geo.point(end)))
        sort_fields += [valid_point.isNull().alias(f"no_{end}"), valid_point.alias(end)]
    runs = _compute_trip_gaps(trips, struct(*sort_fields), account_column, max_minutes)
    runs = runs.select("trip.dropoff.*", "next.pickup.*").dropna()
    return runs.withColumn(
        "empty_km", geo.great_circle_km(*map(geo.point, TRIP_ENDPOINTS))
    )


def aggregate_empty_runs(empty_runs: DataFrame) -> DataFrame:
    """Compute the count, total distance and mean distance of empty runs per dropoff zone."""
    return empty_runs.groupBy("dropoff_zone").agg(
        count("*").alias("empty_runs"),
        F.sum("empty_km").alias("empty_km"),
        avg("empty_km").alias("avg_empty_km"),
    )


def aggregate_idle_periods(idle_periods: DataFrame) -> DataFrame:
    """Compute the count and mean duration in minutes of idle periods per dropoff zone."""
    return idle_periods.groupBy("dropoff_zone").agg(
        count("*").alias("waits"),
        (avg("wait_seconds") / clock.MINUTE).alias("avg_wait_min"),
    )


def build_pickup_intervals(
    trips: DataFrame, account_column: str, gap_seconds: int
) -> DataFrame:
    """Build one pickup interval per account, date and time bucket for ``merge_intervals``.

    Pickups in a bucket are always less than ``gap_seconds`` apart, so no session boundary is lost.
    """
    pickup_date = clock.calendar_date("pickup_datetime").alias("pickup_date")
    return (
        trips.filter(isnotnull(account_column))
        .groupBy(
            account_column,
            pickup_date,
            clock.time_bucket("pickup_datetime", gap_seconds).alias("slot"),
        )
        .agg(
            F.min("pickup_datetime").alias("start"),
            F.max("pickup_datetime").alias("stop"),
            amounts.exact_sum("fare_amount").alias("fare"),
            count("*").alias("trips"),
        )
        .drop("slot")
    )


def _compute_trip_gaps(
    trips: DataFrame, order: Column, account_column: str, max_minutes: int
) -> DataFrame:
    """Pair each ``trip`` with the account's ``next`` trip and the ``wait_seconds`` between them.

    Both trips are returned as ``order`` structs. Among trips starting in the same second, only the
    last by ``order`` can start a gap and only the first can end one. Trips early in a week are
    replicated into the previous week's window partition to close its last gap.
    """
    max_gap = max_minutes * clock.MINUTE
    start = col("start")
    lookback = max_gap + MAX_TRIP_MINUTES * clock.MINUTE
    week_window = Window.partitionBy(account_column, "week").orderBy(start)
    wait_seconds = lead(start).over(week_window) - clock.epoch_seconds(
        "trip.dropoff_datetime"
    )
    return (
        trips.filter(isnotnull(account_column))
        .groupBy(clock.epoch_seconds("pickup_datetime").alias("start"), account_column)
        .agg(F.max(order).alias("trip"), F.min(order).alias("first"))
        .withColumn("week", _explode_weeks(start - lookback, start))
        .withColumns(
            {"wait_seconds": wait_seconds, "next": lead("first").over(week_window)}
        )
        .filter(
            (col("week") == _week_index(start))
            & col("wait_seconds").between(0, max_gap)
        )
    )


def _build_weekly_intervals(trips: DataFrame, account_column: str) -> DataFrame:
    """Build one interval per account and pickup second, with its incremental ``occupied_seconds``.

    Intervals are split at week boundaries so that occupied time is additive across weeks. The trip
    count, fare and metered time are attributed to the first segment.
    """
    start = col("start")
    stop = col("stop")
    week = col("week")
    aggregations = {
        "trips": count("*"),
        "fare": amounts.exact_sum("fare_amount"),
        "metered_seconds": F.sum(clock.duration_seconds()),
    }
    week_window = Window.partitionBy(account_column, "week").orderBy("start")
    prev_max_stop = F.max(stop).over(
        week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        trips.filter(isnotnull(account_column))
        .groupBy(account_column, clock.epoch_seconds("pickup_datetime").alias("start"))
        .agg(
            F.max(clock.epoch_seconds("dropoff_datetime")).alias("stop"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .withColumn("week", _explode_weeks(start, stop))
        .select(
            account_column,
            "week",
            greatest(start, week * clock.WEEK).alias("start"),
            least(stop, (week + 1) * clock.WEEK).alias("stop"),
            *(
                when(_week_index(start) == week, col(name)).alias(name)
                for name in aggregations
            ),
        )
        .withColumn(
            "occupied_seconds", greatest(stop - greatest(start, prev_max_stop), lit(0))
        )
    )


def _week_index(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / clock.WEEK)


def _explode_weeks(start_seconds: Column, stop_seconds: Column) -> Column:
    return explode(sequence(_week_index(start_seconds), _week_index(stop_seconds)))
