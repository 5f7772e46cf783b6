"""Dashboard KPIs and chart data built on top of the business aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tripmetrics.functions.amounts import rounded_sum
from tripmetrics.functions.clock import MINUTE, calendar_date, is_weekend
from tripmetrics.functions.columns import explode_records, union_with_label
from tripmetrics.operators.aggregates import (
    AGGREGATE_SPECS,
    metric_column,
    metric_columns,
    merge_totals_exprs,
    aggregate_trip_totals,
)
from tripmetrics.operators.joins import Lookup

# Map marker radius in pixels: (zone with no trips, busiest zone).
MARKER_RADIUS_PX = (8, 40)


def compute_kpis(trips: DataFrame) -> DataFrame:
    """Return one row with trips, revenue, mean duration and active zones, all 0 for empty input.

    Revenue and ``mean_hourly_duration_min`` use the rounded metrics of the published aggregates, so
    they match the tables displayed alongside them. That mean weights all hours equally, while
    ``mean_trip_duration_min`` weights all trips equally. The unknown zone counts as active.
    """
    keys = ("hour_of_day", "payment_type", "pickup_zone")
    grouping_flags = [(grouping(key) == 0).alias(f"by_{key}") for key in keys]
    grouped = aggregate_trip_totals(trips, *keys).groupingSets(
        [[key] for key in keys], *keys
    )
    by_hour, by_payment, by_zone = (col(f"by_{key}") for key in keys)
    total_trips = F.sum(when(by_hour, col("trips")))
    kpis = {
        "total_trips": total_trips,
        "total_revenue": rounded_sum(when(by_payment, col("total_fare"))),
        "mean_hourly_duration_min": avg(when(by_hour, col("avg_duration_min"))),
        "mean_trip_duration_min": F.sum(when(by_hour, col("seconds")))
        / MINUTE
        / total_trips,
        "active_zones": count(when(by_zone, col("pickup_zone"))),
    }
    return (
        grouped.agg(*merge_totals_exprs(), *grouping_flags)
        .select("*", *metric_columns("total_fare", "avg_duration_min"))
        .agg(*(coalesce(expr, lit(0)).alias(name) for name, expr in kpis.items()))
    )


def compute_kpis_from_aggregates(aggregates: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the four KPIs that can be derived from the aggregates without reading the trips."""
    kpi_specs = {
        "total_trips": ("demand_by_hour", "trips", F.sum),
        "total_revenue": ("revenue_by_payment_type", "total_fare", rounded_sum),
        "mean_hourly_duration_min": ("avg_duration_by_hour", "avg_duration_min", avg),
        "active_zones": ("revenue_by_zone", "pickup_zone", count),
    }
    inputs = {
        table: aggregates[table].select(col_name)
        for table, col_name, _ in kpi_specs.values()
    }
    return union_with_label(inputs, "aggregate_name").agg(
        *(
            coalesce(agg_func(col_name), lit(0)).alias(kpi_name)
            for kpi_name, (_, col_name, agg_func) in kpi_specs.items()
        )
    )


def build_chart_data(
    aggregates: Mapping[str, DataFrame], markers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build all chart data from the aggregates as ``figure``, ``label``, ``value`` rows."""

    def to_series(df: DataFrame, label_col: Column | str, value_col: str) -> DataFrame:
        renamed = df.select(label_col, value_col).toDF("label", "value")
        return renamed.select(col("label").cast("string"), col("value").cast("double"))

    def top_n_series(aggregate_name: str, value_col: str, n: int) -> DataFrame:
        (key,) = AGGREGATE_SPECS[aggregate_name].keys
        return to_series(
            aggregates[aggregate_name].orderBy(desc(value_col), key).limit(n),
            key,
            value_col,
        )

    trips_by_day_type = count_trips_by_day_type(aggregates["demand_by_day"]).filter(
        "trips > 0"
    )
    shares = compute_revenue_shares(aggregates["revenue_by_payment_type"])
    map_layer = build_map_layer(aggregates["revenue_by_zone"], markers)
    charts = {
        "split": to_series(
            trips_by_day_type,
            when(col("is_weekend"), "weekend").otherwise("weekday"),
            "trips",
        ),
        "peak_hour": top_n_series("demand_by_hour", "trips", 1),
        "peak_day": top_n_series("demand_by_day", "trips", 1),
        "share": to_series(shares, "payment_type", "revenue_share"),
        "radius": to_series(map_layer, "pickup_zone", "radius_px"),
        "revenue": top_n_series("revenue_by_zone", "total_fare", top_n),
        "duration": top_n_series("avg_duration_by_zone", "avg_duration_min", top_n),
    }
    return union_with_label(charts, "figure")


def count_trips_by_day_type(demand_by_day: DataFrame) -> DataFrame:
    """Count weekday and weekend trips. Always returns two rows."""
    weekend_flags = {"working": False, "weekend": True}
    count_exprs = [
        coalesce(F.sum(when(is_weekend() == flag, col("trips"))), lit(0)).alias(name)
        for name, flag in weekend_flags.items()
    ]
    return demand_by_day.agg(*count_exprs).select(
        explode_records(
            {"is_weekend": flag, "trips": col(name)}
            for name, flag in weekend_flags.items()
        )
    )


def find_peak_periods(trips: DataFrame) -> DataFrame:
    """Find the busiest hour of the day and day of the week. Ties resolve to the earliest."""
    period_cols = {"hour": "hour_of_day", "day": "day_of_week"}
    exploded_periods = explode_records(
        {"period_kind": kind, "period_number": col(name)}
        for kind, name in period_cols.items()
    )
    peak_period = max_by("period_number", struct("trips", -col("period_number")))
    return (
        aggregate_trip_totals(trips, *period_cols.values())
        .select("trips", exploded_periods)
        .groupBy("period_kind", "period_number")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("period_kind")
        .agg(peak_period.alias("period_number"), F.max("trips").alias("trips"))
    )


def build_map_layer(revenue_by_zone: DataFrame, markers: DataFrame) -> DataFrame:
    """Inner-join zones to map markers on exact zone name and scale each marker by trip count."""
    marker_lookup = Lookup.measured(
        markers.select(col("zone_name").alias("pickup_zone"), "lon", "lat")
    )
    zone_markers = marker_lookup.join_to(revenue_by_zone, ["pickup_zone"], "inner")
    max_trips = zone_markers.agg(greatest(F.max("trips"), lit(1))).scalar()
    min_radius, max_radius = MARKER_RADIUS_PX
    radius = min_radius + (max_radius - min_radius) * col("trips") / max_trips
    return zone_markers.select(
        "pickup_zone",
        "lon",
        "lat",
        "trips",
        "total_fare",
        "avg_fare",
        radius.alias("radius_px"),
    )


def compute_revenue_shares(revenue_by_payment_type: DataFrame) -> DataFrame:
    """Compute each payment type's share of total revenue, or null if there is no revenue."""
    revenue = revenue_by_payment_type.select("payment_type", "total_fare")
    total_revenue = revenue.agg(F.sum("total_fare")).scalar()
    return revenue.withColumn("revenue_share", try_divide("total_fare", total_revenue))


def build_leaderboards(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` pickup zones by revenue and the ``top_n`` by mean duration."""
    board_metrics = {"revenue": "total_fare", "duration": "avg_duration_min"}
    exploded_scores = explode_records(
        {"board": name, "score": metric_column(metric)}
        for name, metric in board_metrics.items()
    )
    rank_window = Window.partitionBy("board").orderBy(desc("score"), "pickup_zone")
    return (
        aggregate_trip_totals(trips, "pickup_zone")
        .select("pickup_zone", "trips", exploded_scores)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("board", "place", "pickup_zone", "score", "trips")
    )


def build_location_day_documents(trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and 24 hourly counts per pickup location and date."""
    hourly_counts = array(*(count_if(col("hour_of_day") == hour) for hour in range(24)))
    return trips.groupBy(
        "pulocationid", calendar_date("pickup_datetime").alias("pickup_date")
    ).agg(
        count("*").alias("trips"),
        rounded_sum("fare_amount").alias("total_fare"),
        hourly_counts.alias("trips_by_hour"),
    )
