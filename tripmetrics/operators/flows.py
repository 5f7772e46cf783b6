"""Origin-destination analysis of passenger flows between zones, grid cells and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tripmetrics.conventions import AIRPORT_PRIORITY, TRIP_ENDPOINTS, ROUTE_COLUMNS
from tripmetrics.functions import amounts, clock, geo
from tripmetrics.functions.columns import explode_records
from tripmetrics.operators.aggregates import metric_columns, aggregate_trip_totals
from tripmetrics.operators.communities import detect_communities
from tripmetrics.operators.percentiles import exact_percentiles
from tripmetrics.operators.walks import page_rank
from tripmetrics.operators.zones import assign_zones_by_location
from tripmetrics.sources.scratch import materialize_with_metrics


def build_od_matrix(trips: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean duration and share of the origin's trips for each zone pair."""
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_zone"))
    return aggregate_trip_totals(trips, "pickup_zone", "dropoff_zone").select(
        "pickup_zone",
        "dropoff_zone",
        *metric_columns("trips", "total_fare", "avg_duration_min"),
        (col("trips") / origin_total).alias("origin_share"),
    )


def compute_net_flows(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total since midnight."""
    events = explode_records(
        {
            "zone_name": col(f"{endpoint}_zone"),
            "hour": clock.time_bucket(f"{endpoint}_datetime", clock.HOUR),
            "arrives": endpoint == "dropoff",
        }
        for endpoint in TRIP_ENDPOINTS
    )
    net_flow = col("arrivals") - col("departures")
    zone_day_window = Window.partitionBy("zone_name", floor(col("hour") / 24)).orderBy(
        "hour"
    )
    return (
        trips.select(events)
        .groupBy("zone_name", "hour")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .select(
            "zone_name",
            clock.time_bucket_start("hour", clock.HOUR).alias("hour_start"),
            "departures",
            "arrivals",
            net_flow.alias("net_flow"),
            F.sum(net_flow).over(zone_day_window).alias("day_balance"),
        )
    )


def compare_airport_trips(
    trips: DataFrame, centroids: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare duration and distance of trips from, to and between airports to the overall means."""
    airports = zones.filter(col("priority") == AIRPORT_PRIORITY)
    from_airport, to_airport = (
        isnotnull(f"{endpoint}_zone_id") for endpoint in TRIP_ENDPOINTS
    )
    trip_kind = (
        when(from_airport & to_airport, "between_airports")
        .when(from_airport, "from_airport")
        .when(to_airport, "to_airport")
        .otherwise("city")
    )
    trips_with_zones = assign_zones_by_location(trips, centroids, airports)
    total_exprs = {
        "duration_ratio": col("seconds"),
        "distance_ratio": amounts.total_to_double("km"),
    }
    totals_by_kind, overall_means = materialize_with_metrics(
        aggregate_trip_totals(trips_with_zones, trip_kind.alias("trip_kind")),
        **{name: F.sum(total) / F.sum("trips") for name, total in total_exprs.items()},
    )
    ratios = [
        try_divide(total / col("trips"), lit(overall_means[name])).alias(name)
        for name, total in total_exprs.items()
    ]
    metrics = metric_columns("trips", "avg_duration_min", "avg_distance_km")
    return totals_by_kind.select("trip_kind", *metrics, *ratios)


def compute_congestion(trips: DataFrame) -> DataFrame:
    """Compute median speed per pickup zone and hour of day, compared to the zone's fastest hour.

    ``slowdown`` is the fastest hour's speed divided by this hour's. Outliers are not filtered, as
    the median is robust to faulty meter readings. Speeds are rounded up to 0.1 km/h.
    """
    speed_tenths = ceil(
        col("trip_distance_km") * (10 * clock.HOUR) / clock.duration_seconds()
    )
    trip_speeds = trips.withColumn("speed", speed_tenths / 10)
    median_speed = col("speed_kmh")
    hourly_medians = exact_percentiles(
        trip_speeds, ["pickup_zone", "hour_of_day"], "speed", {"speed_kmh": 50}
    )
    return hourly_medians.withColumn(
        "slowdown",
        F.max(median_speed).over(Window.partitionBy("pickup_zone")) / median_speed,
    )


def compute_cell_page_rank(
    trips: DataFrame, cells_per_degree: int = 256, damping: float = 0.85
) -> DataFrame:
    """Compute each grid cell's PageRank in the pickup-to-dropoff graph, weighted by trip count."""
    source, target = (
        geo.cell_id(*geo.grid_cell(geo.point(endpoint), cells_per_degree))
        for endpoint in TRIP_ENDPOINTS
    )
    edges = (
        trips.filter(geo.endpoints_in_city())
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(edges, damping)
    return ranks.select(*geo.cell_from_id("node"), col("rank").alias("flow_rank"))


def detect_location_communities(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Cluster the locations in ``centroids`` into communities whose trips are mostly internal.

    The search is seeded with the boroughs, so the result's modularity is at least as high as theirs.
    """
    seeds = centroids.select(
        col("location_id").alias("node"), col("borough").alias("seed")
    )
    edges = trips.groupBy(*ROUTE_COLUMNS).count().toDF("source", "target", "weight")
    for endpoint in ("source", "target"):
        edges = edges.join(seeds.select(col("node").alias(endpoint)), endpoint)
    edges = edges.filter(col("source") != col("target"))
    return detect_communities(edges, seeds).toDF("location_id", "trips", "community_id")
