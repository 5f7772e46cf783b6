"""Approximate queries that trade a stated error for lower cost: sketches, quantiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.operators import sampling, sketches, spatial
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import LAYER_CTES, in_city
from tripmetrics.sources.layers import read_layer, read_raw, write_layer
from tripmetrics.sources.scratch import new_scratch_path


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and monthly distinct active accounts per zone from stored daily sketches."""
    trips = SourceTables(spark, data_dir).trips("pickup")
    sketches_path = new_scratch_path(spark, "account-sketches")
    write_layer(sketches.build_daily_account_sketches(trips, "vendorid"), sketches_path)
    return sketches.estimate_active_accounts(read_layer(spark, sketches_path))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of fare, distance and duration per pickup zone."""
    return sketches.estimate_zone_quantiles(
        SourceTables(spark, data_dir).trips("pickup")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors between grid cells that account for at least 0.2% of trips within the city."""
    return spatial.find_frequent_corridors(SourceTables(spark, data_dir).gps_trips())


APPROX_HEAVY_ROUTES_SQL = f"""{LAYER_CTES}
SELECT floor(pickup_longitude * 64)::INT AS from_x, floor(pickup_latitude * 64)::INT AS from_y,
    floor(dropoff_longitude * 64)::INT AS to_x, floor(dropoff_latitude * 64)::INT AS to_y,
    count(*) AS estimated_trips
FROM gps_silver WHERE {in_city("pickup")} AND {in_city("dropoff")} GROUP BY 1, 2, 3, 4
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()"""


def sampled_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly demand from a 5% sample of the raw reports, with margins of error."""
    raw_trips = read_raw(spark, SourceTables(spark, data_dir).path("raw_trips"))
    return sampling.estimate_hourly_demand(raw_trips)
