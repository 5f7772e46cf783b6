"""Approximate aggregations using bounded-size sketches that are built per task and merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tripmetrics.functions.clock import calendar_date, truncate_to_month
from tripmetrics.functions.columns import explode_records

# 2**13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of about 1%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

TRIP_METRICS = ("fare_amount", "trip_distance_km", "trip_duration_min")


def build_daily_account_sketches(
    trips: DataFrame, account_column: str = "driver_id"
) -> DataFrame:
    """Count trips and build a HyperLogLog sketch of active accounts per pickup zone and date."""
    return trips.groupBy(
        "pickup_zone", calendar_date("pickup_datetime").alias("pickup_date")
    ).agg(
        count("*").alias("trips"),
        hll_sketch_agg(account_column, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_accounts(daily_sketches: DataFrame) -> DataFrame:
    """Roll up trip counts and approximate distinct ``drivers`` per zone, by day and by month."""
    grains = explode_records(
        [
            {"grain": "day", "period_start": col("pickup_date")},
            {"grain": "month", "period_start": truncate_to_month("pickup_date")},
        ]
    )
    return (
        daily_sketches.select("*", grains)
        .groupBy("pickup_zone", "grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("drivers"),
        )
    )


def estimate_zone_quantiles(
    trips: DataFrame, metrics: Sequence[str] = TRIP_METRICS
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each metric per pickup zone."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantile_exprs = [
        percentile_approx(metric, list(quantiles.values()), _QUANTILE_ACCURACY).alias(
            metric
        )
        for metric in metrics
    ]
    metric_rows = explode_records(
        {
            "metric": metric,
            "trips": col("trips"),
            **{name: col(metric)[index] for index, name in enumerate(quantiles)},
        }
        for metric in metrics
    )
    zone_quantiles = trips.groupBy("pickup_zone").agg(
        count("*").alias("trips"), *quantile_exprs
    )
    return zone_quantiles.select("pickup_zone", metric_rows)
