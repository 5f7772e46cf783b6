"""Estimate each zone's tariff from its fares using ordinary least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from tripmetrics.operators.cleaning import is_plausible

# Distance and duration are treated as collinear if 1 - r**2 is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_tariffs(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit ``base_fare``, ``per_km`` and ``per_min`` for each pickup zone and report the ``rmse``.

    The normal equations are solved from per-zone means and covariances, computed in one aggregation.
    Implausible meter readings are excluded. The fit is null for zones with fewer than ``min_trips``
    or no unique solution.
    """
    variables = {"k": "trip_distance_km", "m": "trip_duration_min", "f": "fare_amount"}
    covariance_pairs = ("kk", "km", "mm", "kf", "mf", "ff")
    moments = (
        trips.filter(is_plausible())
        .groupBy("pickup_zone")
        .agg(
            count("*").alias("trips"),
            *(avg(name).alias(f"mean_{symbol}") for symbol, name in variables.items()),
            *(
                covar_pop(variables[a], variables[b]).alias(a + b)
                for a, b in covariance_pairs
            ),
        )
    )
    kk, km, mm, kf, mf, ff = map(col, covariance_pairs)
    determinant = kk * mm - km * km
    per_km = try_divide(mm * kf - km * mf, determinant)
    per_min = try_divide(kk * mf - km * kf, determinant)
    estimates = {
        "base_fare": col("mean_f") - per_km * col("mean_k") - per_min * col("mean_m"),
        "per_km": per_km,
        "per_min": per_min,
        "rmse": sqrt(greatest(ff - per_km * kf - per_min * mf, lit(0.0))),
    }
    is_solvable = (col("trips") >= min_trips) & (
        determinant > _COLLINEARITY_TOLERANCE * kk * mm
    )
    estimate_cols = [
        when(is_solvable, value).alias(name) for name, value in estimates.items()
    ]
    return moments.select("pickup_zone", "trips", *estimate_cols)
