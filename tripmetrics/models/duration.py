"""Predict trip duration from distance, endpoints and pickup time.

The model is log-linear, so effects such as rush hour or a congested area are multiplicative.
It is fitted by solving the normal equations after a single pass over the trips.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    nullif,
    percentile_approx,
    rint,
    when,
    width_bucket,
)

from tripmetrics.conventions import CITY_LATITUDES, CITY_LONGITUDES, MAX_TRIP_MINUTES
from tripmetrics.functions import geo
from tripmetrics.functions.clock import is_weekend
from tripmetrics.models.features import CategoricalFeature, FeatureSet
from tripmetrics.models.settings import load_settings, save_settings

# Fallback prediction when there is no training data.
_DEFAULT_DURATION_MINUTES = 15
# The city is divided into this many grid cells per axis.
_GRID_CELLS_PER_AXIS = 6
# Width of the log-distance bins used to pre-aggregate trips.
_BIN_WIDTH = 0.5


def train(
    trips: DataFrame, model_path: str, km_range: Sequence[float] = (0.1, 100.0)
) -> None:
    """Fit the model on cleaned trips and save it to a new path.

    Distances are clamped to ``km_range`` so that faulty meter readings do not skew the fit.
    """
    features = _build_features(km_range)
    bins = [rint(features.numbers[name] / _BIN_WIDTH) for name in ("log_km", "overrun")]
    label = log("trip_duration_min")
    prior = math.log(_DEFAULT_DURATION_MINUTES)
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=1e-3)
    regression.fit(features.examples(trips, label, bins, [prior])).save(model_path)
    save_settings(trips.sparkSession, model_path, km_range=km_range)


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_min`` from a saved model, even if coordinates are invalid or missing."""
    features = _build_features(**load_settings(trips.sparkSession, model_path))
    minutes = exp(features.score(LinearRegressionModel.load(model_path)))
    return trips.withColumn(
        "predicted_min", least(minutes, lit(float(MAX_TRIP_MINUTES)))
    )


def evaluate(predictions: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error in minutes of the model and of a training-median baseline."""
    actual = col("trip_duration_min")
    median = training.agg(percentile_approx(actual, 0.5)).scalar()
    metrics = predictions.withColumn("median", median).agg(
        avg(F.abs(actual - col("predicted_min"))).alias("error"),
        avg(F.abs(actual - col("median"))).alias("baseline_error"),
    )
    return metrics.first().asDict()


def _build_features(km_range: Sequence[float]) -> FeatureSet:
    min_km, max_km = map(lit, km_range)
    log_km = log(least(greatest("trip_distance_km", min_km), max_km))
    # A metered distance several times the straight-line distance usually indicates a faulty meter.
    excess_log_km = greatest(
        log_km - log(3 * nullif(geo.straight_line_km(), lit(0)) + 1), lit(0.0)
    )
    return FeatureSet(
        numbers={
            "log_km": log_km,
            "log_km_squared": log_km**2,
            "overrun": excess_log_km,
        },
        categories={
            "day_hour": CategoricalFeature(
                col("hour_of_day") + 24 * is_weekend().cast("int"), 48
            ),
            "pickup_district": _grid_cell_feature(geo.point("pickup")),
            "dropoff_district": _grid_cell_feature(geo.point("dropoff")),
        },
    )


def _grid_cell_feature(point: geo.Point) -> CategoricalFeature:
    cell_x, cell_y = (
        width_bucket(coordinate, lit(low), lit(high), _GRID_CELLS_PER_AXIS) - 1
        for coordinate, (low, high) in zip(point, (CITY_LONGITUDES, CITY_LATITUDES))
    )
    return CategoricalFeature(
        when(geo.in_city(point), cell_x * _GRID_CELLS_PER_AXIS + cell_y),
        _GRID_CELLS_PER_AXIS**2,
    )
