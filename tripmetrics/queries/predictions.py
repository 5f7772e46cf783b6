"""Model training and scoring queries. Predictive models are evaluated on a time-based holdout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.conventions import ROUTE_COLUMNS
from tripmetrics.models import (
    anomalies,
    clustering,
    destination,
    duration,
    forecast,
    payment,
)
from tripmetrics.models.holdout import split_by_date
from tripmetrics.models.tariff import fit_tariffs
from tripmetrics.operators.routes import filter_trips_with_route
from tripmetrics.queries.tables import REPORT_COLUMNS, SourceTables
from tripmetrics.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base charge, price per kilometre and price per minute to each zone's fares."""
    return fit_tariffs(SourceTables(spark, data_dir).trips("pickup"))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, from_date: str = "2023-12-11"
) -> DataFrame:
    """Train on trips before ``from_date`` and return actual and predicted durations for the rest."""
    train_trips, test_trips = split_by_date(
        SourceTables(spark, data_dir).gps_trips(), from_date
    )
    model_path = new_scratch_path(spark, "duration-model")
    duration.train(train_trips, model_path)
    predictions = duration.predict(test_trips, model_path)
    predictions = materialize(
        predictions.select(*REPORT_COLUMNS, "trip_duration_min", "predicted_min")
    )
    log.info(
        "duration model %s: %s", model_path, duration.evaluate(predictions, train_trips)
    )
    return predictions


def predict_card_payment(
    spark: SparkSession, data_dir: str, from_date: str = "2024-03-11"
) -> DataFrame:
    """Train on trips before ``from_date`` and predict card payment probability for the rest."""
    trips = payment.label_card_payments(SourceTables(spark, data_dir).trips())
    train_trips, test_trips = split_by_date(trips, from_date)
    model_path = new_scratch_path(spark, "payment-model")
    payment.train(train_trips, model_path)
    predictions = payment.predict(test_trips, model_path)
    predictions = materialize(
        predictions.select(*REPORT_COLUMNS, "paid_by_card", "card_probability")
    )
    log.info("payment model %s: %s", model_path, payment.evaluate(predictions))
    return predictions


def predict_destination(
    spark: SparkSession, data_dir: str, from_date: str = "2024-03-11"
) -> DataFrame:
    """Train on trips before ``from_date`` and predict the most likely destination for the rest."""
    train_trips, test_trips = split_by_date(
        filter_trips_with_route(SourceTables(spark, data_dir).trips()), from_date
    )
    model_path = new_scratch_path(spark, "destination-model")
    destination.train(train_trips, model_path)
    predictions = destination.predict(test_trips, model_path)
    predictions = materialize(
        predictions.select(*REPORT_COLUMNS, *ROUTE_COLUMNS, "predicted_location_id")
    )
    log.info(
        "destination model %s: %s",
        model_path,
        destination.evaluate(predictions, train_trips),
    )
    return predictions


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, from_date: str = "2024-03-25"
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week starting on ``from_date``."""
    trips = SourceTables(spark, data_dir).trips("pickup")
    predictions = materialize(forecast.forecast_week(trips, from_date))
    log.info("demand forecast from %s: %s", from_date, forecast.evaluate(predictions))
    return predictions.drop("baseline_trips")


def cluster_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup coordinates to suggest twenty taxi stand locations."""
    return clustering.cluster_taxi_stands(SourceTables(spark, data_dir).gps_trips())


def cluster_location_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into three clusters by their hourly demand profile."""
    return clustering.cluster_hourly_profiles(SourceTables(spark, data_dir).trips())


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid trip for meter faults or fraud and report its main anomaly signal."""
    trips = SourceTables(spark, data_dir).gps_trips()
    model_path = new_scratch_path(spark, "anomaly-model")
    anomalies.train(trips, model_path)
    metric_columns = ("trip_distance_km", "trip_duration_min", "fare_amount")
    score_columns = ("anomaly_score", "main_signal", "is_suspect")
    return anomalies.score(trips, model_path).select(
        *REPORT_COLUMNS, *metric_columns, *score_columns
    )
