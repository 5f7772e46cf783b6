"""Model training and batch scoring jobs for raw deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmetrics import schemas
from tripmetrics.conventions import ROUTE_COLUMNS
from tripmetrics.models import anomalies, destination, duration, payment
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.plans.report import JobReport, report
from tripmetrics.sources import files
from tripmetrics.sources.layers import write_layer


class ModelSpec(NamedTuple):
    """A model's required raw location columns and its training and scoring functions."""

    places: Sequence[str]
    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]


MODEL_SPECS = {
    "duration": ModelSpec(schemas.COORDINATES.names, duration.train, duration.predict),
    "anomalies": ModelSpec(schemas.COORDINATES.names, anomalies.train, anomalies.score),
    "payment": ModelSpec(ROUTE_COLUMNS, payment.train, payment.predict),
    "destination": ModelSpec(ROUTE_COLUMNS, destination.train, destination.predict),
}


def train(spark: SparkSession, kind: str, raw: str, model: str) -> JobReport:
    """Train a model on the valid trips in a raw delivery and save it to a new path.

    ``kind`` is 'duration' or 'anomalies' for trips with coordinates, and 'payment' or 'destination'
    for trips with location ids.
    """
    raw_trips = spark.read.parquet(raw)
    _resolve_model_spec(raw_trips, kind).train(
        to_silver(normalize_raw_trips(raw_trips)), model
    )
    return report("train", raw_trips.count(), 0, kind=kind, model=model)


def score(
    spark: SparkSession, kind: str, raw: str, model: str, output: str
) -> JobReport:
    """Score the valid trips in a raw delivery with a saved model and write the results."""
    files.require_disjoint_paths(spark, output, raw, model)
    raw_trips = spark.read.parquet(raw)
    scored = _resolve_model_spec(raw_trips, kind).score(
        to_silver(normalize_raw_trips(raw_trips)), model
    )
    return report("score", raw_trips.count(), write_layer(scored, output), kind=kind)


def _resolve_model_spec(raw_trips: DataFrame, kind: str) -> ModelSpec:
    if kind not in MODEL_SPECS:
        raise ValueError(
            f"unknown kind of model {kind!r}; choose from {', '.join(MODEL_SPECS)}"
        )
    schemas.require_columns(
        f"the {kind} model's input", raw_trips.columns, MODEL_SPECS[kind].places
    )
    return MODEL_SPECS[kind]
