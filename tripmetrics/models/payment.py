"""Predict whether a trip is paid by card or cash using logistic regression.

Trips with identical features are pre-aggregated, so the optimizer iterates over a weighted
summary whose size does not grow with the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    rint,
    row_number,
)

from tripmetrics.conventions import CARD, CASH
from tripmetrics.functions.clock import is_weekend
from tripmetrics.models.features import CategoricalFeature, FeatureSet
from tripmetrics.models.settings import load_settings, save_settings
from tripmetrics.operators.joins import Lookup
from tripmetrics.sources import files
from tripmetrics.sources.scratch import materialize, materialize_with_metrics

# Precision of the Gaussian prior on each coefficient. Regularises locations with few trips.
_PRIOR_PRECISION = 3.0


def label_card_payments(trips: DataFrame) -> DataFrame:
    """Filter to card and cash trips and add the ``paid_by_card`` label."""
    payment = col("payment_type")
    return trips.filter(payment.isin(CARD, CASH)).withColumn(
        "paid_by_card", payment == CARD
    )


def train(
    trips: DataFrame,
    model_path: str,
    fare_range: Sequence[float] = (1.0, 200.0),
    large_party: int = 7,
) -> None:
    """Fit the model on cleaned card and cash trips and save it to a new path.

    Each observed origin gets a coefficient; unseen and null origins share one.
    Fares are clamped to ``fare_range`` and passenger counts are capped at ``large_party``.
    """
    trips = label_card_payments(trips)
    label = col("paid_by_card").cast("double")
    origin_idx = row_number().over(Window.orderBy("pulocationid")) - 1
    origins = materialize(
        trips.select("pulocationid")
        .dropna()
        .distinct()
        .withColumn("_origin", origin_idx)
    )
    settings = {
        "origins": origins.count(),
        "fare_range": fare_range,
        "large_party": large_party,
    }
    features = _build_features(**settings)
    bins = [label, *features.numbers.values()]
    indexed = Lookup.measured(origins).join_to(trips, ["pulocationid"])
    examples = features.examples(indexed, label, bins, prior_labels=[0.0, 1.0])
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    regression.fit(examples).save(model_path)
    origins.write.parquet(files.join(model_path, "origins"))
    save_settings(trips.sparkSession, model_path, **settings)


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``card_probability`` from a saved model, including for null and unseen locations."""
    spark = trips.sparkSession
    model = LogisticRegressionModel.load(model_path)
    log_odds = _build_features(**load_settings(spark, model_path)).score(model)
    origins = Lookup.measured(spark.read.parquet(files.join(model_path, "origins")))
    probability = (1 / (1 + exp(-log_odds))).alias("card_probability")
    return origins.join_to(trips, ["pulocationid"]).select(*trips.columns, probability)


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the area under the ROC curve, with probabilities binned to the nearest 0.0001."""
    counts = predictions.groupBy(
        (rint(col("card_probability") * 1e4) / 1e4).alias("rawPrediction"),
        col("paid_by_card").cast("double").alias("label"),
    ).count()
    counts, metrics = materialize_with_metrics(
        counts, classes=F.max("label") - F.min("label") + 1
    )
    evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
    return {
        "area_under_roc": (
            evaluator.evaluate(counts) if metrics["classes"] == 2 else None
        )
    }


def _build_features(
    origins: int, fare_range: Sequence[float], large_party: int
) -> FeatureSet:
    """Build the features. The tip is excluded to avoid label leakage: only card trips record one."""
    min_fare, max_fare = map(lit, fare_range)
    log_fare = log(least(greatest("fare_amount", min_fare), max_fare))
    return FeatureSet(
        numbers={"log_fare": rint(log_fare * 4) / 4},
        categories={
            "party": CategoricalFeature(
                least("passenger_count", lit(large_party)) - 1, large_party
            ),
            "weekend": CategoricalFeature(is_weekend(), 2),
            "time_band": CategoricalFeature(floor(col("hour_of_day") / 6), 4),
            "origin": CategoricalFeature(col("_origin"), max(origins, 1)),
        },
    )
