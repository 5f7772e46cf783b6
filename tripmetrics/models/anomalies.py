"""Anomaly detection for trips that pass the fixed cleaning rules.

A faulty or tampered meter distorts the ratios between a trip's measurements. For each of three
ratios, the model learns the median per distance band and separate lower and upper spreads, since a
valid trip can be much longer than the straight-line distance but hardly shorter. All statistics
are quantile-based, so they are robust to outliers in the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
    when,
)

from tripmetrics.functions.geo import straight_line_km
from tripmetrics.models.settings import load_settings, save_settings
from tripmetrics.operators.joins import Lookup

# Number of standard deviations beyond which a trip is flagged as suspect.
DEFAULT_THRESHOLD = 6.0

# Spreads are measured from the median to these quantiles and scaled to a normal standard deviation.
_LOW, _HIGH = 0.1, 0.9
_HIGH_QUANTILE_Z_SCORE = NormalDist().inv_cdf(_HIGH)
# Lower bound on the spread: a strict tariff has almost none, but a few percent off is not fraud.
_MIN_DEVIATION = 0.1
# Sample size at which a distance band's baseline and the global baseline have equal weight.
_BAND_PRIOR_WEIGHT = 10
_BASELINE_FIELDS = ("median", "below", "above")


def train(
    trips: DataFrame, model_path: str, km_range: Sequence[float] = (0.5, 32.0)
) -> None:
    """Fit baselines on cleaned trips with coordinates and save them to a new path.

    Distances are clamped to ``km_range`` and bucketed into bands that double in width.
    """
    log_ratios = _log_ratios()
    baselines = []
    for name in log_ratios:
        quantiles = percentile_approx(name, [_LOW, 0.5, _HIGH], 1000)
        spreads = {
            "below": quantiles[1] - quantiles[0],
            "above": quantiles[2] - quantiles[1],
        }
        stddevs = [
            greatest(spread / _HIGH_QUANTILE_Z_SCORE, lit(_MIN_DEVIATION)).alias(side)
            for side, spread in spreads.items()
        ]
        sample_size = count(name).alias("values")
        baselines.append(
            struct(quantiles[1].alias("median"), *stddevs, sample_size).alias(name)
        )
    examples = trips.withColumns({**log_ratios, "_band": _distance_band(km_range)})
    examples.rollup("_band").agg(struct(*baselines).alias("_norms")).write.parquet(
        model_path
    )
    save_settings(trips.sparkSession, model_path, km_range=km_range)


def score(
    trips: DataFrame, model_path: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``anomaly_score``, ``main_signal`` and ``is_suspect`` using saved baselines.

    The score is the largest absolute z-score among the trip's log ratios.
    The signal names that ratio and its direction, e.g. 'high_fare_per_km'.
    """
    baselines = trips.sparkSession.read.parquet(model_path)
    global_baselines = baselines.filter(isnull("_band")).select("_norms").scalar()
    band = _distance_band(**load_settings(trips.sparkSession, model_path))
    with_baselines = Lookup.measured(baselines).join_to(
        trips.withColumn("_band", band), ["_band"]
    )
    z_scores, signals = {}, []
    for name, log_ratio in _log_ratios().items():
        baseline = _smoothed_baseline(col(f"_norms.{name}"), col(f"_overall.{name}"))
        residual = log_ratio - baseline["median"]
        z_scores[f"_{name}"] = residual / when(
            residual > 0, baseline["above"]
        ).otherwise(baseline["below"])
        z_score = col(f"_{name}")
        signal = when(z_score > 0, f"high_{name}").when(z_score < 0, f"low_{name}")
        signals.append(struct(F.abs(z_score).alias("score"), signal.alias("signal")))
    max_score = coalesce("_worst.score", lit(0.0))
    return (
        with_baselines.withColumn("_overall", global_baselines)
        .withColumns(z_scores)
        .withColumn("_worst", greatest(*signals))
        .select(
            *trips.columns,
            max_score.alias("anomaly_score"),
            col("_worst.signal").alias("main_signal"),
            (max_score > threshold).alias("is_suspect"),
        )
    )


def _smoothed_baseline(band_stats: Column, global_stats: Column) -> dict[str, Column]:
    """Shrink a band's baseline towards the global baseline, more strongly for small samples."""
    weight = band_stats["values"] / (band_stats["values"] + _BAND_PRIOR_WEIGHT)
    return {
        name: global_stats[name]
        + coalesce(weight * (band_stats[name] - global_stats[name]), lit(0.0))
        for name in _BASELINE_FIELDS
    }


def _log_ratios() -> dict[str, Column]:
    """Return the log ratios. Detour is null unless the endpoints are in the city, >= 100 m apart."""
    metered_km = col("trip_distance_km")
    straight_km = straight_line_km()
    return {
        "fare_per_km": log(col("fare_amount") / metered_km),
        "minutes_per_km": log(col("trip_duration_min") / metered_km),
        "detour": log(metered_km / when(straight_km >= 0.1, straight_km)),
    }


def _distance_band(km_range: Sequence[float]) -> Column:
    min_km, max_km = map(lit, km_range)
    return floor(log2(least(greatest("trip_distance_km", min_km), max_km)))
