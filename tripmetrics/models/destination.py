"""Predict a trip's destination at pickup from its origin and the time of day.

The model is a lookup table of the most likely destination per origin and time bucket. To handle
sparse routes, each route's time distribution is smoothed towards that of all trips to the same
destination. Each origin also gets pseudo-counts from the citywide destination distribution, which
matter less as its trip count grows. Rows with a null origin hold the prior-only prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    max_by,
    posexplode,
    struct,
    when,
)

from tripmetrics.conventions import ROUTE_COLUMNS
from tripmetrics.operators.joins import Lookup
from tripmetrics.operators.routes import filter_trips_with_route
from tripmetrics.sources.scratch import materialize

_TIME_BUCKET_HOURS = 3
# Trip count at which a route's time distribution and its destination's have equal weight.
_TIMING_PRIOR_TRIPS = 30
# Trip count at which an origin's own trips and the citywide prior have equal weight.
_ORIGIN_PRIOR_TRIPS = 20


def train(trips: DataFrame, model_path: str) -> None:
    """Build the lookup table from cleaned trips and save it to a new path."""
    bucket_counts = array(
        *(
            count_if(_time_bucket() == bucket)
            for bucket in range(24 // _TIME_BUCKET_HOURS)
        )
    )
    routes = materialize(
        filter_trips_with_route(trips)
        .groupingSets([list(ROUTE_COLUMNS), ["dolocationid"]], *ROUTE_COLUMNS)
        .agg(count("*").alias("on_route"), bucket_counts.alias("per_band"))
        .select(
            *ROUTE_COLUMNS, "on_route", posexplode("per_band").alias("_band", "in_band")
        )
    )
    dest_window = Window.partitionBy("dolocationid", "_band")
    prior_share = F.sum("in_band").over(dest_window) / F.sum("on_route").over(
        dest_window
    )
    route_count = col("on_route")
    prior_weight = _TIMING_PRIOR_TRIPS
    smoothed_count = (
        route_count
        * (col("in_band") + prior_weight * prior_share)
        / (route_count + prior_weight)
    )
    is_citywide = isnull("pulocationid")
    total_trips = routes.filter(is_citywide).agg(F.sum("in_band")).first()[0] or 1
    city_share = (
        F.max(when(is_citywide, col("in_band"))).over(dest_window) / total_trips
    )
    score = (
        when(is_citywide, 0).otherwise(smoothed_count)
        + _ORIGIN_PRIOR_TRIPS * city_share
    )
    (
        routes.withColumn("score", score)
        .groupBy("pulocationid", "_band")
        .agg(
            F.max(struct("score", (-col("dolocationid")).alias("negated_id"))).alias(
                "choice"
            )
        )
        .write.parquet(model_path)
    )


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_location_id`` from a saved table. It is null only if that table is empty."""
    model_table = trips.sparkSession.read.parquet(model_path)
    lookup = Lookup.measured(model_table)
    origin_lookup = lookup.select("pulocationid", "_band", col("choice").alias("_own"))
    fallback = model_table.filter(isnull("pulocationid")).select(
        "_band", col("choice").alias("_any")
    )
    scored = origin_lookup.join_to(
        trips.withColumn("_band", _time_bucket()), ["pulocationid", "_band"]
    )
    scored = Lookup(fallback, lookup.max_bytes).join_to(scored, ["_band"])
    predicted_id = -greatest("_own", "_any")["negated_id"]
    return scored.select(*trips.columns, predicted_id.alias("predicted_location_id"))


def evaluate(predictions: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the accuracy of the model and of a most-frequent-destination baseline."""
    actual = col("dolocationid")
    counts = filter_trips_with_route(training).groupBy(actual).count()
    most_frequent = counts.agg(max_by(actual, struct("count", -actual))).scalar()
    metrics = predictions.withColumn("commonest", most_frequent).agg(
        avg((actual == col("predicted_location_id")).cast("int")).alias("hit_rate"),
        avg((actual == col("commonest")).cast("int")).alias("baseline_hit_rate"),
    )
    return metrics.first().asDict()


def _time_bucket() -> Column:
    return floor(col("hour_of_day") / _TIME_BUCKET_HOURS).cast("int")
