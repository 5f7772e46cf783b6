"""k-means clustering of pickup points into taxi stands, and of locations by hourly demand profile.

MLlib's k-means can return empty clusters and is sensitive to input partitioning. Where that matters,
``_refine_centres`` computes the result; each iteration is one aggregation with a row per centroid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    sqrt,
    struct,
    transform,
)

from tripmetrics.functions import geo
from tripmetrics.functions.columns import constant_array
from tripmetrics.sources.scratch import materialize

Centroid = tuple[float, ...]

# Kilometres per degree of longitude and latitude, using a planar approximation of the city.
KM_PER_DEGREE = (84.3, 111.2)

# Initial stand centroids are fitted on pickup counts per grid cell, each about 100 m wide.
_CELLS_PER_DEGREE = 1024
_STAND_CONVERGENCE_TOLERANCE_KM = 0.05
_SEED = 42

_STAND_SCHEMA = (
    "stand_id int, longitude double, latitude double, trips long, squared_km double"
)


class _Cluster(NamedTuple):
    """A cluster's centroid, point count and sum of squared distances."""

    centre: Centroid
    points: int
    squared: float


def cluster_taxi_stands(trips: DataFrame, num_stands: int = 20) -> DataFrame:
    """Find stand locations that minimise the sum of squared distances to in-city pickups.

    The iterative k-means fit runs on a grid aggregate of bounded size. The trips are rescanned
    only to ensure that each stand is at the mean of its pickups, which also yields the trip counts.
    """
    pickup = geo.point("pickup")
    points = trips.filter(geo.in_city(pickup)).select(
        *pickup, array(*pickup).alias("point")
    )
    coords_km = [avg(coordinate) * km for coordinate, km in zip(pickup, KM_PER_DEGREE)]
    cells = points.groupBy(*geo.grid_cell(pickup, _CELLS_PER_DEGREE))
    features = array_to_vector(array(*coords_km)).alias("features")
    cells = materialize(cells.agg(features, F.count("*").alias("weight")))
    centroids = [(0.0, 0.0)]
    if not cells.isEmpty():
        kmeans = KMeans(
            k=num_stands,
            weightCol="weight",
            seed=_SEED,
            maxIter=100,
            tol=_STAND_CONVERGENCE_TOLERANCE_KM / 2,
        )
        centroids_km = kmeans.fit(cells).clusterCenters()
        centroids = [
            tuple((centroid_km / KM_PER_DEGREE).tolist())
            for centroid_km in centroids_km
        ]

    points = points.withColumn("weight", lit(1))
    clusters = _refine_centres(
        points, centroids, num_stands, KM_PER_DEGREE, _STAND_CONVERGENCE_TOLERANCE_KM
    )
    rows = [
        (stand_id, *cluster.centre, cluster.points, cluster.squared)
        for stand_id, cluster in enumerate(clusters, start=1)
    ]
    return trips.sparkSession.createDataFrame(rows, _STAND_SCHEMA)


def cluster_hourly_profiles(
    trips: DataFrame, num_clusters: int = 3, min_trips: int = 30
) -> DataFrame:
    """Cluster pickup locations by their distribution of trips over the hours of the day.

    Each cluster is identified by its lowest location id. The result is deterministic.
    """
    counts = array(*(count_if(col("hour_of_day") == hour) for hour in range(24)))
    shares = transform("counts", lambda count: count / col("weight"))
    profiles = materialize(
        trips.filter(isnotnull("pulocationid"))
        .groupBy("pulocationid")
        .agg(F.count("*").alias("weight"), counts.alias("counts"))
        .filter(col("weight") >= min_trips)
        .select("pulocationid", "weight", shares.alias("point"))
    )
    scales = (1.0,) * 24
    initial_centroids = [(1 / 24,) * 24]
    clusters = _refine_centres(
        profiles, initial_centroids, num_clusters, scales, tolerance=1e-12
    )
    assigned = _assign_clusters(
        profiles, [cluster.centre for cluster in clusters] or initial_centroids, scales
    )
    # Safe to broadcast: one row per cluster.
    cluster_ids = broadcast(
        assigned.groupBy("cluster").agg(F.min("pulocationid").alias("rhythm_id"))
    )
    return assigned.join(cluster_ids, "cluster").select(
        "pulocationid",
        col("weight").alias("trips"),
        "rhythm_id",
        sqrt("squared").alias("centre_distance"),
    )


def _assign_clusters(
    points: DataFrame, centroids: Sequence[Centroid], scales: Sequence[float]
) -> DataFrame:
    """Add ``cluster``, the nearest centroid's index (lowest on ties), and the ``squared`` distance."""
    return (
        points.withColumn("to_each", _squared_distances(centroids, scales))
        .withColumn("squared", array_min("to_each"))
        .withColumn(
            "cluster", (array_position("to_each", col("squared")) - 1).cast("int")
        )
    )


def _squared_distances(
    centroids: Sequence[Centroid], scales: Sequence[float]
) -> Column:
    """Return an array of squared distances from ``point`` to each centroid.

    For 2D points the sums are unrolled so that Spark can use codegen when scanning all trips.
    Higher-dimensional inputs have few rows, so codegen would cost more than an interpreted loop.
    """
    if len(scales) == 2:
        format_term = "pow((point[{}] - ({!r}D)) * {!r}D, 2)".format
        distance_exprs = (
            " + ".join(map(format_term, (0, 1), centroid, scales))
            for centroid in centroids
        )
        return array(*map(expr, distance_exprs))

    def squared_distance_to(centroid: Column) -> Column:
        scale = constant_array(scales, "double")
        squares = transform(
            "point", lambda coord, axis: ((coord - centroid[axis]) * scale[axis]) ** 2
        )
        return aggregate(squares, lit(0.0), lambda acc, x: acc + x)

    return transform(constant_array(centroids, "array<double>"), squared_distance_to)


def _refine_centres(
    points: DataFrame,
    centroids: Sequence[Centroid],
    num_clusters: int,
    scales: Sequence[float],
    tolerance: float,
) -> list[_Cluster]:
    """Run Lloyd's algorithm until each centroid has points and is within ``tolerance`` of their mean.

    While there are fewer than ``num_clusters``, the point with the largest weighted squared distance
    becomes a new centroid, unless no cluster has two distinct points. The result is sorted.
    """
    axes = range(len(scales))
    agg_exprs = [
        array(*(expr(f"{function}(point[{axis}])") for axis in axes)).alias(function)
        for function in ("avg", "min", "max")
    ]
    agg_exprs += [F.count("*").alias("points"), F.sum("squared").alias("squared")]
    max_cost_point = F.max(struct(col("weight") * col("squared"), "point"))
    while True:
        centroids = sorted(centroids)
        assigned = _assign_clusters(points, centroids, scales)
        clusters = assigned.groupBy("cluster").agg(*agg_exprs).collect()
        if not clusters:
            return []
        # Clamp to the cluster's range, as floating-point error can shift the mean of identical points.
        means = [
            tuple(map(min, map(max, row.avg, row.min), row.max)) for row in clusters
        ]
        splittable_ids = [row.cluster for row in clusters if row.min != row.max]
        if len(means) < num_clusters and splittable_ids:
            candidates = assigned.filter(col("cluster").isin(splittable_ids))
            means.append(tuple(candidates.agg(max_cost_point).first()[0].point))
        elif len(means) == len(centroids) and all(
            _scaled_distance(mean, centroids[row.cluster], scales) <= tolerance
            for mean, row in zip(means, clusters)
        ):
            return [
                _Cluster(centroids[row.cluster], row.points, row.squared)
                for row in sorted(clusters)
            ]
        centroids = means


def _scaled_distance(left: Centroid, right: Centroid, scales: Sequence[float]) -> float:
    return math.hypot(*((a - b) * scale for a, b, scale in zip(left, right, scales)))
