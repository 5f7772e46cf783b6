"""Splits the map into tiles along zone bounding-box edges, turning range joins into key lookups.

With few boxes, every edge is a cut point, so a box either covers a tile or is disjoint from it.
With many, the cut points are evenly spaced quantiles of the edges: tiles are small where boxes are
dense, and only about 4n / cuts of n boxes can partially cover a tile, whatever their size or overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from tripmetrics.functions.columns import explode_records, constant_array
from tripmetrics.functions.geo import Point, point
from tripmetrics.schemas import BOUNDS

AXES = Point._fields
SIDES = ("min", "max")

# A fitted tiling has about this factor times sqrt(number of boxes) cut points per axis.
CUTS_PER_ROOT_BOX = 2


def box_invalid_reason() -> Column:
    """Return why a box is invalid ('missing_bound' or 'empty_box'), or null if it is valid."""
    missing_bound_sql = " OR ".join(
        f"{bound} IS NULL OR isnan({bound})" for bound in BOUNDS.names
    )
    empty_box_sql = " OR ".join(f"min_{axis} >= max_{axis}" for axis in AXES)
    return when(expr(missing_bound_sql), "missing_bound").when(
        expr(empty_box_sql), "empty_box"
    )


def filter_valid_boxes(zones: DataFrame) -> DataFrame:
    """Drop boxes that are empty or have a missing bound."""
    return zones.filter(box_invalid_reason().isNull())


def repartition_by_bounds(boxes: DataFrame) -> DataFrame:
    """Repartition boxes across all cores. A zone file is small, but explodes into many tile rows."""
    return boxes.repartition(
        boxes.sparkSession.sparkContext.defaultParallelism, *BOUNDS.names
    )


@dataclass(frozen=True)
class Tiling:
    """A grid defined by ascending cut points per axis, from -inf to +inf.

    Tiles include their lower bounds and are numbered south to north within each longitude bucket.
    """

    cuts: dict[str, list[float]]

    @classmethod
    def along(cls, boxes: Sequence[Row]) -> Tiling:
        """Build a tiling with a cut point at every edge of a small set of valid boxes."""
        edges = (
            [box[f"{side}_{axis}"] for box in boxes for side in SIDES] for axis in AXES
        )
        return cls(dict(zip(AXES, map(_to_cut_points, edges))))

    @classmethod
    def fitted_to(cls, boxes: DataFrame) -> Tiling:
        """Build a tiling from approximate quantiles of the edges of any number of valid boxes."""
        corners = boxes.select(explode_records(point(side)._asdict() for side in SIDES))
        num_buckets = max(1, CUTS_PER_ROOT_BOX * math.isqrt(boxes.count()))
        probabilities = [i / num_buckets for i in range(num_buckets + 1)]
        edges = corners.approxQuantile(list(AXES), probabilities, 0.1 / num_buckets)
        return cls(dict(zip(AXES, map(_to_cut_points, edges))))

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of buckets (strips) along each axis."""
        return tuple(len(self.cuts[axis]) - 1 for axis in AXES)

    def strips_under(self, box: Row) -> tuple[slice, ...]:
        """Return the slice of buckets a box covers on each axis. Its edges must be cut points."""
        return tuple(
            slice(*(self.cuts[axis].index(box[f"{side}_{axis}"]) for side in SIDES))
            for axis in AXES
        )

    def with_tile(self, df: DataFrame, coords: Point) -> DataFrame:
        """Add ``_tile`` by binary search. It is null if a coordinate is null, NaN or +inf."""
        # Spark sorts NaN above infinity, so this comparison excludes both.
        valid_coords = Point(*(when(value < math.inf, value) for value in coords))
        bucketized = self._with_strips(df, valid_coords, "_at")
        return bucketized.withColumn("_tile", self._tile("_at")).drop(
            *_strip_column_names("_at")
        )

    def pieces(self, boxes: DataFrame) -> DataFrame:
        """Explode each box into one row per ``_tile`` it intersects.

        ``covers`` is true if the box contains the whole tile. ``leads_longitude`` flags the tiles
        along the box's west edge and ``leads_latitude`` those along its south edge.
        """
        df = boxes
        for side in SIDES:
            df = self._with_strips(df, point(side), f"_{side}")
        covers, edge_flags = lit(True), []
        for axis in AXES:
            cuts = constant_array(self.cuts[axis], "double")
            bucket = col(f"_at_{axis}")
            low = col(f"min_{axis}")
            high = col(f"max_{axis}")
            first, last = (col(f"_{side}_{axis}").cast("int") for side in SIDES)
            last = when(cuts[last] == high, last - 1).otherwise(last)
            df = df.withColumn(f"_at_{axis}", explode(sequence(first, last)))
            covers &= (low <= cuts[bucket]) & (high >= cuts[bucket + 1])
            edge_flags.append((bucket == first).alias(f"leads_{axis}"))
        tile = self._tile("_at").alias("_tile")
        return df.select(*boxes.columns, tile, covers.alias("covers"), *edge_flags)

    def _with_strips(self, df: DataFrame, coords: Point, prefix: str) -> DataFrame:
        input_cols = _strip_column_names("_searched")
        bucketizer = Bucketizer(
            splitsArray=[self.cuts[axis] for axis in AXES],
            inputCols=input_cols,
            outputCols=_strip_column_names(prefix),
            handleInvalid="keep",
        )
        # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
        values = {
            name: coordinate + 0.0 for name, coordinate in zip(input_cols, coords)
        }
        return bucketizer.transform(df.withColumns(values)).drop(*input_cols)

    def _tile(self, prefix: str) -> Column:
        lon_bucket, lat_bucket = _strip_column_names(prefix)
        return (col(lon_bucket) * self.shape[1] + col(lat_bucket)).cast("int")


def _strip_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{axis}" for axis in AXES]


def _to_cut_points(edges: Iterable[float]) -> list[float]:
    finite_cuts = sorted({edge + 0.0 for edge in edges if math.isfinite(edge)}) or [0.0]
    return [-math.inf, *finite_cuts, math.inf]
