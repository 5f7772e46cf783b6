"""Spatial index that finds a point's zone by key lookup, without join fan-out or per-trip ranking.

A point is assigned to the containing box (minimum inclusive, maximum exclusive) with the lowest
priority value, nulls last, and then the lowest ``zone_id``. Precedence is resolved once per map
tile instead of once per trip.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tripmetrics.conventions import TRIP_ENDPOINTS, UNKNOWN_ZONE
from tripmetrics.functions.columns import constant_array
from tripmetrics.functions.geo import Point, in_box, point
from tripmetrics.operators.joins import Lookup
from tripmetrics.operators.tiles import (
    Tiling,
    filter_valid_boxes,
    repartition_by_bounds,
)
from tripmetrics.schemas import BOUNDS

# Up to this many boxes are collected to the driver, and their tile lookup is inlined in the plan.
MAX_INLINE_BOXES = 64


def priority_level() -> Column:
    """Return a box's priority as a non-null sort key, with missing priorities sorting last."""
    return coalesce("priority", lit(2**31))


class ZoneIndex(ABC):
    """A snapshot of a zone table indexed for point lookups, unaffected by later source changes."""

    @staticmethod
    def of(zones: DataFrame, order_by: Sequence[Column] = ()) -> ZoneIndex:
        """Index ``zones``. If ``order_by`` is given, the box that sorts first takes precedence."""
        rank = struct(*(order_by or (priority_level(), "zone_id"))).alias("rank")
        boxes = filter_valid_boxes(zones).select(
            rank, "zone_id", "zone_name", *BOUNDS.names
        )
        ranked_boxes = boxes.orderBy("rank").take(MAX_INLINE_BOXES + 1)
        can_inline = len(ranked_boxes) <= MAX_INLINE_BOXES
        return _InlineZoneIndex(ranked_boxes) if can_inline else _JoinZoneIndex(boxes)

    def assign(
        self, trips: DataFrame, endpoints: Sequence[str] = TRIP_ENDPOINTS
    ) -> DataFrame:
        """Add or replace ``<endpoint>_zone`` and ``<endpoint>_zone_id`` based on coordinates."""
        for endpoint in endpoints:
            trips = self.with_zone(trips, point(endpoint), f"{endpoint}_zone")
        return trips

    def with_zone(self, df: DataFrame, coords: Point, name: str) -> DataFrame:
        """Add or replace ``name`` and ``<name>_id``, using ``UNKNOWN_ZONE`` and null if unmatched."""
        zone_cols = {
            name: coalesce("_name", lit(UNKNOWN_ZONE)),
            f"{name}_id": col("_id"),
        }
        return self._with_winner(df, coords).withColumns(zone_cols).drop("_id", "_name")

    @abstractmethod
    def _with_winner(self, df: DataFrame, coords: Point) -> DataFrame:
        """Add ``_id`` and ``_name`` of the top-ranked box containing the point, or nulls if none."""


class _InlineZoneIndex(ZoneIndex):
    """Index for small zone tables: a constant array maps each tile to its box, avoiding a join."""

    def __init__(self, ranked_boxes: Sequence[Row]):
        self._tiling = Tiling.along(ranked_boxes)
        tile_to_box = np.full(self._tiling.shape, len(ranked_boxes))
        for box_index, box in reversed(list(enumerate(ranked_boxes))):
            tile_to_box[self._tiling.strips_under(box)] = box_index
        self._winners = constant_array(tile_to_box.ravel().tolist(), "int")
        self._ids = constant_array([box.zone_id for box in ranked_boxes], "long")
        self._names = constant_array([box.zone_name for box in ranked_boxes], "string")

    def _with_winner(self, df: DataFrame, coords: Point) -> DataFrame:
        box_index = get(self._winners, "_tile")
        zone_cols = {
            "_id": get(self._ids, box_index),
            "_name": get(self._names, box_index),
        }
        return self._tiling.with_tile(df, coords).withColumns(zone_cols).drop("_tile")


class _JoinZoneIndex(ZoneIndex):
    """Index for large zone tables, backed by a lookup table keyed by tile.

    Each tile stores its top-ranked covering box and any higher-ranked boxes that partially cover
    it. The tiling bounds the number of partial boxes per tile. Zone names are joined last, by id,
    to avoid copying long names into every tile.
    """

    def __init__(self, boxes: DataFrame):
        self._tiling = Tiling.fitted_to(boxes)
        self._names = Lookup.materialized(
            boxes.select("zone_id", "zone_name").toDF("_id", "_name")
        )
        # Deduplicate boxes with identical bounds, since only the top-ranked one can be selected.
        top_box = F.min(struct("rank", "zone_id", *BOUNDS.names)).alias("box")
        distinct_boxes = (
            repartition_by_bounds(boxes).groupBy(*BOUNDS.names).agg(top_box)
        )

        box = col("box")
        covers = col("covers")
        covering_box = col("cover")
        tiles = (
            self._tiling.pieces(distinct_boxes)
            .groupBy("_tile")
            .agg(
                F.min(when(covers, box)).alias("cover"),
                sort_array(collect_list(when(~covers, box))).alias("ending"),
            )
        )
        higher_ranked = F.filter(
            "ending", lambda x: covering_box.isNull() | (x < covering_box)
        )
        candidates = transform(higher_ranked, lambda x: x.dropFields("rank"))
        self._tiles = Lookup.materialized(
            tiles.select(
                "_tile",
                covering_box["zone_id"].alias("_cover"),
                candidates.alias("_rivals"),
            )
        )

    def _with_winner(self, df: DataFrame, coords: Point) -> DataFrame:
        df = self._tiles.join_to(self._tiling.with_tile(df, coords), ["_tile"])
        containing_boxes = F.filter("_rivals", lambda box: in_box(coords, box))
        df = df.withColumn(
            "_id", coalesce(get(containing_boxes, 0)["zone_id"], "_cover")
        )
        return self._names.join_to(df.drop("_tile", "_cover", "_rivals"), ["_id"])
