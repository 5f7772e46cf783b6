"""Business aggregates: demand, duration and revenue by hour, weekday, zone and payment type.

Every aggregate is derived from the same four additive totals per group: trips, fare, seconds and
kilometres. Totals merge losslessly, so all eight aggregates can be computed in a single scan, and
a streaming query can keep the totals as state. Catalyst prunes the totals a report does not use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping
from pyspark.sql.types import DataType, StructType

from tripmetrics import schemas
from tripmetrics.functions import amounts
from tripmetrics.functions.clock import MINUTE, day_name, duration_seconds, is_weekend
from tripmetrics.functions.columns import ColumnLike
from tripmetrics.sources.scratch import materialize

# Metric name -> (data type, function that builds the metric's expression from a group's totals).
_METRICS: dict[str, tuple[DataType, Callable[[], Column]]] = {
    "trips": (schemas.LONG, lambda: col("trips")),
    "total_fare": (schemas.DOUBLE, lambda: amounts.rounded_total("fare")),
    "avg_fare": (schemas.DOUBLE, lambda: amounts.rounded_mean("fare", "trips")),
    "avg_distance_km": (schemas.DOUBLE, lambda: amounts.rounded_mean("km", "trips")),
    "avg_duration_min": (
        schemas.DOUBLE,
        lambda: amounts.rounded_ratio("seconds", col("trips") * MINUTE),
    ),
    "day_name": (schemas.STRING, day_name),
    "is_weekend": (schemas.BOOLEAN, is_weekend),
}


def metric_column(name: str) -> Column:
    """Return the expression that computes the named metric from totals."""
    _, build_expr = _METRICS[name]
    return build_expr()


def metric_columns(*names: str) -> list[Column]:
    """Return the expressions for the given metrics, each aliased to its name."""
    return [metric_column(name).alias(name) for name in names]


def aggregate_trip_totals(trips: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Compute the trip count and total fare, duration and distance, grouped by ``keys``."""
    return trips.groupBy(*keys).agg(*_trip_totals_exprs())


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [
        F.sum("trips").alias("trips"),
        amounts.merge_totals("fare").alias("fare"),
        F.sum("seconds").alias("seconds"),
        amounts.merge_totals("km").alias("km"),
    ]


@dataclass(frozen=True)
class AggregateSpec:
    """Spec for a report with one row per group, sorted by ``ranked_by`` descending, then by key."""

    keys: Sequence[str]
    shows: Sequence[str]
    ranked_by: str | None = None
    top: int | None = None

    @property
    def schema(self) -> StructType:
        """The output schema of the report."""
        key_types = {name: schemas.GOLD[name].dataType for name in self.keys}
        return schemas.build_schema(
            **key_types, **{name: _METRICS[name][0] for name in self.shows}
        )

    def of(self, trips: DataFrame) -> DataFrame:
        """Compute the report from cleaned trips."""
        return self.of_totals(aggregate_trip_totals(trips, *self.keys))

    def of_totals(self, totals: DataFrame) -> DataFrame:
        """Compute the report from totals already grouped by its keys."""
        report = self.ordered(totals.select(*self.keys, *metric_columns(*self.shows)))
        return report.limit(self.top) if self.top else report

    def ordered(self, report: DataFrame) -> DataFrame:
        """Sort the report by ``ranked_by`` descending, if set, then by its keys."""
        rank_order = [desc(self.ranked_by)] if self.ranked_by else []
        return report.orderBy(*rank_order, *self.keys)


_DEMAND_METRICS = ("trips", "avg_fare")
_VOLUME_METRICS = ("trips", "total_fare")
_REVENUE_METRICS = ("total_fare", "avg_fare", "trips")
_DURATION_METRICS = ("avg_duration_min", "avg_distance_km", "trips")

# The aggregates that are stored and published, keyed by table and collection name.
AGGREGATE_SPECS = {
    "demand_by_hour": AggregateSpec(["hour_of_day"], _DEMAND_METRICS),
    "demand_by_day": AggregateSpec(
        ["day_of_week"], (*_DEMAND_METRICS, "day_name", "is_weekend")
    ),
    "top_zones_origin": AggregateSpec(
        ["pickup_zone"], _VOLUME_METRICS, "trips", top=10
    ),
    "top_zones_destination": AggregateSpec(
        ["dropoff_zone"], _VOLUME_METRICS, "trips", top=10
    ),
    "revenue_by_zone": AggregateSpec(["pickup_zone"], _REVENUE_METRICS, "total_fare"),
    "avg_duration_by_hour": AggregateSpec(["hour_of_day"], _DURATION_METRICS),
    "avg_duration_by_zone": AggregateSpec(
        ["pickup_zone"], _DURATION_METRICS, "avg_duration_min"
    ),
    "revenue_by_payment_type": AggregateSpec(
        ["payment_type"], _REVENUE_METRICS, "total_fare"
    ),
}

REVENUE_BY_ZONE_AND_DAY = AggregateSpec(
    ["pickup_zone", "day_of_week"], _REVENUE_METRICS
)

# Hour, weekday and payment type have low cardinality, so they share a grouping set. Each zone
# column gets its own, since a fine-grained zone file would multiply the number of groups.
_GROUPING_SETS = (
    ["hour_of_day", "day_of_week", "payment_type"],
    ["pickup_zone"],
    ["dropoff_zone"],
)


def compute_aggregates(gold: DataFrame) -> dict[str, DataFrame]:
    """Compute all ``AGGREGATE_SPECS`` in a single scan of the gold trips, without caching them."""
    keys = [key for grouping_set in _GROUPING_SETS for key in grouping_set]
    grouping_flags = [(grouping(key) == 0).alias(f"by_{key}") for key in keys]
    totals = materialize(
        gold.groupingSets(_GROUPING_SETS, *keys).agg(
            *_trip_totals_exprs(), *grouping_flags
        )
    )
    # Only two rows per zone plus a few hundred remain, so use one partition to avoid more shuffles.
    totals, merge_exprs = totals.coalesce(1), merge_totals_exprs()
    return {
        name: spec.of_totals(
            totals.filter(f"by_{spec.keys[0]}").groupBy(*spec.keys).agg(*merge_exprs)
        )
        for name, spec in AGGREGATE_SPECS.items()
    }


def _trip_totals_exprs() -> list[Column]:
    return [
        count("*").alias("trips"),
        amounts.exact_sum("fare_amount").alias("fare"),
        F.sum(duration_seconds()).alias("seconds"),
        amounts.exact_sum("trip_distance_km").alias("km"),
    ]
