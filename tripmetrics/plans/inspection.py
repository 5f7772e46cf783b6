"""Read-only jobs for inspecting and comparing stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tripmetrics.functions.columns import (
    explode_records,
    constant_array,
    union_with_label,
)
from tripmetrics.plans.report import report
from tripmetrics.sources.layers import read_layer
from tripmetrics.sources.scratch import materialize

_TRIP_KEY = ("driver_id", "pickup_datetime", "dropoff_datetime")
_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def inspect_layer(spark: SparkSession, layer: str, shown: int = 5) -> DataFrame:
    """Return a layer's schema and row count, with each column's first ``shown`` values."""
    df = read_layer(spark, layer)
    row_count = lit(df.count()).cast("long")
    preview_rows = df.select(
        *(df[i].cast("string") for i in range(len(df.columns)))
    ).take(shown)
    column_summaries = explode_records(
        {
            "column_name": name,
            "position": index + 1,
            "data_type": data_type,
            "row_count": row_count,
            "preview": constant_array([row[index] for row in preview_rows], "string"),
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return spark.range(1).select(column_summaries)


def compare_gold(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Return the gold trips that were 'added', 'removed' or 'changed' between two pipeline runs.

    Trip ids differ between runs, so rows are matched on a null-safe natural key of driver, pickup
    time and dropoff time. A trip has changed if its row count or any other column differs.
    Identical rows are pre-aggregated before the shuffle, and a trip's rows are never collected.
    """
    combined = union_with_label(
        {"old": read_layer(spark, old), "new": read_layer(spark, new)}, "run"
    )
    compared_columns = [
        name for name in combined.columns if name not in ("run", "trip_id")
    ]
    old_count, new_count = F.sum("old"), F.sum("new")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when(bool_or(col("old") != col("new")), "changed")
        .otherwise("unchanged")
    )
    observation = Observation()
    differences = materialize(
        combined.groupBy(*compared_columns)
        .agg(*(count_if(col("run") == run).alias(run) for run in ("old", "new")))
        .groupBy(*_TRIP_KEY)
        .agg(
            change_type.alias("change"),
            old_count.alias("old_rows"),
            new_count.alias("new_rows"),
        )
        .observe(
            observation,
            *(count_if(col("change") == name).alias(name) for name in _CHANGE_TYPES),
        )
        .filter("change != 'unchanged'")
    )
    trip_counts = (
        dict.fromkeys(_CHANGE_TYPES, 0) if combined.isEmpty() else observation.get
    )
    report(
        "compare_gold",
        sum(trip_counts.values()),
        sum(trip_counts.values()) - trip_counts["unchanged"],
        **trip_counts,
    )
    return differences
