"""Exact percentiles computed without shuffling all of a group's rows to a single task.

Uses the nearest-rank method: the p-th percentile of n values is the value at 1-based ascending rank
ceil(n * p / 100), so results are never interpolated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    band: Column | None = None,
) -> DataFrame:
    """Return each group's ``trips`` count and named percentiles. Inputs must not be null.

    Value frequencies are aggregated before the shuffle, and ranks come from their cumulative sum.
    This is sufficient when cardinality is bounded, as it is for durations in seconds. Otherwise,
    pass ``band``, a coarse, non-decreasing bucketing of ``value_column``. The cumulative sum is
    then computed within each band and over the band totals, spreading a large group across tasks.
    """
    counts = df.groupBy(*keys, value_column).agg(count("*").alias("equal"))
    group_window = Window.partitionBy(*keys)
    if band is None:
        cumulative_count = F.sum("equal").over(group_window.orderBy(value_column))
        counts = counts.withColumn("trips", F.sum("equal").over(group_window))
    else:
        # A nullable band would add a filter to one side of the join, scanning the input twice.
        counts = counts.withColumn("band", coalesce(band, lit(0)))
        band_counts = counts.groupBy(*keys, "band").agg(F.sum("equal").alias("size"))
        band_counts = band_counts.withColumns(
            {
                "below": F.sum("size").over(group_window.orderBy("band")) - col("size"),
                "trips": F.sum("size").over(group_window),
            }
        )
        band_window = Window.partitionBy(*keys, "band").orderBy(value_column)
        cumulative_count = col("below") + F.sum("equal").over(band_window)
        counts = counts.join(band_counts, [*keys, "band"])
    percentile_exprs = [
        F.min(
            when(col("reached") * 100 >= col("trips") * percentile, col(value_column))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        counts.withColumn("reached", cumulative_count)
        .groupBy(*keys, "trips")
        .agg(*percentile_exprs)
    )
