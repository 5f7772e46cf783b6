"""Time-based train/test split, so models are evaluated only on trips after the training period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmetrics.functions.clock import timestamp_literal


def split_by_date(trips: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split trips into pickups before ``cutoff_date`` (an ISO date) and pickups on or after it."""
    is_before_cutoff = col("pickup_datetime") < timestamp_literal(cutoff_date)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
