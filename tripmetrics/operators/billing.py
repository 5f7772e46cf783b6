"""Billing reports: trip deduplication, revenue net of refunds, revenue rollups and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    least,
    struct,
    when,
)

from tripmetrics.conventions import CARD, ROUTE_COLUMNS, UNKNOWN_ZONE
from tripmetrics.functions.amounts import rounded_sum
from tripmetrics.functions.clock import calendar_date
from tripmetrics.functions.columns import is_number
from tripmetrics.operators.aggregates import (
    metric_columns,
    merge_totals_exprs,
    aggregate_trip_totals,
)
from tripmetrics.operators.joins import Lookup

TRIP_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")


def deduplicate_trip_reports(
    trips: DataFrame, account_col: str = "driver_id"
) -> DataFrame:
    """Return one row per trip, with the number of times it was reported in ``copies``.

    Reports with the same account, timestamps and locations are duplicates. Readings come from the
    report with the highest fare, then distance, then passenger count. Partial aggregation combines
    duplicates before the shuffle, so each task shuffles at most one row per trip.
    """
    readings = struct("fare_amount", "trip_distance", "passenger_count")
    # Spark uses sort-based aggregation for structs, which is fastest when the first key rarely ties.
    return (
        trips.groupBy(*TRIP_TIME_COLUMNS, account_col, *ROUTE_COLUMNS)
        .agg(F.max(readings).alias("readings"), count("*").alias("copies"))
        .select(account_col, *TRIP_TIME_COLUMNS, *ROUTE_COLUMNS, "readings.*", "copies")
    )


def extract_transactions(
    bronze: DataFrame, account_col: str = "driver_id"
) -> DataFrame:
    """Return the charges (fare > 0) and refunds (fare < 0) in bronze trips with a pickup time."""
    is_transaction = (
        is_number("fare_amount")
        & (col("fare_amount") != 0)
        & isnotnull("pickup_datetime")
    )
    return bronze.filter(is_transaction).select(
        account_col, *TRIP_TIME_COLUMNS, "fare_amount"
    )


def compute_net_revenue(bronze: DataFrame, account_col: str = "driver_id") -> DataFrame:
    """Compute daily gross revenue and revenue net of matched refunds.

    A refund cancels one charge with the same account, timestamps and amount. Counting charges and
    refunds per such group matches them one-to-one without a join.
    """
    fare, charges, refunds, pairs = map(
        col, ("fare_amount", "charges", "refunds", "pairs")
    )
    has_match_keys = isnotnull(account_col) & isnotnull("dropoff_datetime")
    return (
        extract_transactions(bronze, account_col)
        .groupBy(account_col, *TRIP_TIME_COLUMNS, F.abs(fare).alias("amount"))
        .agg(count_if(fare > 0).alias("charges"), count_if(fare < 0).alias("refunds"))
        .withColumn("pairs", when(has_match_keys, least(charges, refunds)).otherwise(0))
        .groupBy(calendar_date("pickup_datetime").alias("pickup_date"))
        .agg(
            rounded_sum("amount", charges).alias("gross_fare"),
            rounded_sum("amount", pairs).alias("refunded_fare"),
            rounded_sum("amount", charges - pairs).alias("net_fare"),
            F.sum(pairs).alias("refunded_trips"),
            F.sum(refunds - pairs).alias("unmatched_refunds"),
        )
    )


def match_refunds_to_charges(
    transactions: DataFrame, account_col: str = "driver_id"
) -> DataFrame:
    """Join refunds to charges of an equal or greater amount for the same trip. Supports streaming.

    Both sides are deduplicated before the join, so each pair is emitted once.
    """
    join_keys = [account_col, *TRIP_TIME_COLUMNS]
    charged = col("charged_fare")
    refunded = col("refunded_fare")
    fare = col("fare_amount")
    charges = (
        transactions.filter(fare > 0)
        .select(*join_keys, fare.alias("charged_fare"))
        .distinct()
    )
    refunds = (
        transactions.filter(fare < 0)
        .select(*join_keys, (-fare).alias("refunded_fare"))
        .distinct()
    )
    pairs = charges.join(refunds, join_keys).filter(refunded <= charged)
    return pairs.withColumn("is_full", charged == refunded)


def filter_to_matching_trips(
    transactions: DataFrame, reference_trips: DataFrame, account_col: str = "driver_id"
) -> DataFrame:
    """Semi-join transactions to ``reference_trips``, which should be the smaller side."""
    join_keys = [account_col, *TRIP_TIME_COLUMNS]
    return Lookup.measured(reference_trips.select(join_keys).distinct()).join_to(
        transactions, join_keys, "semi"
    )


def compute_revenue_rollup(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Roll up revenue by city (``detail_level`` 0), borough, pickup location and payment type.

    Trips are pre-aggregated at the finest grain, so only those totals are joined and rolled up.
    """
    levels = ("borough", "pulocationid", "payment_type")
    boroughs = centroids.select(col("location_id").alias("pulocationid"), "borough")
    detail_level = len(levels) - bit_count(grouping_id())
    return (
        Lookup.measured(boroughs)
        .join_to(
            aggregate_trip_totals(trips, "pulocationid", "payment_type"),
            ["pulocationid"],
        )
        .fillna({"borough": UNKNOWN_ZONE})
        .rollup(*levels)
        .agg(detail_level.alias("detail_level"), *merge_totals_exprs())
        .select("detail_level", *levels, *metric_columns("trips", "total_fare"))
    )


def aggregate_card_tips(trips: DataFrame) -> DataFrame:
    """Compute total tips and the tip-to-fare ratio per pickup zone. Requires ``tip_amount``.

    Meters do not record cash tips, so only card trips with a recorded tip (including zero) count.
    """
    tip = col("tip_amount")
    has_recorded_card_tip = (col("payment_type") == CARD) & is_number(tip) & (tip >= 0)
    return (
        trips.filter(has_recorded_card_tip)
        .groupBy("pickup_zone")
        .agg(
            count("*").alias("card_trips"),
            count_if(tip > 0).alias("tipped_trips"),
            rounded_sum(tip).alias("total_tips"),
            (F.sum(tip) / F.sum("fare_amount")).alias("tip_rate"),
        )
    )
