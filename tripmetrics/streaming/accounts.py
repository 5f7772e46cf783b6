"""Streaming jobs that correlate trips per account: sessionization and refund matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripmetrics import schemas
from tripmetrics.functions import clock
from tripmetrics.operators.aggregates import metric_columns
from tripmetrics.operators.billing import (
    extract_transactions,
    filter_to_matching_trips,
    match_refunds_to_charges,
)
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.operators.shifts import merge_intervals, build_pickup_intervals
from tripmetrics.sources import files, partitions
from tripmetrics.sources.partitions import collect_partition_paths, read_partitions
from tripmetrics.sources.scratch import cached
from tripmetrics.streaming.feed import FileStreamSource, append_once, merge_batch

ACCOUNT = "vendorid"

# A gap longer than this between consecutive pickups starts a new session.
SESSION_GAP_SECONDS = 60 * clock.MINUTE

# Refunds are rare, so partition them separately from charges within each ledger date.
_LEDGER_BY = ["pickup_date", "is_refund"]


def keep_sessions(
    spark: SparkSession, feed: FileStreamSource, table: str
) -> StreamingQuery:
    """Maintain a table of work sessions per account. Read it with ``read_sessions``.

    Sessions are partitioned by date. Each batch's pickups are merged with the stored sessions for
    the same dates, so a late trip can extend a session or merge two without touching other dates.
    The ``batch`` column records the last batch applied to each date, so replayed batches are not
    double-counted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_sessions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            processed_dates_df = (
                existing_df.filter(col("batch") >= batch_id)
                .select("pickup_date")
                .distinct()
            )
            intervals_df = existing_df.unionByName(
                incoming_df.join(processed_dates_df, "pickup_date", "anti")
            )
            gap = clock.seconds_interval(SESSION_GAP_SECONDS)
            return merge_intervals(
                intervals_df, [ACCOUNT, "pickup_date"], gap
            ).withColumn("batch", batch_id_col)

        batch_id_col = lit(batch_id).cast("long")
        incoming_df = build_pickup_intervals(
            batch_df, ACCOUNT, SESSION_GAP_SECONDS
        ).withColumn("batch", batch_id_col)
        merge_batch(incoming_df, table, "pickup_date", merge_sessions)

    trips_df = to_silver(
        normalize_raw_trips(feed.read(spark, schemas.RAW_WITH_LOCATIONS))
    )
    pickups_df = trips_df.select(ACCOUNT, "pickup_datetime", "fare_amount")
    return feed.for_each_batch(pickups_df, table, process_batch)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Return all sessions, including open ones, merging those that span midnight."""
    gap = clock.seconds_interval(SESSION_GAP_SECONDS)
    return merge_intervals(read_partitions(spark, table), [ACCOUNT], gap).select(
        ACCOUNT,
        col("start").alias("first_pickup"),
        col("stop").alias("last_pickup"),
        *metric_columns("trips", "total_fare"),
    )


def alert_on_refunds(
    spark: SparkSession, feed: FileStreamSource, alerts: str
) -> StreamingQuery:
    """Append one alert to a Parquet directory once a refund and its charge have both arrived.

    Any charge may be refunded at any time, but few ever are. All transactions are therefore stored
    in a Parquet ledger under ``alerts``, so unmatched ones use no memory. Each batch looks up its
    trips in the refund partitions for its dates. Only trips with a refund are matched, and charges
    are read only for those trips' dates.
    """
    if files.exists(spark, files.join(alerts, "_spark_metadata")):
        raise ValueError(
            f"{alerts} has the log of a file sink, which would hide new alerts"
        )
    ledger_path = files.join(alerts, "_ledger")

    def read_ledger_for_dates(df: DataFrame, *subpartitions: str) -> DataFrame:
        partition_paths = [
            files.join(date, *subpartitions)
            for date in collect_partition_paths(df, ["pickup_date"])
        ]
        return read_partitions(df.sparkSession, ledger_path, partition_paths)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch is appended again, and its rows are deduplicated like any others.
        entries_df = batch_df.withColumn("batch", lit(batch_id).cast("long"))
        partitions.append_rows(
            partitions.repartition_for_write(entries_df, _LEDGER_BY),
            ledger_path,
            _LEDGER_BY,
        )
        with (
            cached(
                filter_to_matching_trips(
                    batch_df, read_ledger_for_dates(batch_df, "is_refund=1"), ACCOUNT
                )
            ) as refunded_df,
            cached(
                filter_to_matching_trips(
                    read_ledger_for_dates(refunded_df), refunded_df, ACCOUNT
                )
            ) as history_df,
        ):
            prior_alerts_df = match_refunds_to_charges(
                history_df.filter(col("batch") < batch_id), ACCOUNT
            )
            append_once(
                match_refunds_to_charges(history_df, ACCOUNT).subtract(prior_alerts_df),
                alerts,
                batch_id,
            )

    transactions_df = extract_transactions(
        normalize_raw_trips(feed.read(spark, schemas.RAW_WITH_LOCATIONS)), ACCOUNT
    )
    partition_columns = {
        "pickup_date": clock.calendar_date("pickup_datetime"),
        "is_refund": (col("fare_amount") < 0).cast("int"),
    }
    return feed.for_each_batch(
        transactions_df.withColumns(partition_columns), alerts, process_batch
    )
