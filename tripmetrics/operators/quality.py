"""Data quality profiling: which rows the cleaning rules reject and why, and how a feed drifts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hour,
    inline,
    isnan,
    isnotnull,
    isnull,
    lead,
    lit,
    log,
    median,
    percentile,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    trim,
    try_divide,
    when,
)

from tripmetrics.functions.clock import HOUR, calendar_date, seconds_between
from tripmetrics.functions.columns import explode_records, is_number, union_with_label
from tripmetrics.functions.geo import endpoints_in_city
from tripmetrics.operators import cleaning
from tripmetrics.sources.scratch import materialize, materialize_with_metrics, measure

METERED_NUMBERS = ("trip_distance_km", "fare_amount", "passenger_count")

# Lower bin edges per metric, used to measure drift between two sets of trips.
DRIFT_BINS = {
    "fare_amount": (5, 8, 10, 15, 20, 30, 50),
    "trip_distance_km": (1, 2, 3, 5, 8, 13, 21),
    "trip_duration_min": (5, 10, 15, 20, 30, 45, 60),
    "hour_of_day": (3, 6, 9, 12, 15, 18, 21),
    "passenger_count": (2, 3, 4, 5),
}


def count_nulls(
    bronze: DataFrame, columns: Sequence[str] = cleaning.BRONZE_FIELDS
) -> DataFrame:
    """Return one row with ``total_rows`` and each column's null count under that column's name."""
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    return bronze.agg(F.count("*").alias("total_rows"), *null_counts)


def summarize_numeric_columns(
    bronze: DataFrame, columns: Sequence[str] = METERED_NUMBERS
) -> DataFrame:
    """Compute count, mean, sample stddev and range per column. NaNs count only in ``nan_count``."""
    summaries = []
    for name in columns:
        value = when(is_number(name), col(name).cast("double"))
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                count_if(isnan(name)).alias("nan_count"),
                avg(value).alias("mean_value"),
                stddev_samp(value).alias("stddev_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    return bronze.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def count_trips_by_hour(bronze: DataFrame) -> DataFrame:
    """Count trips per pickup hour. Trips without a pickup time are grouped under a null hour."""
    by_hour = bronze.groupBy(hour("pickup_datetime").alias("pickup_hour"))
    return by_hour.agg(F.count("*").alias("trips")).orderBy("pickup_hour")


def find_non_positive_readings(bronze: DataFrame) -> DataFrame:
    """Return distance, fare and passenger count for trips where any of them is zero or negative."""
    has_non_positive = reduce(or_, (col(name) <= 0 for name in METERED_NUMBERS))
    return bronze.filter(has_non_positive).select(*METERED_NUMBERS)


def count_cast_outcomes(text_trips: DataFrame) -> DataFrame:
    """Count parseable, null, blank and unparseable values in each timestamp and numeric column."""
    summaries = []
    for name, cast_expr in cleaning.typed_columns(text_trips).items():
        non_null = F.count(name)
        parsed = F.count(cast_expr)
        blank = count_if(trim(name) == "")
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                parsed.alias("readable_values"),
                (F.count("*") - non_null).alias("null_values"),
                blank.alias("blank_values"),
                (non_null - parsed - blank).alias("unreadable_values"),
            )
        )
    return text_trips.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def reconcile_row_counts(
    bronze: DataFrame, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the input, output and removed rows of each stage from bronze to gold.

    ``enrich`` transforms silver into gold. All counts are observed in a single pass.
    """
    observation = Observation()
    typed_trips = cleaning.enforce_types(bronze).observe(
        observation,
        F.count("*").alias("ingest"),
        count_if(cleaning.has_required_values()).alias("drop_nulls"),
        count_if(cleaning.is_valid()).alias("drop_outliers"),
    )
    enrich_metrics = measure(
        enrich(cleaning.to_silver(typed_trips)).select(), enrich=F.count("*")
    )
    output_counts = observation.get | enrich_metrics
    input_counts = dict(
        zip(output_counts, [output_counts["ingest"], *output_counts.values()])
    )
    stage_records = [
        {
            "stage": stage,
            "stage_order": stage_order,
            "rows_in": lit(input_counts[stage]).cast("long"),
            "rows_removed": lit(input_counts[stage] - rows_out).cast("long"),
            "rows_out": lit(rows_out).cast("long"),
        }
        for stage_order, (stage, rows_out) in enumerate(output_counts.items(), start=1)
    ]
    return bronze.sparkSession.range(1).select(explode_records(stage_records))


def summarize_arrival_delays(
    records: DataFrame, late_after_seconds: int = 2 * HOUR
) -> DataFrame:
    """Count late-arriving records and those received before their dropoff, per received date."""
    delay = seconds_between("dropoff_datetime", "received_at")
    return records.groupBy(calendar_date("received_at").alias("received_date")).agg(
        F.count("*").alias("record_count"),
        count_if(delay > late_after_seconds).alias("late_records"),
        count_if(delay < 0).alias("early_records"),
        count_if(isnull("dropoff_datetime")).alias("undated_records"),
        F.max(delay).alias("max_delay_seconds"),
    )


def compute_daily_quality_metrics(
    bronze: DataFrame,
    low_volume_ratio: float = 0.6,
    min_active_ratio: float = 0.1,
    baseline_weeks: int = 4,
    max_outage_days: int = 90,
) -> DataFrame:
    """Compute the record count, rejected share and invalid-location share per pickup date.

    A record counts towards ``unplaced_share`` unless both endpoints are in the city. A date is
    active if it has at least ``min_active_ratio`` of the record-weighted median daily count. The
    weighting discounts bad timestamps, however many dates they span. Gaps between active dates at
    most ``max_outage_days`` apart are filled, so those dates get a row even with no records.

    The baseline, ``usual_reports``, is the median count of active dates on the same weekday, up to
    ``baseline_weeks`` before and after. ``is_quiet`` flags dates below ``low_volume_ratio`` of the
    baseline, such as outages or holidays. ``is_stray`` flags dates that have no baseline and are
    not between active dates, including the null date.
    """
    day = col("pickup_date")
    row_count = F.count("*")
    daily_metrics = materialize(
        bronze.groupBy(calendar_date("pickup_datetime").alias("pickup_date")).agg(
            row_count.alias("reports"),
            (1 - count_if(cleaning.is_valid()) / row_count).alias("rejected_share"),
            (1 - count_if(endpoints_in_city()) / row_count).alias("unplaced_share"),
        )
    )
    non_null_dates = daily_metrics.filter(day.isNotNull())
    volume = col("reports")
    baseline = col("usual_reports")
    weighted_median = (
        non_null_dates.agg(percentile(volume, 0.5, frequency=volume)).first()[0] or 0
    )
    active_dates = non_null_dates.filter(volume >= min_active_ratio * weighted_median)
    date_spine = (
        active_dates.withColumn("next", lead(day).over(Window.orderBy(day)))
        .filter(datediff("next", day) <= max_outage_days)
        .select(
            explode(sequence(day, "next")).alias("pickup_date"), lit(True).alias("due")
        )
        .distinct()
    )
    offset_dates = [
        date_add(day, 7 * n) for n in range(-baseline_weeks, baseline_weeks + 1) if n
    ]
    baseline_groups = active_dates.withColumn(
        "pickup_date", explode(array(*offset_dates))
    ).groupBy(day)
    is_isolated = isnull("due") & baseline.isNull()
    return (
        daily_metrics.join(date_spine, "pickup_date", "full")
        .join(
            baseline_groups.agg(median(volume).alias("usual_reports")),
            "pickup_date",
            "left",
        )
        .fillna({"reports": 0})
        .withColumn(
            "is_quiet",
            ~is_isolated
            & (volume < low_volume_ratio * coalesce(baseline, lit(weighted_median))),
        )
        .withColumn("is_stray", is_isolated)
        .drop("due")
    )


def score_meter_faults(
    bronze: DataFrame, account_column: str = "driver_id"
) -> DataFrame:
    """Count each account's total and faulty (invalid or implausible) records.

    ``z_score`` is the number of standard deviations by which the account's fault count exceeds
    the count expected at the overall fault rate. It is null if that rate is 0 or 1.
    """
    record_count = col("reports")
    passes_checks = cleaning.is_valid() & cleaning.is_plausible()
    account_counts, metrics = materialize_with_metrics(
        bronze.filter(isnotnull(account_column))
        .groupBy(account_column)
        .agg(
            F.count("*").alias("reports"),
            (F.count("*") - count_if(passes_checks)).alias("faulty"),
        ),
        rate=F.sum("faulty") / F.sum(record_count),
    )
    rate = metrics["rate"] or 0.0
    z_score = try_divide(
        col("faulty") - record_count * rate, sqrt(record_count * rate * (1 - rate))
    )
    return account_counts.withColumns(
        {"faulty_share": col("faulty") / record_count, "z_score": z_score}
    )


def compute_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Measure the distribution drift of each metric between two sets of cleaned trips.

    ``stability_index`` is the population stability index (PSI) over ``DRIFT_BINS``: below 0.1
    usually indicates no drift and above 0.25 significant drift. Both counts of each occupied bin
    are smoothed by adding 0.5, which keeps the index finite when a bin is empty in one dataset.
    """
    datasets = {
        "earlier": earlier.select(*DRIFT_BINS),
        "later": later.select(*DRIFT_BINS),
    }
    metric_bins = explode_records(
        {
            "metric": name,
            "bin": expr(" + ".join(f"int({name} >= {edge})" for edge in edges)),
        }
        for name, edges in DRIFT_BINS.items()
    )
    smoothed_counts = {label: col(label) + 0.5 for label in datasets}
    shares = {
        f"{label}_share": count / F.sum(count).over(Window.partitionBy("metric"))
        for label, count in smoothed_counts.items()
    }
    earlier_share, later_share = map(col, shares)
    return (
        union_with_label(datasets, "side")
        .select("side", metric_bins)
        .groupBy("metric", "bin")
        .agg(*(count_if(col("side") == label).alias(label) for label in datasets))
        .withColumns(shares)
        .groupBy("metric")
        .agg(
            *(F.sum(label).alias(f"{label}_trips") for label in datasets),
            F.sum(
                (later_share - earlier_share) * log(later_share / earlier_share)
            ).alias("stability_index"),
        )
    )
