"""Test bronze-to-silver cleaning and quarantining of invalid records."""

from __future__ import annotations

import math

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import parse_timestamp, frame, report, trips
from tripmetrics import schemas
from tripmetrics.operators import cleaning
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.plans import screening, stages

# Synthetic trip records paired with their expected rejection reason (None if valid).
CASES = [
    (report(), None),
    (report(minutes=180), None),
    (
        report(
            "2024-01-01 12:00:00.1",
            tpep_dropoff_datetime=parse_timestamp("2024-01-01 15:00:00.9"),
        ),
        None,
    ),
    (
        report(
            "2024-01-01 12:00:00.9",
            tpep_dropoff_datetime=parse_timestamp("2024-01-01 12:00:01.1"),
        ),
        None,
    ),
    (report(pulocationid=None, vendorid=None, payment_type=None), None),
    (report(tpep_dropoff_datetime=None, fare_amount=-1.0), "missing_time"),
    (report(trip_distance=math.nan), "missing_distance"),
    (report(fare_amount=math.nan, trip_distance=0.0), "missing_fare"),
    (report(trip_distance=0.0, fare_amount=0.0), "bad_distance"),
    (report(fare_amount=-10.0), "bad_fare"),
    (report(minutes=0.01), "bad_duration"),
    (report(minutes=180.02), "too_long"),
    (report(passenger_count=0), "bad_passengers"),
    (report(passenger_count=None), "bad_passengers"),
]
REPORTS, REASONS = zip(*CASES)

LONG_INVALID_NUMBER = "9" * 17000 + "x"


def test_rejection_reason_is_first_failed_rule(spark):
    validation_df = normalize_raw_trips(frame(spark, REPORTS)).select(
        cleaning.rejection_reason(), cleaning.is_valid()
    )
    actual = [(reason, bool(is_valid)) for reason, is_valid in validation_df.collect()]
    assert actual == [(reason, reason is None) for reason in REASONS]


def test_derives_duration_hour_and_weekday_from_pickup(spark):
    silver_df = trips(
        spark, [report("2024-01-01 00:00:00.9", 1.49), report("2024-01-07 23:55", 30)]
    )
    actual = silver_df.select(
        "trip_duration_min", "hour_of_day", "day_of_week"
    ).collect()
    assert actual == [(1.5, 0, 0), (30.0, 23, 6)]


def test_cleaning_is_idempotent(spark):
    silver_df = trips(spark, REPORTS)
    assert cleaning.to_silver(silver_df).collect() == silver_df.collect()


# Synthetic string values, most of them deliberately malformed.
@pytest.mark.parametrize(
    "column, readable, unreadable",
    [
        (
            "fare_amount",
            {" 007.50 ": 7.5, "+1e1": 10.0, "-.5": -0.5, "3.": 3.0},
            [
                "NaN",
                "Infinity",
                "1,5",
                "$9",
                "4d",
                "0x1p3",
                "2\n",
                "\t2",
                "٣",
                "",
                LONG_INVALID_NUMBER,
            ],
        ),
        (
            "passenger_count",
            {"+002": 2, " -1": -1},
            ["1.0", "1e1", "2147483648", "dos"],
        ),
        (
            "pickup_datetime",
            {" 2024-03-10T02:30:00.25 ": parse_timestamp("2024-03-10 02:30:00.25")},
            [
                "2023-02-29 10:00:00",
                "2024-01-01",
                "2024-01-01 10:00:00Z",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
    ids=["number", "count", "time"],
)
def test_enforce_types_parses_strings_strictly(spark, column, readable, unreadable):
    bronze_df = frame(
        spark,
        [{column: text} for text in [*readable, *unreadable]],
        made_up.TEXT_TRIPS_SCHEMA,
    )
    values = [row[column] for row in cleaning.enforce_types(bronze_df).collect()]
    assert values == [*readable.values(), *[None] * len(unreadable)]


def test_cleaning_reports_missing_required_columns(spark):
    with pytest.raises(schemas.MissingColumnsError, match="passenger_count"):
        cleaning.to_silver(
            normalize_raw_trips(frame(spark, REPORTS).drop("passenger_count"))
        )


def test_clean_stage_row_counts_reconcile(spark, tmp_path):
    stages.ingest(
        spark, made_up.write_parquet(tmp_path / "raw", REPORTS), f"{tmp_path}/bronze"
    )
    job_report = stages.clean(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    assert (job_report.rows_in, job_report.details, job_report.rows_out) == (
        14,
        {"incomplete": 3, "outliers": 6},
        5,
    )
    assert spark.read.parquet(f"{tmp_path}/silver").schema == schemas.SILVER


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, tmp_path):
    raw_path = made_up.write_parquet(tmp_path / "raw", REPORTS)
    job_report = screening.quarantine(
        spark, raw_path, f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert job_report.details == {
        reason: REASONS.count(reason) for reason in filter(None, REASONS)
    }
    combined_df = spark.read.schema(made_up.RAW_SCHEMA).parquet(
        f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert_same_rows(combined_df.collect(), spark.read.parquet(raw_path).collect())
