"""Tests for reports on small synthetic datasets, with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests import made_up
from tests.made_up import parse_timestamp, report, update
from tripmetrics import schemas
from tripmetrics.operators import (
    billing,
    flows,
    quality,
    shifts,
    spatial,
    versions,
    zones,
)
from tripmetrics.operators.ingest import normalize_raw_trips


def create_single_zone_trips(spark, rows):
    return made_up.trips(spark, rows).withColumn("pickup_zone", lit("Oeste"))


def create_updates_df(spark, *rows):
    return made_up.frame(spark, rows, schemas.TRIP_UPDATES)


def test_card_tips_include_very_long_trips(spark):
    rows = [
        report(trip_distance=187.0, fare_amount=590.0, tip_amount=60.0),
        report(tip_amount=0.0),
        report(tip_amount=None),
        report(tip_amount=-1.0),
        report(payment_type=2, tip_amount=5.0),
    ]
    assert billing.aggregate_card_tips(
        create_single_zone_trips(spark, rows)
    ).collect() == [("Oeste", 2, 1, 60.0, 0.1)]


def test_congestion_counts_all_trips_and_is_robust_to_outliers(spark):
    noon = [report(minutes=60, trip_distance=miles) for miles in (5.0, 10.0, 9999.0)]
    night = [
        report("2024-01-01 03:00", minutes=30, trip_distance=10.0, fare_amount=600.0)
    ]
    actual = sorted(
        flows.compute_congestion(
            create_single_zone_trips(spark, noon + night)
        ).collect()
    )
    assert actual == [("Oeste", 3, 1, 32.2, 1.0), ("Oeste", 12, 3, 16.1, 2.0)]


def test_restatements_use_versions_as_of_daily_close(spark):
    def make_version(record_id, trip_id, received_day, pickup_day, **overrides):
        revised_day = overrides.pop("revised", received_day)
        date_fields = {
            "received_at": parse_timestamp(f"2024-01-0{received_day}"),
            "pickup": f"2024-01-0{pickup_day}",
        }
        return update(
            record_id, trip_id, f"2024-01-0{revised_day}", **date_fields, **overrides
        )

    history = create_updates_df(
        spark,
        make_version(1, "moved after closing", 1, 1, fare_amount=1.0),
        make_version(2, "moved after closing", 3, 2, fare_amount=1.0),
        make_version(3, "moved before closing", 1, 1, fare_amount=20.0),
        make_version(4, "moved before closing", 2, 2, fare_amount=20.0),
        make_version(5, "moved back too late", 5, 5, fare_amount=300.0),
        make_version(6, "moved back too late", 6, 2, fare_amount=300.0),
        make_version(7, "voided", 7, 7, fare_amount=0.0, revised=8),
        make_version(8, "voided", 8, 7, revised=7),
    )
    assert sorted(versions.compute_restatements(history).collect()) == [
        (date(2024, 1, 1), 1, 1.0, 0, 0.0),
        (date(2024, 1, 2), 2, 21.0, 3, 321.0),
    ]


def test_outages_are_flagged_despite_outlier_timestamps(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(60)]
    counts = dict.fromkeys(days, 30) | {
        date(2024, 2, 7): 12,
        date(2024, 2, 14): 0,
        days[-1]: 1,
    }
    outlier_dates = {date(2001, 1, 1) + timedelta(3 * n) for n in range(400)}
    rows = [report(day) for day, count in counts.items() for _ in range(count)]
    rows += [*map(report, outlier_dates), report(tpep_pickup_datetime=None)]
    health = quality.compute_daily_quality_metrics(
        normalize_raw_trips(made_up.frame(spark, rows, made_up.GPS_SCHEMA))
    ).collect()
    assert len(health) == 60 + 400 + 1
    low_volume = {
        row.pickup_date: (row.reports, row.usual_reports)
        for row in health
        if row.is_quiet
    }
    assert low_volume == {
        date(2024, 2, 7): (12, 30),
        date(2024, 2, 14): (0, 30),
        days[-1]: (1, 30),
    }
    assert {row.pickup_date for row in health if row.is_stray} == outlier_dates | {None}


def test_corrections_are_counted_per_field_with_net_change(spark):
    history = create_updates_df(
        spark,
        update(1, "a", "2024-01-01"),
        update(2, "a", "2024-01-02", fare_amount=12.5, payment_type="app"),
        update(3, "b", "2024-01-01"),
        update(4, "b", "2024-01-02", passenger_count=4),
        update(5, "b", "2024-01-03", fare_amount=None),
    )
    assert sorted(versions.summarize_corrections(history).collect()) == [
        ("fare_amount", 2, 20.0, 12.5),
        ("payment_type", 1, 10.0, 12.5),
    ]


def test_only_overlapping_trips_are_double_bookings(spark):
    rows = [report(), report(), report("2024-01-01 12:05")]
    rows += [report(vendorid=8), report("2024-01-01 12:10", vendorid=8)]
    actual = shifts.detect_overlapping_trips(made_up.trips(spark, rows)).collect()
    assert actual == [("7", 2, 1200, 300, 0.25)]


def test_empty_run_requires_known_endpoints_and_short_gap(spark):
    north = {"pickup_longitude": -73.95, "pickup_latitude": 40.75}
    rows = 2 * [report("2024-01-01 08:00"), report("2024-01-01 12:10", **north)]
    rows += [
        report("2024-01-01 13:00", pickup_latitude=None),
        report("2024-01-01 17:10:01"),
    ]
    (run,) = shifts.compute_empty_runs(
        made_up.trips(spark, rows, made_up.GPS_SCHEMA)
    ).collect()
    assert run.empty_km == pytest.approx(6371 * math.radians(0.1))


def test_faulty_meter_scores_above_fleet_baseline(spark):
    rows = [report()] * 4 + [
        report(vendorid=8, fare_amount=fare) for fare in (0.0, None, 501.0, -1.0)
    ]
    scores = quality.score_meter_faults(
        normalize_raw_trips(made_up.frame(spark, [*rows, report(vendorid=None)]))
    )
    assert sorted(scores.collect()) == [("7", 4, 0, 0.0, -2.0), ("8", 4, 4, 1.0, 2.0)]


def test_drift_is_detected_only_for_changed_metric(spark):
    baseline, current = (
        made_up.trips(spark, [report(fare_amount=fare)] * 4) for fare in (9.99, 10.0)
    )
    indices = {
        row.metric: row.stability_index
        for row in quality.compute_drift(baseline, current).collect()
    }
    no_drift = dict.fromkeys(quality.DRIFT_BINS, 0)
    assert indices == pytest.approx(no_drift | {"fare_amount": 2 * 0.8 * math.log(9)})


def test_coordinates_are_swapped_only_if_result_is_within_city_bounds(spark):
    swapped = {"pickup_longitude": 40.65, "pickup_latitude": -74.15}
    trips = made_up.trips(
        spark, [report(**swapped, dropoff_latitude=-10.0)], made_up.GPS_SCHEMA
    )
    repaired = spatial.fix_swapped_coordinates(trips).select(
        *schemas.COORDINATES.names, "repaired_ends"
    )
    assert repaired.collect() == [(-74.15, 40.65, -73.95, -10.0, 1)]


def test_zone_usage_counts_only_highest_priority_match(spark):
    in_airport_and_west = report(pickup_longitude=-74.1, pickup_latitude=40.72)
    trips = made_up.trips(spark, [in_airport_and_west] * 2, made_up.GPS_SCHEMA)
    usage = zones.with_usage_counts(
        made_up.frame(spark, made_up.ZONES, schemas.ZONES), trips
    )
    actual = sorted(usage.select("zone_id", "pickups", "dropoffs").collect())
    assert actual == [(3, 0, 2), (4, 0, 0), (5, 0, 0), (9, 2, 0)]
