"""Tests for incremental jobs: delivery loads, backfills, rezoning and corrections."""

from __future__ import annotations

import itertools
from pathlib import Path

import pytest

from tests import made_up
from tests.made_up import report, update, write_csv, write_parquet
from tests.stops import stop_after
from tripmetrics import schemas
from tripmetrics.plans import corrections, history
from tripmetrics.sources import partitions


def count_trips_by_date(spark, path: str) -> dict[str, int]:
    counts_df = spark.read.parquet(path).groupBy("pickup_date").count()
    return {str(day): count for day, count in counts_df.collect()}


def list_data_files(table_path: str, partition_glob: str = "*=*") -> set[Path]:
    return set(Path(table_path).glob(f"{partition_glob}/**/*.parquet"))


def test_delivery_is_loaded_exactly_once_after_interrupted_run(spark, tmp_path):
    silver_path = f"{tmp_path}/silver"
    first_path = write_parquet(tmp_path / "a", [report(), report(fare_amount=0.0)])
    late_path = write_parquet(tmp_path / "b", [report(), report("2024-01-02")])
    history.load_delivery(spark, first_path, silver_path, "first")
    with stop_after(partitions, "append_rows"):
        history.load_delivery(spark, late_path, silver_path, "late")
    # Simulate a failure before the delivery's last file was moved into place.
    list_data_files(silver_path, "*-02").pop().unlink()

    assert history.load_delivery(spark, late_path, silver_path, "late").rows_out == 1
    assert history.load_delivery(spark, late_path, silver_path, "late").details[
        "skipped"
    ]
    assert count_trips_by_date(spark, silver_path) == {"2024-01-01": 2, "2024-01-02": 1}


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    silver_path = f"{tmp_path}/silver"
    rows = [report(f"2024-01-0{day} 23:59:59.5") for day in (1, 2, 3, 4)]
    history.load_delivery(
        spark, write_parquet(tmp_path / "first", rows), silver_path, "first"
    )
    out_of_range_files = list_data_files(silver_path, "*-0[14]")
    backfill_path = write_parquet(
        tmp_path / "complete", [rows[0], rows[2], rows[3]] * 2
    )
    for _ in range(2):
        history.backfill(spark, backfill_path, silver_path, "2024-01-02", "2024-01-03")
        assert count_trips_by_date(spark, silver_path) == {
            "2024-01-01": 1,
            "2024-01-03": 2,
            "2024-01-04": 1,
        }
    assert list_data_files(silver_path, "*-0[14]") == out_of_range_files
    with pytest.raises(ValueError, match="lies after"):
        history.backfill(spark, backfill_path, silver_path, "2024-01-03", "2024-01-02")


def test_delivery_does_not_duplicate_backfilled_rows(spark, tmp_path):
    silver_path = f"{tmp_path}/silver"
    first_path = write_parquet(tmp_path / "raw" / "a", [report()])
    history.load_delivery(spark, first_path, silver_path, "first")
    late_path = write_parquet(tmp_path / "raw" / "c", [report(), report("2024-01-02")])
    history.backfill(spark, f"{tmp_path}/raw", silver_path, "2024-01-01", "2024-01-01")
    history.load_delivery(spark, late_path, silver_path, "late")
    history.load_delivery(
        spark, write_parquet(tmp_path / "raw" / "d", [report()]), silver_path, "last"
    )
    assert count_trips_by_date(spark, silver_path) == {"2024-01-01": 3, "2024-01-02": 1}


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, tmp_path
):
    silver_path = f"{tmp_path}/silver"
    for name, extra_rows in {
        "a": [report("2024-01-02")],
        "b": [],
        "c": [],
        "d": [],
    }.items():
        history.load_delivery(
            spark,
            write_parquet(tmp_path / name, [report()] * 5 + extra_rows),
            silver_path,
            name,
        )
    rows = sorted(spark.read.parquet(silver_path).collect())
    unchanged_files = list_data_files(silver_path, "*-02")
    assert history.compact(spark, silver_path, rows_per_file=10).rows_out == 20
    files_after = list_data_files(silver_path)
    assert unchanged_files < files_after and len(files_after) <= 3
    assert history.compact(spark, silver_path, rows_per_file=10).rows_out == 0
    assert (
        list_data_files(silver_path),
        sorted(spark.read.parquet(silver_path).collect()),
    ) == (files_after, rows)


def test_writes_all_rows_when_partitions_exceed_max_open_files(spark, tmp_path):
    gold_path = f"{tmp_path}/gold"
    months = [f"{1990 + n}-01-01" for n in range(partitions.MAX_OPEN_FILES + 5)]
    raw_path = write_parquet(
        tmp_path / "raw", map(report, months * 3), made_up.GPS_SCHEMA
    )
    history.build_gold_history(
        spark, [raw_path], write_csv(tmp_path / "zones.csv", made_up.ZONES), gold_path
    )
    counts = spark.read.parquet(gold_path).groupBy("pickup_month").count().collect()
    assert {str(month): count for month, count in counts} == dict.fromkeys(months, 3)
    assert len(list_data_files(gold_path)) == len(months)


def test_rezone_updates_only_zone_columns_in_affected_partitions(spark, tmp_path):
    gold_path = f"{tmp_path}/gold"
    near_boundary = {"longitude": -74.13, "latitude": 40.72}
    rows = [
        report("2024-01-05"),
        report(
            "2024-02-05",
            **{f"pickup_{axis}": value for axis, value in near_boundary.items()},
        ),
        report(
            "2024-03-05",
            **{f"dropoff_{axis}": value for axis, value in near_boundary.items()},
        ),
    ]
    raw_path = write_parquet(tmp_path / "raw", rows, made_up.GPS_SCHEMA)
    history.build_gold_history(
        spark, [raw_path], write_csv(tmp_path / "old.csv", made_up.ZONES), gold_path
    )
    rows_before = spark.read.parquet(gold_path).select(schemas.SILVER.names).collect()
    january_files = list_data_files(gold_path, "*=2024-01-01")
    wider_zones = [
        zone | {"min_longitude": zone["min_longitude"] - 0.02} for zone in made_up.ZONES
    ]

    zone_changes_df = history.rezone(
        spark, gold_path, write_csv(tmp_path / "new.csv", wider_zones)
    )
    rezoned_df = spark.read.parquet(gold_path)
    assert zone_changes_df.collect() == [("Oeste", "Aeropuerto", 1, 10.0)]
    assert (
        rezoned_df.filter("pickup_month = '2024-03-01'").first().dropoff_zone
        == "Aeropuerto"
    )
    assert list_data_files(gold_path, "*=2024-01-01") == january_files
    assert sorted(rezoned_df.select(schemas.SILVER.names).collect()) == sorted(
        rows_before
    )


BATCHES = [
    [update(1, "a", "2024-01-01"), update(2, "b", None), update(3, None, None)] * 2,
    [
        update(4, "a", "2024-01-03", pickup="2024-01-09"),
        update(5, "b", None, pickup_datetime=None),
    ],
    [update(6, "a", "2024-01-02"), update(7, "a", None), update(8, "A", "2024-01-01")],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0, 1)])
def test_upsert_keeps_latest_version_in_any_batch_order(
    spark, tmp_path, either_join, order
):
    trips_path = f"{tmp_path}/trips"
    quarantine_path = f"{tmp_path}/quarantine"
    for run, batch_index in enumerate(order):
        batch_path = write_parquet(
            tmp_path / f"batch-{run}", BATCHES[batch_index], schemas.TRIP_UPDATES
        )
        last_result = corrections.upsert(spark, batch_path, trips_path, quarantine_path)
    current_df = spark.read.parquet(trips_path).select("trip_id", "record_id")
    assert sorted(current_df.collect()) == [("A", 8), ("a", 4), ("b", 5)]
    assert last_result.rows_out == 0
    assert [row.record_id for row in spark.read.parquet(quarantine_path).collect()] == [
        3
    ]


def test_merge_recovers_from_interruption_and_rewrites_only_affected_bucket(
    spark, tmp_path
):
    def merge(*records) -> int:
        batch_df = made_up.frame(spark, records, schemas.TRIP_UPDATES)
        return corrections.merge_versions(batch_df, str(tmp_path), pieces=4)

    merge(*(update(n, f"t{n}", None) for n in range(40)))
    files_before = list_data_files(tmp_path)
    with stop_after(partitions, "replace_partitions"):
        merge(update(50, "t0", "2024-01-02", pickup="2024-01-09"))
    assert (len(files_before), len(files_before - list_data_files(tmp_path))) == (4, 1)
    assert merge(update(51, "t0", "2024-01-03", pickup="2024-01-10")) == 1
    assert count_trips_by_date(spark, str(tmp_path)) == {
        "2024-01-01": 39,
        "2024-01-10": 1,
    }


def test_initial_revenue_refresh_includes_existing_trips(spark, tmp_path):
    first_df, second_df = (
        made_up.frame(
            spark,
            [update(n, f"t{n}", None, pickup=f"2024-01-0{n}")],
            schemas.TRIP_UPDATES,
        )
        for n in (1, 2)
    )
    corrections.merge_versions(first_df, f"{tmp_path}/trips")
    corrections.refresh_revenue_from_records(
        second_df, f"{tmp_path}/trips", f"{tmp_path}/revenue"
    )
    assert count_trips_by_date(spark, f"{tmp_path}/revenue") == {
        "2024-01-01": 1,
        "2024-01-02": 1,
    }


def test_revenue_refresh_applies_corrections_and_drops_empty_groups(spark, tmp_path):
    batch_ids = itertools.count()

    def apply_updates(*records) -> int:
        batch_path = write_parquet(
            tmp_path / f"batch-{next(batch_ids)}", records, schemas.TRIP_UPDATES
        )
        result = corrections.refresh_revenue(
            spark, batch_path, f"{tmp_path}/trips", f"{tmp_path}/revenue"
        )
        return result.details["refreshed_dates"]

    assert (
        apply_updates(
            *(update(n, f"t{n}", None, pickup=f"2024-01-0{n}") for n in (1, 2, 3))
        )
        == 3
    )
    redated_trip = update(4, "t1", "2024-02-01", pickup="2024-01-05", payment_type=None)
    voided_trip = update(5, "t2", "2024-02-01", pickup="2024-01-02", fare_amount=0.0)
    assert apply_updates(redated_trip, voided_trip) == 3
    assert apply_updates(redated_trip, voided_trip) == 0
    revenue_df = partitions.read_partitions(spark, f"{tmp_path}/revenue").orderBy(
        "pickup_date"
    )
    assert [(str(day), *rest) for day, *rest in revenue_df.collect()] == [
        ("2024-01-03", "tarjeta", 1, 10.0),
        ("2024-01-05", None, 1, 10.0),
    ]
