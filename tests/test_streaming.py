"""Tests for the streaming jobs, including restarts between input files and mid-batch failures."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.made_up import parse_timestamp, report, update
from tests.stops import stop_after
from tripmetrics import schemas
from tripmetrics.operators.aggregates import AGGREGATE_SPECS
from tripmetrics.operators.quality import summarize_arrival_delays
from tripmetrics.session import create_isolated_session
from tripmetrics.sources import files, partitions
from tripmetrics.sources.documents import open_store
from tripmetrics.streaming import accounts, totals, trips
from tripmetrics.streaming.feed import FileStreamSource


class StreamHarness:
    """Runs a streaming job under test and manages its input and output directories."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.output = f"{folder}/output"
        self.zones = made_up.write_csv(folder / "zones.csv", made_up.ZONES)
        self.centroids = made_up.write_csv(folder / "centroids.csv", made_up.LOCATIONS)
        self._landed = 0

    def land(self, rows: list[dict], schema=made_up.RAW_SCHEMA) -> None:
        self._landed += 1
        made_up.write_parquet(self.inbox / f"{self._landed}.parquet", rows, schema)

    def run(self, job, *paths: str) -> None:
        job(
            self.spark, FileStreamSource(str(self.inbox), files_per_batch=1), *paths
        ).awaitTermination()

    def run_with_a_stop(self, job, *paths: str) -> None:
        """Fail right after a batch's first table is written, then restart to replay the batch."""
        with stop_after(partitions, "replace_partitions"):
            self.run(job, *paths)
        self.run(job, *paths)

    def run_with_a_lost_commit(self, job, *paths: str) -> None:
        """Run, delete the last commit and rerun, simulating a crash between write and commit."""
        self.run(job, *paths)
        commits = Path(self.output, "_checkpoint", "commits")
        last_batch_id = max(int(entry.name) for entry in commits.glob("[0-9]*"))
        for entry in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits / entry).unlink()
        self.run(job, *paths)

    def rows_on_disk(self) -> int:
        """Count rows directly from the Parquet files, bypassing the sink's metadata log."""
        return sum(
            pq.read_metadata(part).num_rows
            for part in Path(self.output).glob("*.parquet")
        )

    def table(self, *columns: str) -> list[tuple]:
        return sorted(self.spark.read.parquet(self.output).select(*columns).collect())


@pytest.fixture
def stream(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_trips_are_written_to_gold_once_with_unique_ids(spark, stream, either_join):
    for _ in range(2):
        stream.land([report(), report(), report(fare_amount=0.0)])
        stream.run(trips.enrich_arrivals, stream.zones, stream.output, stream.centroids)
    gold_df = spark.read.parquet(stream.output)
    assert gold_df.schema.toNullable() == schemas.GOLD
    assert [trip.pickup_zone for trip in gold_df.collect()] == ["Oeste"] * 4
    assert gold_df.select("trip_id").distinct().count() == 4


def test_reads_new_file_with_old_modification_time(spark, stream):
    stream.land([report()])
    stream.run(trips.enrich_arrivals, stream.zones, stream.output)
    os.utime(
        made_up.write_parquet(stream.inbox / "old.parquet", [report()]), (1e9, 1e9)
    )
    stream.run(trips.enrich_arrivals, stream.zones, stream.output)
    assert spark.read.parquet(stream.output).count() == 2


def test_polling_stream_stays_active_and_accepts_gps_schema(spark, stream):
    stream.land([report()], made_up.GPS_SCHEMA)
    source = FileStreamSource(
        str(stream.inbox), poll_interval="100 milliseconds", schema=made_up.GPS_SCHEMA
    )
    query = trips.enrich_arrivals(spark, source, stream.zones, stream.output)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(stream.output).first().dropoff_zone == 'Este, "Río"'


def test_future_timestamp_does_not_drop_late_trips(stream):
    paths = (stream.centroids, stream.zones, stream.output)
    stream.land([report("2024-03-10 02:59:59.9"), report("2087-01-01 05:00")])
    stream.run(totals.keep_hourly_demand, *paths)
    stream.land(
        [report("2024-03-10 02:00", fare_amount=0.005), report("2024-03-11 00:00")]
    )
    stream.run_with_a_stop(totals.keep_hourly_demand, *paths)
    assert stream.table("hour_start", "trips", "total_fare") == [
        (parse_timestamp("2024-03-10 02:00"), 2, 10.01),
        (parse_timestamp("2024-03-11 00:00"), 1, 10.0),
        (parse_timestamp("2087-01-01 05:00"), 1, 10.0),
    ]


def test_trip_counts_in_four_sliding_windows_containing_its_dropoff(stream):
    stream.land([report("2024-01-31 23:50", minutes=25)])
    stream.land([report("2024-01-31 23:50", minutes=24.99)])
    stream.run(totals.keep_sliding_revenue, stream.output)
    windows = [
        (f"{start:%H:%M}", count)
        for start, count in stream.table("window_start", "trips")
    ]
    assert windows == [
        ("23:15", 1),
        ("23:30", 2),
        ("23:45", 2),
        ("00:00", 2),
        ("00:15", 1),
    ]


def test_removes_document_when_zone_drops_out_of_top_ten(spark, stream, tmp_path):
    zones = [
        made_up.make_zone(n, f"z{n:02d}", n, n + 1, 40.0, 41.0, 1) for n in range(11)
    ]
    paths = (
        made_up.write_csv(tmp_path / "fine.csv", zones),
        stream.output,
        f"{tmp_path}/store",
    )
    store = open_store(spark, paths[-1])

    def run_and_get_top_zones() -> list[str]:
        stream.run(totals.keep_top_zones_published, *paths)
        documents_df = store.read_if_published(
            "top_zones_origin", AGGREGATE_SPECS["top_zones_origin"].schema
        )
        return [document.pickup_zone for document in documents_df.collect()]

    stream.land([report(fare_amount=0.0)], made_up.GPS_SCHEMA)
    assert run_and_get_top_zones() == []
    stream.land(
        [report(pickup_longitude=n + 0.5) for n in range(11)], made_up.GPS_SCHEMA
    )
    assert run_and_get_top_zones() == [f"z{n:02d}" for n in range(10)]
    stream.land([report(pickup_longitude=10.5)], made_up.GPS_SCHEMA)
    assert run_and_get_top_zones() == [f"z{n:02d}" for n in (10, *range(9))]


def test_deduplicates_redelivered_records(spark, stream):
    records = [update(n, "a", None) for n in (0, 1, 3)]
    records.append(update(4, None, None, dropoff_datetime=None))
    for batch in (records[:2] * 2, records):
        stream.land(batch, schemas.TRIP_UPDATES)
        stream.run_with_a_lost_commit(trips.drop_redeliveries, stream.output)
    (daily_summary,) = summarize_arrival_delays(
        spark.read.parquet(stream.output)
    ).collect()
    assert daily_summary[1:] == (4, 1, 1, 1, 170 * 60)


def test_late_stale_update_does_not_restore_voided_trip(stream):
    paths = (stream.zones, stream.output)
    stream.land(
        [update(1, "a", "2024-01-01"), update(2, "b", None)], schemas.TRIP_UPDATES
    )
    stream.run(trips.keep_gold_current, *paths)
    assert stream.table("trip_id", "pickup_zone") == [("a", "Oeste"), ("b", "Oeste")]
    stream.land([update(3, "a", "2024-01-03", fare_amount=0.0)], schemas.TRIP_UPDATES)
    stream.run_with_a_stop(trips.keep_gold_current, *paths)
    assert stream.table("trip_id") == [("b",)]
    location_update = update(5, "b", None, pickup_latitude=None)
    stream.land([update(4, "a", "2024-01-02"), location_update], schemas.TRIP_UPDATES)
    stream.run(trips.keep_gold_current, *paths)
    assert stream.table("trip_id", "pickup_zone") == [("b", "Desconocida")]


def test_late_trip_merges_two_sessions_across_midnight(spark, stream):
    def get_sessions() -> list[tuple]:
        sessions = (
            accounts.read_sessions(spark, stream.output)
            .orderBy("first_pickup")
            .collect()
        )
        return [
            (f"{session.first_pickup:%H:%M}", session.trips) for session in sessions
        ]

    pickups = ("2024-01-01 22:30", "2024-01-02 00:30", "2024-01-02 01:30:00.000001")
    stream.land([*map(report, pickups), report(vendorid=None)])
    stream.run(accounts.keep_sessions, stream.output)
    assert get_sessions() == [("22:30", 1), ("00:30", 1), ("01:30", 1)]
    stream.land([report("2024-01-01 23:30")] * 2)
    stream.run_with_a_stop(accounts.keep_sessions, stream.output)
    assert get_sessions() == [("22:30", 4), ("01:30", 1)]


def test_refund_emits_one_alert_regardless_of_arrival_order(spark, stream):
    def get_alerts() -> list[tuple]:
        alerts_df = spark.read.parquet(stream.output)
        return sorted(alerts_df.drop("pickup_datetime", "dropoff_datetime").collect())

    null_vendor_rows = [
        report(vendorid=None, fare_amount=fare) for fare in (10.0, -10.0)
    ]
    first_batch = [report(), report(vendorid=8, fare_amount=-5.0), *null_vendor_rows]
    second_batch = [
        report(fare_amount=-10.0),
        report(fare_amount=-11.0),
        report(vendorid=8),
    ]
    stream.land(first_batch)
    stream.run(accounts.alert_on_refunds, stream.output)
    assert get_alerts() == []
    stream.land(second_batch * 2)
    stream.run_with_a_lost_commit(accounts.alert_on_refunds, stream.output)
    stream.land(first_batch + second_batch)
    stream.run(accounts.alert_on_refunds, stream.output)
    assert get_alerts() == [(7, 10.0, 10.0, True), (8, 10.0, 5.0, False)]


def test_unmatched_charges_are_persisted_outside_state_store(
    spark, stream, either_join
):
    stream.land([report(vendorid=n) for n in range(100)])
    query = accounts.alert_on_refunds(
        spark, FileStreamSource(str(stream.inbox)), stream.output
    )
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0
    stream.land([report(fare_amount=-4.0)])
    stream.land([report(), report(fare_amount=4.0), report(fare_amount=3.0)])
    stream.run(accounts.alert_on_refunds, stream.output)
    assert stream.table("vendorid", "charged_fare", "is_full") == [
        (7, 4.0, True),
        (7, 10.0, False),
    ]


def test_prunes_charge_partitions_to_refunded_trip_dates_in_batch(stream):
    stream.land([report("2024-01-01"), report("2024-01-01", fare_amount=-1.0)])
    stream.land([report("2001-01-01")])
    stream.run(accounts.alert_on_refunds, stream.output)
    (charges_file,) = Path(stream.output).glob(
        "_ledger/*=2024-01-01/is_refund=0/*.parquet"
    )
    # Deliberately corrupt the file so the batch fails if it reads this partition.
    charges_file.write_bytes(b"not a Parquet file")
    stream.land(
        [report("2024-01-01", vendorid=8), report("2001-01-01", fare_amount=-2.0)]
    )
    stream.run(accounts.alert_on_refunds, stream.output)
    assert stream.table("refunded_fare") == [(1.0,), (2.0,)]


@pytest.mark.parametrize(
    "step",
    [(partitions, "append_rows"), (files, "child_names"), (accounts, "append_once")],
)
def test_mid_batch_failure_does_not_lose_or_duplicate_alerts(stream, step):
    stream.land([report(), report(fare_amount=-1.0)])
    stream.run(accounts.alert_on_refunds, stream.output)
    stream.land([report(fare_amount=-1.0), report(fare_amount=-2.0)])
    with stop_after(*step):
        stream.run(accounts.alert_on_refunds, stream.output)
    stream.run(accounts.alert_on_refunds, stream.output)
    assert stream.table("refunded_fare") == [(1.0,), (2.0,)]


def test_rejects_alert_output_directory_with_spark_metadata_log(stream):
    stream.land([report()])
    Path(stream.output, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="would hide new alerts"):
        stream.run(accounts.alert_on_refunds, stream.output)


@pytest.fixture
def narrow_stream(spark, tmp_path) -> StreamHarness:
    return StreamHarness(
        create_isolated_session(spark, {"spark.sql.shuffle.partitions": "1"}), tmp_path
    )


def test_each_record_is_written_exactly_once_across_many_batches(narrow_stream):
    for batch_id in range(40):
        records = [update(n, "a", None) for n in (0, batch_id // 2, batch_id)]
        narrow_stream.land(records, schemas.TRIP_UPDATES)
    narrow_stream.run(trips.drop_redeliveries, narrow_stream.output)
    assert narrow_stream.rows_on_disk() == 40


def test_each_alert_is_written_exactly_once_across_many_batches(narrow_stream):
    for batch_id in range(40):
        refunds = [report(vendorid=n, fare_amount=-10.0) for n in (0, 39 - batch_id)]
        narrow_stream.land([report(vendorid=batch_id), *refunds])
    narrow_stream.run(accounts.alert_on_refunds, narrow_stream.output)
    assert narrow_stream.rows_on_disk() == 40
