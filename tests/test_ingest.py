"""Tests for ingesting raw trip reports into the bronze layer."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit

from tests import made_up
from tests.made_up import frame, report
from tripmetrics import schemas
from tripmetrics.operators.ingest import RawLayout, to_bronze
from tripmetrics.plans import screening, stages
from tripmetrics.queries.layers import ingest_without_centroids
from tripmetrics.sources.layers import read_raw


@pytest.mark.parametrize(
    "schema", [made_up.RAW_SCHEMA, made_up.GPS_SCHEMA], ids=["whole", "floating"]
)
def test_maps_payment_codes_to_labels(spark, schema):
    raw_df = frame(
        spark, [report(payment_type=code) for code in (1, 2, 3, 6, 0, 9, None)], schema
    )
    labels = [row.payment_type for row in to_bronze(raw_df).collect()]
    assert labels == ["tarjeta", "efectivo", *["app"] * 5]


def test_trip_ids_omit_null_fields_and_are_unique_for_duplicate_rows(spark):
    rows = [
        report(),
        report(),
        report(vendorid=None),
        report(tpep_pickup_datetime=None),
    ]
    ids = [row.trip_id for row in to_bronze(frame(spark, rows)).collect()]
    prefixes = [re.sub(r"\d+$", "", trip_id) for trip_id in ids]
    assert prefixes == [
        "7_20240101120000_",
        "7_20240101120000_",
        "20240101120000_",
        "7_",
    ]
    assert len(set(ids)) == 4


def test_file_based_trip_ids_are_unique_across_deliveries_and_deterministic(
    spark, tmp_path
):
    paths = [
        made_up.write_parquet(tmp_path / name / "trips", [report()] * 3)
        for name in "ab"
    ]
    first_ids, second_ids, rerun_ids = (
        {row.trip_id for row in to_bronze(read_raw(spark, path)).collect()}
        for path in (*paths, paths[0])
    )
    assert len(first_ids | second_ids) == 6
    assert rerun_ids == first_ids


def test_unmatched_and_null_locations_get_null_coordinates(spark, either_join):
    raw_df = frame(
        spark,
        [report(pulocationid=loc_id, vendorid=loc_id) for loc_id in (1, 264, None)],
    )
    bronze_df = to_bronze(
        raw_df, frame(spark, made_up.LOCATIONS, made_up.CENTROIDS_SCHEMA)
    )
    assert {
        (r.driver_id, r.pickup_longitude, r.dropoff_longitude)
        for r in bronze_df.collect()
    } == {
        ("1", -74.15, -73.95),
        ("264", None, -73.95),
        (None, None, -73.95),
    }


def test_gps_coordinates_take_precedence_over_location_ids(spark):
    raw_df = frame(spark, [report(pickup_longitude=0.0)], made_up.GPS_SCHEMA)
    raw_df = raw_df.withColumns({"pulocationid": lit(1), "dolocationid": lit(1)})
    trip = to_bronze(
        raw_df, frame(spark, made_up.LOCATIONS, made_up.CENTROIDS_SCHEMA)
    ).first()
    assert (trip.pickup_longitude, trip.dropoff_longitude) == (0.0, -73.95)


def test_fallback_coordinates_are_derived_from_location_id_hash(spark):
    trip = to_bronze(frame(spark, [report(pulocationid=1, dolocationid=None)])).first()
    assert trip.pickup_longitude == -74.25 + (-1084506849 % 10**6) / 10**6 * (
        -73.70 + 74.25
    )
    assert trip.dropoff_latitude == 40.50 + 42 / 10**6 * (40.92 - 40.50)


def test_fallback_coordinates_are_consistent_per_id_and_within_city_bounds(
    spark, awkward_tables
):
    bronze_rows = ingest_without_centroids(spark, awkward_tables).collect()
    pickups = {(trip.pickup_longitude, trip.pickup_latitude) for trip in bronze_rows}
    assert pickups == {
        (trip.dropoff_longitude, trip.dropoff_latitude) for trip in bronze_rows
    }
    assert len(pickups) == 10
    assert all(-74.25 <= x < -73.70 and 40.50 <= y < 40.92 for x, y in pickups)
    assert (
        len(bronze_rows)
        == spark.read.parquet(f"{awkward_tables}/raw_trips.parquet").count()
    )


def test_normalizes_column_name_case_and_numeric_types(spark):
    raw_df = frame(spark, [report()])
    double_cols = ("vendorid", "passenger_count", "pulocationid")
    cast_df = raw_df.withColumns(
        {name: col(name).cast("double") for name in double_cols}
    )
    bronze_df = to_bronze(cast_df.toDF(*map(str.upper, cast_df.columns)))
    assert bronze_df.schema.toNullable() == schemas.BRONZE
    assert bronze_df.collect() == to_bronze(raw_df).collect()


@pytest.mark.parametrize(
    "dropped, source, width",
    [
        ((), "centroids", 12),
        (("passenger_count",), "centroids", 11),
        (("dolocationid",), "none", 8),
    ],
)
def test_allows_missing_optional_columns(spark, dropped, source, width):
    raw_df = frame(spark, [report()]).drop(*dropped)
    assert RawLayout.of(raw_df.columns) == RawLayout((), dropped, source)
    assert len(to_bronze(raw_df).columns) == width


def test_rejected_delivery_lists_all_missing_columns_and_writes_nothing(
    spark, tmp_path
):
    frame(spark, [report()]).drop("vendorid", "trip_distance").write.parquet(
        f"{tmp_path}/raw"
    )
    with pytest.raises(schemas.MissingColumnsError, match="trip_distance, vendorid"):
        stages.ingest(spark, f"{tmp_path}/raw", f"{tmp_path}/bronze")
    assert not (tmp_path / "bronze").exists()


def test_rejected_delivery_does_not_block_valid_deliveries(spark, tmp_path):
    raw_df = frame(spark, [report()])
    results_df = screening.ingest_valid_deliveries(
        spark, {"bad": raw_df.drop("vendorid"), "good": raw_df}, str(tmp_path)
    )
    assert results_df.collect() == [
        ("bad", False, "vendorid", "centroids", 0, 0),
        ("good", True, "", "centroids", 1, 12),
    ]
    assert [directory.name for directory in tmp_path.iterdir()] == ["good"]


def test_missing_centroid_file_logs_warning_and_uses_fallback(spark, tmp_path, caplog):
    raw_path = made_up.write_parquet(tmp_path / "raw", [report()] * 2)
    result = stages.ingest(
        spark, raw_path, f"{tmp_path}/bronze", f"{tmp_path}/absent.csv"
    )
    assert (result.rows_in, result.rows_out) == (2, 2)
    assert result.details == {"coordinate_source": "substitute"}
    assert "absent.csv is absent" in caplog.text


def test_duplicate_centroid_key_raises_instead_of_duplicating_trips(spark, tmp_path):
    raw_path = made_up.write_parquet(tmp_path / "raw", [report()])
    centroids_path = made_up.write_csv(
        tmp_path / "centroids.csv", made_up.LOCATIONS[:1] * 2
    )
    with pytest.raises(ValueError, match="location 1 more than once"):
        stages.ingest(spark, raw_path, f"{tmp_path}/bronze", centroids_path)
    assert not (tmp_path / "bronze").exists()


def test_rejects_output_path_that_contains_input(spark, tmp_path):
    raw_path = made_up.write_parquet(tmp_path / "lake" / "raw", [report()])
    with pytest.raises(ValueError, match="overlaps"):
        stages.ingest(spark, raw_path, f"{tmp_path}/lake")
    assert spark.read.parquet(raw_path).count() == 1
