"""Synthetic trips, zones and source tables for tests, including corrupt values."""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tripmetrics import schemas
from tripmetrics.operators.cleaning import to_silver
from tripmetrics.operators.ingest import normalize_raw_trips
from tripmetrics.schemas import DOUBLE, STRING, build_schema

RAW_SCHEMA = build_schema(
    schemas.RAW_WITH_LOCATIONS, store_and_fwd_flag=STRING, tip_amount=DOUBLE
)
GPS_SCHEMA = schemas.RAW_WITH_COORDINATES
TEXT_TRIPS_SCHEMA = build_schema(**dict.fromkeys(schemas.BRONZE.names, STRING))
CENTROIDS_SCHEMA = schemas.LOCATIONS

MONDAY_NOON = datetime(2024, 1, 1, 12)


def parse_timestamp(value: str | datetime) -> datetime:
    return datetime.fromisoformat(str(value))


def report(
    pickup: str | datetime = MONDAY_NOON, minutes: float = 10, **changes
) -> dict:
    """Build a raw trip record for both raw schemas. ``changes`` override the valid defaults."""
    return {
        "vendorid": 7,
        "tpep_pickup_datetime": parse_timestamp(pickup),
        "tpep_dropoff_datetime": parse_timestamp(pickup) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "payment_type": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "pickup_longitude": -74.15,
        "pickup_latitude": 40.65,
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.65,
    } | changes


def update(record_id: int, trip_id: str | None, revised: str | None, **changes) -> dict:
    """Build a trip update record. ``changes`` override the valid defaults."""
    pickup = parse_timestamp(changes.pop("pickup", MONDAY_NOON))
    return report() | {
        "record_id": record_id,
        "trip_id": trip_id,
        "revised_at": revised and parse_timestamp(revised),
        "received_at": MONDAY_NOON + timedelta(hours=record_id),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=10),
        "trip_distance_km": 3.0,
        "payment_type": "tarjeta",
        "driver_id": "7",
        **changes,
    }


def make_zone(zone_id: int, name: str | None, *bounds_and_priority) -> dict:
    return dict(
        zip(schemas.ZONES.names, (zone_id, name, *bounds_and_priority), strict=True)
    )


ZONES = [
    make_zone(5, "Oeste", -74.2, -74.0, 40.6, 40.8, 2),
    make_zone(3, 'Este, "Río"', -74.05, -73.8, 40.6, 40.8, 2),
    make_zone(9, "Aeropuerto", -74.12, -74.08, 40.7, 40.75, 1),
    make_zone(4, "Oeste", -74.2, -74.0, 40.8, 40.9, 2),
]
LOCATIONS = [
    dict(
        zip(
            CENTROIDS_SCHEMA.names,
            (location_id, *point, f"Lugar {location_id}", "AB"[location_id % 2]),
        )
    )
    for location_id, point in enumerate(
        [
            (-74.15, 40.65),
            (-73.95, 40.65),
            (-74.1, 40.72),
            (-74.02, 40.7),
            (-74.2, 40.8),
            (-73.8, 40.7),
            (-73.95, 40.65),
        ],
        start=1,
    )
]


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def trips(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Normalize and clean raw trip records into a silver DataFrame."""
    return to_silver(normalize_raw_trips(frame(spark, rows, schema)))


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path, row_group_size=500)
    return str(path)


def write_csv(path: Path, rows: list[dict]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_tables(output_dir: Path, trips: int, seed: int = 1) -> str:
    """Write all source tables, using coarse-grained values to hit exact rule boundaries.

    The data is skewed: one account, one route and one duplicated record each cover many rows.
    """
    rng = random.Random(seed)
    markers = [
        {"zone_name": name, "lon": -74.1, "lat": 40.7}
        for name in ("Oeste", "aeropuerto")
    ]
    start_times = (
        "2024-01-31 18:00",
        "2024-02-07 18:00",
        "2024-03-09 22:00",
        "2024-03-24 18:00",
    )
    tables = {
        "raw_trips": (_random_reports(rng, trips, start_times), RAW_SCHEMA),
        "gps_trips": (
            _random_reports(rng, trips, ("2023-11-04 20:00", "2023-12-10 18:00")),
            GPS_SCHEMA,
        ),
        "text_trips": (
            [_random_text_trip(rng) for _ in range(trips // 4)],
            TEXT_TRIPS_SCHEMA,
        ),
        "trip_updates": (_random_updates(rng, trips // 4), schemas.TRIP_UPDATES),
        "location_centroids": (LOCATIONS, CENTROIDS_SCHEMA),
        "zone_boxes": (ZONES, schemas.ZONES),
        "zone_markers": (markers, schemas.MARKERS),
        "service_areas": (random_zones(rng, 300), schemas.ZONES),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)


def random_point(rng: random.Random) -> tuple[float, float]:
    return rng.randrange(-7426, -7368) / 100, rng.randrange(4049, 4094) / 100


def random_zones(rng: random.Random, count: int) -> list[dict]:
    """Generate boxes of varied sizes, some with zero area or inverted, infinite or missing bounds."""
    names = (
        "",
        None,
        " padded ",
        'a "b", c',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "Ñu 🚕",
    )
    zones = []
    for index in range(count):
        west, south = random_point(rng)
        width, height = rng.choices([-0.01, 0, 0.001, 0.01, 0.03, 0.1, 0.4], k=2)
        bounds = [west, round(west + width, 3), south, round(south + height, 3)]
        if rng.random() < 0.1:
            bounds[rng.randrange(4)] = rng.choice([None, math.nan, math.inf, -math.inf])
        name = rng.choice([*names, f"Parada {index}"])
        zones.append(
            make_zone(2**33 - index, name, *bounds, rng.choice([None, 1, 2, 3]))
        )
    return zones


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _random_reports(
    rng: random.Random, count: int, start_times: tuple[str, ...]
) -> list[dict]:
    rows = []
    while len(rows) < count:
        pickup = parse_timestamp(rng.choice(start_times)) + timedelta(
            days=rng.choice([0] * 20 + [-rng.randrange(30)]),
            minutes=5 * rng.randrange(200),
            microseconds=rng.choice([0, 0, 0, 1, 900_000]),
        )
        coordinates = [
            *random_point(rng),
            *rng.choice([random_point(rng)] * 9 + [(0.0, 0.0)]),
        ]
        row = report(
            pickup,
            rng.choice([-1, 0, 0.01, 0.5, 5, 5, 10, 10, 20, 55, 180, 180.02]),
            vendorid=rng.choice([7, rng.randrange(100), rng.randrange(100)]),
            pulocationid=rng.choice([1, rng.randrange(1, 10)]),
            dolocationid=rng.choice([2, rng.randrange(1, 10)]),
            passenger_count=rng.choice([0, 1, 1, 1, 1, 2, 3, 208]),
            trip_distance=rng.choice(
                [0.0, math.nan, 0.1, 1.5, 1.5, 2.25, 7.0, 31.0, 9000.0]
            ),
            fare_amount=rng.choice(
                [math.nan, 0.005, 1.005, 8.1, 8.3, 8.3, 8.5, 9.1, 12345.675]
            ),
            payment_type=rng.choice([0, 1, 1, 2, 3, 9]),
            store_and_fwd_flag=rng.choice("NNNNYy"),
            tip_amount=rng.choice([0.0, 0.5, 2.0, -1.0, math.nan]),
            **dict(zip(schemas.COORDINATES.names, coordinates)),
        )
        if rng.random() < 0.15:
            row[rng.choice(list(row))] = None
        if rng.random() < 0.03:
            row[rng.choice(schemas.COORDINATES.names)] = math.nan
        rows += [row] * rng.choice([1, 1, 1, 2])
        if row["fare_amount"] and rng.random() < 0.15:
            adjusted_row = row | {
                "fare_amount": row["fare_amount"] * rng.choice([-2, -1, -0.5, 2])
            }
            rows += [adjusted_row] * rng.choice([1, 3])
    rows += [report(start_times[0], fare_amount=8.3)] * (count // 4)
    rows += [report("1969-12-31 23:59:59.9")] * (count // 1000)
    rng.shuffle(rows)
    return rows


def _random_text_trip(rng: random.Random) -> dict:
    row = {column: str(value) for column, value in update(1, "7_1", None).items()}
    timestamps = (
        " 2024-01-01T12:05:00.25 ",
        "2024-02-30 12:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
    )
    numbers = (
        "+02",
        "1e1",
        ".5",
        "3.",
        "NaN",
        "Infinity",
        "1,5",
        "4d",
        "2\n",
        "٣",
        "3000000000",
    )
    column = rng.choice(schemas.BRONZE.names)
    raw_values = timestamps if column.endswith("datetime") else numbers
    return row | {column: rng.choice([*raw_values, None, "", "  ", "9" * 5000 + "x"])}


def _random_updates(rng: random.Random, count: int) -> list[dict]:
    days = ("2024-01-30", "2024-02-01", "2024-02-29", "2024-03-01")
    rows = []
    for record_id in range(count):
        row = update(
            record_id,
            rng.choice([None, "hot", *[f"trip {rng.randrange(count // 3)}"] * 4]),
            rng.choice([None, *days]),
            pickup=rng.choice(days),
            received_at=parse_timestamp(rng.choice(days))
            + timedelta(minutes=rng.choice([0, 130, 131])),
            fare_amount=rng.choice([None, 0.0, 1.005, 9.5, 9.5]),
            payment_type=rng.choice([None, "app", "App", "tarjeta "]),
        )
        if rng.random() < 0.1:
            row[rng.choice(["pickup_datetime", "dropoff_datetime"])] = None
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows
