"""Tests for zone assignment, validated against a brute-force search of all bounding boxes."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import make_zone, frame, report
from tripmetrics import schemas
from tripmetrics.operators import ingest, spatial, zones

POINTS_SCHEMA = schemas.build_schema(schemas.COORDINATES, number=schemas.INT)
EDGE_CASE_COORDINATES = (None, math.nan, math.inf, -math.inf, 0.0, -740.0)


def run_zone_lookup(spark, points: list[tuple], boxes: list[dict]) -> list[tuple]:
    rows = [
        {"number": index, "pickup_longitude": x, "pickup_latitude": y}
        for index, (x, y) in enumerate(points)
    ]
    trips = frame(spark, rows, POINTS_SCHEMA)
    boxes = frame(spark, boxes, schemas.ZONES)
    assigned = zones.assign_zones(trips, boxes, ["pickup"]).collect()
    return [
        (row.pickup_zone, row.pickup_zone_id)
        for row in sorted(assigned, key=lambda r: r.number)
    ]


def filter_bounded_zones(boxes: list[dict]) -> list[dict]:
    return [
        b for b in boxes if all(b[name] is not None for name in schemas.BOUNDS.names)
    ]


def brute_force_zone_lookup(
    x: float | None, y: float | None, boxes: list[dict]
) -> tuple:
    matches = [
        (b["priority"] is None, b["priority"], b["zone_id"], b["zone_name"])
        for b in boxes
        if None not in (x, y)
        and b["min_longitude"] <= x < b["max_longitude"]
        and b["min_latitude"] <= y < b["max_latitude"]
    ]
    *_, zone_id, name = min(matches, default=(None, None))
    return "Desconocida" if name is None else name, zone_id


def test_zone_lookup_handles_boundaries_priorities_and_ties(spark):
    expected = {
        (-74.2, 40.6): ("Oeste", 5),
        (-74.2, 40.8): ("Oeste", 4),
        (-73.8, 40.7): ("Desconocida", None),
        (-74.1, 40.72): ("Aeropuerto", 9),
        (-74.02, 40.7): ('Este, "Río"', 3),
        (None, 40.7): ("Desconocida", None),
        (-74.1, math.nan): ("Desconocida", None),
    }
    assert run_zone_lookup(spark, list(expected), made_up.ZONES) == list(
        expected.values()
    )


def test_negative_zero_is_treated_as_zero(spark):
    boxes = [
        make_zone(1, "west", -1.0, -0.0, -1.0, 1.0, 1),
        make_zone(2, "east", 0.0, 1.0, -1.0, 1.0, 1),
    ]
    assert (
        run_zone_lookup(spark, [(-0.0, 0.0), (0.0, -0.0)], boxes) == [("east", 2)] * 2
    )


@pytest.mark.parametrize("count", [0, 8, 60, 100, 1000])
def test_zone_lookup_matches_brute_force_for_any_zone_count(spark, either_join, count):
    rng = random.Random(count)
    boxes = made_up.random_zones(rng, count)
    boxes += [
        b | {"zone_id": zone_id} for zone_id, b in enumerate(boxes[:3] * (count // 10))
    ]
    points = [made_up.random_point(rng) for _ in range(500)]
    points += [(x + rng.random() / 50, y + rng.random() / 50) for x, y in points]
    points += [
        point
        for coord in EDGE_CASE_COORDINATES
        for point in ((coord, 40.7), (-74.0, coord), (coord, coord))
    ]
    bounded_boxes = filter_bounded_zones(boxes)
    assert run_zone_lookup(spark, points, boxes) == [
        brute_force_zone_lookup(x, y, bounded_boxes) for x, y in points
    ]


def test_infinite_box_contains_every_number_except_positive_infinity(spark):
    boxes = [make_zone(1, "all", -math.inf, math.inf, -math.inf, math.inf, 1)]
    points = [(coord, 40.7) for coord in EDGE_CASE_COORDINATES]
    assert run_zone_lookup(spark, points, boxes) == [
        brute_force_zone_lookup(x, y, boxes) for x, y in points
    ]


@pytest.mark.parametrize("count", [60, 400])
def test_match_outcome_counts_agree_with_brute_force(spark, count):
    rng = random.Random(count)
    boxes = filter_bounded_zones(made_up.random_zones(rng, count)) + made_up.ZONES
    points = [made_up.random_point(rng) for _ in range(500)]

    def classify_match(x: float, y: float) -> str:
        priorities = sorted(
            b["priority"] or math.inf
            for b in boxes
            if brute_force_zone_lookup(x, y, [b])[1]
        )
        if len(priorities) < 2:
            return "single" if priorities else "outside"
        return "tie" if priorities[0] == priorities[1] else "by_priority"

    trips = frame(
        spark,
        [report(pickup_longitude=x, pickup_latitude=y) for x, y in points],
        POINTS_SCHEMA,
    )
    outcome_counts = zones.count_match_outcomes(
        trips, frame(spark, boxes, schemas.ZONES)
    )
    pickups = outcome_counts.filter("trip_end = 'pickup'").select("outcome", "trips")
    assert dict(pickups.collect()) == Counter(itertools.starmap(classify_match, points))


def test_swapped_coordinates_are_fixed_only_if_result_is_within_city_bounds(spark):
    rows = [
        (40.7, -74.0, 40.6, -73.9),
        (40.7, -74.0, None, -73.9),
        (0.0, 1.0, -74.0, 40.7),
    ]
    trips = spark.createDataFrame(rows, schemas.COORDINATES)
    assert spatial.fix_swapped_coordinates(trips).collect() == [
        (-74.0, 40.7, -73.9, 40.6, 2),
        (-74.0, 40.7, None, -73.9, 1),
        (0.0, 1.0, -74.0, 40.7, 0),
    ]


def test_zone_assignment_by_location_matches_assignment_by_coordinates(
    spark, either_join
):
    ids = [*range(1, 9), None]
    rows = [report(pulocationid=a, dolocationid=b) for a in ids for b in ids]
    trips = made_up.trips(spark, rows)
    boxes = frame(spark, made_up.ZONES, schemas.ZONES)
    centroids = frame(spark, made_up.LOCATIONS, made_up.CENTROIDS_SCHEMA)
    by_location = zones.assign_zones_by_location(trips, centroids, boxes)
    by_point = zones.assign_zones(ingest.with_coordinates(trips, centroids), boxes)
    assert_same_rows(
        by_location.collect(), by_point.select(by_location.columns).collect()
    )


def test_to_gold_preserves_trips_with_duplicate_ids(spark):
    rows = [made_up.update(1, "same", None)] * 2 + [made_up.update(2, None, None)] * 2
    silver = frame(spark, rows, schemas.SILVER)
    boxes = frame(spark, made_up.ZONES, schemas.ZONES)
    gold = zones.to_gold(silver, boxes)
    assert gold.schema.toNullable() == schemas.GOLD
    assert gold.count() == 4


@pytest.mark.parametrize("count", [60, 600])
def test_ambiguous_overlaps_match_pairwise_comparison(spark, either_join, count):
    boxes = made_up.random_zones(random.Random(count), count)
    boxes += [
        make_zone(zone_id, "twin", -74.0, -73.9, 40.6, 40.7, None)
        for zone_id in range(20)
    ]
    valid_boxes = [
        tuple(b.values())
        for b in filter_bounded_zones(boxes)
        if b["min_longitude"] < b["max_longitude"]
        and b["min_latitude"] < b["max_latitude"]
    ]
    expected = []
    for a, b in itertools.combinations(sorted(valid_boxes), 2):
        west, east, south, north = (
            bound_fn(a[i], b[i]) for i, bound_fn in enumerate([max, min] * 2, 2)
        )
        if a[-1] == b[-1] and west < east and south < north:
            expected.append((a[0], b[0], a[-1], west, east, south, north))
    actual = zones.find_ambiguous_overlaps(frame(spark, boxes, schemas.ZONES))
    assert_same_rows(actual.collect(), expected)


def test_nearest_location_has_no_distance_limit_and_breaks_ties_by_lowest_id(
    spark, either_join
):
    tied_locations = [
        {"location_id": location_id, "longitude": 2.0, "latitude": 48.0}
        for location_id in (8, 3)
    ]
    rows = [report(dropoff_longitude=-73.70)]
    trips = frame(spark, rows, made_up.GPS_SCHEMA)
    centroids = frame(spark, tied_locations, schemas.CENTROIDS)
    trip = spatial.snap_to_locations(trips, centroids).first()
    assert (trip.pulocationid, trip.dolocationid, trip.dropoff_offset_km) == (
        3,
        None,
        None,
    )
    assert trip.pickup_offset_km > 5000
