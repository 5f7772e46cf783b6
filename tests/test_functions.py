"""Tests for monetary, timestamp and geospatial column expressions."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.made_up import parse_timestamp
from tripmetrics.functions import amounts, clock, geo


def evaluate(spark, *expressions) -> tuple:
    return tuple(spark.range(1).select(*expressions).first())


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def compute_sums_and_means(spark, groups: list[list[float]]) -> list[tuple]:
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    df = spark.createDataFrame(rows, "number int, value double").repartition(5)
    totals_df = df.groupBy("number").agg(
        amounts.exact_sum("value").alias("sum"), F.count("*")
    )
    rounded_cols = amounts.rounded_total("sum"), amounts.rounded_mean("sum", "count(1)")
    return [
        tuple(row)
        for row in totals_df.orderBy("number").select(*rounded_cols).collect()
    ]


def test_sums_and_means_match_decimal_rounding(spark):
    rng = random.Random(3)
    groups = [["1.005"], ["0.01", "0.02"], ["0.001", "0.004"], ["2.675"] * 3]
    groups.append(["99999999.99", "0.02"])
    groups += [
        [f"{rng.randrange(1, 40000)}e-{rng.choice([2, 2, 3, 7])}" for _ in range(size)]
        for size in rng.choices([1, 2, 4, 10], k=2000)
    ]
    exact_totals = [(sum(map(Decimal, group)), len(group)) for group in groups]
    assert compute_sums_and_means(
        spark, [list(map(float, group)) for group in groups]
    ) == [
        (round_to_cents(total), round_to_cents(total / count))
        for total, count in exact_totals
    ]


def test_huge_and_infinite_amounts_propagate_without_error(spark):
    huge, infinite = compute_sums_and_means(spark, [[1e200, 1.0], [math.inf, 1.0]])
    assert huge == pytest.approx((1e200, 5e199))
    assert infinite == (math.inf, math.inf)


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamp = clock.timestamp_literal("2024-03-10 02:30:59.9")
    hour_start = clock.time_bucket_start(
        clock.time_bucket(timestamp, clock.HOUR), clock.HOUR
    )
    elapsed = clock.seconds_between(
        clock.timestamp_literal("2024-03-10 01:30:00.1"), timestamp
    )
    assert evaluate(
        spark, hour_start, clock.format_compact_timestamp(timestamp), elapsed
    ) == (
        parse_timestamp("2024-03-10 02:00"),
        "20240310023059",
        3659,
    )


def test_epoch_seconds_rounds_down_before_and_after_1970(spark):
    timestamps = (
        "0001-01-01 00:00:00.5",
        "1969-12-31 23:59:59.9",
        "1970-01-01 00:00:00.9",
    )
    seconds = (
        clock.epoch_seconds(clock.timestamp_literal(timestamp))
        for timestamp in timestamps
    )
    assert evaluate(spark, *seconds) == (-62_135_596_800, -1, 0)


def test_great_circle_distance_for_one_degree_of_latitude(spark):
    south, north = (geo.Point(lit(-74.0), lit(latitude)) for latitude in (40.0, 41.0))
    (km,) = evaluate(spark, geo.great_circle_km(south, north))
    assert km == pytest.approx(2 * math.pi * 6371 / 360)


def test_cell_ids_preserve_sort_order_and_round_trip(spark):
    cells = [(-5, -7), (-5, 0), (-5, 3), (0, -1), (2, 2**31 - 1)]
    ids_df = spark.createDataFrame(cells, "x int, y int").select(
        geo.cell_id("x", "y").alias("id")
    )
    assert ids_df.orderBy("id").select(*geo.cell_from_id("id")).collect() == cells
