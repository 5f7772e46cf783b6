"""Tests that sampling and approximate aggregations stay within their error bounds."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.compare import connect
from tripmetrics.operators import sampling
from tripmetrics.plans import screening
from tripmetrics.queries import estimates, layers
from tripmetrics.queries.views import LAYER_CTES
from tripmetrics.sources.layers import read_raw


@pytest.fixture(params=["city_tables", "awkward_tables", "tables_without_trips"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def write_numbered_reports(directory: Path) -> str:
    for part in range(3):
        rows = [made_up.report(vendorid=part * 4000 + index) for index in range(4000)]
        made_up.write_parquet(directory / f"part-{part}.parquet", rows)
    return str(directory)


@pytest.mark.parametrize(
    "rows, fraction, size",
    [(0, 0.05, 0), (3, 0.05, 1), (100, 0.29, 29), (119, 0.05, 5), (7, 2, 7)],
)
def test_sample_size(rows, fraction, size):
    assert sampling.sample_size(rows, fraction) == size


def test_sample_has_exact_size_preserves_order_and_is_reproducible(spark, tmp_path):
    def sample_ids(name: str, fraction: float, seed: int) -> list[int]:
        output = tmp_path / f"{name}-sample"
        screening.sample(
            spark, write_numbered_reports(tmp_path / name), str(output), fraction, seed
        )
        parts = sorted(output.glob("*.parquet"))
        return [
            row_id
            for part in parts
            for row_id in pq.read_table(part)["vendorid"].to_pylist()
        ]

    sampled_ids = sample_ids("first", 0.1, seed=1)
    assert len(sampled_ids) == 1200
    assert sampled_ids == sorted(set(sampled_ids))
    assert sample_ids("copy", 0.1, seed=1) == sampled_ids
    assert sample_ids("reseeded", 0.1, seed=2) != sampled_ids
    assert sample_ids("whole", 1.5, seed=1) == list(range(12000))


def test_multi_pass_sampling_matches_single_pass(spark, tmp_path, monkeypatch):
    raw_df = read_raw(spark, write_numbered_reports(tmp_path))
    single_pass_rows = sorted(sampling.exact_sample(raw_df, 777).collect())
    monkeypatch.setattr(sampling, "MAX_TICKETS_SORTED", 0)
    assert (
        sorted(sampling.exact_sample(raw_df.repartition(5), 777).collect())
        == single_pass_rows
    )


def test_raw_sample_is_representative_subset_of_input(spark, tables):
    raw_df = spark.read.parquet(f"{tables}/raw_trips.parquet")
    sample_df = layers.sample_raw_trips(spark, tables)
    assert (sample_df.schema, sample_df.count()) == (
        raw_df.schema,
        raw_df.count() // 20,
    )
    assert sample_df.exceptAll(raw_df).isEmpty()
    expected, actual = (
        df.toPandas().tpep_pickup_datetime.dt.hour.value_counts(normalize=True)
        for df in (raw_df, sample_df)
    )
    assert all(
        abs(diff) * math.sqrt(sample_df.count()) <= 2.5
        for diff in expected.sub(actual, fill_value=0)
    )


def test_sampled_demand_estimate_is_within_error_bounds(spark, tables):
    counts_sql = f"{LAYER_CTES} SELECT hour_of_day, count(*) FROM silver GROUP BY 1"
    expected = dict(connect(tables).sql(counts_sql).fetchall())
    actual = estimates.sampled_demand_estimate(spark, tables).collect()
    assert [row.hour_of_day for row in actual] == list(range(24))
    for hour, sampled, estimated, margin in actual:
        assert estimated == 20 * sampled
        assert margin == pytest.approx(1.96 * 20 * math.sqrt(0.95 * sampled))
        assert (
            abs(estimated - expected.get(hour, 0))
            <= 5 * math.sqrt(19 * expected.get(hour, 0)) + 60
        )


def test_approx_active_drivers_is_close_to_exact_distinct_count(spark, tables):
    exact_counts = connect(tables).sql(f"""{LAYER_CTES}
        SELECT (pickup_zone, grain, date_trunc(grain, pickup_date)::DATE),
            (count(*), count(DISTINCT vendorid))
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM gold) GROUP BY 1""")
    expected = dict(exact_counts.fetchall())
    actual = estimates.approx_active_drivers(spark, tables).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        trip_count, driver_count = expected[row[:3]]
        assert row.trips == trip_count
        assert abs(row.drivers - driver_count) <= max(2, 0.05 * driver_count)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables):
    gold_pdf = connect(tables).sql(f"{LAYER_CTES} FROM gold").df()
    actual = estimates.approx_trip_quantiles(spark, tables).collect()
    assert len(actual) == 3 * gold_pdf.pickup_zone.nunique()
    for zone, metric, trip_count, *quantiles in actual:
        values = gold_pdf[metric][gold_pdf.pickup_zone == zone]
        assert trip_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            below = np.mean(values < estimate)
            at_or_below = np.mean(values <= estimate)
            assert below - 0.005 <= probability <= at_or_below + 0.005
