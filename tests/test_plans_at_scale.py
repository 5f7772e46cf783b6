"""Physical plan checks for scalability problems that small test tables would not expose."""

from __future__ import annotations

import contextlib
import io
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    floor,
    least,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from tripmetrics.conventions import TRIP_ENDPOINTS
from tripmetrics.operators import joins, quality, versions
from tripmetrics.operators.percentiles import exact_percentiles
from tripmetrics.plans import corrections
from tripmetrics.queries.catalog import discover_queries
from tripmetrics.queries.tables import SourceTables
from tripmetrics.session import create_isolated_session

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("\n+- == Initial Plan ==")[0]


def test_aggregate_prunes_columns_and_pushes_down_filters(spark, city_tables, capsys):
    discover_queries()["demand_by_hour"](spark, city_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(fare_amount,0.0)" in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 5


@pytest.mark.parametrize("name", ["assign_service_areas", "snap_to_nearest_location"])
def test_spatial_lookups_do_not_shuffle_trips(spark, city_tables, name):
    plan = get_executed_plan(discover_queries()[name](spark, city_tables))
    assert "ShuffleQueryStage" not in plan
    assert not any(operator in plan for operator in FORBIDDEN_OPERATORS)


def test_small_zone_file_avoids_join_and_per_row_parsing(spark, city_tables):
    plan = get_executed_plan(
        SourceTables(spark, city_tables).gps_trips(*TRIP_ENDPOINTS)
    )
    assert not any(keyword in plan for keyword in ("Join", "Exchange", "from_json"))


def test_large_zone_file_broadcasts_are_reused_for_both_endpoints(spark, city_tables):
    plan = get_executed_plan(
        discover_queries()["assign_service_areas"](spark, city_tables)
    )
    assert plan.count("BroadcastHashJoin") == 2 * plan.count("ReusedExchange") == 4


def test_banded_percentiles_scan_input_once(spark, city_tables):
    trips = SourceTables(spark, city_tables).trips()
    band = floor("fare_amount")
    medians = exact_percentiles(
        trips, ["payment_type"], "fare_amount", {"median": 50}, band
    )
    assert get_executed_plan(medians).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "kpi_overview",
        "zone_leaderboards",
        "net_revenue_after_refunds",
        "zone_net_flow_by_hour",
        "route_duration_percentiles",
        "trips_in_progress",
        "poolable_trips",
        "driver_shifts",
        "idle_time_by_zone",
        "drop_repeated_trips",
        "double_booked_accounts",
        "congestion_by_zone_hour",
        "empty_running_by_zone",
    ],
)
def test_trips_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, city_tables, name
):
    assert_single_scan_with_partial_aggregation(
        get_executed_plan(discover_queries()[name](spark, city_tables))
    )


def test_feed_health_materializes_single_trip_summary(spark, city_tables):
    with mock.patch.object(
        quality, "materialize", wraps=quality.materialize
    ) as materialize_spy:
        health = discover_queries()["feed_health_by_day"](spark, city_tables)
    (call,) = materialize_spy.call_args_list
    assert_single_scan_with_partial_aggregation(
        get_executed_plan(*call.args) + get_executed_plan(health)
    )


def test_stage_audit_counts_all_stages_in_single_pruned_scan(spark, city_tables):
    with mock.patch.object(quality, "measure", wraps=quality.measure) as measure_spy:
        audit = discover_queries()["stage_audit"](spark, city_tables)
    (call,) = measure_spy.call_args_list
    plan = get_executed_plan(*call.args) + get_executed_plan(audit)
    (columns,) = re.findall(r"FileScan parquet \[([^\]]*fare_amount[^\]]*)", plan)
    assert "tip_amount" not in columns and "ShuffleQueryStage" not in plan


def test_merge_too_large_to_broadcast_shuffles_only_incoming_batch(
    spark, city_tables, tmp_path
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    updates = SourceTables(session, city_tables).read("trip_updates")
    corrections.merge_versions(
        updates.where("received_at < '2024-01-05'"), str(tmp_path)
    )
    incoming = versions.get_latest_versions(updates).withColumn("piece", lit(0))
    with corrections.open_index(session, str(tmp_path)) as index:
        partition_cols = ["pickup_date", "piece"]
        plan = get_executed_plan(
            versions.filter_newer_versions(
                incoming, session.table(index), partition_cols
            )
        )
    _, join, index_branch = plan[: plan.index(index)].rpartition("ShuffledHashJoin")
    assert join and "Bucketed: true" in plan
    assert "Exchange" not in index_branch and "Sort" not in index_branch


def assert_single_scan_with_partial_aggregation(plan: str) -> None:
    assert not any(operator in plan for operator in FORBIDDEN_OPERATORS)
    (scan,) = re.finditer(r"FileScan parquet \[[^\]]*fare_amount", plan)
    first_shuffle = plan[: scan.start()].rsplit("Exchange hashpartitioning", 1)[1]
    assert "Aggregate(" in first_shuffle.splitlines()[1]


def test_lookup_size_estimate_includes_nested_strings(spark):
    nested = array(struct(repeat(lit("ñ"), 500).alias("text")))
    assert (
        10_000
        < joins.Lookup.measured(spark.range(10).withColumn("nested", nested)).max_bytes
    )


def test_lookup_too_large_to_broadcast_distributes_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 6400, 1, 64).withColumn("key", least("id", lit(1)))
    lookup = joins.Lookup(
        session.range(1, 3).toDF("key"), joins.MAX_BROADCAST_BYTES + 1
    )
    joined = lookup.join_to(skewed_df, ["key"], "inner")
    rows_per_partition = dict(joined.groupBy(spark_partition_id()).count().collect())
    assert sum(rows_per_partition.values()) == 6399
    assert max(rows_per_partition.values()) < 6400 / 3
