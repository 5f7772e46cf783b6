"""End-to-end tests for the five-stage pipeline: outputs, publishing, retries and restarts."""

from __future__ import annotations

import logging
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.made_up import report
from tripmetrics.operators.aggregates import AGGREGATE_SPECS
from tripmetrics.operators.dashboard import compute_kpis
from tripmetrics.plans import chain, inspection, serving, stages
from tripmetrics.plans.report import JobReport
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.journal import ConcurrentRunError, Journal
from tripmetrics.sources.layers import IncompleteOutputError

REPORTS = [
    report(),
    report(fare_amount=10.01),
    report("2024-01-06 03:00", pulocationid=3, payment_type=2, fare_amount=50.0),
    report(pulocationid=264, fare_amount=5.0),
    report(fare_amount=0.0),
]


def prepare_pipeline_paths(base_dir: Path) -> dict[str, str]:
    return {
        "raw": made_up.write_parquet(base_dir / "raw.parquet", REPORTS),
        "zones": made_up.write_csv(base_dir / "zones.csv", made_up.ZONES),
        "centroids": made_up.write_csv(base_dir / "centroids.csv", made_up.LOCATIONS),
        "layers": f"{base_dir}/layers",
        "store": f"{base_dir}/store",
    }


def read_document_lines(store_path: str) -> list[str]:
    part_files = Path(store_path).rglob("*.json")
    return sorted(
        line for part_file in part_files for line in part_file.read_text().splitlines()
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    paths = prepare_pipeline_paths(tmp_path_factory.mktemp("chain"))
    return paths, chain.run_chain(spark, **paths)


def test_pipeline_publishes_revenue_and_counts_rows_per_stage(spark, finished):
    paths, outcomes = finished
    store = open_store(spark, paths["store"])
    revenue_df = store.read(
        "revenue_by_zone", AGGREGATE_SPECS["revenue_by_zone"].schema
    )
    assert revenue_df.collect() == [
        ("Aeropuerto", 50.0, 50.0, 1),
        ("Oeste", 20.01, 10.01, 2),
        ("Desconocida", 5.0, 5.0, 1),
    ]
    row_counts = {name: outcome.report.rows_out for name, outcome in outcomes.items()}
    assert row_counts == {
        "ingest": 5,
        "clean": 4,
        "enrich": 4,
        "analysis": 18,
        "publish": 18,
    }


@pytest.mark.parametrize("name", AGGREGATE_SPECS)
def test_aggregate_is_single_sorted_file_matching_direct_computation(
    spark, finished, name
):
    layers_dir = Path(finished[0]["layers"])
    (part_file,) = (layers_dir / chain.AGGREGATES_PATH / name).glob("*.parquet")
    expected_df = AGGREGATE_SPECS[name].of(
        spark.read.parquet(str(layers_dir / chain.GOLD_PATH))
    )
    assert pq.read_table(part_file).to_pylist() == [
        row.asDict() for row in expected_df.collect()
    ]
    assert spark.read.parquet(str(part_file)).schema == AGGREGATE_SPECS[name].schema


@pytest.mark.parametrize("layer", [chain.SILVER_PATH, chain.GOLD_PATH])
def test_single_pass_output_matches_staged_output(spark, finished, tmp_path, layer):
    paths = finished[0]
    output_path = f"{tmp_path}/output"
    zones_path = paths["zones"] if layer == chain.GOLD_PATH else None
    job_report = stages.refine(
        spark, paths["raw"], output_path, paths["centroids"], zones_path
    )
    assert (job_report.rows_in, job_report.rows_out) == (5, 4)
    direct_df, staged_df = (
        spark.read.parquet(path) for path in (output_path, f"{paths['layers']}/{layer}")
    )
    assert (direct_df.schema, direct_df.collect()) == (
        staged_df.schema,
        staged_df.collect(),
    )


def test_pipeline_is_idempotent(spark, finished):
    paths, _ = finished
    before = read_document_lines(paths["store"])
    outcomes = chain.run_chain(spark, **paths)
    assert read_document_lines(paths["store"]) == before
    assert {outcome.attempts for outcome in outcomes.values()} == {1}


def test_publish_skips_empty_and_missing_tables(spark, finished, tmp_path):
    aggregates_dir = f"{finished[0]['layers']}/{chain.AGGREGATES_PATH}"
    store_path = f"{tmp_path}/store"
    stages.publish(spark, aggregates_dir, store_path)
    updated_dir = tmp_path / "later"
    empty_table_filters = dict.fromkeys(["demand_by_day", "revenue_by_zone"], "false")
    for name, predicate in {
        "demand_by_hour": "hour_of_day = 3",
        **empty_table_filters,
    }.items():
        spark.read.parquet(f"{aggregates_dir}/{name}").filter(predicate).write.parquet(
            str(updated_dir / name)
        )

    statuses = stages.publish(spark, str(updated_dir), store_path).details
    assert Counter(outcome["status"] for outcome in statuses.values()) == {
        "replaced": 1,
        "skipped_empty": 2,
        "skipped_missing": 5,
    }
    assert len(read_document_lines(store_path)) == 17
    shape_rows = serving.aggregate_shapes(spark, str(updated_dir), store_path).collect()
    shapes = {row[0]: row[1:] for row in shape_rows}
    assert shapes["demand_by_day"] == ("table", 0, 5)
    assert shapes["top_zones_origin"] == ("collection", 3, 3)

    (updated_dir / "top_zones_origin").mkdir()
    for job in (stages.publish, serving.aggregate_shapes):
        with pytest.raises(IncompleteOutputError):
            job(spark, str(updated_dir), store_path)


def test_kpis_from_collections_match_kpis_from_gold(spark, finished, tmp_path):
    paths, _ = finished
    published_df = serving.overview(spark, f"{tmp_path}/no-tables", paths["store"])
    computed_df = compute_kpis(
        spark.read.parquet(f"{paths['layers']}/{chain.GOLD_PATH}")
    )
    assert (
        published_df.first()
        == computed_df.select(published_df.columns).first()
        == (4, 75.01, 10.0, 3)
    )
    assert serving.overview(spark, str(tmp_path), str(tmp_path)).first() == (
        0,
        0.0,
        0.0,
        0,
    )


def test_reconcile_detects_stale_collection(spark, finished, tmp_path):
    layers_dir = finished[0]["layers"]
    store_path = f"{tmp_path}/store"
    gold_path = f"{layers_dir}/{chain.GOLD_PATH}"
    spec = AGGREGATE_SPECS["revenue_by_payment_type"]
    stages.publish(spark, f"{layers_dir}/{chain.AGGREGATES_PATH}", store_path)
    stale_df = spec.of(spark.read.parquet(gold_path).filter("fare_amount > 5"))
    open_store(spark, store_path).replace(
        "revenue_by_payment_type", stale_df, spec.keys
    )
    mismatches = serving.reconcile(spark, gold_path, store_path).collect()
    assert mismatches == [
        ("revenue_by_payment_type", "tarjeta", "stale", 2, 3, 20.01, 25.01)
    ]


def test_corrupt_collection_fails_reconciliation_but_not_dashboard(
    spark, finished, tmp_path, caplog
):
    layers_dir = finished[0]["layers"]
    store_path = f"{tmp_path}/store"
    stages.publish(spark, f"{layers_dir}/{chain.AGGREGATES_PATH}", store_path)
    # Simulate corruption with a truncated JSON document.
    (next(Path(store_path).rglob("collection=demand_by_day")) / "more.json").write_text(
        '{"trips": '
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        serving.reconcile(
            spark, f"{layers_dir}/{chain.GOLD_PATH}", store_path
        ).collect()

    markers_path = made_up.write_csv(
        tmp_path / "map.csv", [{"zone_name": "Oeste", "lon": 1, "lat": 2}]
    )
    with caplog.at_level(logging.INFO, "tripmetrics"):
        dashboard_df = serving.serve_dashboard(spark, markers_path, store_path)
    figures = {
        (figure, label): value for figure, label, value in dashboard_df.collect()
    }
    charts = {figure for figure, _ in figures}
    assert charts == {"peak_hour", "share", "radius", "revenue", "duration"}
    assert (figures["peak_hour", "12"], figures["radius", "Oeste"]) == (3, 40)
    assert (
        "demand_by_day is unreadable" in caplog.text
        and "'total_revenue': 75.01" in caplog.text
    )
    assert not any(layers_dir in path for path in dashboard_df.inputFiles())


def test_inspect_layer_reports_stored_columns_and_values(spark, finished):
    bronze_path = f"{finished[0]['layers']}/{chain.BRONZE_PATH}"
    columns = {
        row[0]: row[1:]
        for row in inspection.inspect_layer(spark, bronze_path, 4).collect()
    }
    assert list(columns) == spark.read.parquet(bronze_path).columns
    assert columns["fare_amount"] == (10, "double", 5, ["10.0", "10.01", "50.0", "5.0"])
    assert columns["pickup_latitude"][3] == ["40.65", "40.65", "40.72", None]


def test_publish_requires_aggregates_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stages.publish(spark, f"{tmp_path}/absent", f"{tmp_path}/store")


def test_resume_preserves_completed_layers_and_matches_full_run(
    spark, finished, tmp_path
):
    paths = prepare_pipeline_paths(tmp_path)
    made_up.write_csv(Path(paths["zones"]), [{"zone_id": 1}])
    with pytest.raises(ValueError, match="lacks required columns"):
        chain.run_chain(spark, **paths)
    assert not Path(paths["store"]).exists()
    status = chain.chain_status(spark, paths["layers"], paths["store"]).collect()
    assert [row[1:] for row in status] == [
        (1, 5),
        (1, 4),
        (2, None),
        (0, None),
        (0, None),
    ]
    existing_files = set(Path(paths["layers"]).rglob("*.parquet"))

    made_up.write_csv(Path(paths["zones"]), made_up.ZONES)
    outcomes = chain.run_chain(spark, **paths, resume=True)
    assert [outcome.attempts for outcome in outcomes.values()] == [1, 1, 3, 1, 1]
    assert existing_files <= set(Path(paths["layers"]).rglob("*.parquet"))
    assert read_document_lines(paths["store"]) == read_document_lines(
        finished[0]["store"]
    )


def succeed() -> JobReport:
    return JobReport("step", 0, 0, {})


def test_stage_is_retried_after_transient_failure(spark, tmp_path):
    errors = [OSError("connection reset")]

    def fail_once() -> JobReport:
        if errors:
            raise errors.pop()
        return succeed()

    outcomes = chain.run_stages(
        spark, {"first": fail_once, "second": succeed}, str(tmp_path)
    )
    assert [outcome.attempts for outcome in outcomes.values()] == [2, 1]


def test_rejects_concurrent_runs(spark, tmp_path):
    def start_concurrent_run() -> JobReport:
        with pytest.raises(ConcurrentRunError):
            chain.run_stages(spark, {"step": succeed}, str(tmp_path))
        return succeed()

    assert (
        chain.run_stages(spark, {"step": start_concurrent_run}, str(tmp_path))[
            "step"
        ].attempts
        == 1
    )


@pytest.mark.parametrize("name", ["raw", "zones", "centroids", "store", "database"])
def test_resume_rejects_changed_inputs_or_outputs(spark, finished, name):
    with pytest.raises(ValueError, match=f"was started on {name}"):
        chain.run_chain(spark, **finished[0] | {name: "other"}, resume=True)


def test_killed_run_can_be_taken_over(spark, tmp_path):
    Journal(spark, str(tmp_path)).record(active=True, attempts={"step": 1}, finished={})
    outcomes = chain.run_stages(
        spark, {"step": succeed}, str(tmp_path), True, take_over=True
    )
    assert outcomes["step"].attempts == 2
