"""Tests for lookup files, document stores, partitioned tables and shared scratch storage."""

from __future__ import annotations

import json
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests import made_up
from tripmetrics import schemas
from tripmetrics.session import create_isolated_session
from tripmetrics.sources import documents, files, lookups, partitions, scratch
from tripmetrics.sources.documents import open_store
from tripmetrics.sources.journal import ConcurrentRunError, Journal
from tripmetrics.sources.layers import (
    IncompleteOutputError,
    append_if_absent,
    read_layer,
    read_raw,
    write_in_source_order,
    write_layer,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def create_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, value int")


def values(spark, path) -> list[int]:
    """Return the sorted ``value`` column using a plain Parquet read that bypasses this library."""
    return sorted(row.value for row in spark.read.parquet(str(path)).collect())


def with_injected_failure(df):
    is_first = col("value") == 1
    return df.withColumn("value", when(is_first, 1).otherwise(raise_error("disk full")))


def test_read_zones_resolves_columns_by_header(spark, tmp_path):
    reordered = [
        {"remark": "x", **dict(reversed(zone.items()))} for zone in made_up.ZONES
    ]
    zones = lookups.read_zones(
        spark, made_up.write_csv(tmp_path / "zones.csv", reordered)
    )
    assert zones.schema == schemas.ZONES
    assert [row.asDict() for row in zones.collect()] == made_up.ZONES


def test_read_zones_rejects_missing_columns(spark, tmp_path):
    path = made_up.write_csv(
        tmp_path / "zones.csv", [{"zone_id": 1, "zone_name": "Oeste"}]
    )
    with pytest.raises(schemas.MissingColumnsError, match="min_longitude, priority"):
        lookups.read_zones(spark, path)


def test_malformed_bound_raises_instead_of_dropping_zone(spark, tmp_path):
    path = made_up.write_csv(
        tmp_path / "zones.csv", [made_up.ZONES[0] | {"min_latitude": "40,6"}]
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        lookups.read_zones(spark, path).collect()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        "a\r\nb",
        "c\rd",
        "e\n",
        ' "x" ',
        '"',
        "\\",
        'y\\"',
        ",",
        " ",
        "#z",
        "null",
        "Ñu 🚕",
    ]
    rows = [
        made_up.ZONES[0] | {"zone_id": n, "zone_name": name}
        for n, name in enumerate(names)
    ]
    lookups.write_lookup(made_up.frame(spark, rows, schemas.ZONES), f"{tmp_path}/zones")
    loaded = lookups.read_zones(spark, f"{tmp_path}/zones").orderBy("zone_id")
    assert [row.zone_name for row in loaded.collect()] == names


def test_read_layer_rejects_unfinished_write(spark, tmp_path):
    made_up.write_parquet(tmp_path / "part-0.parquet", [made_up.report()])
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(IncompleteOutputError):
        read_layer(spark, str(tmp_path))


def test_read_layer_rejects_aborted_write(spark, tmp_path):
    write_layer(spark.range(0, 4, 1, 4), f"{tmp_path}/whole")
    (tmp_path / "aborted").mkdir()
    for part in [None, next((tmp_path / "whole").glob("part-*"))]:
        if part:
            (tmp_path / "aborted" / part.name).write_bytes(part.read_bytes())
        with pytest.raises(IncompleteOutputError):
            read_layer(spark, f"{tmp_path}/aborted", if_empty=spark.range(1).schema)


def test_output_files_preserve_source_order(spark, tmp_path):
    for name, vendor_ids in {
        "a": range(3),
        "b": range(3, 2000),
        "c": range(2000, 2100),
    }.items():
        made_up.write_parquet(
            tmp_path / "raw" / name, [made_up.report(vendorid=n) for n in vendor_ids]
        )
    even_df = read_raw(spark, f"{tmp_path}/raw").filter("vendorid % 2 = 0")
    assert write_in_source_order(even_df, f"{tmp_path}/even") == 1050
    in_filename_order = pq.read_table(sorted((tmp_path / "even").glob("*.parquet")))
    assert in_filename_order["vendorid"].to_pylist() == list(range(0, 2100, 2))
    assert read_layer(spark, f"{tmp_path}/even").schema == made_up.RAW_SCHEMA


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    rows = [made_up.report(vendorid=vendor_id) for vendor_id in (1, 2)]
    made_up.write_parquet(
        tmp_path / "_temporary" / "0" / "task_0" / "part-0.parquet", rows
    )
    for _ in range(2):
        append_if_absent(made_up.frame(spark, rows), str(tmp_path), ["vendorid"])
    assert sorted(
        row.vendorid for row in read_layer(spark, str(tmp_path)).collect()
    ) == [1, 2]


def test_documents_include_all_columns_and_id_derived_from_key(spark, tmp_path):
    def read_documents() -> list[dict]:
        parts = (tmp_path / "city" / "collection=days").glob("*.json")
        return [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]

    store = open_store(spark, str(tmp_path), "city")
    assert (
        store.replace("days", create_dated_df(spark, (FIRST, 1), (None, 2)), ["day"])
        == 2
    )
    ids = {document["day"]: document["_id"] for document in read_documents()}
    assert len(set(ids.values())) == 2
    assert store.replace("days", create_dated_df(spark, (FIRST, None)), ["day"]) == 1
    assert store.replace("days", create_dated_df(spark), ["day"]) == 0
    assert read_documents() == [
        {"_id": ids["2024-01-01"], "day": "2024-01-01", "value": None}
    ]


@pytest.mark.parametrize("name", ["absent", "corrupt"])
def test_unreadable_collection_is_logged_and_loads_as_empty(
    spark, tmp_path, caplog, name
):
    (tmp_path / "city" / "collection=corrupt").mkdir(parents=True)
    # Simulate corruption with a truncated JSON document.
    (tmp_path / "city" / "collection=corrupt" / "part.json").write_text(
        '{"value": 1}\n{"value": '
    )
    schema = create_dated_df(spark).schema
    loaded = open_store(spark, str(tmp_path), "city").read_or_empty(name, schema)
    assert (loaded.schema, loaded.count()) == (schema, 0)
    assert f"collection {name} is unreadable" in caplog.text


def test_failed_publish_preserves_existing_documents(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    df = create_dated_df(spark, (FIRST, 1), (SECOND, 2))
    store.replace("days", df, ["day"])
    with pytest.raises(Exception, match="disk full"):
        store.replace("days", with_injected_failure(df), ["day"])
    assert sorted(store.read("days", df.schema).collect()) == df.collect()


def test_unresponsive_store_times_out(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(documents, "TIMEOUT_SECONDS", 0.1)
    monkeypatch.setattr(files, "exists", lambda *_: time.sleep(30))
    assert (
        open_store(spark, str(tmp_path))
        .read_or_empty("days", create_dated_df(spark).schema)
        .isEmpty()
    )
    assert "TimeoutError" in caplog.text


def test_connection_string_selects_mongodb_connector(spark):
    df = create_dated_df(spark, (FIRST, 1))
    # Dummy URI; the test never opens a connection.
    uri = "mongodb://store.invalid"
    with (
        mock.patch.object(DataFrameWriter, "save") as mock_save,
        mock.patch.object(DataFrameReader, "load", return_value=df),
    ):
        assert open_store(spark, uri, "city").replace("days", df, ["day"]) == 1
    uri_with_timeouts = f"{uri}/?serverSelectionTimeoutMS=3000&connectTimeoutMS=3000"
    options = {
        "connection.uri": uri_with_timeouts,
        "database": "city",
        "collection": "days",
    }
    mock_save.assert_called_once_with(format="mongodb", mode="overwrite", **options)


def test_journal_loads_latest_entry_and_rejects_stale_writer(spark, tmp_path):
    for number in range(10):
        stale = Journal(spark, str(tmp_path))
        Journal(spark, str(tmp_path)).record(number=number)
        assert Journal(spark, str(tmp_path)).state == {"number": number}
    with pytest.raises(ConcurrentRunError):
        stale.record(number=-1)


@pytest.mark.parametrize(
    "write",
    [partitions.write_table, partitions.append_rows, partitions.replace_partitions],
)
def test_task_writes_partitions_without_buffering_all_rows(spark, tmp_path, write):
    def generate_until_both_files_open(_):
        days = pa.array([date(2024, 1, 1), date(2024, 1, 2)] * 5000)
        for _ in range(300):
            file_count = len(list(tmp_path.glob("**/day=*/*.parquet")))
            yield pa.record_batch({"day": days, "open_files": [file_count] * len(days)})
            if file_count == 2:
                return

    single_partition_df = spark.range(0, 1, 1, 1)
    df = single_partition_df.mapInArrow(
        generate_until_both_files_open, "day date, open_files long"
    )
    write(df, str(tmp_path), ["day"])
    assert spark.read.parquet(str(tmp_path)).agg(F.max("open_files")).first()[0] == 2


def test_appends_overwrites_and_clears_date_partitions(spark, tmp_path):
    table_path = str(tmp_path)
    df = create_dated_df(spark, (FIRST, 1), (SECOND, 2), (None, 3))
    assert partitions.append_rows(df, table_path, ["day"]) == 3
    assert partitions.collect_partition_paths(df, ["day"]) == {
        path.name for path in tmp_path.glob("day=*")
    }
    partitions.append_rows(create_dated_df(spark, (FIRST, 4)), table_path, ["day"])
    first_day_df = partitions.read_partitions(
        spark, table_path, ["day=2024-01-01", "day=1999-01-01"]
    )
    assert sorted(first_day_df.collect()) == [(FIRST, 1), (FIRST, 4)]
    for value in (5, 6):
        target_partitions = ["day=2024-01-01", "day=2024-01-02"]
        partitions.replace_partitions(
            create_dated_df(spark, (FIRST, value)),
            table_path,
            ["day"],
            target_partitions,
        )
        assert values(spark, table_path) == [3, value]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table_path = str(tmp_path)
    partitions.write_table(
        create_dated_df(spark, (FIRST, 1), (SECOND, 2)), table_path, ["day"]
    )
    existing_df = partitions.read_partitions(spark, table_path)
    with pytest.raises(Exception, match="disk full"):
        partitions.replace_partitions(
            with_injected_failure(existing_df), table_path, ["day"], ["day=2024-01-02"]
        )
    with pytest.raises(ValueError, match="value:string"):
        partitions.append_rows(
            existing_df.withColumn("value", lit("text")), table_path, ["day"]
        )
    assert values(spark, table_path) == [1, 2]


@pytest.mark.parametrize("by", [["day"], ["day", "piece"]])
def test_interrupted_overwrite_recovers_missing_partitions(spark, tmp_path, by):
    partitions.write_table(
        create_dated_df(spark, (FIRST, 1)).withColumn("piece", lit(0)),
        str(tmp_path),
        by,
    )
    staged = create_dated_df(spark, (FIRST, 10), (FIRST, 11), (SECOND, 20)).selectExpr(
        "*", "value % 2 piece"
    )
    staged.write.partitionBy(by).parquet(f"{tmp_path}/.spark-staging-killed")
    partitions.recover_interrupted_overwrite(spark, str(tmp_path))
    assert values(spark, tmp_path) == ([1, 11, 20] if "piece" in by else [1, 20])


def test_workspace_cleans_up_tables_and_restores_config(spark):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    with scratch.workspace(session, "test") as workspace:
        intermediate_df = workspace.save(session.range(1))
        result = scratch.materialize(intermediate_df)
        intermediate_file = intermediate_df.inputFiles()[0]
    assert result.count() == 1 and not files.exists(session, intermediate_file)
    assert session.conf.get("spark.sql.adaptive.enabled") == "false"


def test_isolated_session_inherits_config_without_leaking_overrides(spark):
    parent = spark.newSession()
    parent.conf.set("spark.sql.shuffle.partitions", "3")
    isolated = create_isolated_session(parent, {"spark.sql.adaptive.enabled": "false"})
    assert isolated.conf.get("spark.sql.shuffle.partitions") == "3"
    assert isolated.conf.get("spark.sql.adaptive.enabled") == "false"
    assert parent.conf.get("spark.sql.adaptive.enabled") == "true"


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = mock.Mock(master=master)
    context.getCheckpointDir.return_value = None
    return SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_scratch_path_uses_shared_checkpoint_dir_on_cluster():
    cluster_session = make_fake_session("yarn", "hdfs:///shared")
    assert scratch.new_scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_checkpoint_dir_is_optional_only_in_local_mode():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(make_fake_session("yarn", None))
    local_session = make_fake_session("local[2]", None)
    scratch.get_checkpoint_dir(local_session)
    assert Path(*local_session.sparkContext.setCheckpointDir.call_args.args).is_dir()
