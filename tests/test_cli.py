"""Test the command-line interface."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests import made_up
from tripmetrics import cli
from tripmetrics.queries.catalog import discover_queries
from tripmetrics.streaming.accounts import read_sessions


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"tripmetrics {command}" in capsys.readouterr().out


def test_store_options_default_to_environment_variables(monkeypatch):
    monkeypatch.setenv("TRIPMETRICS_STORE", "/stores/live")
    monkeypatch.setenv("TRIPMETRICS_DATABASE", "city")
    args = cli.build_parser().parse_args(["dashboard", "--markers", "map.csv"])
    assert (args.store, args.database) == ("/stores/live", "city")


def test_batch_job_prints_report(run, tmp_path, capsys):
    raw_path = made_up.write_parquet(tmp_path / "raw", [made_up.report()] * 10)
    run(f"sample --raw {raw_path} --output {tmp_path}/sample --fraction 0.3")
    assert "rows_in=10, rows_out=3" in capsys.readouterr().out


def test_stream_processes_available_files_and_terminates(spark, run, tmp_path):
    made_up.write_parquet(tmp_path / "inbox" / "first.parquet", [made_up.report()] * 2)
    run(f"stream-sessions --feed {tmp_path}/inbox --table {tmp_path}/sessions")
    assert read_sessions(spark, f"{tmp_path}/sessions").first().trips == 2


def test_model_trains_on_one_dataset_and_scores_another(spark, run, tmp_path):
    train_path = made_up.write_parquet(
        tmp_path / "first", [made_up.report(dolocationid=5)]
    )
    test_path = made_up.write_parquet(tmp_path / "second", [made_up.report()])
    model_args = f"--kind destination --model {tmp_path}/model"
    run(f"train {model_args} --raw {train_path}")
    run(f"score {model_args} --raw {test_path} --output {tmp_path}/scored")
    assert spark.read.parquet(f"{tmp_path}/scored").first().predicted_location_id == 5
    with pytest.raises(ValueError, match="pickup_latitude, pickup_longitude"):
        run(f"train --kind duration --model {tmp_path}/other --raw {train_path}")


def test_query_command_prints_or_writes_results(
    spark, run, city_tables, tmp_path, capsys
):
    run(f"query --name demand_by_day --data {city_tables}")
    assert "Miercoles" in capsys.readouterr().out
    run(f"query --name demand_by_day --data {city_tables} --output {tmp_path}/days")
    assert spark.read.parquet(f"{tmp_path}/days").count() == 7
    with pytest.raises(ValueError, match="choose from"):
        run(f"query --name demand --data {city_tables}")


def test_guide_lists_every_query():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert re.findall(r"^\| `(\w+)`", guide, re.MULTILINE) == list(discover_queries())
