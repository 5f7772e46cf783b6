"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import made_up
from tripmetrics.operators import joins
from tripmetrics.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "tripmetrics-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the optimising JIT costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to check that results are time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city_tables(sample_tables) -> str:
    """Return the sf0.01 path: three months of trips per schema, about 26,000 and 9,000 rows."""
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), trips=3000)


@pytest.fixture(scope="session")
def tables_without_trips(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("no-trips"), trips=0)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> str:
    """Run a test twice: with the defaults, and with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    return request.param
