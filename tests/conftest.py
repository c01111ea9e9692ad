"""Fixtures shared by all tests."""

import os

import pytest

from tests import awkward
from watchlake.session import build_session, get_local_settings
from watchlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("watchlake tests", get_local_settings(8) | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def foreign_time_zone(spark):
    """Use a time zone with DST to check that results do not depend on the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


@pytest.fixture
def configure(spark):
    """Override ``spark.sql`` settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(f"spark.sql.{key}", value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(f"spark.sql.{key}")


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {table: [] for table in awkward.generate_tables()}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing_dir(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return path
