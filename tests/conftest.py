"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the generated tables."""

import os
from pathlib import Path

import pytest

from raincheck.session import build_session, overridden
from tests import awkward, tiny_city


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC time zone and an ASCII charset to expose results that depend on host defaults.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to exercise large-data query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    return awkward.write(small_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def city_files(tmp_path):
    return tiny_city.write_export_files(tmp_path / "raw files")


@pytest.fixture(scope="session")
def city_inputs(spark, tmp_path_factory):
    return tiny_city.write_export_files(tmp_path_factory.mktemp("city")).read(spark)


@pytest.fixture(scope="session")
def loaded_city(spark, city_inputs, tmp_path_factory):
    """The shared ``tiny_city`` warehouse, for read-only tests."""
    return tiny_city.load_warehouse(
        spark, city_inputs, tmp_path_factory.mktemp("warehouse")
    )


@pytest.fixture
def warehouse(loaded_city, tmp_path):
    """A per-test copy of the ``tiny_city`` warehouse that is safe to modify."""
    return tiny_city.copy(loaded_city, tmp_path / "warehouse")
