import os

import pytest
from pyspark.sql import SparkSession

from staycast.queries.dataset import Dataset
from tests import awkward_data
from tests.helpers import force_group_slicing


@pytest.fixture(scope="session")
def spark():
    # Use a large, fractional-hour UTC offset (+05:45) to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(spark) -> Dataset:
    """Generated dataset at the smallest scale factor."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark) -> Dataset:
    """Generated dataset with enough subscribers to train a model."""
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    """Handcrafted dataset in which nearly every row is an edge case."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(data_dir, awkward_data.build_tables())
    return Dataset(spark, str(data_dir))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """Dataset in which every table except ``model_nodes`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    tables = awkward_data.build_tables()
    models = {"model_nodes": tables["model_nodes"]}
    awkward_data.write_tables(data_dir, {name: [] for name in tables} | models)
    return Dataset(spark, str(data_dir))


@pytest.fixture
def tiny_slices(monkeypatch):
    force_group_slicing(monkeypatch)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
