"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from blotter.session import build_session
from blotter.sources.police import MASTER_TABLES, SOURCE_TABLES
from blotter.sources.warehouse import Warehouse
from tests.records import generate_edge_case_tables, write_extracts
from tests.support import assert_scalable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving time exposes code that treats a wall-clock time as an instant.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("blotter tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("hostile"), generate_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_sets(sample_dir, hostile_dir, empty_dir, tmp_path_factory):
    broken_keys_dir = write_extracts(
        tmp_path_factory.mktemp("broken_keys"), generate_edge_case_tables(seed=2)
    )
    null_tables = {
        spec: [(None,) * len(spec.columns)] * 2
        for spec in (*SOURCE_TABLES, *MASTER_TABLES)
    }
    return [
        sample_dir,
        hostile_dir,
        broken_keys_dir,
        write_extracts(tmp_path_factory.mktemp("nulls"), null_tables),
        empty_dir,
    ]


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


@pytest.fixture
def tiny_partitions(spark):
    """Simulate large tables on small data: disable auto-broadcast and lower the AQE partition and skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def scalable_plans_only(spark, monkeypatch):
    """Run ``assert_scalable`` on every DataFrame that a job checkpoints or saves to the warehouse."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    original_save = Warehouse._save

    def check_and_checkpoint(df):
        assert_scalable(df)
        return original_checkpoint(df)

    def check_and_save(warehouse, spec, df, path):
        assert_scalable(df)
        original_save(warehouse, spec, df, path)

    monkeypatch.setattr(dataframe_class, "checkpoint", check_and_checkpoint)
    monkeypatch.setattr(Warehouse, "_save", check_and_save)
