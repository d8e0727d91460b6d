"""Tests for the CLI, Spark session settings and scratch space."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from blotter import cli, runtime
from blotter.session import JOB_SETTINGS, apply_job_settings
from blotter.sources.police import AREA


def test_job_runs_from_cli(spark, hostile_dir, warehouse, tmp_path):
    cli.main(
        [
            "integrate_areas",
            hostile_dir,
            "--out-dir",
            warehouse.location,
            "--save",
            str(tmp_path / "added"),
        ]
    )
    assert len(warehouse.loads(AREA)) == 2
    assert spark.read.parquet(str(tmp_path / "added")).columns == list(AREA.columns)


def test_cli_arguments_are_parsed_as_job_parameter_types():
    args = cli.build_parser().parse_args(
        ["stream_validate_statuses", "in", "--files-per-batch", "3"]
    )
    assert (args.data_dir, args.out_dir, args.files_per_batch) == ("in", None, 3)


def test_every_job_is_listed_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    assert [
        name
        for name in cli.discover_jobs()
        if f"`{name}`" not in readme or name not in usage
    ] == []


def test_job_settings_do_not_override_user_config(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    spark.conf.set(key, "9")
    apply_job_settings(spark)
    assert spark.conf.get(key) == "9"
    spark.conf.unset(key)
    apply_job_settings(spark)
    assert spark.conf.get(key) == JOB_SETTINGS[key]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert runtime.new_scratch_path(configured_session).startswith(
        "hdfs:///shared/blotter-"
    )


def test_actions_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(runtime.run_concurrently(spark, [barrier.wait, barrier.wait])) == [
        0,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
