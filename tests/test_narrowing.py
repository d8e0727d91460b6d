"""Tests that incremental jobs scan only the parts of stored tables relevant to a batch. All records are synthetic."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from blotter.integration.sql import NEW_CRIMES
from blotter.operators.narrowing import MAX_RANGES, narrow_to
from blotter.plans.refresh import update_star
from blotter.sources import police
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.streaming import jobs, sql
from tests.records import parse_timestamp, append_extract_file, write_extracts
from tests.support import bag, get_expected_rows, make_df, get_physical_plan

NOW = parse_timestamp("2024-06-01 12:00:00")
LONG_AGO = NOW - datetime.timedelta(days=400)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_keeps_all_matching_rows_including_null_keys(spark, kind):
    probe_df = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    table_df = make_df(spark, "k long, b long", [(1, 20), (1, 10), (3, 30), (None, 40)])
    table_df = table_df.withColumn("k", F.col("k").cast(kind))
    assert bag(narrow_to(table_df, probe_df, "k").select("b")) == bag(
        [(10,), (20,), (40,)]
    )
    assert bag(narrow_to(table_df, probe_df, "k", max_rows=3).select("b")) >= bag(
        [(10,), (20,), (40,)]
    )
    assert "Broadcast" not in get_physical_plan(
        narrow_to(table_df, probe_df, "k", max_rows=3)
    )
    assert narrow_to(table_df, probe_df.limit(0), "k").isEmpty()


def test_range_filters_cover_sparse_and_extreme_keys(spark):
    keys = [
        -(2**63),
        2**63 - 1,
        *(n**3 for n in range(-2 * MAX_RANGES, 2 * MAX_RANGES)),
    ]
    probe_df = make_df(spark, "k long", list(zip(keys)))
    assert narrow_to(probe_df, probe_df, "k", max_rows=0).count() == len(keys)


def test_probe_too_large_to_broadcast_still_skips_parquet_pages(spark, warehouse):
    spec = TableSpec("state", {"id": "bigint"}, sort_by="id")
    table_df = warehouse.replace(spec, spark.range(1_000_000).repartition(2))
    pruned_df = narrow_to(
        table_df,
        spark.range(5).union(spark.range(999_000, 1_000_000)),
        "id",
        max_rows=0,
    )
    assert len(pruned_df.collect()) == 1_005
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 150_000


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the file scans of every checkpointed or saved DataFrame, treating all batches as too large to broadcast."""
    recorded_scans = []
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    original_save = Warehouse._save

    def record_scans(df):
        recorded_scans.extend(re.findall("FileScan parquet.*", get_physical_plan(df)))
        return df

    monkeypatch.setattr(
        dataframe_class, "checkpoint", lambda df: original_checkpoint(record_scans(df))
    )
    monkeypatch.setattr(
        Warehouse,
        "_save",
        lambda self, spec, df, path: original_save(self, spec, record_scans(df), path),
    )
    monkeypatch.setattr(narrow_to, "__defaults__", (0,))
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield recorded_scans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def assert_range_filter_pushed_down(scans, table):
    table_scans = [scan for scan in scans if f"/{table}" in scan]
    assert table_scans, table
    assert all(
        re.search(r"PushedFilters: .*LessThanOrEqual", scan) for scan in table_scans
    ), table_scans


@pytest.mark.parametrize(
    ("stream", "statement", "tables"),
    [
        (
            jobs.stream_integrate_crimes,
            NEW_CRIMES,
            ["times_before_stream", "location_stations", "src_offence"],
        ),
        (jobs.stream_integrate_witnesses, sql.DISTINCT_NEW_WITNESSES, ["known_people"]),
        (
            jobs.stream_link_statements,
            sql.RELEASED_STATEMENTS,
            ["arrived_reporters", "pl_statement"],
        ),
        (jobs.stream_current_case_state, sql.CURRENT_CASE_STATE, ["case_state"]),
        (
            jobs.stream_daily_region_reports,
            sql.DAILY_REGION_REPORTS,
            ["counted_crimes", "src_location"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_with_late_data_pushes_down_range_filters_and_matches_batch_result(
    spark, tmp_path, out_dir, scans, stream, statement, tables
):
    initial_tables = {
        police.LOCATION: [(1, "ely", 3)],
        police.OFFENCE: [(3, "theft")],
        police.REPORTER: [(7, "bo", "1 Mill Row")],
        police.REGISTER: [
            (1, LONG_AGO, "open", None, 1, 7),
            (900, NOW, "open", None, 1, 7),
        ],
        police.CRIME: [(5, LONG_AGO, "OPEN", None, 101, 5)],
    }
    data_dir = write_extracts(tmp_path / "in", initial_tables)
    stream(spark, data_dir, out_dir)
    late_rows = [
        (1, LONG_AGO, "closed", NOW, 1, 7),
        (3, LONG_AGO + datetime.timedelta(hours=1), "open", None, 1, 8),
    ]
    append_extract_file(tmp_path / "in", police.REGISTER, late_rows)
    append_extract_file(
        tmp_path / "in", police.REPORTER, [(8, "BO", "1 Mill Row"), (9, "cy", None)]
    )
    scans.clear()
    assert bag(stream(spark, data_dir, out_dir)) == get_expected_rows(
        data_dir, statement
    )
    for table in tables:
        assert_range_filter_pushed_down(scans, table)


def test_star_update_pushes_down_range_filters_to_fact_and_time_dimension(
    spark, tmp_path, out_dir, scans
):
    tables = {police.LOCATION: [(1, "ely", 3)], police.CRIME_TYPE: [(110, "Other")]}
    data_dir = write_extracts(
        tmp_path / "in", tables | {police.REGISTER: [(900, NOW, "open", None, 1)]}
    )
    update_star(spark, data_dir, out_dir)
    append_extract_file(
        tmp_path / "in", police.REGISTER, [(1, LONG_AGO, "open", None, 1)]
    )
    scans.clear()
    assert ("fact_crime", 1, 2) in bag(update_star(spark, data_dir, out_dir))
    for table in ("star/fact_crime", "star/dim_time"):
        assert_range_filter_pushed_down(scans, table)
