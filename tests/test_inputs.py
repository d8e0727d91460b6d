"""Tests for reading extracts and catalog tables and rejecting those with missing columns. Records are synthetic."""

import uuid

import pyarrow.parquet as pq
import pytest

from blotter.plans.deliveries import admit_delivery
from blotter.sources import police
from blotter.sources.inputs import read_table, ensure_warehouse_copy
from blotter.sources.spec import MissingColumnsError
from blotter.streaming import sql
from blotter.streaming.jobs import stream_current_case_state
from tests.records import make_arrow_table, write_extracts
from tests.support import bag, hash_parquet_files


def append_file_with_columns(data_dir, spec, column_names):
    """Append a Parquet file with one all-null row, renaming the spec's columns using `column_names`."""
    pq.write_table(
        make_arrow_table(spec, [()]).rename_columns(column_names),
        data_dir / f"{spec.name}.parquet" / "later.parquet",
    )


@pytest.fixture
def database(spark, tmp_path, hostile_dir):
    name = f"records_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    for spec in (police.CRIME, police.STATION, police.CRIME_TYPE, police.REGISTER):
        read_table(spark, hostile_dir, spec).write.saveAsTable(f"{name}.{spec.name}")
    return f"catalog:{name}."


def test_read_table_ignores_column_name_case_and_accepts_all_null_columns(
    spark, tmp_path
):
    data_dir = write_extracts(tmp_path, {police.OFFENCE: [(1, "theft")]})
    append_file_with_columns(tmp_path, police.OFFENCE, ["CRIME_ID", "Offence_Type"])
    assert bag(read_table(spark, data_dir, police.OFFENCE)) == bag(
        [(1, "theft"), (None, None)]
    )


def test_read_table_discovers_partition_columns(spark, tmp_path):
    offences = make_arrow_table(police.OFFENCE, [(1, "theft")])
    pq.write_to_dataset(
        offences, tmp_path / "src_offence.parquet", partition_cols=["crime_id"]
    )
    assert bag(read_table(spark, str(tmp_path), police.OFFENCE)) == bag([(1, "theft")])


@pytest.mark.parametrize(
    ("merge", "missing"),
    [
        ("batch", "src_crime_register.police_id,src_officer.officer_rank"),
        ("stream", "src_crime_register.police_id"),
    ],
)
def test_delivery_is_rejected_before_commit_if_any_file_has_missing_column(
    spark, tmp_path, out_dir, merge, missing
):
    data_dir = write_extracts(
        tmp_path / "in", {police.REGION: [(3, "vale")], police.OFFENCE: [(1, "theft")]}
    )
    append_file_with_columns(tmp_path / "in", police.OFFICER, {"officer_rank": "rank"})
    append_file_with_columns(tmp_path / "in", police.REGISTER, {"police_id": "officer"})
    file_hashes = hash_parquet_files(
        ensure_warehouse_copy(spark, data_dir, out_dir, *police.MASTER_TABLES).location
    )
    assert bag(admit_delivery(spark, data_dir, out_dir, merge)) == bag(
        [(False, missing, 0)]
    )
    assert hash_parquet_files(out_dir) == file_hashes


def test_stream_rejects_file_with_missing_column(spark, tmp_path, out_dir):
    data_dir = write_extracts(tmp_path / "in", {})
    append_file_with_columns(
        tmp_path / "in", police.REGISTER, {"crime_status": "status"}
    )
    with pytest.raises(MissingColumnsError, match="src_crime_register.crime_status"):
        stream_current_case_state(spark, data_dir, out_dir)
