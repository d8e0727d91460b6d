"""Tests for master table scan volume in end-to-end loads. All people, addresses and crimes are synthetic."""

import pytest

from blotter.integration.steps import ParentIds
from blotter.operators.joins import filter_by_foreign_keys
from blotter.plans.deliveries import admit_delivery
from blotter.plans.integration import rerun_integration
from blotter.plans.sql import RERUN_GROWTH
from blotter.sources import police
from blotter.sources.inputs import ensure_warehouse_copy
from blotter.sources.warehouse import MissingTableError
from tests.records import parse_timestamp, write_extracts
from tests.support import bag, get_expected_rows, make_df, count_scanned_rows

CRIMES = 10_000

SMALL_SOURCE_LARGE_MASTER = {
    police.LOCATION: [(1, "ely", 3)],
    police.OFFICER: [(7, "ann", None, "lee", 2)],
    police.REPORTER: [(1, "bo", None)],
    police.REGISTER: [
        (1, parse_timestamp("2024-01-01 10:00:00"), "open", None, 1, 1, 7),
        (None, None, None, None, 1),
    ]
    * 2,
    police.CRIME: [(-number,) for number in range(CRIMES)],
}


def test_rerun_scans_crime_ids_once_per_merge_and_counts_each_row_once(
    spark, tmp_path, out_dir
):
    data_dir = write_extracts(tmp_path / "in", SMALL_SOURCE_LARGE_MASTER)
    ensure_warehouse_copy(spark, data_dir, out_dir, *police.MASTER_TABLES)
    reports = []
    # Each of the two merges scans the crime table twice: once for timestamps and once for IDs.
    assert (
        count_scanned_rows(
            spark, lambda: reports.append(rerun_integration(spark, data_dir, out_dir))
        )
        < 4.5 * CRIMES
    )

    (report,), expected = reports, get_expected_rows(data_dir, RERUN_GROWTH)
    assert count_scanned_rows(spark, report.collect) == sum(
        rows_after for *_, rows_after in expected
    )
    assert bag(report) == expected


def test_parent_id_cache_matches_table_after_each_append(spark, warehouse):
    child_df = make_df(
        spark,
        "crime bigint",
        [(crime_id,) for crime_id in (None, -(2**63), -1, 0, 63, 63, 64, 2**63 - 1)],
    )
    join_keys = {"crime": "reported_crime_id"}
    id_cache = ParentIds(warehouse)
    for new_ids, expected_count in [
        ([], 0),
        ([None], 0),
        ([63, 63, None, -1, 65], 3),
        ([-(2**63), 2**63 - 1], 5),
    ]:
        warehouse.append(police.CRIME, make_df(spark, police.CRIME, list(zip(new_ids))))
        matched_rows = bag(
            filter_by_foreign_keys(child_df, [(id_cache.read(police.CRIME), join_keys)])
        )
        assert matched_rows == bag(
            filter_by_foreign_keys(
                child_df, [(warehouse.read(police.CRIME), join_keys)]
            )
        )
        assert matched_rows.total() == expected_count


@pytest.mark.parametrize(("merge", "gains"), [("batch", [11, 3]), ("stream", [5, 0])])
def test_delivery_report_scans_only_newly_added_rows(
    spark, tmp_path, out_dir, merge, gains
):
    data_dir = write_extracts(tmp_path / "in", SMALL_SOURCE_LARGE_MASTER)
    ensure_warehouse_copy(spark, data_dir, out_dir, *police.MASTER_TABLES)
    for rows_added in gains:
        report = admit_delivery(spark, data_dir, out_dir, merge)
        rows_scanned = count_scanned_rows(spark, report.collect)
        assert bag(report) == bag([(True, None, rows_added)])
        assert rows_scanned == rows_added


def test_delivery_requires_existing_master_tables(spark, empty_dir, warehouse):
    with pytest.raises(MissingTableError):
        admit_delivery(spark, empty_dir, warehouse.location)
    assert warehouse.table_names() == []
