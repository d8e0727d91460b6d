"""Tests for the persisted data mart tables, using synthetic rows and hand-computed expected results."""

import pytest

from blotter.functions.sql import VALID_CASES
from blotter.mart import dimensions, jobs, tables
from blotter.sources.police import CRIME, CRIME_TYPE, STATION
from tests.records import parse_timestamp, write_extracts
from tests.support import bag, get_expected_rows, make_df

MIDNIGHT = parse_timestamp("2024-03-31 00:00:00")
MORNING = parse_timestamp("2024-03-31 09:30:00")
APRIL = parse_timestamp("2024-04-01 00:00:00")
MASTER = {
    STATION: [(1, " bala ", None), (2, None, 1), (None, "x", 1)],
    CRIME_TYPE: [(101, " theft "), (102, "  "), (103, "")],
    CRIME: [
        (1, APRIL, "OPEN"),
        (2, MORNING, "CLOSED"),
        (3, MORNING, "open"),
        (4, MIDNIGHT, None),
        (5, None, "OPEN"),
        (None, None, "OPEN"),
        (None, None, ""),
    ],
}


@pytest.mark.parametrize(
    "stations", [[(1, "Ely"), (1, "Ely")], [(1, "Ely"), (2, "x" * 101)]]
)
def test_rejected_dimension_load_truncates_table_and_is_logged(
    spark, tmp_path, out_dir, caplog, stations
):
    valid_dir = write_extracts(tmp_path / "fitting", {STATION: [(1, "ŵ" * 100)]})
    assert jobs.mart_dim_station(spark, valid_dir, out_dir).count() == 1
    assert jobs.mart_dim_station(
        spark, write_extracts(tmp_path / "unfit", {STATION: stations}), out_dir
    ).isEmpty()
    assert "load of dim_station refused" in caplog.text


def test_valid_statuses_get_sequential_surrogate_keys(spark, data_sets, warehouse):
    for data_dir in data_sets:
        status_df = jobs.mart_dim_status(spark, data_dir, warehouse.location)
        expected = get_expected_rows(
            data_dir, f"SELECT crime_status, reported_crime_id FROM {VALID_CASES}"
        )
        assert bag(status_df.drop("status_id")) == expected
        assert sorted(row.status_id for row in status_df.collect()) == list(
            range(1, expected.total() + 1)
        )
        assert bag(warehouse.mart.read(tables.DIM_STATUS)) == bag(
            status_df.drop("crime_id")
        )


def test_status_keys_can_be_assigned_in_crime_id_order(spark):
    status_df = dimensions.dim_status(
        make_df(spark, CRIME, MASTER[CRIME][::-1]), in_crime_order=True
    )
    assert bag(status_df) == bag([(1, "OPEN", 1), (2, "CLOSED", 2), (3, "OPEN", 5)])


def test_sample_facts_assign_dimension_keys_round_robin(spark):
    facts = sorted(
        dimensions.generate_sample_facts(
            spark, times=4, stations=3, crime_types=2
        ).collect()
    )
    assert facts[:2] == [(1, 1, 1, 101, "CLOSED", 1), (2, 2, 2, 102, "OPEN", 1)]
    assert facts[14:] == [(15, 3, 3, 101, "CLOSED", 1)]
    assert max(dimensions.generate_sample_facts(spark, 0, 0, 0).collect()) == (
        15,
        15,
        15,
        115,
        "CLOSED",
        1,
    )


def test_repair_accepts_or_quarantines_every_status(spark, tmp_path, warehouse):
    jobs.repair_statuses(
        spark, write_extracts(tmp_path / "in", MASTER), warehouse.location
    )
    accepted = bag(warehouse.mart.read(tables.ACCEPTED_STATUS))
    quarantined = bag(warehouse.mart.read(tables.QUARANTINED_STATUS))
    assert (3, "open", "OPEN", "repaired") in accepted
    assert (4, None, None, "bad") in quarantined
    assert (accepted.total(), quarantined.total()) == (4, 3)
