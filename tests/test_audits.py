"""Tests for the merge audits and post-merge jobs, using synthetic rows and hand-computed expected results."""

from functools import partial

import pytest

from blotter.integration import jobs, lead_history
from blotter.plans.integration import rerun_integration
from blotter.sources import police
from tests.records import parse_timestamp
from tests.support import bag, hash_parquet_files, make_df, result_of

MONDAY, TUESDAY, FRIDAY = (
    parse_timestamp(f"2024-01-0{day} 10:00:00") for day in (1, 2, 5)
)


@pytest.fixture
def run(spark, tmp_path):
    return partial(result_of, spark, tmp_path)


def make_report_row(crime_id, reported_at, location_id=1, person_id=None):
    return crime_id, reported_at, "open", None, location_id, person_id, person_id


def test_register_load_assigns_first_matching_outcome(run):
    outcomes = [
        (1, MONDAY, 9, "already_loaded", 0),
        (2, MONDAY, 9, "hidden_by_time", 0),
        (3, FRIDAY, None, "unknown_location", 0),
        *[(4, FRIDAY, 1, "loaded", 6)] * 2,
        (None, None, 1, "loaded", 2),
    ]
    tables = {
        police.REGISTER: [make_report_row(*outcome[:3]) for outcome in outcomes],
        police.LOCATION: [(1, "Ely"), (1, "Ely"), (None, "Rye")],
        police.OFFENCE: [
            (4, "theft"),
            (4, "theft"),
            (4, None),
            (None, "arson"),
            (None, "arson"),
        ],
        police.CRIME: [(1001, MONDAY), (1002, TUESDAY), (5, None)],
    }
    assert run(jobs.register_load_outcomes, tables) == bag(outcomes)


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (jobs.statement_link_outcomes, "witness_not_in_master"),
        (jobs.allocation_link_outcomes, "employee_not_in_master"),
    ],
)
def test_link_audit_assigns_first_matching_outcome(run, job, absent):
    tables = {
        police.REGISTER: [
            make_report_row(1, MONDAY, 9, None),
            make_report_row(2, MONDAY, 9, 8),
            make_report_row(3, MONDAY, 1, 8),
            make_report_row(4, MONDAY, 1, 7),
            *[make_report_row(5, MONDAY, 1, 7)] * 2,
        ],
        police.LOCATION: [(1, "Ely")],
        # Person 8 is not inserted because they already exist in the master under another ID.
        police.REPORTER: [(7, "Bo", "1 Mill Row"), (8, "Cy", "2 Mill Row")],
        police.WITNESS: [(1, "Cy", "2 Mill Row")],
        police.OFFICER: [(7, "Ann", "Jo", "Lee"), (8, "Di", "Jo", "Fox")],
        police.EMPLOYEE: [(1, "Di Jo Fox")],
        police.STATEMENT: [(1004, 507)],
        police.ALLOCATION: [(1004, 2007)],
    }
    assert run(job, tables) == bag(
        [
            (1, None, "missing_id"),
            (2, 8, "crime_not_in_master"),
            (3, 8, absent),
            (4, 7, "already_linked"),
        ]
        + [(5, 7, "linked")] * 2
    )


def test_offset_id_collides_unless_any_source_and_master_rows_match(run):
    tables = {
        police.REGISTER: [
            (1, MONDAY),
            (1, FRIDAY),
            (2, None),
            (2, None),
            (3, MONDAY),
            (None, MONDAY),
        ],
        police.CRIME: [(1001, TUESDAY), (1001, FRIDAY), (1002, None), (None, FRIDAY)],
        police.LOCATION: [(1, "st ives"), (2, " ")],
        police.STATION: [(1001, "StIves "), (1002, "")],
        police.OFFICER: [(1, "Ann", None, "Lee"), (2, "Bo", None, "Lee")],
        police.EMPLOYEE: [(2001, "ANN  LEE"), (2002, "Bo\tLee"), (2002, "Di Fox")],
        police.REPORTER: [(1, "Cy")],
        police.WITNESS: [(501, "Ed")],
    }
    assert run(jobs.offset_id_collisions, tables) == bag(
        [
            ("crime", 2, 1002, 2, 1),
            ("station", 2, 1002, 1, 1),
            ("officer", 2, 2002, 1, 2),
            ("witness", 1, 501, 1, 1),
        ]
    )


def test_city_matching_multiple_station_ids_is_ambiguous(run):
    tables = {
        police.LOCATION: [
            (1, " ely"),
            (1, "ELY"),
            (2, "ely"),
            (3, "rye"),
            (4, "bala"),
            (5, " "),
            (6, " "),
        ],
        police.STATION: [(7, "Rye"), (8, "BALA")],
        police.REGISTER: [
            make_report_row(i, MONDAY, location_id)
            for i, location_id in enumerate([1, 2, 2, 4, None])
        ],
    }
    assert run(jobs.ambiguous_station_lookups, tables) == bag(
        [("Ely", 2, 1001, 2, 3, 2), ("Rye", 2, 7, 1, 0, 0)]
    )


def test_crosswalk_links_statements_to_matched_witnesses_only_for_crimes_in_master(run):
    tables = {
        police.REPORTER: [
            (1, "zed", "9 Mill Row"),
            (1, " bo", "1 mill row"),
            (2, "Cy", " "),
        ],
        police.WITNESS: [
            *[(witness_id, "BO", "1 Mill Row") for witness_id in (None, 30, 20)],
            (10, "Cy", " "),
        ],
        police.LOCATION: [(1, "Ely")],
        police.CRIME: [(1001, MONDAY)],
        police.STATEMENT: [(1006, 20)],
        police.REGISTER: [
            make_report_row(1, MONDAY, 9, 1),
            make_report_row(2, MONDAY, 1, 1),
            *[make_report_row(3, None, 1, 2)] * 2,
            make_report_row(4, FRIDAY, 9, 1),
            make_report_row(5, FRIDAY, 1, 99),
            make_report_row(6, FRIDAY, 1, 1),
            make_report_row(None, FRIDAY, 1, 1),
        ],
    }
    pairs = [(1001, 20), (1003, 502)]
    assert run(jobs.link_statements_by_crosswalk, tables) == bag(
        [(*pair, "Initial Report", "Wales") for pair in pairs]
    )


def test_rerun_duplicates_only_rows_with_null_match_key(run):
    tables = {
        police.REGION: [(1, "vale"), (None, "fens")],
        police.OFFENCE: [(1, "theft"), (9, " "), (9, "")],
        police.LOCATION: [(1, "ely", 1)],
        police.OFFICER: [(7, "ann", None, "lee"), (8, " ")],
        police.REPORTER: [(7, "bo", "1 Mill Row"), (8, "cy", " ")],
        police.REGISTER: [
            make_report_row(1, MONDAY, 1, 7),
            make_report_row(2, None, 1, 8),
        ],
    }
    tables_with_duplicates = [
        "pl_area",
        "pl_crime_type",
        "pl_police_employee",
        "pl_witness",
        "pl_reported_crime",
    ]
    assert run(rerun_integration, tables) == bag(
        [(table, 2, 1, 3) for table in tables_with_duplicates]
        + [
            ("pl_station", 1, 0, 1),
            ("pl_statement", 2, 0, 2),
            ("pl_work_allocation", 2, 0, 2),
        ]
    )


def test_backdated_allocation_splits_version_and_replay_is_idempotent(spark, warehouse):
    def apply_batch(*starts):
        df = make_df(
            spark,
            police.ALLOCATION,
            [(crime, None, None, lead, start) for crime, lead, start in starts],
        )
        return bag(lead_history.apply_allocations(warehouse, df))

    other_crime = (2, 1, 7, MONDAY, None, True)
    initial_history = apply_batch(
        (1, 7, MONDAY),
        (1, 9, MONDAY),
        (1, 7, FRIDAY),
        (1, None, TUESDAY),
        (2, 7, MONDAY),
        (3, 7, None),
    )
    assert initial_history == bag([(1, 1, 7, MONDAY, None, True), other_crime])
    split_versions = [
        (1, 1, 7, MONDAY, TUESDAY, False),
        (1, 2, 8, TUESDAY, FRIDAY, False),
        (1, 3, 7, FRIDAY, None, True),
    ]
    assert apply_batch((1, 8, TUESDAY)) == bag([*split_versions, other_crime])
    file_hashes = hash_parquet_files(warehouse.location)
    assert apply_batch((1, 8, TUESDAY)) == bag([*split_versions, other_crime])
    assert hash_parquet_files(warehouse.location) == file_hashes
