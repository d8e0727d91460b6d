"""Tests for the merge steps against hand-computed results. All people and places are synthetic."""

from dataclasses import replace

import pytest

from blotter.integration import jobs, steps
from blotter.integration.crosswalk import build_crosswalk
from blotter.integration.rules import DEFAULT_RULES
from blotter.sources import police
from tests.records import parse_timestamp
from tests.support import bag, make_df

MONDAY = parse_timestamp("2024-01-01 10:11:12")
TUESDAY = parse_timestamp("2024-01-02 09:00:00")
FRIDAY = parse_timestamp("2024-01-05 17:00:00")


@pytest.fixture
def added(spark):
    """Provide a function that runs a merge step and returns its new rows. Omitted input tables are empty."""

    def run_step(step, tables, rules=DEFAULT_RULES):
        input_dfs = [
            make_df(spark, spec, tables.get(spec, []))
            for spec in (*step.sources, *step.parents, step.target)
        ]
        return bag(step.target.conform(step.new_rows(*input_dfs, rules)))

    return run_step


def test_areas_are_matched_by_id_and_not_trimmed(added):
    tables = {
        police.REGION: [(1, "north"), (2, " mid moor"), (None, "")],
        police.AREA: [(1, "South"), (None, "x")],
    }
    assert added(steps.AREAS, tables) == bag([(2, " Mid Moor"), (None, None)])


def test_new_spellings_become_crime_types_with_ids_from_501(added):
    offences = [
        (1, "theft"),
        (2, "THEFT"),
        (3, "THEFT"),
        (4, " fraud"),
        (5, None),
        (6, ""),
        (7, " "),
    ]
    tables = {police.OFFENCE: offences, police.CRIME_TYPE: [(501, "Fraud "), (7, " ")]}
    assert added(steps.CRIME_TYPES, tables) == bag(
        [(501, None), (502, "Theft"), (503, "Theft")]
    )


@pytest.mark.parametrize(
    ("known", "new"), [([1001], [1002]), ([1001, None], []), ([], [1001, 1002, None])]
)
def test_existing_null_station_id_blocks_new_stations(added, known, new):
    tables = {
        police.LOCATION: [(1, "ely"), (2, "ely"), (2, " ELY"), (None, "ely")],
        police.STATION: list(zip(known)),
    }
    assert added(steps.STATIONS, tables) == bag(
        [(station_id, "Ely", None) for station_id in new]
    )


def test_officer_without_middle_name_does_not_match_single_spaced_employee_name(added):
    tables = {
        police.OFFICER: [(7, "ann", None, "lee", 2), (8, "bo", "jo", "lee", None)],
        police.EMPLOYEE: [(1, "Ann Lee"), (2, "Bo Jo Lee")],
    }
    assert added(steps.EMPLOYEES, tables) == bag([(2007, "Ann  Lee", 1)])


def test_witnesses_match_on_cleaned_name_and_exact_address(added):
    reporters = [(1, "bo", "x "), (2, "BO", "X"), (3, "cy", None), (None, "di", "y")]
    tables = {
        police.REPORTER: reporters,
        police.WITNESS: [(9, "Bo", "x"), (10, "Cy", None)],
    }
    assert added(steps.WITNESSES, tables) == bag(
        [(502, "Bo", "X", 800), (503, "Cy", None, 800)]
    )
    assert added(
        steps.WITNESSES, tables, replace(DEFAULT_RULES, nulls_match=True)
    ) == bag([(502, "Bo", "X", 800)])


def test_report_is_skipped_if_any_master_crime_has_same_timestamp(added):
    register = [
        (crime_id, reported_at, None, None, 1)
        for crime_id, reported_at in [
            (1, MONDAY),
            (2, TUESDAY),
            (3, TUESDAY),
            (4, None),
        ]
    ]
    tables = {
        police.REGISTER: register,
        police.LOCATION: [(1,)],
        police.CRIME: [(77, MONDAY), (78, None)],
    }
    assert sorted(row[0] for row in added(steps.CRIMES, tables).elements()) == [
        1002,
        1003,
        1004,
    ]


def test_crime_gets_one_row_per_offence_with_lowest_matching_ids(added):
    tables = {
        police.REGISTER: [
            (1, MONDAY, " closed", FRIDAY, 1),
            (2, MONDAY, "pending", FRIDAY, 2),
            (3, MONDAY, "", None, 9),
        ],
        police.LOCATION: [(1, " bala"), (2, None)],
        police.OFFENCE: [(1, "theft "), (1, "piracy")],
        police.CRIME_TYPE: [(134, "THEFT"), (101, " Theft"), (None, "Theft")],
        police.STATION: [(1003, "Bala"), (5, "Bala"), (4, "BALA"), (3, None)],
    }
    assert added(steps.CRIMES, tables) == bag(
        [
            (1001, MONDAY, "CLOSED", FRIDAY, 101, 5),
            (1001, MONDAY, "CLOSED", FRIDAY, 110, 5),
            (1002, MONDAY, "OPEN", None, 110, 22),
        ]
    )


def test_statements_link_to_any_witness_with_the_offset_id(added):
    tables = {
        police.REGISTER: [
            (crime_id, None, None, None, None, reporter_id)
            for crime_id, reporter_id in [(1, 1), (1, 2), (2, 1), (3, 1)]
        ],
        police.CRIME: [(1001,), (1001,), (1002,)],
        police.WITNESS: [(501, "A Stranger")],
        police.STATEMENT: [(1002, 501)],
    }
    assert added(steps.STATEMENTS, tables) == bag(
        [(1001, 501, "Initial Report", "Wales")]
    )


def test_allocation_ends_at_closing_date_regardless_of_status_or_defaults_to_30_days(
    added,
):
    tables = {
        police.REGISTER: [
            (1, MONDAY, "pending", FRIDAY, None, None, 7),
            (2, MONDAY, "closed", None, None, None, 7),
        ],
        police.CRIME: [(1001,), (1002,)],
        police.EMPLOYEE: [(2007,)],
    }
    common_fields = (2007, "Wales Crime Investigation", 2007, MONDAY)
    assert added(steps.ALLOCATIONS, tables) == bag(
        [
            (1001, *common_fields, FRIDAY),
            (1002, *common_fields, parse_timestamp("2024-01-31 10:11:12")),
        ]
    )


def test_merge_step_applies_custom_rules(added):
    rules = replace(
        DEFAULT_RULES, crime_offset=10**12, default_crime_type=1, default_station=2
    )
    tables = {police.REGISTER: [(1, MONDAY, None, None, 1)], police.LOCATION: [(1,)]}
    assert added(steps.CRIMES, tables, rules) == bag(
        [(10**12 + 1, MONDAY, "OPEN", None, 1, 2)]
    )


@pytest.mark.parametrize(
    "merge",
    [
        jobs.link_statements,
        jobs.link_work_allocations,
        jobs.merge_crime_types_normalized,
        jobs.merge_stations_by_city,
        jobs.merge_officers_normalized,
        jobs.merge_crimes_one_per_id,
        jobs.link_statements_by_crosswalk,
        jobs.link_work_allocations_by_name,
    ],
)
def test_merge_is_idempotent(spark, hostile_dir, out_dir, merge):
    assert not merge(spark, hostile_dir, out_dir).isEmpty()
    assert merge(spark, hostile_dir, out_dir).isEmpty()


def test_crosswalk_rerun_adds_no_witnesses_and_preserves_ids(
    spark, hostile_dir, warehouse
):
    initial_mapping = bag(
        jobs.witness_crosswalk(spark, hostile_dir, warehouse.location).select(
            "reporter_id", "witness_id"
        )
    )
    initial_witnesses = bag(warehouse.read(police.WITNESS))
    rerun_df = jobs.witness_crosswalk(spark, hostile_dir, warehouse.location)
    assert bag(rerun_df.select("reporter_id", "known_witness_id")) == initial_mapping
    assert bag(warehouse.read(police.WITNESS)) == initial_witnesses


def test_crosswalk_matches_name_that_title_casing_would_alter(spark):
    reporters_df = make_df(spark, police.REPORTER, [(1, "ALİ DEMİR", "x")])
    new_witnesses_df = build_crosswalk(
        reporters_df, make_df(spark, police.WITNESS)
    ).new_witnesses
    assert build_crosswalk(reporters_df, new_witnesses_df).new_witnesses.isEmpty()


def test_status_upsert_is_idempotent(spark, hostile_dir, out_dir):
    initial_df = jobs.upsert_crime_status(spark, hostile_dir, out_dir)
    rerun_df = jobs.upsert_crime_status(spark, hostile_dir, out_dir)
    assert set(bag(initial_df.select("action"))) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(bag(rerun_df.select("action"))) == {("unchanged",)}
    assert bag(rerun_df.drop("action")) == bag(initial_df.drop("action"))
