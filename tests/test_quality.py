"""Tests for the data quality jobs, using synthetic rows with hand-computed results."""

from functools import partial

import pytest

from blotter.quality import jobs
from blotter.quality.enforcement import QUARANTINE_REASONS, get_quarantine_spec
from blotter.sources.police import (
    ALLOCATION,
    AREA,
    CRIME,
    CRIME_TYPE,
    EMPLOYEE,
    OFFENCE,
    REPORTER,
    STATEMENT,
    STATION,
    WITNESS,
)
from tests.records import parse_timestamp, write_extracts
from tests.support import bag, result_of

NOON = parse_timestamp("2024-01-10 12:00:00")
JUST_BEFORE = parse_timestamp("2024-01-10 11:59:59.999999")


@pytest.fixture
def run(spark, tmp_path):
    return partial(result_of, spark, tmp_path)


def test_primary_key_check_flags_duplicates_and_nulls_in_any_key_column(run):
    tables = {
        AREA: [(1, "Fens"), (1, "Fens"), (2, "Vale")],
        CRIME_TYPE: [(2, "Theft")],
        STATION: [(None, "Ely"), (None, "Bala"), (5, "Ely")],
        STATEMENT: [(1, 2), (1, 3), (1, 3), (1, None)],
    }
    assert run(jobs.check_primary_keys, tables) == bag(
        [
            ("pl_area", 1, None, "repeated_key", 2),
            ("pl_station", None, None, "null_key", 2),
            ("pl_statement", 1, 3, "repeated_key", 2),
            ("pl_statement", 1, None, "null_key", 1),
        ]
    )


def test_foreign_key_is_valid_if_null_or_present_in_parent(run):
    tables = {
        AREA: [(None, "Fens"), (1, None), (1, None)],
        CRIME_TYPE: [(9, "Theft")],
        STATION: [(5, "Ely", 1), (6, "Bala", None), (7, "Rye", 9), (7, "Rye", 9)],
        EMPLOYEE: [(40,)],
        ALLOCATION: [(3, 40, "Search", 41)],
    }
    assert run(jobs.check_foreign_keys, tables) == bag(
        [
            ("pl_station.fk1_area_id", 9, 2),
            ("pl_work_allocation.s_reported_crime_id", 3, 1),
            ("pl_work_allocation.lead_police_officer", 41, 1),
        ]
    )


def test_empty_status_is_missing_but_whitespace_or_unknown_status_is_not(run):
    crimes = [
        (1, NOON, " ", None, 999, 999),
        (2, NOON, "", None, 101, 5),
        *[(None, NOON, "lost", None, None, 5)] * 2,
    ]
    assert run(jobs.check_required_columns, {CRIME: crimes}) == bag(
        [(2, NOON, None, 101, 5, "crime_status")]
        + [(None, NOON, "lost", None, 5, "reported_crime_id,fk1_crime_type_id")] * 2
    )


def test_widths_count_code_points_and_only_crime_types_are_trimmed(run):
    tables = {
        STATION: [(1, "𝔉" * 20), (2, None), (None, "x" * 20 + " "), (4, "y" * 101)],
        CRIME_TYPE: [(101, " " + "x" * 20 + " "), (102, " " + "x" * 20 + "\t")],
        AREA: [(1, "z" * 21)] * 2,
        CRIME: [(7, None, "s" * 21)],
    }
    assert run(jobs.check_text_widths, tables) == bag(
        [
            ("star", "station_name", None, "x" * 20 + " ", 21, 20),
            ("star", "station_name", 4, "y" * 101, 101, 20),
            ("mart", "station_name", 4, "y" * 101, 101, 100),
            ("star", "crime_type_desc", 102, "x" * 20 + "\t", 21, 20),
            *[("star", "area_name", 1, "z" * 21, 21, 20)] * 2,
            *[
                (layer, "crime_status", 7, "s" * 21, 21, 20)
                for layer in ("mart", "star")
            ],
        ]
    )


def test_only_cases_with_inconsistent_dates_are_flagged(run):
    unflagged_rows = [
        (1, NOON, "CLOSED", NOON),
        (2, None, "CLOSED", NOON),
        (3, NOON, "open", NOON),
        (None, NOON, "CLOSED"),
    ]
    flagged_rows = [
        (4, NOON, "OPEN", JUST_BEFORE),
        (5, None, "CLOSED"),
        *[(6, NOON, "CLOSED", JUST_BEFORE)] * 2,
    ]
    assert run(jobs.check_case_dates, {CRIME: unflagged_rows + flagged_rows}) == bag(
        [
            (4, "OPEN", NOON, JUST_BEFORE, "open_with_closing_date"),
            (5, "CLOSED", None, None, "closed_without_date"),
            *[(6, "CLOSED", NOON, JUST_BEFORE, "closed_before_reported")] * 2,
        ]
    )


def test_single_violation_rejects_entire_load_and_all_duplicate_key_rows_are_counted(
    run,
):
    tables = {
        STATION: [(1, "x" * 21), (2, " "), (2, ""), (None, "Ely")],
        CRIME_TYPE: [(101, "x" * 20 + "  ")],
        CRIME: [
            (1, None, "OPEN"),
            (1, None, "CLOSED"),
            (1, None, "open"),
            (2, None, "OPEN"),
        ],
    }
    assert run(jobs.checked_table_loads, tables) == bag(
        [
            ("mart_station", 2, 0, 0, False, 2),
            ("star_station", 2, 0, 1, True, 0),
            ("mart_crimetype", 1, 0, 0, False, 1),
            ("star_crimetype", 1, 0, 0, False, 1),
            ("star_crime", 3, 2, 0, True, 0),
        ]
    )


def test_profile_distinguishes_null_from_blank_and_counts_raw_values(run):
    offences = [
        (1, "é"),
        (1, "É"),
        (None, ""),
        (2, "   "),
        (2, "\t"),
        (2, None),
        (2, "é"),
    ]
    profile = run(jobs.profile_source_columns, {OFFENCE: offences, REPORTER: [(1,)]})
    assert profile.total() == 20
    assert profile >= bag(
        [
            ("src_offence", "crime_id", 7, 1, 2, None, None),
            ("src_offence", "offence_type", 7, 1, 5, 2, 3),
            ("src_crime_reporter", "address", 1, 1, 0, 0, None),
            ("src_location", "city_name", 0, 0, 0, 0, None),
        ]
    )


def test_quarantine_cascades_to_child_rows_and_leaves_master_valid(
    spark, tmp_path, warehouse
):
    tables = {
        AREA: [(1, "Fens"), (1, "Fens"), (None, "Vale")],
        STATION: [
            (5, "Ely", 1),
            (6, "Bala", 9),
            (None, "Rye", 9),
            (7, "Rye", None),
            (7, "Rye", 9),
        ],
        CRIME: [
            (1, NOON, "OPEN", None, None, 5),
            (2, NOON, "OPEN", None, None, 6),
            (3, NOON, "OPEN", None, 999, 6),
        ],
        WITNESS: [(8,)],
        STATEMENT: [(1, 8), (1, 8, "Again"), (2, 8), (1, None)],
    }
    counts_df = jobs.enforce_master_keys(
        spark, write_extracts(tmp_path / "in", tables), warehouse.location
    )
    assert bag(counts_df.filter("rows_given > 0")) == bag(
        [
            ("pl_area", 3, 1, 0, 0, 1, 1),
            ("pl_station", 5, 1, 2, 0, 0, 2),
            ("pl_witness", 1, 0, 0, 0, 0, 1),
            ("pl_reported_crime", 3, 0, 1, 1, 0, 1),
            ("pl_statement", 4, 1, 0, 1, 1, 1),
        ]
    )
    assert (6, "Bala", 9, "unknown_parent") in bag(
        warehouse.read(get_quarantine_spec(STATION))
    )
    rerun_counts_df = jobs.enforce_master_keys(spark, warehouse.location)
    assert bag(rerun_counts_df.select(*QUARANTINE_REASONS)) == bag([(0, 0, 0, 0)] * 8)
