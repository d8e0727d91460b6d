"""Tests for the case count reports, using synthetic rows and hand-computed expected results."""

import datetime
from functools import partial

import pytest

from blotter.reports import jobs
from blotter.sources.police import (
    ALLOCATION,
    AREA,
    CRIME,
    CRIME_TYPE,
    STATEMENT,
    STATION,
)
from blotter.star.jobs import calendar_dimension
from tests.records import parse_timestamp
from tests.support import bag, result_of

END_OF_MARCH = parse_timestamp("2024-03-31 23:59:59.999999")
APRIL = parse_timestamp("2024-04-01 00:00:00")


@pytest.fixture
def run(spark, tmp_path):
    return partial(result_of, spark, tmp_path)


def crime(crime_id, reported_at=APRIL, status="OPEN", kind=101, station=5):
    return crime_id, reported_at, status, None, kind, station


def test_rollup_counts_each_resolved_crime_once_per_level(run):
    resolved = [
        crime(1, END_OF_MARCH),
        crime(2, status="CLOSED"),
        crime(2, kind=102),
        crime(3, station=6),
    ]
    unresolved = [
        crime(None),
        crime(4, None),
        crime(5, status="open"),
        crime(6, kind=9),
        crime(7, station=7),
    ]
    tables = {
        AREA: [(1, "Vale"), (1, "Fens")],
        STATION: [(5, "Ely", 1), (5, "Ely", 1), (6, "Rye", 9), (7, "x" * 21, 1)],
        CRIME_TYPE: [(101, "Theft"), (102, "Arson")],
        CRIME: resolved + unresolved,
    }
    assert run(jobs.star_cases_by_region_quarter, tables) == bag(
        [
            ("quarter", "Fens", 2024, 1, 1, 1, 0),
            ("quarter", "Fens", 2024, 2, 1, 0, 1),
            ("year", "Fens", 2024, None, 2, 1, 1),
            ("region", "Fens", None, None, 2, 1, 1),
            ("quarter", None, 2024, 2, 1, 1, 0),
            ("year", None, 2024, None, 1, 1, 0),
            ("region", None, None, None, 1, 1, 0),
            ("total", None, None, None, 3, 2, 1),
        ]
    )


def test_empty_input_returns_grand_totals(run):
    assert run(jobs.star_cases_by_region_quarter, {}) == bag(
        [("total", None, None, None, 0, 0, 0)]
    )
    assert run(jobs.cases_cube, {}) == bag([(7, None, None, None, 0)])


def test_cube_distinguishes_null_values_from_subtotals(run):
    crimes = [
        crime(1),
        crime(1),
        crime(2, None, kind=None),
        crime(None),
        crime(3, status="Open"),
    ]
    assert run(jobs.cases_cube, {CRIME: crimes}) == bag(
        [
            (0, 101, "OPEN", 2024, 2),
            (1, 101, "OPEN", None, 2),
            (2, 101, None, 2024, 2),
            (3, 101, None, None, 2),
        ]
        + [
            (0, None, "OPEN", None, 1),
            (1, None, "OPEN", None, 1),
            (2, None, None, None, 1),
            (3, None, None, None, 1),
        ]
        + [
            (4, None, "OPEN", 2024, 2),
            (4, None, "OPEN", None, 1),
            (5, None, "OPEN", None, 3),
        ]
        + [(6, None, None, 2024, 2), (6, None, None, None, 1), (7, None, None, None, 3)]
    )


def test_top_crime_types_break_ties_by_id_and_compute_share_of_station_total(run):
    crimes = [crime(1, kind=type_id) for type_id in (104, 104, 103, 102, 101, None)] + [
        crime(2, None),
        crime(3, station=6),
    ]
    crime_types = [(101, " theft"), (101, "Theft "), (101, " "), (102, " ")]
    assert run(
        jobs.top_crime_types_per_station, {CRIME: crimes, CRIME_TYPE: crime_types}
    ) == bag(
        [
            (5, 2024, 1, 104, None, 2, 0.4),
            (5, 2024, 2, 101, "Theft", 1, 0.2),
            (5, 2024, 3, 102, None, 1, 0.2),
            (6, 2024, 1, 101, "Theft", 1, 1.0),
        ]
    )


def test_duplicate_crimes_do_not_inflate_summary_link_counts(run):
    earlier = APRIL - datetime.timedelta(minutes=90)
    tables = {
        CRIME: [
            crime(1, None),
            crime(1, status="lost"),
            crime(1, parse_timestamp("2024-05-01")),
            crime(2, None),
            crime(None),
        ],
        STATEMENT: [(1, 8), (1, 8), (1, None), (9, 8), (None, 8)],
        ALLOCATION: [
            (1, 40, None, None, None),
            (1, 41, None, None, APRIL),
            (1, None, None, None, earlier),
        ],
    }
    assert run(jobs.case_summary, tables) == bag(
        [(1, APRIL, 3, 1, 2, earlier, -1.5), (2, None, 0, 0, 0, None, None)]
    )


def test_calendar_fills_date_gaps_and_counts_all_dated_rows(run):
    crimes = [
        crime(None, parse_timestamp("2024-02-28 23:59:59")),
        *[crime(1, parse_timestamp("2024-03-01"), "lost")] * 2,
        crime(2, None),
    ]
    assert run(calendar_dimension, {CRIME: crimes}) == bag(
        [
            (1, datetime.date(2024, 2, 28), 2024, 2, 28, 1, 1),
            (2, datetime.date(2024, 2, 29), 2024, 2, 29, 1, 0),
            (3, datetime.date(2024, 3, 1), 2024, 3, 1, 1, 2),
        ]
    )
