"""Tests for star schema loads and maintenance, using synthetic rows and hand-computed expected results."""

import datetime

import pytest

from blotter.cases import filter_valid_cases
from blotter.operators.constraints import check_foreign_key, inspect_rows
from blotter.plans.star import build_star
from blotter.sources.inputs import read_table
from blotter.sources.police import AREA, CRIME, CRIME_TYPE, STATION
from blotter.star import jobs, tables, upkeep
from tests.records import parse_timestamp, write_extracts
from tests.support import bag

JANUARY = parse_timestamp("2024-01-10 08:00:00")
FEBRUARY = parse_timestamp("2024-02-10 08:00:00")
MARCH = parse_timestamp("2024-03-10 08:00:00")


def test_every_master_row_is_loaded_or_rejected_with_reason(spark, tmp_path, warehouse):
    rejected_crimes = [
        (None, None, "x", None, None, "missing_id"),
        (2, None, "open", None, None, "bad_status"),
        (3, None, "OPEN", None, None, "missing_time"),
        (4, JANUARY, "OPEN", None, 6, "unknown_station"),
        (1, JANUARY, "OPEN", 100, 5, "unknown_type"),
        (1, JANUARY, "OPEN", 102, 5, "repeated_id"),
        (1, FEBRUARY, "OPEN", 101, 5, "repeated_id"),
    ]
    crimes = [
        (crime_id, reported_at, status, None, type_id, station_id)
        for crime_id, reported_at, status, type_id, station_id, _ in rejected_crimes
    ]
    master = {
        CRIME: [*crimes, crimes[-1]],
        STATION: [
            (5, "ely", 1),
            (5, "Ely", None),
            (6, "x" * 21, 1),
            (7, "", 1),
            (None, "Bala", 1),
        ],
        CRIME_TYPE: [
            (101, " Theft" + " " * 20),
            (101, " "),
            (102, " "),
            (100, "y" * 21),
        ],
        AREA: [(1, "A" * 21), (1, "Fens"), (1, "")],
    }
    build_star(spark, write_extracts(tmp_path / "in", master), warehouse.location)

    assert bag(warehouse.star.read(tables.DIM_STATION)) == bag([(1, 5, "Ely", "Fens")])
    assert bag(warehouse.star.read(tables.DIM_CRIMETYPE)) == bag(
        [(101, "Theft"), (102, None)]
    )
    assert bag(warehouse.star.read(tables.DIM_STATUS)) == bag([(1, "OPEN")])
    assert bag(warehouse.star.read(tables.FACT_CRIME)) == bag([(1, 1, 2, 1, 101, 1)])
    assert bag(warehouse.star.read(tables.REJECTED_CRIME)) == bag(rejected_crimes)
    assert bag(
        warehouse.star.read(tables.REJECTED_STATION).select("station_id", "reason")
    ) == bag(
        [
            (5, "repeated_id"),
            (6, "name_too_long"),
            (7, "missing_name"),
            (None, "missing_id"),
        ]
    )
    assert bag(warehouse.star.read(tables.REJECTED_CRIMETYPE)) == bag(
        [(101, " ", "repeated_id"), (100, "y" * 21, "name_too_long")]
    )


def test_station_and_crimes_are_loaded_when_raw_name_fits_length_limit(
    spark, tmp_path, warehouse
):
    names = {
        "ß" + "X" * 19: "ß" + "x" * 19,
        "aİB ß" + "y" * 15: "Aİb ß" + "y" * 15,
        "ß" + "z" * 18: "SS" + "z" * 18,
    }
    master = {
        STATION: list(enumerate(names)),
        CRIME_TYPE: [(101, "Theft")],
        CRIME: [(n, JANUARY, "OPEN", None, 101, n) for n in range(3)],
    }
    row_counts = bag(
        build_star(spark, write_extracts(tmp_path / "in", master), warehouse.location)
    )
    assert row_counts >= bag([("dim_station", 3, 0, 0), ("fact_crime", 3, 0, 0)])
    assert bag(warehouse.star.read(tables.DIM_STATION).select("station_name")) == bag(
        list(zip(names.values()))
    )


def test_bridge_splits_case_weight_across_types_of_rows_matching_the_fact(
    spark, tmp_path
):
    rows = [
        (1, JANUARY, 101),
        (1, JANUARY, 102),
        (1, JANUARY, 102),
        (1, MARCH, 103),
        (1, JANUARY, 99),
        (2, MARCH, 103),
    ]
    master = {
        STATION: [(5, "Ely")],
        CRIME_TYPE: [(101, "Theft"), (102, "Theft"), (103, "Arson")],
        CRIME: [
            (crime_id, reported_at, "OPEN", None, type_id, 5)
            for crime_id, reported_at, type_id in rows
        ],
    }
    bridge = jobs.star_crime_type_bridge(spark, write_extracts(tmp_path, master))
    assert bag(bridge) == bag(
        [(1, 101, True, 0.5), (1, 102, False, 0.5), (2, 103, True, 1.0)]
    )


def test_build_is_idempotent_and_satisfies_constraints(spark, hostile_dir, warehouse):
    builds = []
    for _ in range(2):
        build_star(spark, hostile_dir, warehouse.location)
        builds.append([bag(warehouse.star.read(spec)) for spec in tables.STAR_TABLES])
    assert builds[0] == builds[1]
    parents = {spec.name: warehouse.star.read(spec) for spec in tables.DIMENSIONS}
    assert not any(
        inspect_rows(warehouse.star.read(spec), spec, parents).violations
        for spec in tables.STAR_TABLES
    )


def test_reload_overwrites_fact_table(spark, hostile_dir, empty_dir, warehouse):
    assert not jobs.star_fact_crime(spark, hostile_dir, warehouse.location).isEmpty()
    jobs.star_fact_crime(spark, empty_dir, warehouse.location)
    assert warehouse.star.read(tables.FACT_CRIME).isEmpty()


def test_dimension_cannot_be_rekeyed_after_fact_is_loaded(
    spark, empty_dir, hostile_dir, out_dir
):
    jobs.star_fact_crime(spark, empty_dir, out_dir)
    with pytest.raises(ValueError, match="rebuild the whole star"):
        jobs.star_dim_station(spark, hostile_dir, out_dir)


def test_extend_time_dimension_preserves_keys_on_replay(spark, hostile_dir, out_dir):
    first, second = (
        jobs.extend_time_dimension(spark, hostile_dir, out_dir) for _ in range(2)
    )
    assert not first.filter("is_new").isEmpty()
    assert second.filter("is_new").isEmpty()
    assert bag(second.drop("is_new")) == bag(first.drop("is_new"))


def test_inferred_members_resolve_all_case_foreign_keys(spark, sample_dir, warehouse):
    jobs.infer_missing_members(spark, sample_dir, warehouse.location)
    cases = filter_valid_cases(read_table(spark, sample_dir, CRIME))
    members = warehouse.star.read(upkeep.MEMBERS)
    assert not inspect_rows(members, upkeep.MEMBERS).violations
    for dimension, column in [
        ("station", "station_id"),
        ("crimetype", "crime_type_id"),
    ]:
        assert check_foreign_key(
            cases, column, members.filter(members.dimension == dimension), "member_id"
        ).isEmpty()


def test_late_closure_rewrites_only_its_report_month_partition(
    spark, tmp_path, warehouse
):
    before = [
        (1, JANUARY, "OPEN", None, 101, 5),
        (2, FEBRUARY, "OPEN", None, 101, None),
    ]
    after = [
        (1, JANUARY, "CLOSED", MARCH, 101, 5),
        before[1],
        (3, MARCH, "OPEN", None, 101, 5),
    ]
    old_dir, new_dir = (
        write_extracts(tmp_path / name, {CRIME: rows})
        for name, rows in [("a", before), ("b", after)]
    )
    old_files = set(
        jobs.update_monthly_summary(spark, old_dir, warehouse.location).inputFiles()
    )

    for _ in range(2):
        summary = jobs.update_monthly_summary(
            spark, new_dir, warehouse.location, since="2024-03-01"
        )
        assert bag(summary) == bag(
            [
                (datetime.date(2024, 1, 1), 5, 1, 1, True),
                (datetime.date(2024, 2, 1), None, 1, 0, False),
                (datetime.date(2024, 3, 1), 5, 1, 0, True),
            ]
        )
        (unchanged_file,) = old_files & set(summary.inputFiles())
        assert "2024-02-01" in unchanged_file
