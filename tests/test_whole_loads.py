"""End-to-end load tests covering persisted output and recovery after failure."""

from dataclasses import replace

import pytest

from blotter.integration import sql
from blotter.integration.id_maps import CRIME_MAP, OFFICER_MAP
from blotter.integration.rules import DEFAULT_RULES
from blotter.integration.steps import STANDARD_STEPS
from blotter.integration.strict import STRICT_STEPS
from blotter.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    inspect_rows,
)
from blotter.plans.integration import (
    IntegrationRun,
    finish_integration,
    import_master,
    merge_source,
    run_strict_integration,
)
from blotter.plans.refresh import refresh_warehouse, update_star
from blotter.plans.sql import STAR_INCREMENT, TABLE_GROWTH
from blotter.sources import police
from blotter.sources.inputs import read_table
from blotter.sources.warehouse import Warehouse
from blotter.star.tables import DIMENSIONS, FACT_CRIME, REJECTED_CRIME, STAR_TABLES
from tests.records import parse_timestamp, write_extracts
from tests.support import (
    SimulatedJobFailure,
    bag,
    get_expected_rows,
    hash_parquet_files,
    stopping_at,
)

NEW_ROWS = {
    police.AREA: sql.NEW_AREAS,
    police.CRIME_TYPE: sql.NEW_CRIME_TYPES,
    police.STATION: sql.NEW_STATIONS,
    police.EMPLOYEE: sql.NEW_EMPLOYEES,
    police.WITNESS: sql.NEW_WITNESSES,
    police.CRIME: sql.NEW_CRIMES,
    police.STATEMENT: sql.NEW_STATEMENTS,
    police.ALLOCATION: sql.NEW_ALLOCATIONS,
}


def test_resumed_integration_matches_uninterrupted_run(spark, hostile_dir, warehouse):
    input_hashes = hash_parquet_files(hostile_dir)
    with stopping_at(police.CRIME.name, write_number=2), pytest.raises(
        SimulatedJobFailure
    ):
        merge_source(spark, hostile_dir, warehouse.location)
    assert list(IntegrationRun.latest(warehouse).added()) == list(
        police.MASTER_TABLES[:5]
    )
    assert bag(warehouse.read(police.CRIME)) == bag(
        read_table(spark, hostile_dir, police.CRIME)
    )

    progress = (
        finish_integration(spark, hostile_dir, warehouse.location)
        .sort("step_no")
        .collect()
    )
    assert [step.attempt for step in progress] == [1, 1, 1, 1, 1, 2, 2, 2]
    for spec, expected_sql in NEW_ROWS.items():
        assert bag(warehouse.read(spec)) == bag(
            read_table(spark, hostile_dir, spec)
        ) + get_expected_rows(hostile_dir, expected_sql)

    output_hashes = hash_parquet_files(warehouse.location)
    assert (
        finish_integration(spark, hostile_dir, warehouse.location)
        .sort("step_no")
        .collect()
        == progress
    )
    assert hash_parquet_files(warehouse.location) == output_hashes
    assert hash_parquet_files(hostile_dir) == input_hashes


def test_import_master_creates_no_resumable_run(spark, hostile_dir, out_dir):
    row_counts = import_master(spark, hostile_dir, out_dir)
    assert bag(row_counts) == get_expected_rows(
        hostile_dir, f"SELECT table_name, rows_before FROM ({TABLE_GROWTH})"
    )
    with pytest.raises(LookupError, match="no integration"):
        finish_integration(spark, hostile_dir, out_dir)


def test_rules_can_deduplicate_within_and_across_runs(spark, hostile_dir, out_dir):
    rules = replace(DEFAULT_RULES, nulls_match=True, drop_repeats=True)
    first, second = (
        merge_source(spark, hostile_dir, out_dir, rules=rules).added() for _ in range(2)
    )
    assert all(set(bag(df).values()) == {1} for df in first.values())
    assert all(df.isEmpty() for df in second.values())


def test_strict_merge_resolves_foreign_keys_by_natural_key(spark, tmp_path, out_dir):
    # Synthetic records. Both people exist in the master under different IDs, and their offset IDs belong to other people.
    monday = parse_timestamp("2024-01-01 10:00:00")
    friday = parse_timestamp("2024-01-05 17:00:00")
    tables = {
        police.REGION: [(3, "vale"), (3, "VALE"), (None, "lost")],
        police.LOCATION: [(1, "ely", 3), (2, "ELY ", 3)],
        police.OFFENCE: [(1, "piracy"), (1, "PIRACY")],
        police.OFFICER: [(7, "ann", None, "lee", 2)],
        police.REPORTER: [(1, "bo", "1 MILL ROW"), (2, "cy", None), (3, "CY", "")],
        police.REGISTER: [
            (1, monday, "open", None, 2, 1, 7),
            (1, monday, "closed", friday, 2, 1, 7),
        ],
        police.EMPLOYEE: [(40, "Ann Lee", 1), (2007, "Di Fox", 1)],
        police.WITNESS: [(9, "Bo", "1 Mill Row", 801), (501, "Ed", "2 Mill Row", 801)],
        police.CRIME: [(77, monday, "OPEN", None, 101, 5)],
    }
    run = merge_source(
        spark, write_extracts(tmp_path / "in", tables), out_dir, steps=STRICT_STEPS
    )
    assert {spec: [*bag(df).elements()] for spec, df in run.added().items()} == {
        police.AREA: [(3, "Vale")],
        police.CRIME_TYPE: [(501, "Piracy")],
        police.STATION: [(1001, "Ely", 3)],
        police.EMPLOYEE: [],
        police.WITNESS: [(502, "Cy", None, 800)],
        police.CRIME: [(1001, monday, "CLOSED", friday, 501, 1001)],
        police.STATEMENT: [(1001, 9, "Initial Report", "Wales")],
        police.ALLOCATION: [
            (1001, 40, "Wales Crime Investigation", 40, monday, friday)
        ],
    }


def test_strict_merge_assigns_new_ids_on_offset_id_collision(
    spark, tmp_path, warehouse
):
    # Synthetic records. The merge fails after mapping the crimes but before inserting them.
    monday, tuesday, friday = (
        parse_timestamp(f"2024-01-0{day} 10:00:00") for day in (1, 2, 5)
    )
    tables = {
        police.LOCATION: [(1, "ely", 3)],
        police.OFFICER: [(7, "ann", None, "lee", 2), (8, "ANN", "", "LEE", 6)],
        police.REGISTER: [
            (n, reported_at, "open", friday, 1, None, 8)
            for n, reported_at in enumerate([monday, tuesday] * 2)
        ],
        police.STATION: [(5, "Ely", 3)],
        police.EMPLOYEE: [(2007, "Di Fox", 1)],
        police.CRIME: [
            (1000, friday, "OPEN", None, 101, 5),
            (77, tuesday, "OPEN", None, 101, 5),
        ],
    }
    data_dir = write_extracts(tmp_path / "in", tables)
    with stopping_at(police.CRIME.name, write_number=2), pytest.raises(
        SimulatedJobFailure
    ):
        run_strict_integration(spark, data_dir, warehouse.location)
    finish_integration(spark, data_dir, warehouse.location)

    assert bag(warehouse.read(OFFICER_MAP)) == bag(
        [(2007, "ANN LEE", 2008), (2008, "ANN LEE", 2008)]
    )
    assert bag(warehouse.read(police.EMPLOYEE)) == bag(
        [(2007, "Di Fox", 1), (2008, "Ann Lee", 1)]
    )
    assert bag(warehouse.read(CRIME_MAP)) == bag(
        [(1000, 1004), (1001, 77), (1002, 1002), (1003, 1003)]
    )
    expected_crimes = [(1004, monday), (77, tuesday), (1002, monday), (1003, tuesday)]
    stored_crimes = warehouse.read(police.CRIME).select(
        "reported_crime_id", "date_reported"
    )
    assert bag(stored_crimes) == bag([(1000, friday), *expected_crimes])
    allocations = warehouse.read(police.ALLOCATION).select(
        "s_reported_crime_id", "work_start_date", "d_emp_id"
    )
    assert bag(allocations) == bag([(*crime, 2008) for crime in expected_crimes])


def test_failed_run_resumes_only_with_original_settings(spark, tmp_path, warehouse):
    # Synthetic records.
    tables = {
        police.LOCATION: [(1, "ely", 3)],
        police.REPORTER: [(1, "bo", "1 Mill Row")],
        police.REGISTER: [
            (1, parse_timestamp("2024-01-01 10:00:00"), "open", None, 1, 1, None)
        ],
    }
    data_dir = write_extracts(tmp_path / "in", tables)
    rules = replace(DEFAULT_RULES, crime_offset=5_000_000, witness_offset=5_000_000)
    with stopping_at(police.CRIME.name, write_number=2), pytest.raises(
        SimulatedJobFailure
    ):
        merge_source(spark, data_dir, warehouse.location, "north", rules)
    for conflicting_settings in [
        (DEFAULT_RULES, STANDARD_STEPS),
        (rules, STRICT_STEPS),
    ]:
        with pytest.raises(ValueError, match="other settings"):
            merge_source(
                spark, data_dir, warehouse.location, "north", *conflicting_settings
            )
    finish_integration(spark, data_dir, warehouse.location)
    assert bag(warehouse.read(police.STATEMENT)) == bag(
        [(5_000_001, 5_000_001, "Initial Report", "Wales")]
    )


@pytest.mark.usefixtures("scalable_plans_only")
def test_strict_merge_adds_no_orphan_links_or_duplicates(spark, sample_dir, warehouse):
    run_strict_integration(spark, sample_dir, warehouse.location)
    added_by_table = IntegrationRun.latest(warehouse).added()
    for spec, df in added_by_table.items():
        assert not df.isEmpty()
        matched_df = warehouse.read(spec).join(df, list(spec.primary_key), "left_semi")
        assert check_primary_key(matched_df, spec.primary_key).isEmpty()
    loadable_ids_sql = """
    SELECT DISTINCT crime_id + 1000 FROM src_crime_register SEMI JOIN src_location USING (location_id)
    WHERE crime_id IS NOT NULL AND reported_date IS NOT NULL
    """
    crime_map = warehouse.read(CRIME_MAP)
    assert bag(crime_map.select("source_id")) == get_expected_rows(
        sample_dir, loadable_ids_sql
    )
    assert check_primary_key(crime_map, ["master_id"]).isEmpty()
    assert check_foreign_key(
        crime_map, "master_id", warehouse.read(police.CRIME), "reported_crime_id"
    ).isEmpty()
    for spec in (police.STATEMENT, police.ALLOCATION):
        for fk in spec.foreign_keys:
            assert check_foreign_key(
                added_by_table[spec],
                fk.column,
                warehouse.read(fk.parent),
                fk.parent_key,
            ).isEmpty()
    assert {
        row.rows_added
        for row in run_strict_integration(
            spark, sample_dir, warehouse.location
        ).collect()
    } == {0}


def test_failed_merge_aborts_refresh_before_rebuilds(spark, hostile_dir, out_dir):
    mart, star = (Warehouse(spark, f"{out_dir}/{layer}") for layer in ("mart", "star"))
    with stopping_at(police.STATION.name, write_number=2), pytest.raises(
        SimulatedJobFailure
    ):
        refresh_warehouse(spark, hostile_dir, out_dir, "nightly")
    assert mart.table_names() == star.table_names() == []

    row_counts = {
        row[:2]: row.row_count
        for row in refresh_warehouse(spark, hostile_dir, out_dir, "nightly").collect()
    }
    assert row_counts["mart", "stg_status"] == row_counts["master", "pl_reported_crime"]
    assert (len(row_counts), len(mart.table_names()), len(star.table_names())) == (
        30,
        17,
        8,
    )


def test_failed_star_update_resumes_without_key_violations(spark, hostile_dir, out_dir):
    star = Warehouse(spark, f"{out_dir}/star")
    with stopping_at(FACT_CRIME.name, write_number=3), pytest.raises(
        SimulatedJobFailure
    ):
        update_star(spark, hostile_dir, out_dir, "hourly")
    facts_before_resume = bag(star.read(FACT_CRIME))

    assert bag(update_star(spark, hostile_dir, out_dir, "hourly")) == get_expected_rows(
        hostile_dir, STAR_INCREMENT
    )
    assert facts_before_resume < bag(star.read(FACT_CRIME))
    parents = {spec.name: star.read(spec) for spec in DIMENSIONS}
    assert not any(
        inspect_rows(star.read(spec), spec, parents).violations for spec in STAR_TABLES
    )


def test_star_update_includes_rows_merged_by_other_runs(spark, hostile_dir, warehouse):
    update_star(spark, hostile_dir, warehouse.location)
    master = merge_source(spark, hostile_dir, warehouse.master.location).master
    update_star(spark, hostile_dir, warehouse.location)
    processed_count = (
        warehouse.star.read(FACT_CRIME).count()
        + warehouse.star.read(REJECTED_CRIME).count()
    )
    assert processed_count == master.read(police.CRIME).count()
