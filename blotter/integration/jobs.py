"""Entry points for individual merge steps and merge audits.

``data_dir`` holds the source and master tables. Jobs that insert rows write to a copy of the master at ``out_dir``
and return the inserted rows; reusing the same ``out_dir`` reruns the job against that copy. Use the same
``rules_file`` for a source's individual jobs and its full merges.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.integration import (
    audit,
    case_status,
    crosswalk,
    lead_history,
    repairs,
    steps,
    strict,
)
from blotter.integration.rules import MergeRules, load_rules
from blotter.operators.aggregates import union_by_name
from blotter.runtime import checkpoint_dataframe, run_concurrently, job
from blotter.sources.inputs import read_table, read_tables, ensure_warehouse_copy
from blotter.sources.police import (
    ALLOCATION,
    CRIME,
    CRIME_TYPE,
    EMPLOYEE,
    LOCATION,
    OFFENCE,
    OFFICER,
    REGISTER,
    REPORTER,
    STATEMENT,
    STATION,
    WITNESS,
)
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse


@job
def integrate_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert an area for each region whose id is not in the master."""
    return _apply_step(spark, data_dir, out_dir, rules_file, steps.AREAS)


@job
def integrate_crime_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert a crime type for each distinct spelling of an unmatched offence, with ids starting at 501."""
    return _apply_step(spark, data_dir, out_dir, rules_file, steps.CRIME_TYPES)


@job
def integrate_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert a station for each location whose offset id is unused, with the city as its name."""
    return _apply_step(spark, data_dir, out_dir, rules_file, steps.STATIONS)


@job
def integrate_officers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert an employee for each officer with no match on full name, mapping rank to grade."""
    return _apply_step(spark, data_dir, out_dir, rules_file, steps.EMPLOYEES)


@job
def integrate_witnesses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert a witness for each reporter with no match on name and address."""
    return _apply_step(spark, data_dir, out_dir, rules_file, steps.WITNESSES)


@job
def integrate_crimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Merge the parent crime types and stations, then insert crimes with no match on report timestamp."""
    return _apply_step(
        spark,
        data_dir,
        out_dir,
        rules_file,
        steps.CRIMES,
        after=[steps.CRIME_TYPES, steps.STATIONS],
    )


@job
def link_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert an initial statement for each report whose crime and reporter exist in the merged master."""
    master = ensure_warehouse_copy(spark, data_dir, out_dir, STATEMENT)
    register = read_table(spark, data_dir, REGISTER)
    rules = load_rules(rules_file)
    parent_dfs = _merged_crime_ids(spark, data_dir, rules), steps.WITNESSES.preview(
        spark, data_dir, rules
    )
    links = steps.new_statements(register, *parent_dfs, master.read(STATEMENT), rules)
    return master.append(STATEMENT, links)


@job
def link_work_allocations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert an allocation for each report whose crime and officer exist in the merged master."""
    master = ensure_warehouse_copy(spark, data_dir, out_dir, ALLOCATION)
    register = read_table(spark, data_dir, REGISTER)
    rules = load_rules(rules_file)
    parent_dfs = _merged_crime_ids(spark, data_dir, rules), steps.EMPLOYEES.preview(
        spark, data_dir, rules
    )
    links = steps.new_allocations(register, *parent_dfs, master.read(ALLOCATION), rules)
    return master.append(ALLOCATION, links)


@job
def merge_crime_types_normalized(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert one crime type with an unused id per unmatched offence, ignoring case and padding."""
    return _apply_repair(
        spark,
        data_dir,
        out_dir,
        rules_file,
        repairs.normalized_crime_types,
        OFFENCE,
        CRIME_TYPE,
    )


@job
def merge_stations_by_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert one station for each city that has none, rather than one per location."""
    return _apply_repair(
        spark,
        data_dir,
        out_dir,
        rules_file,
        repairs.stations_by_city,
        LOCATION,
        STATION,
    )


@job
def merge_officers_normalized(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert unmatched officers, deduplicated by name ignoring case and spacing."""
    return _apply_repair(
        spark,
        data_dir,
        out_dir,
        rules_file,
        repairs.normalized_officers,
        OFFICER,
        EMPLOYEE,
    )


@job
def merge_crimes_one_per_id(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert one row per register crime, unless it matches the master on id or on timestamp and station."""
    inputs = read_tables(
        spark, data_dir, REGISTER, LOCATION, OFFENCE, CRIME_TYPE, STATION
    )
    master = ensure_warehouse_copy(spark, data_dir, out_dir, CRIME)
    return master.append(
        CRIME,
        repairs.one_crime_per_id(*inputs, master.read(CRIME), load_rules(rules_file)),
    )


@job
def witness_crosswalk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Write and return the reporter-to-witness id mapping, inserting one witness per unmatched person."""
    master = ensure_warehouse_copy(spark, data_dir, out_dir, WITNESS)
    reporters = read_table(spark, data_dir, REPORTER)
    id_map, new_witnesses = crosswalk.build_crosswalk(
        reporters, master.read(WITNESS), load_rules(rules_file)
    )
    # Write witnesses first so the stored crosswalk never references a missing witness.
    master.append(WITNESS, new_witnesses)
    return master.replace(crosswalk.CROSSWALK, id_map)


@job
def link_statements_by_crosswalk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert initial statements, resolving each reporter to a witness by name and address."""
    inputs = read_tables(spark, data_dir, REGISTER, LOCATION, REPORTER, CRIME, WITNESS)
    master = ensure_warehouse_copy(spark, data_dir, out_dir, STATEMENT)
    links = crosswalk.statements_by_identity(
        *inputs, master.read(STATEMENT), load_rules(rules_file)
    )
    return master.append(STATEMENT, links)


@job
def link_work_allocations_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Insert allocations for register crimes already in the master, matching officers to employees by name."""
    inputs = read_tables(spark, data_dir, REGISTER, OFFICER, CRIME, EMPLOYEE)
    master = ensure_warehouse_copy(spark, data_dir, out_dir, ALLOCATION)
    links = strict.allocations_by_name(
        *inputs, master.read(ALLOCATION), load_rules(rules_file)
    )
    return master.append(ALLOCATION, links)


@job
def upsert_crime_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Upsert master crime statuses from the register and return the action taken for each row."""
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.exists(case_status.CASE_STATUS):
        warehouse.replace(case_status.CASE_STATUS, read_table(spark, data_dir, CRIME))
    return case_status.upsert_statuses(
        warehouse, read_table(spark, data_dir, REGISTER), load_rules(rules_file)
    )


@job
def track_lead_officer_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Write each crime's lead officer history, then apply the merge's new allocations, including backdated ones."""
    warehouse = Warehouse(spark, out_dir)
    rules = load_rules(rules_file)
    register, allocations = read_tables(spark, data_dir, REGISTER, ALLOCATION)
    lead_history.apply_allocations(warehouse, allocations)
    parent_dfs = _merged_crime_ids(spark, data_dir, rules), steps.EMPLOYEES.preview(
        spark, data_dir, rules
    )
    return lead_history.apply_allocations(
        warehouse, steps.new_allocations(register, *parent_dfs, allocations, rules)
    )


@job
def register_load_outcomes(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Report whether the crime merge loads each register row, or why it is skipped."""
    inputs = read_tables(spark, data_dir, REGISTER, LOCATION, OFFENCE, CRIME)
    return audit.load_outcomes(*inputs, load_rules(rules_file))


@job
def statement_link_outcomes(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Report whether the merge creates an initial statement for each register row, or why it is skipped."""
    register, statements = read_tables(spark, data_dir, REGISTER, STATEMENT)
    rules = load_rules(rules_file)
    parent_dfs = _merged_crime_ids(spark, data_dir, rules), steps.WITNESSES.preview(
        spark, data_dir, rules
    )
    return audit.statement_outcomes(register, *parent_dfs, statements, rules)


@job
def allocation_link_outcomes(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Report whether the merge allocates each register row to its officer, or why it is skipped."""
    register, allocations = read_tables(spark, data_dir, REGISTER, ALLOCATION)
    rules = load_rules(rules_file)
    parent_dfs = _merged_crime_ids(spark, data_dir, rules), steps.EMPLOYEES.preview(
        spark, data_dir, rules
    )
    return audit.allocation_outcomes(register, *parent_dfs, allocations, rules)


@job
def offset_id_collisions(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Find source ids whose offset id collides with an unrelated master record and would create incorrect links."""
    tables = (REGISTER, LOCATION, OFFICER, REPORTER, CRIME, STATION, EMPLOYEE, WITNESS)
    return audit.find_id_collisions(
        {spec: read_table(spark, data_dir, spec) for spec in tables},
        load_rules(rules_file),
    )


@job
def ambiguous_station_lookups(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Find cities that match multiple stations after the merge, and count the reports redirected as a result."""
    locations, register = read_tables(spark, data_dir, LOCATION, REGISTER)
    rules = load_rules(rules_file)
    return audit.find_ambiguous_cities(
        locations, steps.STATIONS.preview(spark, data_dir, rules), register, rules
    )


def _merged_crime_ids(
    spark: SparkSession, data_dir: str, rules: MergeRules
) -> DataFrame:
    """Return the crime ids the master would contain after the merge, without writing anything."""
    register, locations, crimes = read_tables(
        spark, data_dir, REGISTER, LOCATION, CRIME
    )
    return union_by_name(
        [
            crimes.select("reported_crime_id"),
            steps.new_crime_ids(register, locations, crimes, rules),
        ]
    )


def _apply_step(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    rules_file: str | None,
    step: steps.Step,
    after: Sequence[steps.Step] = (),
) -> DataFrame:
    """Run the independent prerequisites in ``after`` concurrently, then run ``step`` and return its inserted rows."""
    source = steps.read_source(spark, data_dir, [*after, step])
    rules = load_rules(rules_file)
    master = ensure_warehouse_copy(
        spark, data_dir, out_dir, step.target, *(parent.target for parent in after)
    )
    run_concurrently(
        spark, [partial(parent.apply, source, master, rules) for parent in after]
    )
    return step.apply(source, master, rules)


def _apply_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    rules_file: str | None,
    transform: Callable[[DataFrame, DataFrame, MergeRules], DataFrame],
    source: TableSpec,
    target: TableSpec,
) -> DataFrame:
    """Append the new rows using only the target's columns, and return them with their audit columns included."""
    master = ensure_warehouse_copy(spark, data_dir, out_dir, target)
    new_rows = checkpoint_dataframe(
        transform(
            read_table(spark, data_dir, source),
            master.read(target),
            load_rules(rules_file),
        )
    )
    master.append(target, new_rows)
    return new_rows
