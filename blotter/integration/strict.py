"""The strict merge: entities are deduplicated before insert, and people are linked by resolved identity."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import nulls_last, all_not_null
from blotter.functions.text import title_case
from blotter.integration import id_maps, repairs, steps
from blotter.integration.crosswalk import build_crosswalk, person_per_reporter
from blotter.integration.id_maps import CRIME_MAP, OFFICER_MAP
from blotter.integration.people import PERSON_KEYS, select_witness_keys
from blotter.integration.rules import DEFAULT_RULES, MergeRules
from blotter.integration.steps import Step
from blotter.operators.aggregates import first_per_key
from blotter.operators.joins import anti_join, inner_join, lookup_or_default, semi_join
from blotter.sources.police import (
    ALLOCATION,
    CRIME,
    EMPLOYEE,
    LOCATION,
    OFFICER,
    REGISTER,
    REPORTER,
    STATEMENT,
    STATION,
    WITNESS,
)


def one_area_per_id(
    regions: DataFrame, areas: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return one area per new region id, keeping the name that sorts first.

    Regions with a null id are dropped because no station can reference them.
    """
    unmatched = steps.new_areas(regions.filter(all_not_null("region_id")), areas, rules)
    return first_per_key(unmatched, ["area_id"], [nulls_last("area_name")])


def one_witness_per_person(
    reporters: DataFrame, witnesses: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return one witness per unmatched person, with an id greater than all existing ids."""
    return build_crosswalk(reporters, witnesses, rules).new_witnesses


def mapped_employees(
    officers: DataFrame,
    officer_map: DataFrame,
    employees: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one employee per mapped id not in the master, breaking ties by lowest officer id, then grade."""
    pending_ids = anti_join(officer_map, employees, {"master_id": "emp_id"})
    candidates = inner_join(
        id_maps.get_named_officers(officers, rules),
        pending_ids,
        ["source_id", "name_key"],
    )
    return first_per_key(candidates, ["master_id"], ["source_id", "emp_grade"]).select(
        F.col("master_id").alias("emp_id"),
        title_case("name_key").alias("emp_name"),
        "emp_grade",
    )


def mapped_crimes(
    register: DataFrame,
    locations: DataFrame,
    offences: DataFrame,
    crime_types: DataFrame,
    stations: DataFrame,
    crime_map: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one crime per mapped id not in the master, using the report that has progressed furthest."""
    pending_ids = anti_join(crime_map, crimes, {"master_id": "reported_crime_id"}).toDF(
        "reported_crime_id", "master_id"
    )
    reports = repairs.deduplicate_reports(register, locations, stations, rules).join(
        pending_ids, "reported_crime_id"
    )
    reports_with_type = repairs.with_lowest_type(reports, offences, crime_types, rules)
    return reports_with_type.withColumn("reported_crime_id", F.col("master_id"))


def statements_by_person(
    register: DataFrame,
    reporters: DataFrame,
    crime_map: DataFrame,
    witnesses: DataFrame,
    statements: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one initial statement per mapped crime and the lowest witness id matching its reporter's identity."""
    witness_lookup = (
        select_witness_keys(witnesses)
        .groupBy(*PERSON_KEYS)
        .agg(F.min("witness_id").alias("d_witness_id"))
    )
    reporter_map = inner_join(
        person_per_reporter(reporters), witness_lookup, PERSON_KEYS, null_safe=True
    )
    links = inner_join(
        _join_crime_map(register, crime_map, rules), reporter_map, "reporter_id"
    )
    pairs = links.select(*STATEMENT.primary_key).distinct()
    return anti_join(pairs, statements, STATEMENT.primary_key).withColumns(
        rules.statement_labels
    )


def mapped_allocations(
    register: DataFrame,
    crime_map: DataFrame,
    officer_map: DataFrame,
    allocations: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one allocation per mapped crime and the lowest employee id that its officer id maps to."""
    reports = _join_crime_map(register, crime_map, rules).withColumn(
        "source_id", rules.allocated_emp_id
    )
    links = lookup_or_default(
        reports,
        officer_map.withColumnRenamed("master_id", "emp_id"),
        "source_id",
        "emp_id",
    )
    return _deduplicate_allocations(links, allocations, rules)


def allocations_by_name(
    register: DataFrame,
    officers: DataFrame,
    crimes: DataFrame,
    employees: DataFrame,
    allocations: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one allocation per imported crime and the lowest employee id matching its officer's name.

    Does not use id maps. A crime counts as imported if a master row matches both its offset id and its report time.
    """
    crime_join_keys = {
        "s_reported_crime_id": "reported_crime_id",
        "reported_date": "date_reported",
    }
    reports = semi_join(
        register.withColumn("s_reported_crime_id", rules.crime_id),
        crimes,
        crime_join_keys,
    )
    officer_lookup = officers.select("officer_id", repairs.officer_name_key())
    officer_lookup = lookup_or_default(
        officer_lookup,
        employees.select("emp_id", repairs.name_key("emp_name")),
        "name_key",
        "emp_id",
    )
    links = lookup_or_default(
        reports, officer_lookup, {"police_id": "officer_id"}, "emp_id"
    )
    return _deduplicate_allocations(links, allocations, rules)


def _join_crime_map(
    register: DataFrame, crime_map: DataFrame, rules: MergeRules
) -> DataFrame:
    """Keep the reports whose crime is in the master and add the master crime id."""
    reports = inner_join(
        register.withColumn("source_id", rules.crime_id), crime_map, "source_id"
    )
    return reports.withColumnRenamed("master_id", "s_reported_crime_id")


def _deduplicate_allocations(
    links: DataFrame, allocations: DataFrame, rules: MergeRules
) -> DataFrame:
    pairs = (
        links.filter(all_not_null("emp_id"))
        .groupBy("s_reported_crime_id", F.col("emp_id").alias("d_emp_id"))
        .agg(
            F.min("reported_date").alias("reported_date"),
            F.max("closed_date").alias("closed_date"),
        )
    )
    return steps.as_allocations(
        anti_join(pairs, allocations, ALLOCATION.primary_key), rules
    )


_MAP_OFFICERS = Step(OFFICER_MAP, id_maps.map_officers, (OFFICER,), (EMPLOYEE,))
_MAP_CRIMES = Step(
    CRIME_MAP, id_maps.map_crimes, (REGISTER, LOCATION), (STATION, CRIME)
)

STRICT_STEPS = (
    replace(steps.AREAS, new_rows=one_area_per_id),
    replace(steps.CRIME_TYPES, new_rows=repairs.normalized_crime_types),
    replace(steps.STATIONS, new_rows=repairs.stations_by_city),
    Step(EMPLOYEE, mapped_employees, (OFFICER,), (OFFICER_MAP,), _MAP_OFFICERS),
    replace(steps.WITNESSES, new_rows=one_witness_per_person),
    Step(
        CRIME,
        mapped_crimes,
        steps.CRIMES.sources,
        (*steps.CRIMES.parents, CRIME_MAP),
        _MAP_CRIMES,
    ),
    Step(STATEMENT, statements_by_person, (REGISTER, REPORTER), (CRIME_MAP, WITNESS)),
    Step(ALLOCATION, mapped_allocations, (REGISTER,), (CRIME_MAP, OFFICER_MAP)),
)
