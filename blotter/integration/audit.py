"""Dry-run audits that find the records the standard merge would drop or link incorrectly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import case_when, null_unless, all_not_null
from blotter.functions.keys import offset_key
from blotter.functions.text import clean_name, concat_text, spaceless_key
from blotter.integration.rules import DEFAULT_RULES, MergeRules
from blotter.operators.aggregates import union_by_name, count_by
from blotter.operators.joins import flag_matches, lookup
from blotter.sources import police
from blotter.sources.spec import TableSpec

ALREADY_LOADED = "already_loaded"
HIDDEN_BY_TIME = "hidden_by_time"
UNKNOWN_LOCATION = "unknown_location"
LOADED = "loaded"


def with_outcome(
    register: DataFrame,
    locations: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Add each register row's crime merge ``outcome`` and its count of matching locations, ``location_rows``."""
    join_keys = {"master_id": "reported_crime_id", "reported_date": "date_reported"}
    reports = flag_matches(
        register.withColumn("master_id", rules.crime_id),
        crimes,
        join_keys,
        "crime_known",
    )
    reports = flag_matches(
        reports, crimes, {"reported_date": "date_reported"}, "time_taken"
    )
    reports = lookup(
        reports, count_by(locations, ["location_id"], "location_rows"), "location_id"
    )
    outcome = case_when(
        [
            (F.col("crime_known"), ALREADY_LOADED),
            (F.col("time_taken"), HIDDEN_BY_TIME),
            (F.col("location_rows").isNull(), UNKNOWN_LOCATION),
        ],
        LOADED,
    )
    return reports.select(*register.columns, "location_rows", outcome.alias("outcome"))


def load_outcomes(
    register: DataFrame,
    locations: DataFrame,
    offences: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each register row's outcome and how many master rows it would produce, without materialising them."""
    reports = with_outcome(register, locations, crimes, rules)
    reports = lookup(
        reports, count_by(offences, ["crime_id"], "offence_rows"), "crime_id"
    )
    fan_out = F.col("location_rows") * F.coalesce("offence_rows", F.lit(1))
    rows_written = F.when(F.col("outcome") == LOADED, fan_out).otherwise(0)
    return reports.select(
        "crime_id",
        "reported_date",
        "location_id",
        "outcome",
        rows_written.alias("rows_written"),
    )


def statement_outcomes(
    register: DataFrame,
    crimes: DataFrame,
    witnesses: DataFrame,
    statements: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the outcome of creating each report's initial statement, given the merged crimes and witnesses."""
    links = register.select(
        "crime_id",
        "reporter_id",
        rules.crime_id.alias("s_reported_crime_id"),
        rules.witness_id.alias("d_witness_id"),
    )
    return _link_outcomes(
        links,
        crimes,
        witnesses,
        {"d_witness_id": "witness_id"},
        statements,
        "witness_not_in_master",
    )


def allocation_outcomes(
    register: DataFrame,
    crimes: DataFrame,
    employees: DataFrame,
    allocations: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the outcome of allocating each report to its officer, given the merged crimes and employees."""
    links = register.select(
        "crime_id",
        "police_id",
        rules.crime_id.alias("s_reported_crime_id"),
        rules.allocated_emp_id.alias("d_emp_id"),
    )
    return _link_outcomes(
        links,
        crimes,
        employees,
        {"d_emp_id": "emp_id"},
        allocations,
        "employee_not_in_master",
    )


def find_id_collisions(
    tables: Mapping[TableSpec, DataFrame], rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Find source ids whose offset id is used by master rows, none of which matches a source row with that id.

    Crimes are matched on report time; all other entities on name, ignoring case and spaces.
    """

    def select_values(spec: TableSpec, *columns: str) -> DataFrame:
        is_text = spec.columns[columns[0]] == police.TEXT
        value = spaceless_key(concat_text(*columns)) if is_text else columns[0]
        return tables[spec].select(tables[spec].columns[0], value).toDF("id", "value")

    sources = {
        "crime": (select_values(police.REGISTER, "reported_date"), rules.crime_offset),
        "station": (select_values(police.LOCATION, "city_name"), rules.station_offset),
        "officer": (
            select_values(police.OFFICER, "first_name", "middle_name", "last_name"),
            rules.officer_offset,
        ),
        "witness": (
            select_values(police.REPORTER, "reporter_name"),
            rules.witness_offset,
        ),
    }
    masters = {
        "crime": select_values(police.CRIME, "date_reported"),
        "station": select_values(police.STATION, "station_name"),
        "officer": select_values(police.EMPLOYEE, "emp_name"),
        "witness": select_values(police.WITNESS, "witness_name"),
    }
    return union_by_name(
        _find_collisions(source, offset, masters[entity]).select(
            F.lit(entity).alias("entity"), "*"
        )
        for entity, (source, offset) in sources.items()
    )


def find_ambiguous_cities(
    locations: DataFrame,
    stations: DataFrame,
    register: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Find cities that match multiple merged ``stations`` and count the reports redirected to another station."""
    duplicate_names = (
        stations.groupBy(F.col("station_name").alias("city"))
        .agg(
            F.count_distinct("station_id").alias("candidate_stations"),
            F.min("station_id").alias("chosen_station_id"),
        )
        .filter(F.col("candidate_stations") > 1)
    )
    cities = locations.filter(all_not_null("location_id")).select(
        "location_id", clean_name("city_name").alias("city")
    )
    cities = lookup(cities.distinct(), duplicate_names, "city").filter(
        all_not_null("chosen_station_id")
    )
    cities = lookup(
        cities, count_by(register, ["location_id"], "reports"), "location_id"
    )
    redirected_count = null_unless(
        "reports", rules.station_id != F.col("chosen_station_id")
    )
    return (
        cities.groupBy("city", "candidate_stations", "chosen_station_id")
        .agg(
            F.count("*").alias("locations"),
            F.sum("reports").alias("register_rows"),
            F.sum(redirected_count).alias("redirected_rows"),
        )
        .fillna(0, ["register_rows", "redirected_rows"])
    )


def _link_outcomes(
    links: DataFrame,
    crimes: DataFrame,
    people: DataFrame,
    person_keys: Mapping[str, str],
    existing_links: DataFrame,
    missing_outcome: str,
) -> DataFrame:
    """Replace each link's two master ids with its ``outcome``, using ``missing_outcome`` if the person is not found."""
    link_keys = ["s_reported_crime_id", *person_keys]
    flagged = flag_matches(
        links, crimes, {"s_reported_crime_id": "reported_crime_id"}, "has_crime"
    )
    flagged = flag_matches(flagged, people, person_keys, "has_person")
    flagged = flag_matches(flagged, existing_links, link_keys, "has_link")
    outcome = case_when(
        [
            (~all_not_null(*link_keys), "missing_id"),
            (~F.col("has_crime"), "crime_not_in_master"),
            (~F.col("has_person"), missing_outcome),
            (F.col("has_link"), "already_linked"),
        ],
        "linked",
    )
    return flagged.select(*links.drop(*link_keys).columns, outcome.alias("outcome"))


def _find_collisions(source: DataFrame, offset: int, master: DataFrame) -> DataFrame:
    """Find id collisions by aggregating the union of both sides' (id, value) rows, avoiding a many-to-many join."""
    offset_source = source.withColumns(
        {"id": offset_key("id", offset), "source_rows": F.lit(1)}
    )
    count_columns = ("source_rows", "master_rows")
    sum_exprs = [F.sum(column).alias(column) for column in count_columns]
    return (
        union_by_name([offset_source, master.withColumn("master_rows", F.lit(1))])
        .filter(all_not_null("id"))
        .groupBy("id", "value")
        .agg(*sum_exprs)
        .groupBy("id")
        .agg(
            *sum_exprs, F.bool_or(all_not_null("value", *count_columns)).alias("agrees")
        )
        .filter(all_not_null(*count_columns) & ~F.col("agrees"))
        .select(
            (F.col("id") - offset).alias("source_id"),
            F.col("id").alias("master_id"),
            *count_columns
        )
    )
