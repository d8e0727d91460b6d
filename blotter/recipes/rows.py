"""Examples of filtering, joining, numbering and validating rows with ``blotter.operators``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.conditions import nulls_last, all_not_null
from blotter.integration import steps
from blotter.integration.rules import DEFAULT_RULES
from blotter.operators import aggregates, constraints, joins, ordering
from blotter.operators.validation import split_by_rules
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.police import (
    CRIME,
    CRIME_TYPE,
    LOCATION,
    OFFENCE,
    OFFICER,
    REGISTER,
    REPORTER,
    STATEMENT,
    STATION,
    STATUSES,
    WITNESS,
)


def reports_as_master_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``select``: map each report's crime and reporter ids to master ids."""
    return steps.select_reporter_links(read_table(spark, data_dir, REGISTER))


def labelled_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``withColumns``: add the initial statement labels to each crime-reporter pair."""
    return reports_as_master_ids(spark, data_dir).withColumns(
        DEFAULT_RULES.statement_labels
    )


def unattributed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """``all_not_null``: return reports with a null reporter or officer id."""
    return read_table(spark, data_dir, REGISTER).filter(
        ~all_not_null("reporter_id", "police_id")
    )


def crimes_with_other_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``isin``: return master crimes whose status is not in ``STATUSES``. Null statuses are excluded."""
    return read_table(spark, data_dir, CRIME).filter(
        ~F.col("crime_status").isin(*STATUSES)
    )


def reports_closed_immediately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``where``: return reports closed at or before their report time."""
    return read_table(spark, data_dir, REGISTER).filter(
        F.col("closed_date") <= F.col("reported_date")
    )


def reports_split_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``split_by_rules``: label reports by whether the id and date order rules pass, fail or evaluate to null."""
    rules = [all_not_null("crime_id"), F.col("closed_date") >= F.col("reported_date")]
    splits = split_by_rules(read_table(spark, data_dir, REGISTER), rules)._asdict()
    return aggregates.union_by_name(
        df.withColumn("part", F.lit(label)) for label, df in splits.items()
    )


def reports_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``inner_join``: join each report to every matching location row."""
    return joins.inner_join(
        *read_tables(spark, data_dir, REGISTER, LOCATION), "location_id"
    )


def reports_with_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``left_join``: join each report to its offences, keeping reports that have none."""
    return joins.left_join(*read_tables(spark, data_dir, REGISTER, OFFENCE), "crime_id")


def reports_with_known_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """``filter_by_foreign_keys``: return reports whose reporter and officer both exist in the source."""
    register, reporters, officers = read_tables(
        spark, data_dir, REGISTER, REPORTER, OFFICER
    )
    return joins.filter_by_foreign_keys(
        register, [(reporters, "reporter_id"), (officers, {"police_id": "officer_id"})]
    )


def reports_at_new_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``anti_join`` on one column: return reports whose timestamp matches no master crime."""
    return joins.anti_join(
        *read_tables(spark, data_dir, REGISTER, CRIME),
        {"reported_date": "date_reported"}
    )


def links_without_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """``anti_join`` on a composite key: return crime-reporter pairs with no matching statement."""
    statements = read_table(spark, data_dir, STATEMENT)
    return joins.anti_join(
        reports_as_master_ids(spark, data_dir), statements, STATEMENT.primary_key
    )


def offences_of_unknown_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """``anti_join`` on normalised text: return offences with no matching crime type."""
    offences, crime_types = read_tables(spark, data_dir, OFFENCE, CRIME_TYPE)
    return joins.anti_join(
        steps.select_offence_keys(offences),
        steps.select_crime_type_keys(crime_types),
        "match_key",
    )


def locations_with_unused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``anti_join_null_aware``: return locations whose offset id is not a station id, with ``NOT IN`` semantics."""
    locations, stations = read_tables(spark, data_dir, LOCATION, STATION)
    candidates = locations.withColumn("station_id", DEFAULT_RULES.station_id)
    return joins.anti_join_null_aware(candidates, stations, "station_id")


def offences_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lookup_or_default``: look up each offence's lowest matching crime type id, falling back to the default."""
    offences, crime_types = read_tables(spark, data_dir, OFFENCE, CRIME_TYPE)
    join_inputs = steps.select_offence_keys(offences), steps.select_crime_type_keys(
        crime_types
    )
    return joins.lookup_or_default(
        *join_inputs, "match_key", "crime_type_id", DEFAULT_RULES.default_crime_type
    )


def offence_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_values``: return the distinct non-null spellings of the offence types."""
    return aggregates.distinct_values(
        read_table(spark, data_dir, OFFENCE), "offence_type"
    )


def distinct_officer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``distinct``: deduplicate the register's officer-location pairs, treating nulls as equal."""
    return (
        read_table(spark, data_dir, REGISTER)
        .select("police_id", "location_id")
        .distinct()
    )


def first_report_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """``first_per_key``: return the earliest report for each location."""
    reports = read_table(spark, data_dir, REGISTER).select(
        "location_id", "reported_date", "crime_id"
    )
    return aggregates.first_per_key(
        reports, ["location_id"], [nulls_last("reported_date"), nulls_last("crime_id")]
    )


def witnesses_and_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``union_by_name``: union master witnesses and source reporters under the master witness schema."""
    witnesses, reporters = read_tables(spark, data_dir, WITNESS, REPORTER)
    return aggregates.union_by_name([witnesses, steps.as_witnesses(reporters)])


def numbered_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``add_row_numbers``: add a surrogate key to the offences, which have no primary key."""
    return ordering.add_row_numbers(
        read_table(spark, data_dir, OFFENCE), "offence_no", list(OFFENCE.columns)
    )


def reporter_sequence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``add_sequence_keys``: assign surrogate keys to reporter ids in steps of 10, leaving gaps for later inserts."""
    ids = aggregates.distinct_values(
        read_table(spark, data_dir, REPORTER), "reporter_id"
    )
    return ordering.add_sequence_keys(
        ids, "reporter_key", ["reporter_id"], start=10, step=10
    )


def register_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``check_primary_key``: find duplicate or null crime ids in the register."""
    return constraints.check_primary_key(
        read_table(spark, data_dir, REGISTER), ["crime_id"]
    )


def incomplete_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``check_not_null``: find reporters with a null in any column."""
    return constraints.check_not_null(
        read_table(spark, data_dir, REPORTER), list(REPORTER.columns)
    )


def offences_without_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``check_foreign_key``: find crime ids referenced by offences but missing from the register."""
    offences, register = read_tables(spark, data_dir, OFFENCE, REGISTER)
    return constraints.check_foreign_key(offences, "crime_id", register, "crime_id")


def reporter_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``check_types``: find reporters whose name or address exceeds a maximum column length."""
    constrained_spec = replace(REPORTER, widths={"reporter_name": 20, "address": 100})
    return constraints.check_types(
        read_table(spark, data_dir, REPORTER), constrained_spec
    )
