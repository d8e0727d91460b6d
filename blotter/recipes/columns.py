"""Examples of the column functions in ``blotter.functions``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import dates, keys, text
from blotter.functions.conditions import bucketize, null_unless, recode
from blotter.integration.rules import DEFAULT_RULES
from blotter.operators.aggregates import count_by
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.police import (
    CRIME,
    EMPLOYEE,
    LOCATION,
    OFFENCE,
    OFFICER,
    REGISTER,
    REPORTER,
)


def title_cased_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title_case``: title-case city names, treating spaces, hyphens and apostrophes as word boundaries."""
    return read_table(spark, data_dir, LOCATION).withColumn(
        "titled", text.title_case("city_name")
    )


def upper_cased_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``upper_case``: count master crimes by case-insensitive status."""
    status = text.upper_case("crime_status").alias("status")
    return count_by(read_table(spark, data_dir, CRIME), [status], "crimes")


def trimmed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trim_to_null``: trim reporter addresses and convert blanks to null, matching the master format."""
    return read_table(spark, data_dir, REPORTER).withColumn(
        "address", text.trim_to_null("address")
    )


def officer_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``concat_text``: format each officer's name as "last, first", even if either part is null."""
    entry = text.concat_text("last_name", F.lit(", "), "first_name")
    return read_table(spark, data_dir, OFFICER).select(
        "officer_id", entry.alias("entry")
    )


def cleaned_reporter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clean_name``: return each reporter's raw name alongside its cleaned master format."""
    names = read_table(spark, data_dir, REPORTER).drop("address")
    return names.withColumn("cleaned", text.clean_name("reporter_name"))


def offence_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``match_key``: add the normalised join key used to match offences to crime types."""
    return read_table(spark, data_dir, OFFENCE).withColumn(
        "match_key", text.match_key("offence_type")
    )


def officer_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``full_name``: build the full name used to match officers to employees."""
    name = text.full_name("first_name", "middle_name", "last_name")
    return read_table(spark, data_dir, OFFICER).select(
        "officer_id", name.alias("full_name")
    )


def officer_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucketize``: map each officer's rank to a master grade."""
    grade = bucketize(
        "officer_rank", DEFAULT_RULES.grade_bands, DEFAULT_RULES.default_grade
    ).cast("long")
    return read_table(spark, data_dir, OFFICER).select(
        "officer_id", "officer_rank", grade.alias("grade")
    )


def recoded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``recode``: map register statuses to master statuses, defaulting to ``OTHER``, and count the reports."""
    status = recode(
        text.match_key("crime_status"), {"OPEN": "OPEN", "CLOSED": "CLOSED"}, "OTHER"
    )
    return count_by(
        read_table(spark, data_dir, REGISTER),
        ["crime_status", status.alias("recoded")],
        "reports",
    )


def plausible_closing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``null_unless``: set each closing date to null unless it is on or after the report date."""
    valid_closed_date = null_unless(
        "closed_date", F.col("closed_date") >= F.col("reported_date")
    )
    return read_table(spark, data_dir, REGISTER).select(
        "crime_id", valid_closed_date.alias("closed_date")
    )


def last_known_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``coalesce``: return each report's closing date, falling back to its report date."""
    last_known_date = F.coalesce("closed_date", "reported_date")
    return read_table(spark, data_dir, REGISTER).select(
        "crime_id", last_known_date.alias("last_known")
    )


def report_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``date_parts``: extract the year, month, day and quarter from each report date."""
    return read_table(spark, data_dir, REGISTER).select(
        "crime_id", *dates.date_parts("reported_date")
    )


def reports_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``extract_quarter``: count reports by calendar quarter."""
    quarter = dates.extract_quarter("reported_date").alias("quarter")
    return count_by(read_table(spark, data_dir, REGISTER), [quarter], "reports")


def work_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``add_days``: compute each report's default work end date, used if it is never closed."""
    deadline = dates.add_days("reported_date", DEFAULT_RULES.default_work_days)
    return read_table(spark, data_dir, REGISTER).select(
        "crime_id", deadline.alias("deadline")
    )


def offset_crime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``offset_key``: map each source crime id to its master id."""
    master_id = keys.offset_key("crime_id", DEFAULT_RULES.crime_offset)
    return read_table(spark, data_dir, REGISTER).select(
        "crime_id", master_id.alias("master_id")
    )


def crime_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``modulo``: compute the mod-97 check digits for each crime id."""
    check_digits = keys.modulo("crime_id", 97)
    return read_table(spark, data_dir, REGISTER).select(
        "crime_id", check_digits.alias("check_digits")
    )


def round_robin_desk_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``round_robin_key``: assign reports to desks round-robin by crime id, with one desk per employee."""
    register, employees = read_tables(spark, data_dir, REGISTER, EMPLOYEE)
    desk_count = employees.agg(F.count("*")).scalar()
    return register.select(
        "crime_id", keys.round_robin_key("crime_id", desk_count).alias("desk")
    )
