"""Case progress reports: wait times, time to closure and open case aging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cases import has_duration, is_closed_case, filter_valid_cases
from blotter.functions.conditions import all_not_null
from blotter.functions.dates import (
    MICROS_PER_HOUR,
    to_day,
    days_between,
    micros_between,
    extract_year,
)
from blotter.operators.joins import flag_matches, lookup
from blotter.operators.quantiles import exact_quantiles


def closure_performance(crimes: DataFrame) -> DataFrame:
    """Compute the closure rate and exact quantiles of days to closure per station and report year."""
    group_keys = ["station_id", "year"]
    cases = filter_valid_cases(crimes, "station_id", "date_reported").withColumn(
        "year", extract_year("date_reported")
    )
    counts = cases.groupBy(*group_keys).agg(
        F.count("*").alias("cases"),
        F.count_if(is_closed_case()).alias("closed_cases"),
        (F.count_if(is_closed_case()) / F.count("*")).alias("closure_rate"),
        F.count_if(has_duration()).alias("timed_cases"),
    )
    durations = cases.filter(has_duration()).withColumn(
        "days", days_between("date_reported", "date_closed")
    )
    quantiles = exact_quantiles(
        durations, group_keys, "days", {"median_days": 0.5, "p90_days": 0.9}
    )
    return lookup(counts, quantiles, group_keys)


def open_case_ages(crimes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Count each station's open cases by age bucket, along with those that have no allocated officer.

    Age is measured in days as of the latest report date.
    """
    as_of_date = crimes.agg(to_day(F.max("date_reported"))).scalar()
    open_cases = filter_valid_cases(crimes).filter(~is_closed_case())
    cases_with_age = open_cases.withColumn(
        "age", F.datediff(as_of_date, to_day("date_reported"))
    )
    officer_allocations = allocations.filter(all_not_null("d_emp_id"))
    age = F.col("age")
    return (
        flag_matches(
            cases_with_age,
            officer_allocations,
            {"reported_crime_id": "s_reported_crime_id"},
            "allocated",
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("open_cases"),
            F.count_if(age <= 30).alias("age_0_30"),
            F.count_if(age.between(31, 90)).alias("age_31_90"),
            F.count_if(age.between(91, 365)).alias("age_91_365"),
            F.count_if(age > 365).alias("age_over_365"),
            F.count_if(age.isNull()).alias("undated"),
            F.count_if(~F.col("allocated")).alias("unallocated"),
        )
    )


def case_summaries(
    crimes: DataFrame, statements: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Return one row per crime id with statement, witness and officer counts and the hours until work started.

    Each table is pre-aggregated by crime id, so the joins need no additional shuffle.
    """
    crime_id = F.col("s_reported_crime_id").alias("reported_crime_id")
    report_dates = (
        crimes.filter(all_not_null("reported_crime_id"))
        .groupBy("reported_crime_id")
        .agg(F.min("date_reported").alias("date_reported"))
    )
    statement_stats = statements.groupBy(crime_id).agg(
        F.count("*").alias("statements"),
        F.count_distinct("d_witness_id").alias("witnesses"),
    )
    allocation_stats = allocations.groupBy(crime_id).agg(
        F.count_distinct("d_emp_id").alias("officers"),
        F.min("work_start_date").alias("first_work_start"),
    )
    return (
        report_dates.join(statement_stats, "reported_crime_id", "left")
        .join(allocation_stats, "reported_crime_id", "left")
        .fillna(0, ["statements", "witnesses", "officers"])
        .withColumn(
            "wait_hours",
            micros_between("date_reported", "first_work_start") / MICROS_PER_HOUR,
        )
    )
