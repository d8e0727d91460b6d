"""Auxiliary star schema tables: a calendar, inferred members and an incrementally refreshed monthly summary."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cases import is_closed_case, filter_valid_cases
from blotter.functions.conditions import all_not_null
from blotter.functions.dates import date_parts, to_day, month_start
from blotter.operators.aggregates import count_by
from blotter.operators.joins import anti_join
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import INT, TEXT
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.star.tables import DIM_TIME

DIM_CALENDAR = TableSpec(
    "dim_calendar",
    {**DIM_TIME.columns, "full_date": "date", "reports": INT},
    primary_key=("time_key",),
)
MEMBERS = TableSpec(
    "dimension_members",
    {"dimension": TEXT, "member_id": INT, "member_name": TEXT, "inferred": "boolean"},
    primary_key=("dimension", "member_id"),
)
MONTHLY_CASES = TableSpec(
    "monthly_cases",
    {"month_start": "date", "station_id": INT, "cases": INT, "closed_cases": INT},
    partition_by="month_start",
)

PLACEHOLDER_NAME = "Unknown"


def build_calendar(crimes: DataFrame) -> DataFrame:
    """Return one row per day from the first report to the last, with keys starting at 1 and a ``reports`` count."""
    dated_crimes = crimes.filter(all_not_null("date_reported"))
    daily_counts = checkpoint_dataframe(
        count_by(dated_crimes, [to_day("date_reported").alias("full_date")], "reports")
    )
    date_range = daily_counts.agg(
        F.min("full_date").alias("first"), F.max("full_date").alias("last")
    )
    days = date_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("index"),
    )
    days = days.select(
        (F.col("index") + 1).alias("time_key"),
        F.date_add("first", "index").alias("full_date"),
    )
    calendar_df = days.join(daily_counts, "full_date", "left").fillna(0, ["reports"])
    return DIM_CALENDAR.conform(calendar_df.select("*", *date_parts("full_date")))


def get_named_members(dimension: str, master_df: DataFrame) -> DataFrame:
    """Return the lowest non-empty name per id from a master table whose first two columns are id and name."""
    id_column, name_column = master_df.columns[:2]
    valid_df = master_df.filter(all_not_null(id_column) & (F.col(name_column) != ""))
    members = valid_df.groupBy(F.col(id_column).alias("member_id")).agg(
        F.min(name_column).alias("member_name")
    )
    return members.select(F.lit(dimension).alias("dimension"), "*")


def missing_members(crimes: DataFrame, known_members: DataFrame) -> DataFrame:
    """Infer a member for each station and crime type referenced by a valid case but not in ``known_members``."""
    references = filter_valid_cases(crimes).select(
        "date_reported",
        F.col("station_id").alias("station"),
        F.col("crime_type_id").alias("crimetype"),
    )
    referenced_members = (
        references.unpivot(
            "date_reported", ["station", "crimetype"], "dimension", "member_id"
        )
        .filter(all_not_null("member_id"))
        .groupBy("dimension", "member_id")
        .agg(
            F.lit(PLACEHOLDER_NAME).alias("member_name"),
            F.count("*").alias("cases"),
            F.min("date_reported").alias("first_reported"),
        )
    )
    return anti_join(referenced_members, known_members, MEMBERS.primary_key)


def monthly_cases(crimes: DataFrame) -> DataFrame:
    """Count total and closed cases per report month and station."""
    return _aggregate_monthly_cases(_get_cases_with_month(crimes))


def is_changed_since(cutoff: datetime.date | None) -> Column:
    """Return a non-null boolean column that is true for cases reported or closed on or after ``cutoff``."""
    reported_since = to_day("date_reported") >= F.lit(cutoff)
    closed_since = is_closed_case() & (to_day("date_closed") >= F.lit(cutoff))
    return F.coalesce(reported_since | closed_since, F.lit(False))


def refresh_monthly_cases(
    warehouse: Warehouse, crimes: DataFrame, cutoff: datetime.date | None
) -> DataFrame:
    """Refresh a summary that was current as of ``cutoff`` and return it with changed months flagged ``rewritten``.

    A late closure affects the month in which the case was reported, so older partitions may be overwritten too.
    """
    cases = _get_cases_with_month(crimes)
    # Safe to collect: at most one row per calendar month, regardless of the number of cases.
    months = [
        month
        for (month,) in cases.filter(is_changed_since(cutoff))
        .select("month_start")
        .distinct()
        .collect()
    ]
    is_rewritten = F.col("month_start").isin(months)
    if months:
        pruned_cases = cases.filter(to_day("date_reported") >= min(months))
        warehouse.replace_partitions(
            MONTHLY_CASES, _aggregate_monthly_cases(pruned_cases.filter(is_rewritten))
        )
    return warehouse.read(MONTHLY_CASES).withColumn("rewritten", is_rewritten)


def _get_cases_with_month(crimes: DataFrame) -> DataFrame:
    return filter_valid_cases(crimes, "date_reported").withColumn(
        "month_start", month_start("date_reported")
    )


def _aggregate_monthly_cases(cases: DataFrame) -> DataFrame:
    return cases.groupBy("month_start", "station_id").agg(
        F.count("*").alias("cases"), F.count_if(is_closed_case()).alias("closed_cases")
    )
