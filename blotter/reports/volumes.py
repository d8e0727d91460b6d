"""Case volume reports by location, crime type and period.

Cases are always aggregated first, so windows process one row per day, month or type regardless of station volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.cases import has_duration, is_closed_case, filter_valid_cases
from blotter.functions.conditions import null_unless, all_not_null, recode
from blotter.functions.dates import (
    to_day,
    month_from_number,
    month_number,
    extract_quarter,
    extract_year,
)
from blotter.functions.text import trim_to_null
from blotter.operators.aggregates import count_by, subtotals
from blotter.operators.joins import lookup, lookup_or_default
from blotter.runtime import checkpoint_dataframe

# Level name for each ``summed_over`` grouping bitmask in a rollup over (region, year, quarter).
ROLLUP_LEVELS = {0b000: "quarter", 0b001: "year", 0b011: "region", 0b111: "total"}


def rollup_cases_by_region_quarter(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up the crimes accepted into the star schema by quarter, year and station ``region``."""
    period_cols = [
        extract_year("date_reported").alias("year"),
        extract_quarter("date_reported").alias("quarter"),
    ]
    station_counts = facts.groupBy(
        F.col("fk2_station_id").alias("station_id"), *period_cols
    ).agg(
        F.count("*").alias("cases"),
        F.count_if(~is_closed_case()).alias("open_cases"),
        F.count_if(is_closed_case()).alias("closed_cases"),
    )
    with_region = lookup(
        station_counts, stations.select("station_id", "region"), "station_id"
    ).drop("station_id")
    totals = subtotals(with_region, ["region", "year", "quarter"])
    return totals.select(recode("summed_over", ROLLUP_LEVELS).alias("level"), "*").drop(
        "summed_over"
    )


def build_case_cube(crimes: DataFrame) -> DataFrame:
    """Count cases for every combination of crime type, status and year, including all subtotals."""
    dimensions = [
        "crime_type_id",
        F.col("crime_status").alias("status"),
        extract_year("date_reported").alias("year"),
    ]
    counts = count_by(filter_valid_cases(crimes), dimensions, "cases")
    return subtotals(counts, ["crime_type_id", "status", "year"], cube=True)


def get_top_crime_types(
    crimes: DataFrame, crime_types: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` crime types per station and year with their share of cases, breaking ties by lowest id."""
    cases = filter_valid_cases(crimes, "station_id", "crime_type_id", "date_reported")
    group_keys = ["station_id", "year"]
    counts = count_by(
        cases.withColumn("year", extract_year("date_reported")),
        [*group_keys, "crime_type_id"],
        "cases",
    )
    # Spark also applies the rank limit map-side, so the window never buffers all of a station's crime types.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("cases"), "crime_type_id")
    )
    top_types = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = counts.groupBy(*group_keys).agg(F.sum("cases").alias("total"))
    # A null-safe join adds no null filters, so both sides reuse one scan and one shuffle of the counts.
    top_types = lookup(top_types, totals, group_keys, null_safe=True)
    descriptions = crime_types.withColumn(
        "crime_type_desc", trim_to_null("crime_type_desc")
    )
    return lookup_or_default(
        top_types, descriptions, "crime_type_id", "crime_type_desc"
    ).select(
        *group_keys,
        F.col("place").cast("long"),
        "crime_type_id",
        "crime_type_desc",
        "cases",
        (F.col("cases") / F.col("total")).alias("share"),
    )


def compute_monthly_trend(crimes: DataFrame) -> DataFrame:
    """Count cases per crime type for every month in the data range, with running totals and year-on-year ratios."""
    cases = filter_valid_cases(crimes, "crime_type_id", "date_reported")
    counts = checkpoint_dataframe(
        count_by(
            cases,
            ["crime_type_id", month_number("date_reported").alias("month")],
            "cases",
        )
    )
    first_month, last_month = (
        counts.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    start_months = (
        counts.select("crime_type_id").distinct().withColumn("first", first_month)
    )
    monthly_counts = _fill_missing_months(
        counts, start_months, "crime_type_id", last_month
    )

    month_window = Window.partitionBy("crime_type_id").orderBy("month")
    ytd_window = Window.partitionBy("crime_type_id", F.year("month_start")).orderBy(
        "month"
    )
    prior_year_cases = F.lag("cases", 12).over(month_window)
    return monthly_counts.select(
        "crime_type_id",
        "month_start",
        "cases",
        F.sum("cases").over(ytd_window).alias("year_to_date"),
        F.sum("cases").over(month_window.rowsBetween(-11, 0)).alias("trailing_12"),
        prior_year_cases.alias("cases_year_before"),
        F.try_divide("cases", prior_year_cases).alias("year_on_year"),
    )


def compute_monthly_backlog(crimes: DataFrame) -> DataFrame:
    """Compute each station's opened and closed counts and month-end backlog for every month since its first case."""
    cases = filter_valid_cases(crimes, "station_id", "date_reported").filter(
        ~is_closed_case() | has_duration()
    )
    events = cases.select(
        "station_id",
        month_number("date_reported").alias("opened"),
        null_unless(month_number("date_closed"), is_closed_case()).alias("closed"),
    ).unpivot("station_id", ["opened", "closed"], "event", "month")
    counts = checkpoint_dataframe(
        events.filter(all_not_null("month"))
        .groupBy("station_id", "month")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
    )
    last_opened_month = counts.filter(F.col("opened") > 0).agg(F.max("month")).scalar()
    start_months = counts.groupBy("station_id").agg(F.min("month").alias("first"))
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("station_id").orderBy("month")
    )
    monthly_counts = _fill_missing_months(
        counts, start_months, "station_id", last_opened_month
    )
    return monthly_counts.select(
        "station_id", "month_start", "opened", "closed", backlog.alias("backlog")
    )


def detect_daily_spikes(
    crimes: DataFrame, lookback_days: int = 28, factor: int = 3, min_cases: int = 2
) -> DataFrame:
    """Find days when a station's case count exceeds ``factor`` times its daily mean over the prior ``lookback_days``.

    The first ``lookback_days`` of the dataset have an incomplete lookback window and are never flagged.
    """
    cases = filter_valid_cases(crimes, "station_id", "date_reported")
    daily_counts = checkpoint_dataframe(
        count_by(
            cases, ["station_id", to_day("date_reported").alias("report_day")], "cases"
        )
    )
    first_day = daily_counts.agg(F.min("report_day")).scalar()
    window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("report_day"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.withColumn(
        "prior_cases", F.coalesce(F.sum("cases").over(window), F.lit(0))
    ).filter(
        (F.col("cases") >= min_cases)
        & (lookback_days * F.col("cases") > factor * F.col("prior_cases"))
        & (F.datediff("report_day", first_day) >= lookback_days)
    )


def _fill_missing_months(
    counts: DataFrame, start_months: DataFrame, key: str, last_month: Column
) -> DataFrame:
    """Return one row per key and month from the key's ``first`` month to ``last_month``, zero-filling gaps."""
    spine = start_months.withColumn("last", last_month).select(
        key, F.explode(F.sequence("first", "last")).alias("month")
    )
    filled = spine.join(counts, [key, "month"], "left").fillna(0)
    return filled.withColumn("month_start", month_from_number("month"))
