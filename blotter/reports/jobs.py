"""Entry points for the reports. ``data_dir`` holds extracts or a merged master; no tables are written."""

from pyspark.sql import DataFrame, SparkSession

from blotter.reports import officers, patterns, progress, volumes
from blotter.runtime import job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.police import (
    ALLOCATION,
    CRIME,
    CRIME_TYPE,
    EMPLOYEE,
    OFFENCE,
    REGISTER,
    STATEMENT,
)
from blotter.star.load import StarInputs, build_station_members


@job
def star_cases_by_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the star schema's case facts by region, year and quarter, with subtotals and a grand total."""
    master = StarInputs.read(spark, data_dir)
    stations = build_station_members(master.stations, master.areas)
    return volumes.rollup_cases_by_region_quarter(
        master.crime_admission().admitted, stations
    )


@job
def cases_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube case counts by type, status and year; ``summed_over`` is the grouping id (type=4, status=2, year=1)."""
    return volumes.build_case_cube(read_table(spark, data_dir, CRIME))


@job
def top_crime_types_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most frequent crime types per station and year."""
    return volumes.get_top_crime_types(*read_tables(spark, data_dir, CRIME, CRIME_TYPE))


@job
def monthly_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trends per crime type: year to date, trailing twelve months and year on year."""
    return volumes.compute_monthly_trend(read_table(spark, data_dir, CRIME))


@job
def open_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's backlog at every month end."""
    return volumes.compute_monthly_backlog(read_table(spark, data_dir, CRIME))


@job
def station_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a station's case count exceeds three times its daily mean over the preceding four weeks."""
    return volumes.detect_daily_spikes(read_table(spark, data_dir, CRIME))


@job
def station_closure_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stations by year on closure rate and on the median and 90th percentile of days to close."""
    return progress.closure_performance(read_table(spark, data_dir, CRIME))


@job
def open_case_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's open cases by age bucket, and those with no assigned officer."""
    return progress.open_case_ages(*read_tables(spark, data_dir, CRIME, ALLOCATION))


@job
def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each crime's witnesses and officers, and the hours until work on it began."""
    return progress.case_summaries(
        *read_tables(spark, data_dir, CRIME, STATEMENT, ALLOCATION)
    )


@job
def officer_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crimes assigned to each employee, and rank employees by open crimes within their grade."""
    return officers.caseloads(
        *read_tables(spark, data_dir, EMPLOYEE, ALLOCATION, CRIME)
    )


@job
def officer_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each officer's peak number of concurrent allocations and total busy time."""
    return officers.peak_concurrency(read_table(spark, data_dir, ALLOCATION))


@job
def offence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of offences that co-occur in multiple crimes."""
    return patterns.offence_associations(read_table(spark, data_dir, OFFENCE))


@job
def repeat_location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of three or more crimes at one location with at most a week between consecutive crimes."""
    return patterns.location_series(read_table(spark, data_dir, REGISTER))
