"""Jobs for individual mart tables. Each reads master data from ``data_dir`` and writes to ``<out_dir>/mart``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.mart import dimensions, staging, tables
from blotter.operators.constraints import inspect_rows
from blotter.runtime import run_concurrently, job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.loading import load_or_leave_empty, replace_tables
from blotter.sources.police import CRIME, CRIME_TYPE, STATION
from blotter.sources.warehouse import Warehouse


@job
def validate_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage stations and reject rows with a missing id or name."""
    return _validate(spark, data_dir, out_dir, staging.STATION_FEED)


@job
def validate_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage crime statuses and classify each row as ``good``, ``bad`` or ``undecided``."""
    return _validate(spark, data_dir, out_dir, staging.STATUS_FEED)


@job
def validate_crime_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage crime types and reject rows with a missing id or description."""
    return _validate(spark, data_dir, out_dir, staging.CRIMETYPE_FEED)


@job
def repair_statuses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Accept statuses that are valid once trimmed and upper-cased, and quarantine all others."""
    df = staging.repaired_statuses(read_table(spark, data_dir, CRIME))
    is_invalid = F.col("verdict") == "bad"
    outputs = {
        tables.ACCEPTED_STATUS: df.filter(~is_invalid),
        tables.QUARANTINED_STATUS: df.filter(is_invalid),
    }
    replace_tables(Warehouse(spark, out_dir).mart, outputs)
    return df


@job
def mart_dim_station(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the station dimension. On a duplicate id or overlong name, log a warning and leave it empty."""
    mart = Warehouse(spark, out_dir).mart
    dim_df = dimensions.dim_station(read_table(spark, data_dir, STATION))
    load_or_leave_empty(mart, tables.DIM_STATION, dim_df)
    return mart.read(tables.DIM_STATION)


@job
def mart_dim_crimetype(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the crime type dimension. On a duplicate id or overlong description, log a warning and leave it empty."""
    mart = Warehouse(spark, out_dir).mart
    dim_df = dimensions.dim_crimetype(read_table(spark, data_dir, CRIME_TYPE))
    load_or_leave_empty(mart, tables.DIM_CRIMETYPE, dim_df)
    return mart.read(tables.DIM_CRIMETYPE)


@job
def mart_dim_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the status dimension and return it with each row's source ``crime_id``."""
    dim_df = dimensions.dim_status(read_table(spark, data_dir, CRIME))
    Warehouse(spark, out_dir).mart.replace(tables.DIM_STATUS, dim_df)
    return dim_df


@job
def mart_dim_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the time dimension from the distinct report timestamps, with surrogate keys starting at 1."""
    dim_df = dimensions.dim_time(read_table(spark, data_dir, CRIME))
    return Warehouse(spark, out_dir).mart.replace(tables.DIM_TIME, dim_df)


@job
def mart_sample_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fact table with sample rows based on the dimensions' expected row counts."""
    crimes, stations, crime_types = read_tables(
        spark, data_dir, CRIME, STATION, CRIME_TYPE
    )
    time_count, station_stats, type_stats = run_concurrently(
        spark,
        [
            dimensions.get_report_times(crimes).count,
            partial(inspect_rows, dimensions.dim_station(stations), tables.DIM_STATION),
            partial(
                inspect_rows,
                dimensions.dim_crimetype(crime_types),
                tables.DIM_CRIMETYPE,
            ),
        ],
    )
    fact_df = dimensions.generate_sample_facts(
        spark, time_count, station_stats.accepted_rows, type_stats.accepted_rows
    )
    return Warehouse(spark, out_dir).mart.replace(tables.FACT_CRIME, fact_df)


def _validate(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: staging.Feed
) -> DataFrame:
    """Write the feed's staging, good and bad tables, and return every staged row with its validation result."""
    source_df = read_table(spark, data_dir, feed.source)
    replace_tables(Warehouse(spark, out_dir).mart, feed.validation_tables(source_df))
    return feed.verdicts(source_df)
