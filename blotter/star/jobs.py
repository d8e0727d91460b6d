"""Jobs for individual star schema tables. Each reads master data from ``data_dir`` and writes to ``<out_dir>/star``."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.aggregates import union_by_name
from blotter.operators.ordering import add_sequence_keys
from blotter.runtime import checkpoint_dataframe, job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.loading import load_checked
from blotter.sources.police import AREA, CRIME, CRIME_TYPE, REGISTER, STATION
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.star import bridge, increment, load, tables, upkeep


@job
def star_dim_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the time dimension: one row and surrogate key per distinct report time."""
    return _load_dimension(
        out_dir, tables.DIM_TIME, load.dim_time(read_table(spark, data_dir, CRIME))
    )


@job
def star_dim_station(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the station dimension: a surrogate key and region for each station with a name within the length limit."""
    df = load.dim_station(*read_tables(spark, data_dir, STATION, AREA))
    return _load_dimension(out_dir, tables.DIM_STATION, df)


@job
def star_dim_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the status dimension: one row and surrogate key per valid status in use."""
    return _load_dimension(
        out_dir, tables.DIM_STATUS, load.dim_status(read_table(spark, data_dir, CRIME))
    )


@job
def star_dim_crimetype(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the crime type dimension: one row per type with a description within the length limit."""
    df = load.dim_crimetype(read_table(spark, data_dir, CRIME_TYPE))
    return _load_dimension(out_dir, tables.DIM_CRIMETYPE, df)


@job
def star_fact_crime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, then the fact table, and return the facts with their natural keys."""
    return load.load_star(
        Warehouse(spark, out_dir).star, load.StarInputs.read(spark, data_dir)
    ).facts


@job
def star_fact_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the crime rows rejected from the fact table, with the rejection reason."""
    rejected = load.StarInputs.read(spark, data_dir).crime_admission().rejected
    return Warehouse(spark, out_dir).star.replace(tables.REJECTED_CRIME, rejected)


@job
def star_crime_type_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the star schema and a weighted bridge table linking each crime to all of its crime types."""
    star = Warehouse(spark, out_dir).star
    master = load.StarInputs.read(spark, data_dir)
    bridge_df = bridge.build_crime_type_bridge(
        master.crime_admission().candidates, load.load_star(star, master).facts
    )
    load_checked(star, tables.CRIME_TYPE_BRIDGE, checkpoint_dataframe(bridge_df))
    return star.read(tables.CRIME_TYPE_BRIDGE)


@job
def calendar_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a gap-free calendar dimension at daily grain, with the report count for each day."""
    calendar_df = upkeep.build_calendar(read_table(spark, data_dir, CRIME))
    return Warehouse(spark, out_dir).star.replace(upkeep.DIM_CALENDAR, calendar_df)


@job
def extend_time_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the register's new report times to the time dimension, first building it from master data if missing."""
    star = Warehouse(spark, out_dir).star
    if not star.exists(tables.DIM_TIME):
        star.replace(tables.DIM_TIME, load.dim_time(read_table(spark, data_dir, CRIME)))
    existing = star.read(tables.DIM_TIME)
    new_times = increment.build_new_time_rows(
        star, read_table(spark, data_dir, REGISTER), "reported_date"
    )
    appended = star.append(tables.DIM_TIME, new_times)
    return union_by_name(
        [
            existing.withColumn("is_new", F.lit(False)),
            appended.withColumn("is_new", F.lit(True)),
        ]
    )


@job
def infer_missing_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a dimension member for every station and crime type in use, and return the inferred members."""
    crimes, stations, crime_types = read_tables(
        spark, data_dir, CRIME, STATION, CRIME_TYPE
    )
    known_members = union_by_name(
        [
            upkeep.get_named_members("station", stations),
            upkeep.get_named_members("crimetype", crime_types),
        ]
    )
    inferred_members = checkpoint_dataframe(
        upkeep.missing_members(crimes, known_members)
    )
    members = [
        known_members.withColumn("inferred", F.lit(False)),
        inferred_members.withColumn("inferred", F.lit(True)),
    ]
    Warehouse(spark, out_dir).star.replace(upkeep.MEMBERS, union_by_name(members))
    return inferred_members


@job
def update_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Write case counts per month and station, overwriting only months that changed on or after the ``since`` date.

    Runs a full refresh if ``since`` is omitted or the summary table does not exist.
    """
    warehouse = Warehouse(spark, out_dir).star
    crimes = read_table(spark, data_dir, CRIME)
    if since and warehouse.exists(upkeep.MONTHLY_CASES):
        return upkeep.refresh_monthly_cases(
            warehouse, crimes, datetime.date.fromisoformat(since)
        )
    summary = warehouse.replace(upkeep.MONTHLY_CASES, upkeep.monthly_cases(crimes))
    return summary.withColumn("rewritten", F.lit(True))


@job
def number_crimes_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive numbers from 1 to all master crime rows, ordered by report time and id."""
    crimes = read_table(spark, data_dir, CRIME).select(
        "reported_crime_id", "date_reported"
    )
    order_by = [
        F.asc_nulls_last("date_reported"),
        F.asc_nulls_last("reported_crime_id"),
    ]
    return add_sequence_keys(crimes, "sequence_no", order_by)


def _load_dimension(out_dir: str | None, spec: TableSpec, df: DataFrame) -> DataFrame:
    star = Warehouse(df.sparkSession, out_dir).star
    if load.get_load_watermark(star) is not None:
        raise ValueError(
            f"the fact in {star.location} depends on the keys of {spec.name}; rebuild the whole star"
        )
    load_checked(star, spec, df)
    return star.read(spec)
