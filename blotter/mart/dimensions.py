"""Builders for the mart's four dimensions and its sample fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import date_parts
from blotter.functions.keys import modulo, round_robin_key
from blotter.mart.staging import CRIMETYPE_FEED, STATION_FEED, STATUS_FEED
from blotter.mart.tables import DIM_TIME
from blotter.operators.aggregates import distinct_values
from blotter.operators.ordering import add_row_numbers, add_sequence_keys
from blotter.sources.police import CLOSED, OPEN

# The sample fact table's row count, and the first crime type id in the master data.
SAMPLE_ROWS = 15
FIRST_CRIME_TYPE_ID = 101


def dim_station(stations: DataFrame) -> DataFrame:
    """Build the station dimension with one row per valid source row, keeping the natural key."""
    return STATION_FEED.cleaned(stations).withColumnRenamed("fk1_area_id", "fk_area_id")


def dim_crimetype(crime_types: DataFrame) -> DataFrame:
    """Build the crime type dimension with one row per valid source row, keeping the natural key."""
    return CRIMETYPE_FEED.cleaned(crime_types)


def dim_status(crimes: DataFrame, in_crime_order: bool = False) -> DataFrame:
    """Build the status dimension with one numbered row per valid crime row, keeping ``crime_id`` for lineage.

    Sorting is opt-in because the table is as large as the crime table and nothing references its surrogate keys.
    """
    order_by = ["crime_id", "status_desc"] if in_crime_order else []
    return add_row_numbers(
        STATUS_FEED.cleaned(crimes).select("status_desc", "crime_id"),
        "status_id",
        order_by,
    )


def get_report_times(crimes: DataFrame) -> DataFrame:
    """Return the distinct report timestamps of all crimes, including those that fail validation."""
    return distinct_values(crimes, "date_reported")


def dim_time(crimes: DataFrame) -> DataFrame:
    """Build one row per report timestamp with its date parts. Keys are chronological, so a key range is a period."""
    keyed_df = add_sequence_keys(
        get_report_times(crimes), "time_key", ["date_reported"]
    )
    return keyed_df.select("*", *date_parts("date_reported")).toDF(*DIM_TIME.columns)


def generate_sample_facts(
    spark: SparkSession,
    times: int,
    stations: int,
    crime_types: int,
    num_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Generate ``num_rows`` sample facts, assigning foreign keys round-robin over dimensions of the given sizes.

    Keys are derived from the sizes alone, so they may be orphaned if a dimension's ids have gaps.
    """
    return spark.range(1, num_rows + 1).select(
        F.col("id").alias("reported_crime_id"),
        round_robin_key("id", times).alias("time_key"),
        round_robin_key("id", stations).alias("fk_station_id"),
        round_robin_key("id", crime_types, FIRST_CRIME_TYPE_ID).alias(
            "fk_crime_type_id"
        ),
        F.when(modulo("id", 2) == 0, OPEN).otherwise(CLOSED).alias("fk_status"),
        F.lit(1).cast("long").alias("number_of_cases"),
    )
