"""Entry points for the approximate aggregation jobs. ``data_dir`` contains the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.estimates import sketches
from blotter.functions.text import match_key
from blotter.operators.aggregates import union_by_name
from blotter.runtime import job
from blotter.sources.inputs import read_table, read_tables
from blotter.sources.police import CRIME, REGISTER, REPORTER, WITNESS


@job
def approx_distinct_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crime reporters per location and year, and in total."""
    return sketches.estimate_distinct_reporters(read_table(spark, data_dir, REGISTER))


@job
def approx_closing_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days to close for each crime type."""
    return sketches.estimate_closing_time_quantiles(read_table(spark, data_dir, CRIME))


@job
def approx_dominant_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations, reporters and officers in 1% or more of register rows, such as placeholder ids."""
    register = read_table(spark, data_dir, REGISTER)
    return sketches.estimate_frequent_values(
        register, ["location_id", "reporter_id", "police_id"]
    )


@job
def approx_merge_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of the source's report times and people already exist in the master."""
    register, crimes, reporters, witnesses = read_tables(
        spark, data_dir, REGISTER, CRIME, REPORTER, WITNESS
    )

    def select_person_keys(
        people: DataFrame, name_column: str, address_column: str
    ) -> DataFrame:
        return people.select(
            match_key(name_column).alias("name"),
            match_key(address_column).alias("address"),
        )

    keys_by_entity = {
        "crime": (register.select("reported_date"), crimes.select("date_reported")),
        "witness": (
            select_person_keys(reporters, "reporter_name", "address"),
            select_person_keys(witnesses, "witness_name", "witness_address"),
        ),
    }
    return union_by_name(
        sketches.estimate_key_overlap(source, master).select(
            F.lit(entity).alias("entity"), "*"
        )
        for entity, (source, master) in keys_by_entity.items()
    )
