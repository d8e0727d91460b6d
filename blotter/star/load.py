"""Build the dimension and fact tables from validated master rows and load them with constraint checks."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import trim_to_null
from blotter.mart import dimensions as mart_dimensions
from blotter.mart.staging import STATUS_FEED
from blotter.operators.admission import Admission
from blotter.operators.constraints import ViolationCounts
from blotter.operators.joins import lookup, lookup_or_default
from blotter.operators.ordering import add_sequence_keys
from blotter.runtime import checkpoint_dataframe, run_concurrently
from blotter.sources.inputs import read_tables, list_stored_loads
from blotter.sources.loading import build_tables, load_checked
from blotter.sources.police import AREA, CRIME, CRIME_TYPE, STATION
from blotter.sources.spec import TableSpec
from blotter.sources.warehouse import Warehouse
from blotter.star import tables
from blotter.star.admission import (
    validate_crime_types,
    validate_crimes,
    validate_stations,
    star_station_name,
)

_TAG_PREFIX = "crimes.through."


@dataclass(frozen=True)
class StarInputs:
    """The star schema's four master source tables, and the number of the latest load included in ``crimes``."""

    crimes: DataFrame
    stations: DataFrame
    crime_types: DataFrame
    areas: DataFrame
    last_load: int = 0

    @classmethod
    def read(cls, spark: SparkSession, master_dir: str) -> "StarInputs":
        last_load = max(
            (load.number for load in list_stored_loads(spark, master_dir, CRIME)),
            default=0,
        )
        return cls(
            *read_tables(spark, master_dir, CRIME, STATION, CRIME_TYPE, AREA), last_load
        )

    @property
    def tag(self) -> str:
        """The tag for loads written from these inputs, which records the watermark in the star schema itself."""
        return f"{_TAG_PREFIX}{self.last_load}"

    def crime_admission(self) -> Admission:
        return validate_crimes(self.crimes, self.stations, self.crime_types)


class LoadedStar(NamedTuple):
    """The loaded facts with their natural keys, and the constraint violation counts for each table."""

    facts: DataFrame
    findings: dict[TableSpec, ViolationCounts]


def build_station_members(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per valid station, with its lowest area name within the length limit as ``region``."""
    regions = areas.filter(F.length("area_name").between(1, tables.TEXT_WIDTH))
    valid_stations = validate_stations(stations).admitted
    return lookup_or_default(
        valid_stations, regions, {"fk1_area_id": "area_id"}, "area_name"
    ).select(
        "station_id",
        star_station_name().alias("station_name"),
        F.col("area_name").alias("region"),
    )


def dim_station(stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the station dimension, assigning surrogate keys in ``station_id`` order."""
    return add_sequence_keys(
        build_station_members(stations, areas), "station_key", ["station_id"]
    )


def dim_crimetype(crime_types: DataFrame) -> DataFrame:
    """Build the crime type dimension with one row per valid type, using the master id as the key."""
    return validate_crime_types(crime_types).admitted.select(
        F.col("crime_type_id").alias("crime_type_key"),
        trim_to_null("crime_type_desc").alias("crime_type_name"),
    )


def build_status_members(crimes: DataFrame) -> DataFrame:
    """Return the distinct valid statuses in ``crimes``."""
    return (
        STATUS_FEED.split(crimes)
        .good.select(F.col("crime_status").alias("status_name"))
        .distinct()
    )


def dim_status(crimes: DataFrame) -> DataFrame:
    """Build the status dimension, assigning surrogate keys in alphabetical order."""
    return add_sequence_keys(
        build_status_members(crimes), "status_key", ["status_name"]
    )


def dim_time(crimes: DataFrame) -> DataFrame:
    """Build the mart's time dimension with the star schema's column names, so both layers share the same keys."""
    return mart_dimensions.dim_time(crimes).toDF(*tables.DIM_TIME.columns)


def fact_crime(
    valid_crimes: DataFrame, times: DataFrame, stations: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Look up each valid crime's surrogate keys and return the fact columns followed by the natural keys."""
    facts = valid_crimes.select(
        F.col("reported_crime_id").alias("crime_id"),
        F.col("fk1_crime_type_id").alias("crime_type_key"),
        F.col("fk2_station_id").alias("station_id"),
        F.col("date_reported").alias("full_date"),
        F.col("crime_status").alias("status_name"),
        F.lit(1).cast("long").alias("number_of_cases"),
    )
    facts = lookup(facts, times.select("full_date", "time_key"), "full_date")
    facts = lookup(facts, stations.select("station_id", "station_key"), "station_id")
    facts = lookup(facts, statuses, "status_name")
    return facts.select(
        *tables.FACT_CRIME.columns, "station_id", "full_date", "status_name"
    )


def load_star(
    star: Warehouse, master: StarInputs, keep_rejects: bool = False
) -> LoadedStar:
    """Validate and write the four dimensions, then look up their keys to build, validate and write the fact table.

    With ``keep_rejects``, rejected crime rows are also written. Both tables share a single validation pass.
    """
    if get_load_watermark(star) is not None:
        # Drop existing facts first, since rebuilding the dimensions invalidates their foreign keys.
        star.drop(tables.CRIME_TYPE_BRIDGE, tables.FACT_CRIME)
    builders = {
        tables.DIM_TIME: partial(dim_time, master.crimes),
        tables.DIM_STATION: partial(dim_station, master.stations, master.areas),
        tables.DIM_STATUS: partial(dim_status, master.crimes),
        tables.DIM_CRIMETYPE: partial(dim_crimetype, master.crime_types),
    }

    def run_validation() -> Admission:
        return (
            master.crime_admission().settled()
            if keep_rejects
            else master.crime_admission()
        )

    def write_facts() -> LoadedStar:
        # Re-read the dimensions from storage so Spark has size statistics for choosing broadcast joins.
        dimensions = map(
            star.read, (tables.DIM_TIME, tables.DIM_STATION, tables.DIM_STATUS)
        )
        facts = checkpoint_dataframe(fact_crime(validation.admitted, *dimensions))
        fact_violations = load_checked(star, tables.FACT_CRIME, facts, master.tag)
        return LoadedStar(
            facts, dimension_violations | {tables.FACT_CRIME: fact_violations}
        )

    def write_rejects() -> None:
        if keep_rejects:
            star.replace(tables.REJECTED_CRIME, validation.rejected)

    dimension_violations, validation = run_concurrently(
        star.spark, [partial(build_tables, star, builders), run_validation]
    )
    return run_concurrently(star.spark, [write_facts, write_rejects])[0]


def get_load_watermark(star: Warehouse) -> int | None:
    """Return the number of the last master crime load in the fact table, or None if the table is not loaded."""
    tags = [
        load.tag
        for load in star.history(tables.FACT_CRIME)
        if load.tag.startswith(_TAG_PREFIX)
    ]
    return int(tags[-1].removeprefix(_TAG_PREFIX)) if tags else None
