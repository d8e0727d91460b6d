"""Stage master data for the mart, split it into valid and invalid rows, and clean the valid rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import case_when, all_not_null
from blotter.functions.text import (
    empty_to_null,
    match_key,
    title_case,
    trim_to_null,
    upper_case,
)
from blotter.mart.tables import (
    CRIMETYPE_TABLES,
    STATION_TABLES,
    STATUS_TABLES,
    WorkingTables,
)
from blotter.operators.validation import Split, split_by_rules, verdict
from blotter.sources.police import CRIME, CRIME_TYPE, STATION, STATUSES
from blotter.sources.spec import TableSpec


def stage_station(stations: DataFrame) -> DataFrame:
    """Stage all stations, converting empty names to null."""
    return stations.select(
        "station_id", empty_to_null("station_name").alias("station_name"), "fk1_area_id"
    )


def stage_status(crimes: DataFrame, *keep: str) -> DataFrame:
    """Stage each crime's id, status and any ``keep`` columns, converting empty statuses to null."""
    status = empty_to_null("crime_status").alias("crime_status")
    return crimes.select(F.col("reported_crime_id").alias("crime_id"), status, *keep)


def stage_crimetype(crime_types: DataFrame) -> DataFrame:
    """Stage all crime types, converting empty descriptions to null."""
    return crime_types.select(
        "crime_type_id", empty_to_null("crime_type_desc").alias("crime_type_desc")
    )


def station_rules() -> list[Column]:
    """Require a non-null station id and name. The area is not validated."""
    return [all_not_null("station_id"), all_not_null("station_name")]


def status_rules(status: str = "crime_status") -> list[Column]:
    """Require a non-null crime id and an exact match in ``STATUSES``. A null status leaves the row undecided."""
    return [all_not_null("crime_id"), F.col(status).isin(*STATUSES)]


def crimetype_rules() -> list[Column]:
    """Require a non-null crime type id and description."""
    return [all_not_null("crime_type_id"), all_not_null("crime_type_desc")]


def transform_station(good: DataFrame) -> DataFrame:
    """Title-case the name, preserving leading and trailing spaces."""
    return good.withColumn("station_name", title_case("station_name"))


def transform_status(good: DataFrame) -> DataFrame:
    """Upper-case the status as ``status_desc``."""
    return good.select("crime_id", upper_case("crime_status").alias("status_desc"))


def transform_crimetype(good: DataFrame) -> DataFrame:
    """Trim the description. Values containing only spaces pass validation and become null here."""
    return good.withColumn("crime_type_desc", trim_to_null("crime_type_desc"))


@dataclass(frozen=True)
class Feed:
    """A pipeline that prepares one master table for a dimension using four intermediate tables."""

    source: TableSpec
    tables: WorkingTables
    stage: Callable[[DataFrame], DataFrame]
    rules: Callable[[], list[Column]]
    transform: Callable[[DataFrame], DataFrame]

    def split(self, source_df: DataFrame) -> Split:
        """Stage the source and split it into good, bad and undecided rows."""
        return split_by_rules(self.stage(source_df), self.rules())

    def verdicts(self, source_df: DataFrame) -> DataFrame:
        """Return every staged row with its validation result in a ``verdict`` column."""
        return self.stage(source_df).withColumn("verdict", verdict(self.rules()))

    def cleaned(self, source_df: DataFrame) -> DataFrame:
        """Return the valid rows, transformed for loading into a dimension."""
        return self.transform(self.split(source_df).good)

    def validation_tables(self, source_df: DataFrame) -> dict[TableSpec, DataFrame]:
        """Map the staging, good and bad tables to their DataFrames. Undecided rows appear only in staging."""
        valid_df, invalid_df, _ = self.split(source_df)
        return {
            self.tables.staged: self.stage(source_df),
            self.tables.good: valid_df,
            self.tables.bad: invalid_df,
        }

    def working_tables(self, source_df: DataFrame) -> dict[TableSpec, DataFrame]:
        """Map all four intermediate tables to their DataFrames."""
        return {
            **self.validation_tables(source_df),
            self.tables.transformed: self.cleaned(source_df),
        }


STATION_FEED = Feed(
    STATION, STATION_TABLES, stage_station, station_rules, transform_station
)
STATUS_FEED = Feed(CRIME, STATUS_TABLES, stage_status, status_rules, transform_status)
CRIMETYPE_FEED = Feed(
    CRIME_TYPE, CRIMETYPE_TABLES, stage_crimetype, crimetype_rules, transform_crimetype
)
FEEDS = (STATUS_FEED, STATION_FEED, CRIMETYPE_FEED)


def repaired_statuses(crimes: DataFrame) -> DataFrame:
    """Validate statuses after cleaning rather than before. Every row is ``good``, ``repaired`` or ``bad``."""
    cleaned_df = crimes.select(
        F.col("reported_crime_id").alias("crime_id"),
        F.col("crime_status").alias("raw_status"),
        match_key("crime_status").alias("status_desc"),
    )
    is_invalid = verdict(status_rules("status_desc"), unknown="bad") == "bad"
    is_unchanged = F.col("raw_status") == F.col("status_desc")
    return cleaned_df.withColumn(
        "verdict", case_when([(is_invalid, "bad"), (is_unchanged, "good")], "repaired")
    )
