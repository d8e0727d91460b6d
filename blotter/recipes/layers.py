"""Examples of the feeds in ``blotter.mart.staging``: preview each intermediate mart table without writing it.

Stations and crime types include the rows the pending merge will insert, since it produces most of their invalid rows.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.integration.steps import CRIME_TYPES, STATIONS
from blotter.mart.staging import CRIMETYPE_FEED, STATION_FEED, STATUS_FEED
from blotter.sources.inputs import read_table
from blotter.sources.police import CRIME


def staged_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.stage``: select the id and status of every master crime row."""
    return STATUS_FEED.stage(read_table(spark, data_dir, CRIME))


def valid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.split``: return crimes that have an id and exactly match an allowed status."""
    return STATUS_FEED.split(read_table(spark, data_dir, CRIME)).good


def invalid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.split``: return crimes with a null id or an unrecognised status."""
    return STATUS_FEED.split(read_table(spark, data_dir, CRIME)).bad


def cleaned_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.cleaned``: return valid statuses, ready to load into the dimension."""
    return STATUS_FEED.cleaned(read_table(spark, data_dir, CRIME))


def staged_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.stage``: return all post-merge stations."""
    return STATION_FEED.stage(STATIONS.preview(spark, data_dir))


def valid_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.split``: return post-merge stations that have an id and a name."""
    return STATION_FEED.split(STATIONS.preview(spark, data_dir)).good


def invalid_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.split``: return post-merge stations with a missing id or name."""
    return STATION_FEED.split(STATIONS.preview(spark, data_dir)).bad


def cleaned_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.cleaned``: return valid post-merge stations with title-cased names."""
    return STATION_FEED.cleaned(STATIONS.preview(spark, data_dir))


def staged_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.stage``: return all post-merge crime types."""
    return CRIMETYPE_FEED.stage(CRIME_TYPES.preview(spark, data_dir))


def valid_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.split``: return post-merge crime types that have an id and a description."""
    return CRIMETYPE_FEED.split(CRIME_TYPES.preview(spark, data_dir)).good


def invalid_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.split``: return post-merge crime types with a missing id or description."""
    return CRIMETYPE_FEED.split(CRIME_TYPES.preview(spark, data_dir)).bad


def cleaned_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Feed.cleaned``: return valid post-merge crime types with trimmed descriptions."""
    return CRIMETYPE_FEED.cleaned(CRIME_TYPES.preview(spark, data_dir))
