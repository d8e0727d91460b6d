"""Validate master rows for the star schema. Each row is accepted or rejected with a reason, never truncated."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_of, nulls_last, all_not_null
from blotter.functions.text import title_case_within, trim_to_null
from blotter.operators.admission import Admission
from blotter.operators.joins import flag_dimension_matches
from blotter.sources.police import STATUSES
from blotter.star.tables import TEXT_WIDTH


@cache
def star_station_name() -> Column:
    """Return the title-cased station name. A master name within ``TEXT_WIDTH`` stays within that limit."""
    return title_case_within("station_name", TEXT_WIDTH)


def validate_stations(stations: DataFrame) -> Admission:
    """Require an id and a raw name within the length limit. Deduplicate by lowest name, then lowest area id."""
    dedup_order = [star_station_name(), nulls_last("fk1_area_id"), "station_name"]
    return Admission(stations, _station_validation_rules(), dedup_order)


def validate_crime_types(crime_types: DataFrame) -> Admission:
    """Require an id and a description within the length limit after trimming. Deduplicate by lowest description."""
    dedup_order = [nulls_last(trim_to_null("crime_type_desc")), "crime_type_desc"]
    return Admission(crime_types, _crime_type_validation_rules(), dedup_order)


def validate_crimes(
    crimes: DataFrame, stations: DataFrame, crime_types: DataFrame
) -> Admission:
    """Require an id and a match in all four dimensions. Deduplicate by lowest type, station, time and status."""
    valid_stations = stations.filter(all_of(_station_validation_rules().values()))
    valid_types = crime_types.filter(all_of(_crime_type_validation_rules().values()))
    df = flag_dimension_matches(
        crimes.drop("date_closed"),
        valid_stations,
        {"fk2_station_id": "station_id"},
        "_has_station",
    )
    df = flag_dimension_matches(
        df, valid_types, {"fk1_crime_type_id": "crime_type_id"}, "_has_type"
    )
    rules = {
        "missing_id": all_not_null("reported_crime_id"),
        "bad_status": F.col("crime_status").isin(*STATUSES),
        "missing_time": all_not_null("date_reported"),
        "unknown_station": F.col("_has_station"),
        "unknown_type": F.col("_has_type"),
    }
    return Admission(
        df,
        rules,
        ["fk1_crime_type_id", "fk2_station_id", "date_reported", "crime_status"],
    )


def _station_validation_rules() -> dict[str, Column]:
    return _member_validation_rules(
        "station_id", "station_name", measured=F.col("station_name")
    )


def _crime_type_validation_rules() -> dict[str, Column]:
    return _member_validation_rules(
        "crime_type_id", "crime_type_desc", measured=F.trim("crime_type_desc")
    )


def _member_validation_rules(
    id_column: str, name_column: str, measured: Column
) -> dict[str, Column]:
    return {
        "missing_id": all_not_null(id_column),
        "missing_name": F.col(name_column) != "",
        "name_too_long": F.length(measured) <= TEXT_WIDTH,
    }
