"""Stricter, idempotent merge steps that insert one row per entity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, all_not_null
from blotter.functions.keys import offset_key
from blotter.functions.text import collapse_spaces, match_key, title_case
from blotter.integration.rules import (
    DEFAULT_RULES,
    MergeRules,
    closing_date,
    master_status,
)
from blotter.integration.steps import select_crime_type_keys, select_offence_keys
from blotter.operators.aggregates import (
    count_by,
    distinct_values,
    first_per_key,
    most_frequent,
)
from blotter.operators.joins import anti_join, inner_join, lookup, lookup_or_default
from blotter.operators.ordering import add_row_numbers
from blotter.sources.police import CLOSED, CRIME


def normalized_crime_types(
    offences: DataFrame, crime_types: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return one crime type per unmatched offence, ignoring case and padding, with ids above the master's maximum."""
    offence_counts = (
        count_by(offences, ["offence_type"], "offence_rows")
        .groupBy(match_key("offence_type").alias("match_key"))
        .agg(
            F.count("*").alias("spellings"), F.sum("offence_rows").alias("offence_rows")
        )
        .filter(all_not_null("match_key"))
    )
    unmatched = anti_join(
        offence_counts, select_crime_type_keys(crime_types), "match_key"
    )
    base_id = crime_types.agg(
        F.greatest(F.max("crime_type_id"), F.lit(rules.crime_type_base))
    ).first()[0]
    return add_row_numbers(
        unmatched, "crime_type_id", ["match_key"], base=base_id
    ).select(
        "crime_type_id",
        "match_key",
        title_case("match_key").alias("crime_type_desc"),
        "spellings",
        "offence_rows",
    )


def stations_by_city(
    locations: DataFrame, stations: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return one station per unmatched city, using its lowest unused offset location id and most frequent region."""
    keyed_locations = locations.select(
        match_key("city_name").alias("city_key"),
        rules.station_id.alias("station_id"),
        F.col("region_id").alias("fk1_area_id"),
    ).filter(all_not_null("city_key", "station_id"))
    candidates = anti_join(
        anti_join(keyed_locations, _select_station_keys(stations), "city_key"),
        stations,
        "station_id",
    )
    cities = candidates.groupBy("city_key").agg(
        F.min("station_id").alias("station_id"),
        F.count_distinct("station_id").alias("locations"),
    )
    return lookup(
        cities, most_frequent(candidates, ["city_key"], "fk1_area_id"), "city_key"
    ).select(
        "city_key",
        "station_id",
        title_case("city_key").alias("station_name"),
        "fk1_area_id",
        "locations",
    )


def normalized_officers(
    officers: DataFrame, employees: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Return one employee per unmatched name, ignoring case and spacing. Ties resolve to the lowest id, then grade."""
    keyed_officers = officers.select(
        officer_name_key(),
        offset_key("officer_id", rules.officer_offset).alias("emp_id"),
        rules.grade.alias("emp_grade"),
    ).filter(all_not_null("name_key", "emp_id"))
    deduplicated = first_per_key(keyed_officers, ["name_key"], ["emp_id", "emp_grade"])
    unmatched = anti_join(
        deduplicated, employees.select(name_key("emp_name")), "name_key"
    )
    return unmatched.select(
        "name_key", "emp_id", title_case("name_key").alias("emp_name"), "emp_grade"
    )


def one_crime_per_id(
    register: DataFrame,
    locations: DataFrame,
    offences: DataFrame,
    crime_types: DataFrame,
    stations: DataFrame,
    crimes: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one new master row per register crime, preferring its most recently closed report.

    A crime is skipped only if a master row matches on id, or on both timestamp and station, so an unrelated crime
    at the same time elsewhere is not a false match. Crimes with multiple offences get the lowest crime type id.
    """
    candidates = deduplicate_reports(register, locations, stations, rules).join(
        distinct_values(crimes, "reported_crime_id"), "reported_crime_id", "left_anti"
    )
    with_crime_type = with_lowest_type(candidates, offences, crime_types, rules)
    return CRIME.conform(
        anti_join(with_crime_type, crimes, ["date_reported", "fk2_station_id"])
    )


def deduplicate_reports(
    register: DataFrame, locations: DataFrame, stations: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return one report per crime, preferring the most recently closed, as a master row without a crime type.

    Only reports with a crime id, a timestamp and a matching location are considered.
    """
    reports = register.filter(all_not_null("crime_id", "reported_date")).select(
        rules.crime_id.alias("reported_crime_id"),
        F.col("reported_date").alias("date_reported"),
        master_status().alias("crime_status"),
        closing_date().alias("date_closed"),
        "location_id",
    )
    with_station = inner_join(
        reports, _station_per_location(locations, stations, rules), "location_id"
    )
    closed_first = F.col("crime_status") != CLOSED
    sort_order = [
        closed_first,
        F.desc_nulls_last("date_closed"),
        "date_reported",
        "fk2_station_id",
    ]
    return first_per_key(
        with_station.drop("location_id"), ["reported_crime_id"], sort_order
    )


def with_lowest_type(
    reports: DataFrame, offences: DataFrame, crime_types: DataFrame, rules: MergeRules
) -> DataFrame:
    """Add the lowest crime type id among each report's offences, or the default. Expects unique offset crime ids."""
    joined = reports.join(
        _type_per_crime(offences, crime_types, rules), "reported_crime_id", "left"
    )
    return joined.withColumn(
        "fk1_crime_type_id",
        F.coalesce("crime_type_id", F.lit(rules.default_crime_type)),
    )


def name_key(name: ColumnOrName) -> Column:
    """Normalize the case and spacing of a person's name, aliased as ``name_key``."""
    return collapse_spaces(match_key(name)).alias("name_key")


def officer_name_key() -> Column:
    """Build ``name_key`` from an officer's first, middle and last names."""
    return name_key(F.concat_ws(" ", "first_name", "middle_name", "last_name"))


def _station_per_location(
    locations: DataFrame, stations: DataFrame, rules: MergeRules
) -> DataFrame:
    """Map each location id to the lowest station id matching any of its city names, or the default station."""
    cities = locations.select("location_id", match_key("city_name").alias("city_key"))
    return (
        lookup_or_default(
            cities, _select_station_keys(stations), "city_key", "station_id"
        )
        .groupBy("location_id")
        .agg(
            F.coalesce(F.min("station_id"), F.lit(rules.default_station)).alias(
                "fk2_station_id"
            )
        )
    )


def _type_per_crime(
    offences: DataFrame, crime_types: DataFrame, rules: MergeRules
) -> DataFrame:
    """Map each crime to the lowest crime type id matching any of its offences."""
    return (
        lookup_or_default(
            select_offence_keys(offences),
            select_crime_type_keys(crime_types),
            "match_key",
            "crime_type_id",
        )
        .groupBy(rules.crime_id.alias("reported_crime_id"))
        .agg(F.min("crime_type_id").alias("crime_type_id"))
    )


def _select_station_keys(stations: DataFrame) -> DataFrame:
    return stations.select("station_id", match_key("station_name").alias("city_key"))
