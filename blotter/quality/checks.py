"""Data quality checks on master tables. Each returns the violating keys or rows, or no rows for a valid table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cases import is_closed_case, filter_valid_cases
from blotter.functions.conditions import case_when, all_not_null
from blotter.functions.text import empty_to_null, trim_to_null
from blotter.mart import tables as mart
from blotter.operators.aggregates import union_by_name
from blotter.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from blotter.sources.spec import TableSpec
from blotter.star import tables as star

# Master crime columns used to derive the required columns of the star schema's fact table.
FACT_REQUIRED_COLUMNS = (
    "reported_crime_id",
    "date_reported",
    "crime_status",
    "fk1_crime_type_id",
    "fk2_station_id",
)


def find_primary_key_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return null and duplicate primary keys of one or two columns, as ``key_1`` and ``key_2``."""

    def find_violations(spec: TableSpec) -> DataFrame:
        key_1, key_2, *_ = [*map(F.col, spec.primary_key), F.lit(None).cast("long")]
        return check_primary_key(tables[spec], spec.primary_key).select(
            F.lit(spec.name).alias("table_name"),
            key_1.alias("key_1"),
            key_2.alias("key_2"),
            "problem",
            "row_count",
        )

    return union_by_name(map(find_violations, tables))


def find_foreign_key_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return orphaned foreign key values, with the ``child_column`` that contains them."""
    return union_by_name(
        check_foreign_key(df, fk.column, tables[fk.parent], fk.parent_key).select(
            F.lit(f"{spec.name}.{fk.column}").alias("child_column"), "*"
        )
        for spec, df in tables.items()
        for fk in spec.foreign_keys
    )


def find_incomplete_crimes(crimes: DataFrame) -> DataFrame:
    """Return crime rows missing a value required by the star schema's fact table. An empty status counts as null."""
    required_df = crimes.withColumn(
        "crime_status", empty_to_null("crime_status")
    ).select(*FACT_REQUIRED_COLUMNS)
    return check_not_null(required_df, FACT_REQUIRED_COLUMNS)


def find_length_violations(
    stations: DataFrame, areas: DataFrame, crime_types: DataFrame, crimes: DataFrame
) -> DataFrame:
    """Return master strings that exceed their target column's maximum length, one row per value and layer."""
    trimmed_types = crime_types.withColumn(
        "crime_type_desc", trim_to_null("crime_type_desc")
    )
    length_checks = [
        (
            stations,
            "station_name",
            mart.DIM_STATION.widths["station_name"],
            star.DIM_STATION.widths["station_name"],
        ),
        (areas, "area_name", None, star.DIM_STATION.widths["region"]),
        (
            trimmed_types,
            "crime_type_desc",
            mart.DIM_CRIMETYPE.widths["crime_type_desc"],
            star.DIM_CRIMETYPE.widths["crime_type_name"],
        ),
        (
            crimes,
            "crime_status",
            mart.DIM_STATUS.widths["status_desc"],
            star.DIM_STATUS.widths["status_name"],
        ),
    ]
    return union_by_name(_check_field_length(*check) for check in length_checks)


def find_inconsistent_dates(crimes: DataFrame) -> DataFrame:
    """Return cases with inconsistent status and dates, with the first ``problem`` that applies."""
    problem = case_when(
        [
            (~is_closed_case() & all_not_null("date_closed"), "open_with_closing_date"),
            (is_closed_case() & ~all_not_null("date_closed"), "closed_without_date"),
            (F.col("date_closed") < F.col("date_reported"), "closed_before_reported"),
        ]
    )
    cases = filter_valid_cases(crimes).select(
        "reported_crime_id", "crime_status", "date_reported", "date_closed"
    )
    return cases.withColumn("problem", problem).filter(all_not_null("problem"))


def _check_field_length(
    df: DataFrame, field: str, mart_max_length: int | None, star_max_length: int
) -> DataFrame:
    max_lengths = F.create_map(
        F.lit("mart"),
        F.lit(mart_max_length).cast("long"),
        F.lit("star"),
        F.lit(star_max_length),
    )
    too_long_df = df.filter(F.length(field) > F.array_min(F.map_values(max_lengths)))
    return (
        too_long_df.select("*", F.explode(max_lengths).alias("layer", "max_length"))
        .filter(F.length(field) > F.col("max_length"))
        .select(
            "layer",
            F.lit(field).alias("field"),
            F.col(df.columns[0]).alias("row_id"),
            F.col(field).alias("text_value"),
            F.length(field).cast("long").alias("text_length"),
            "max_length",
        )
    )
