"""Filters and predicates for *cases*: the valid master crime rows used by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.sources.police import CLOSED, STATUSES


def filter_valid_cases(crimes: DataFrame, *required_columns: str) -> DataFrame:
    """Return crime rows with an id, a status in ``STATUSES`` and non-null ``required_columns``. Duplicates are kept.

    The result has the columns ``reported_crime_id``, ``date_reported``, ``crime_status``, ``date_closed``,
    ``crime_type_id`` and ``station_id``.
    """
    renamed = crimes.withColumnsRenamed(
        {"fk1_crime_type_id": "crime_type_id", "fk2_station_id": "station_id"}
    )
    return renamed.filter(
        all_not_null("reported_crime_id", *required_columns)
        & F.col("crime_status").isin(*STATUSES)
    )


def is_closed_case() -> Column:
    """Return whether the case is closed."""
    return F.col("crime_status") == CLOSED


def has_duration() -> Column:
    """Return whether the case was closed at or after its report time. The result is never null."""
    return F.coalesce(
        is_closed_case() & (F.col("date_closed") >= F.col("date_reported")),
        F.lit(False),
    )
