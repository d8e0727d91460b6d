"""Date arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def extract_year(timestamp: ColumnOrName) -> Column:
    """Extract the calendar year."""
    return F.year(timestamp).cast("long")


def extract_quarter(timestamp: ColumnOrName) -> Column:
    """Extract the quarter of the year, from 1 to 4."""
    return F.quarter(timestamp).cast("long")


def date_parts(timestamp: ColumnOrName) -> list[Column]:
    """Extract the ``year``, ``month``, ``day`` and ``quarter`` columns."""
    return [
        extract_year(timestamp).alias("year"),
        F.month(timestamp).cast("long").alias("month"),
        F.dayofmonth(timestamp).cast("long").alias("day"),
        extract_quarter(timestamp).alias("quarter"),
    ]


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_day(timestamp), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months are consecutive integers."""
    return (F.year(timestamp) - 1970) * 12 + F.month(timestamp) - 1


def month_from_number(epoch_month: ColumnOrName) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), as_column(epoch_month))


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day that Spark's ``date_add`` would drop."""
    return as_column(timestamp) + F.make_dt_interval(F.lit(days))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``, at 86,400 seconds per day."""
    return micros_between(start, end) / MICROS_PER_DAY
