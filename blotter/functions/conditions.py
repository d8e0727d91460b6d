"""Conditional expressions. As in SQL, a null condition is treated as not met."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND: true if all are true, false if any is false, otherwise null."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR: true if any is true, false if all are false, otherwise null."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return all_of(as_column(column).isNotNull() for column in columns)


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first ``(condition, value)`` branch whose condition is true, else ``default``."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def bucketize(
    column: ColumnOrName, bounds: Sequence[tuple[Any, Any]], default: Any
) -> Column:
    """Return the label of the first matching ``(inclusive upper bound, label)`` bucket, else ``default``."""
    return case_when(
        ((as_column(column) <= bound, label) for bound, label in bounds), default
    )


def recode(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Replace values according to ``mapping``. Null and unmapped values become ``default``."""
    return case_when(
        ((as_column(column) == old, new) for old, new in mapping.items()), default
    )


def null_unless(column: ColumnOrName, condition: Column) -> Column:
    """Return the value where the condition is true, else null."""
    return F.when(condition, as_column(column))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or null if none is true."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return null_unless(names, any_of(conditions.values()))


def nulls_last(column: ColumnOrName) -> Column:
    """Build a sort key that orders nulls last in ``min`` and struct comparisons."""
    return F.struct(
        as_column(column).isNull().alias("missing"), as_column(column).alias("value")
    )
