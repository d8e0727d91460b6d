"""Column expressions for offsetting and assigning keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.conditions import ColumnOrName, as_column


def offset_key(key: ColumnOrName, offset: int) -> Column:
    """Offset a source id into the master id range reserved for that source."""
    return as_column(key).cast("long") + offset


def modulo(value: ColumnOrName, divisor: Column | int) -> Column:
    """Return the remainder with the sign of ``value``, or ``value`` unchanged if the divisor is zero."""
    return F.when(F.lit(divisor) == 0, as_column(value)).otherwise(
        F.try_mod(value, F.lit(divisor))
    )


def round_robin_key(
    position: ColumnOrName, num_keys: Column | int, base: int = 1
) -> Column:
    """Assign 1-based positions round-robin to ``num_keys`` consecutive keys starting at ``base``."""
    return modulo(as_column(position) - 1, num_keys) + base
