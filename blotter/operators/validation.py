"""Rule-based row validation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from blotter.functions.conditions import all_of, case_when


class Split(NamedTuple):
    """A table split by validation result. Every input row is in exactly one of the three DataFrames."""

    good: DataFrame
    bad: DataFrame
    undecided: DataFrame


def split_by_rules(df: DataFrame, rules: Sequence[Column]) -> Split:
    """Split rows into good (all rules pass), bad (any rule fails) and undecided (none fails, but some are null)."""
    is_valid = all_of(rules)
    return Split(
        df.filter(is_valid), df.filter(~is_valid), df.filter(is_valid.isNull())
    )


def verdict(rules: Sequence[Column], unknown: str = "undecided") -> Column:
    """Label each row with its ``split_by_rules`` result. Pass ``unknown="bad"`` to treat undecided rows as bad."""
    is_valid = all_of(rules)
    return case_when([(is_valid, "good"), (~is_valid, "bad")], unknown)
