"""Normalized name and address keys for matching reporters to witnesses."""

from pyspark.sql import DataFrame

from blotter.functions.text import match_key

PERSON_KEYS = ("name_key", "address_key")


def select_reporter_keys(reporters: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``reporter_id``, the name and address keys, and ``extra_columns``, dropping rows with a null id."""
    return _select_person_keys(
        reporters, "reporter_id", "reporter_name", "address", extra_columns
    )


def select_witness_keys(witnesses: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``witness_id``, the name and address keys, and ``extra_columns``, dropping rows with a null id."""
    return _select_person_keys(
        witnesses, "witness_id", "witness_name", "witness_address", extra_columns
    )


def _select_person_keys(
    df: DataFrame,
    id_column: str,
    name_column: str,
    address_column: str,
    extra_columns: tuple[str, ...],
) -> DataFrame:
    return df.filter(df[id_column].isNotNull()).select(
        id_column,
        match_key(name_column).alias("name_key"),
        match_key(address_column).alias("address_key"),
        *extra_columns
    )
