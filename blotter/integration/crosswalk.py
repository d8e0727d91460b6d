"""Link reporters to master witnesses by name and address rather than by id offset.

With offsets alone, a reporter stored in the master under another id loses their statements, and one whose
offset id is already in use has them linked to the wrong witness.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import null_unless, all_not_null
from blotter.functions.text import clean_name, match_key, trim_to_null
from blotter.integration.audit import ALREADY_LOADED, LOADED, with_outcome
from blotter.integration.people import (
    PERSON_KEYS,
    select_reporter_keys,
    select_witness_keys,
)
from blotter.integration.rules import DEFAULT_RULES, MergeRules
from blotter.operators.aggregates import union_by_name, first_per_key
from blotter.operators.joins import anti_join, inner_join, lookup, lookup_or_default
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import INT, STATEMENT
from blotter.sources.spec import TableSpec

CROSSWALK = TableSpec(
    "witness_crosswalk",
    {
        "reporter_id": INT,
        "known_witness_id": INT,
        "first_reporter_id": INT,
        "witness_id": INT,
    },
    primary_key=("reporter_id",),
)

_RAW_REPORTER_COLUMNS = ("reporter_name", "address")


class Crosswalk(NamedTuple):
    """A mapping from reporter ids to witness ids, plus the new witnesses it requires in the master."""

    id_map: DataFrame
    new_witnesses: DataFrame


def build_crosswalk(
    reporters: DataFrame, witnesses: DataFrame, rules: MergeRules = DEFAULT_RULES
) -> Crosswalk:
    """Map each reporter id to the lowest matching witness id, or to a new surrogate key above the current maximum.

    Name and address matching is null-safe, so the next run matches incomplete records instead of inserting
    duplicates.
    """
    deduplicated = checkpoint_dataframe(
        person_per_reporter(reporters, *_RAW_REPORTER_COLUMNS)
    )
    reporter_struct = null_unless(
        F.struct(
            F.col("reporter_id").alias("first_reporter_id"), *_RAW_REPORTER_COLUMNS
        ),
        all_not_null("reporter_id"),
    )
    people = checkpoint_dataframe(
        union_by_name([deduplicated, select_witness_keys(witnesses)])
        .groupBy(*PERSON_KEYS)
        .agg(
            F.min("witness_id").alias("known_witness_id"),
            F.min(reporter_struct).alias("first"),
        )
        .filter(all_not_null("first"))
        .select(*PERSON_KEYS, "known_witness_id", "first.*")
    )

    max_id = witnesses.agg(F.max("witness_id")).first()[0] or 0
    unmatched = people.filter(F.col("known_witness_id").isNull()).select(
        "first_reporter_id", *_RAW_REPORTER_COLUMNS
    )
    unmatched = add_row_numbers(
        unmatched, "witness_id", ["first_reporter_id"], base=max_id
    )

    resolved = lookup(
        deduplicated, people.drop(*_RAW_REPORTER_COLUMNS), PERSON_KEYS, null_safe=True
    )
    id_map = lookup(
        resolved,
        unmatched.select("first_reporter_id", "witness_id"),
        "first_reporter_id",
    )
    id_map = id_map.withColumn(
        "witness_id", F.coalesce("known_witness_id", "witness_id")
    )
    # Title-casing changes the uppercase form of a few letters, such as the dotted capital I, altering the match key.
    key_preserving_name = null_unless(
        "tidy_name", match_key("tidy_name") == match_key("reporter_name")
    )
    new_witnesses = unmatched.withColumn(
        "tidy_name", clean_name("reporter_name")
    ).select(
        "witness_id",
        F.coalesce(key_preserving_name, trim_to_null("reporter_name")).alias(
            "witness_name"
        ),
        trim_to_null("address").alias("witness_address"),
        F.lit(rules.witness_type).cast("long").alias("witness_type_id"),
    )
    return Crosswalk(CROSSWALK.conform(id_map), new_witnesses)


def person_per_reporter(reporters: DataFrame, *keep: str) -> DataFrame:
    """Deduplicate reporters by id, keeping the first row ordered by person keys (nulls last), then by ``keep``."""
    return first_per_key(
        select_reporter_keys(reporters, *keep),
        ["reporter_id"],
        [*map(F.asc_nulls_last, PERSON_KEYS), *keep],
    )


def statements_by_identity(
    register: DataFrame,
    locations: DataFrame,
    reporters: DataFrame,
    crimes: DataFrame,
    witnesses: DataFrame,
    statements: DataFrame,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the missing initial statements, one per loaded crime and the witness its reporter resolves to.

    A reporter resolves to the lowest witness id matching any of their rows on name and address, falling back to
    their offset id.
    """
    reporter_to_witness = (
        lookup_or_default(
            select_reporter_keys(reporters),
            select_witness_keys(witnesses),
            PERSON_KEYS,
            "witness_id",
        )
        .groupBy("reporter_id")
        .agg(F.coalesce(F.min("witness_id"), rules.witness_id).alias("d_witness_id"))
    )
    reports = with_outcome(
        register.filter(all_not_null("crime_id", "reporter_id")),
        locations,
        crimes,
        rules,
    )
    loaded_reports = reports.filter(F.col("outcome").isin(ALREADY_LOADED, LOADED))
    links = (
        inner_join(loaded_reports, reporter_to_witness, "reporter_id")
        .select(rules.crime_id.alias("s_reported_crime_id"), "d_witness_id")
        .distinct()
    )
    return anti_join(links, statements, STATEMENT.primary_key).withColumns(
        rules.statement_labels
    )
