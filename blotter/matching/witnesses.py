"""Witness deduplication and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.integration.people import (
    PERSON_KEYS,
    select_reporter_keys,
    select_witness_keys,
)
from blotter.operators.aggregates import count_by, first_per_key
from blotter.operators.components import build_shared_link_edges
from blotter.operators.joins import anti_join, inner_join, lookup, semi_join
from blotter.operators.similarity import find_similar_pairs
from blotter.runtime import checkpoint_dataframe


def find_duplicate_witnesses(witnesses: DataFrame, statements: DataFrame) -> DataFrame:
    """Map each duplicate witness id to the person's lowest id (``survivor_id``) and count the statements to remap.

    An id with several complete rows uses its smallest person key, so every id has exactly one survivor.
    """
    witness_keys = first_per_key(
        select_witness_keys(witnesses).filter(all_not_null(*PERSON_KEYS)),
        ["witness_id"],
        PERSON_KEYS,
    )
    id_mapping = build_shared_link_edges(witness_keys, "witness_id", PERSON_KEYS).toDF(
        "witness_id", "survivor_id"
    )
    statement_counts = count_by(statements, ["d_witness_id"], "statements_moved")
    return lookup(id_mapping, statement_counts, {"witness_id": "d_witness_id"}).fillna(
        0, ["statements_moved"]
    )


def deduplicate_witnesses(witnesses: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Drop the duplicate witnesses listed in ``id_mapping``, the output of ``find_duplicate_witnesses``."""
    return anti_join(witnesses, id_mapping, "witness_id")


def remap_statement_witnesses(
    statements: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return all statements with duplicate witness ids replaced by their survivor ids."""
    joined = lookup(
        statements,
        id_mapping.select("witness_id", "survivor_id"),
        {"d_witness_id": "witness_id"},
    )
    return joined.withColumn(
        "d_witness_id", F.coalesce("survivor_id", "d_witness_id")
    ).drop("survivor_id")


def find_nearest_witnesses(
    reporters: DataFrame, witnesses: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each reporter without an exact match, find the witness at the same address with the most similar name."""
    reporter_keys = select_reporter_keys(reporters).filter(all_not_null(*PERSON_KEYS))
    witness_keys = select_witness_keys(witnesses).filter(all_not_null(*PERSON_KEYS))
    witness_keys = checkpoint_dataframe(
        witness_keys.groupBy(*PERSON_KEYS).agg(F.min("witness_id").alias("witness_id"))
    )
    # Most reporters at a common address match exactly; removing them by equi-join avoids generating their signatures.
    reporter_keys = checkpoint_dataframe(
        anti_join(
            reporter_keys,
            semi_join(reporter_keys, witness_keys, PERSON_KEYS),
            "reporter_id",
        )
    )

    match_order = ["edits", "witness_id"]
    similar_pairs = find_similar_pairs(
        reporter_keys, witness_keys, "address_key", "name_key", max_edits
    ).drop("match")
    candidates = inner_join(
        reporter_keys,
        first_per_key(similar_pairs, PERSON_KEYS, match_order),
        PERSON_KEYS,
    ).drop(*PERSON_KEYS)
    best_matches = first_per_key(candidates, ["reporter_id"], match_order)
    return best_matches.select(
        "reporter_id", "witness_id", F.col("edits").cast("long").alias("edit_distance")
    )
