"""Unsupervised probabilistic record linkage between reporters and witnesses.

This is the Fellegi-Sunter model. The m-probabilities (how often each agreement level occurs among true matches)
are fitted by expectation maximisation. The u-probabilities (how often it occurs by chance) come from value
frequencies, so a shared rare name is strong evidence and a shared placeholder is almost none.

Besides a match or a non-match, a pair may be housemates, who agree on address but not on name. The data cannot
distinguish housemates from a person who changed their name, so the initial rates decide between the two.

The same blocking rule applies however many people share a value. A reporter gets a row for each witness who is
similar in both fields. The remaining witnesses with the same name, or the same address, all provide the same
evidence, so they are aggregated into one row with a count.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null, recode
from blotter.functions.text import folded_key
from blotter.operators.aggregates import union_by_name, count_by, first_per_key
from blotter.operators.joins import inner_join, lookup, semi_join
from blotter.operators.ordering import add_row_numbers
from blotter.operators.similarity import (
    DIRECT_COMPARISON_LIMIT,
    find_similar_pairs,
    find_one_edit_pairs,
)
from blotter.runtime import checkpoint_dataframe
from blotter.sources.police import INT
from blotter.sources.spec import TableSpec

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Comparison fields and the maximum edit distance at which two values count as a fuzzy match.
MAX_EDITS = {"name": 2, "address": 1}
FIELDS = tuple(MAX_EDITS)
# Agreement levels by edit distance, plus the levels for different and missing values.
AGREEMENT_LEVELS = {0: "same", 1: "one_edit", 2: "two_edits"}
DIFFERENT, MISSING = "different", "missing"

EM_ITERATIONS = 200
_INITIAL_AGREEMENT_RATES = {
    "same": 0.85,
    "one_edit": 0.08,
    "two_edits": 0.02,
    DIFFERENT: 0.05,
}

WITNESS_GROUPS = TableSpec(
    "witness_groups", {"witness_group": INT, "witness_id": INT}, sort_by="witness_group"
)


class Linkage(NamedTuple):
    """The ranked candidate ``pairs``, and ``groups`` mapping each witness group to its witness ids."""

    pairs: DataFrame
    groups: DataFrame


@dataclass(frozen=True)
class LinkageModel:
    """Prior odds that a random pair is a match or housemates, and each field's agreement rates among matches."""

    match_odds: float
    housemate_odds: float
    rates: Mapping[str, Mapping[str, float]]

    def probability(self) -> Column:
        """Return the match probability of a compared pair. A missing value provides no evidence either way."""
        name_ratio, address_ratio = (
            recode(f"{field}_agreement", self.rates[field], 1.0)
            / F.col(f"{field}_chance")
            for field in FIELDS
        )
        match_probability, _ = self.posteriors(
            name_ratio,
            address_ratio,
            F.col("name_agreement").isin(DIFFERENT, MISSING).cast("int"),
        )
        return match_probability

    def posteriors(
        self, name_ratio: Numbers, address_ratio: Numbers, names_may_differ: Numbers
    ) -> tuple[Numbers, Numbers]:
        """Return the posterior match and housemate probabilities, given each field's likelihood ratio."""
        match_odds = self.match_odds * name_ratio * address_ratio
        housemate_odds = self.housemate_odds * names_may_differ * address_ratio
        return match_odds / (1 + match_odds + housemate_odds), housemate_odds / (
            1 + match_odds + housemate_odds
        )


def link_people(
    reporters: DataFrame,
    witnesses: DataFrame,
    direct_limit: int = DIRECT_COMPARISON_LIMIT,
) -> Linkage:
    """Rank each reporter's candidate witnesses by descending match probability.

    Each row refers to a ``witness_group``: the ids sharing both name and address, or just one of them.
    ``witnesses`` counts the members not covered by a closer match, and ``witness_id`` is the lowest of their ids.
    ``direct_limit`` only selects the search strategy for similar names and addresses; it does not affect results.
    """
    reporter_records = checkpoint_dataframe(
        _normalize_fields(
            reporters, "reporter_id", "reporter_name", "address"
        ).distinct()
    )
    witness_records = _normalize_fields(
        witnesses, "witness_id", "witness_name", "witness_address"
    )
    witness_records = checkpoint_dataframe(
        count_by(witness_records, witness_records.columns, "records")
    )
    aggregations = (
        F.min("witness_id").alias("witness_id"),
        F.count("*").alias("witnesses"),
        F.sum("records").alias("records"),
    )
    witness_profiles = checkpoint_dataframe(
        witness_records.groupBy(*FIELDS).agg(*aggregations)
    )
    reporter_profiles = checkpoint_dataframe(
        reporter_records.select(*FIELDS).distinct()
    )

    fuzzy_matches = checkpoint_dataframe(
        _fuzzy_match_both_fields(reporter_profiles, witness_profiles, direct_limit)
    )
    candidates = union_by_name(
        [
            fuzzy_matches,
            *(
                _match_on_single_field(
                    field, reporter_profiles, witness_profiles, fuzzy_matches
                )
                for field in FIELDS
            ),
        ]
    )
    comparisons = checkpoint_dataframe(_compare_fields(candidates, witness_profiles))
    model = fit_linkage_model(
        comparisons, all_pairs=reporter_profiles.count() * witness_profiles.count()
    )

    pair_keys = ["reporter_id", "witness_id"]
    agreement_columns = [f"{field}_agreement" for field in FIELDS]
    scored = inner_join(reporter_records, comparisons, FIELDS).select(
        *pair_keys,
        "witness_group",
        "witnesses",
        *agreement_columns,
        model.probability().alias("match_probability"),
    )
    rank_order = [
        F.desc("match_probability"),
        *pair_keys,
        "witness_group",
        "witnesses",
        *agreement_columns,
    ]
    best_matches = checkpoint_dataframe(
        first_per_key(scored, ["reporter_id", "witness_group"], rank_order)
    )
    group_key = F.explode(
        F.array(F.xxhash64(*FIELDS), *map(_value_group_key, FIELDS))
    ).alias("witness_group")
    groups = (
        witness_records.select(group_key, "witness_id")
        .where(all_not_null("witness_group"))
        .distinct()
    )
    return Linkage(add_row_numbers(best_matches, "review_rank", rank_order), groups)


def fit_linkage_model(comparisons: DataFrame, all_pairs: int) -> LinkageModel:
    """Fit the model on comparison rows weighted by ``pairs``, treating the rest of ``all_pairs`` as non-matches.

    Only per-pattern counts are collected. Value frequencies are rounded to powers of two, so there are few patterns.
    """
    pattern_columns = [
        f"{field}_{suffix}" for field in FIELDS for suffix in ("agreement", "chance")
    ]
    rows = sorted(comparisons.groupBy(*pattern_columns).agg(F.sum("pairs")).collect())
    patterns = pd.DataFrame(rows, columns=[*pattern_columns, "pairs"])
    pair_counts = patterns["pairs"].to_numpy(float)
    levels = {field: patterns[f"{field}_agreement"].to_numpy() for field in FIELDS}
    u_probabilities = {
        field: patterns[f"{field}_chance"].to_numpy(float) for field in FIELDS
    }
    names_may_differ = np.isin(levels["name"], [DIFFERENT, MISSING])

    matches, housemates, rates = (
        pair_counts / 3,
        pair_counts / 3,
        dict.fromkeys(FIELDS, _INITIAL_AGREEMENT_RATES),
    )
    for _ in range(EM_ITERATIONS):
        non_matches = all_pairs - matches.sum() - housemates.sum() + 1
        model = LinkageModel(
            float((matches.sum() + 1) / non_matches),
            float((housemates.sum() + 1) / non_matches),
            rates,
        )
        likelihood_ratios = (
            [rates[field].get(level, 1.0) for level in levels[field]]
            / u_probabilities[field]
            for field in FIELDS
        )
        matches, housemates = (
            pair_counts * posterior
            for posterior in model.posteriors(*likelihood_ratios, names_may_differ)
        )
        rates = {
            field: _estimate_agreement_rates(levels[field], matches) for field in FIELDS
        }
    return model


def _estimate_agreement_rates(
    levels: np.ndarray, matches: np.ndarray
) -> dict[str, float]:
    """Estimate each level's rate among the expected matches, using the initial rates as a prior worth one match."""
    counts = {
        level: float(matches[levels == level].sum()) + prior
        for level, prior in _INITIAL_AGREEMENT_RATES.items()
    }
    return {level: count / sum(counts.values()) for level, count in counts.items()}


def _normalize_fields(
    people: DataFrame, id_column: str, name_column: str, address_column: str
) -> DataFrame:
    """Select non-null ids with their normalized name and address, using empty strings for missing values."""
    normalized = (
        F.coalesce(folded_key(column), F.lit(""))
        for column in (name_column, address_column)
    )
    return (
        people.where(all_not_null(id_column))
        .select(id_column, *normalized)
        .toDF(id_column, *FIELDS)
    )


def _fuzzy_match_both_fields(
    reporter_profiles: DataFrame, witness_profiles: DataFrame, direct_limit: int
) -> DataFrame:
    """Find all pairs similar in both fields by comparing names at every address similar to the reporter's."""
    reporter_profiles, witness_profiles = (
        df.where((F.col("name") != "") & (F.col("address") != ""))
        for df in (reporter_profiles, witness_profiles)
    )
    address_matches = find_one_edit_pairs(
        reporter_profiles, witness_profiles, "address", direct_limit
    ).withColumnRenamed("match", "known_address")
    reporter_candidates = checkpoint_dataframe(
        inner_join(reporter_profiles, address_matches, "address")
    )

    witness_candidates = witness_profiles.withColumnRenamed("address", "known_address")
    name_matches = find_similar_pairs(
        reporter_candidates,
        witness_candidates,
        "known_address",
        "name",
        MAX_EDITS["name"],
        direct_limit,
    )
    pairs = inner_join(
        reporter_candidates,
        name_matches.withColumnRenamed("match", "known_name"),
        ["known_address", "name"],
    )
    group_key = F.xxhash64("known_name", "known_address")
    return pairs.withColumns({"witness_group": group_key, "pairs": F.lit(1)}).drop(
        "edits", "records"
    )


def _match_on_single_field(
    field: str,
    reporter_profiles: DataFrame,
    witness_profiles: DataFrame,
    fuzzy_matches: DataFrame,
) -> DataFrame:
    """Aggregate each reporter profile's exact matches on ``field`` into one row, excluding ``fuzzy_matches``.

    A witness profile that lacks the other field gets a separate row. Each row carries its lowest witness id.
    """
    matched_witnesses = semi_join(witness_profiles, reporter_profiles, field)
    members = matched_witnesses.withColumn(
        "witness_group", _value_group_key(field)
    ).where(all_not_null("witness_group"))
    members = add_row_numbers(
        members, "place", ["witness_group", "witness_id", *FIELDS]
    )
    aggregations = (
        F.count("*").alias("pairs"),
        F.sum("witnesses").alias("witnesses"),
        F.min("place").alias("place"),
    )
    groups = checkpoint_dataframe(
        members.groupBy(field, "witness_group").agg(*aggregations)
    )

    # Find the lowest remaining member by skipping the consecutive excluded members at the start of the group.
    witness_join_keys = {f"known_{column}": column for column in FIELDS}
    excluded = fuzzy_matches.where(F.col(field) == F.col(f"known_{field}")).select(
        *FIELDS, *witness_join_keys
    )
    excluded = inner_join(excluded, members, witness_join_keys)
    excluded = inner_join(
        excluded,
        groups.select("witness_group", F.col("place").alias("first")),
        "witness_group",
    )
    excluded_rank = F.row_number().over(
        Window.partitionBy(*FIELDS, "witness_group").orderBy("place")
    )
    excluded = excluded.withColumn(
        "leads", F.col("place") - F.col("first") < excluded_rank
    ).groupBy(*FIELDS, "witness_group")
    excluded = excluded.agg(-F.count("*"), -F.sum("witnesses"), F.count_if("leads"))

    sum_columns = ("pairs", "witnesses", "place")
    remaining = (
        inner_join(reporter_profiles, groups, field)
        .select(*FIELDS, "witness_group", *sum_columns)
        .union(excluded)
    )
    remaining = remaining.groupBy(*FIELDS, "witness_group").agg(
        *(F.sum(column).alias(column) for column in sum_columns)
    )
    member_lookup = members.select("place", "witness_id", *FIELDS).toDF(
        "place", "witness_id", *witness_join_keys
    )
    return inner_join(remaining.where(F.col("pairs") > 0), member_lookup, "place").drop(
        "place"
    )


def _value_group_key(field: str) -> Column:
    """Hash the value of ``field`` and whether the other field is missing into a group key; null if it is empty."""
    (other_field,) = set(FIELDS) - {field}
    return F.when(
        F.col(field) != "", F.xxhash64(F.lit(field), field, F.col(other_field) == "")
    )


def _compare_fields(pairs: DataFrame, witness_profiles: DataFrame) -> DataFrame:
    """Add each field's agreement level and u-probability (the probability of that level among non-matches)."""
    for field in FIELDS:
        reporter_value = F.col(field)
        witness_value = F.col(f"known_{field}")
        edit_level = recode("edits", AGREEMENT_LEVELS, DIFFERENT)
        level = F.when(
            (reporter_value == "") | (witness_value == ""), MISSING
        ).otherwise(edit_level)
        u_probability = F.when(level.isin(DIFFERENT, MISSING), 1.0).otherwise(
            F.col("chance")
        )
        pairs = (
            lookup(
                pairs,
                _estimate_u_probabilities(witness_profiles, field),
                {f"known_{field}": field},
            )
            .withColumn(
                "edits", F.levenshtein(reporter_value, witness_value, MAX_EDITS[field])
            )
            .withColumns(
                {f"{field}_agreement": level, f"{field}_chance": u_probability}
            )
            .drop("edits", "chance", f"known_{field}")
        )
    return pairs


def _estimate_u_probabilities(witness_profiles: DataFrame, field: str) -> DataFrame:
    """Estimate the probability (``chance``) that an unrelated person has each value of ``field``.

    A value seen once is usually far rarer than its observed frequency suggests, so counts are reduced by absolute
    discounting (Ney, Essen and Kneser). The discount is derived from how many values occur once and twice.
    """
    value_counts = (
        witness_profiles.where(F.col(field) != "")
        .groupBy(field)
        .agg(F.sum("records").alias("holders"))
    )
    value_counts = checkpoint_dataframe(value_counts)
    num_records, num_singletons, num_doubletons = value_counts.agg(
        F.sum("holders"),
        F.count_if(F.col("holders") == 1),
        F.count_if(F.col("holders") == 2),
    ).first()
    discount = num_singletons / (num_singletons + 2 * num_doubletons + 2)
    rounded_count = F.pow(2, F.round(F.log2("holders")))
    return value_counts.select(
        field, ((rounded_count - discount) / (num_records or 1)).alias("chance")
    )
