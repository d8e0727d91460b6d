"""Cluster directly or transitively linked records using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.functions.text import match_key
from blotter.integration.people import PERSON_KEYS, select_reporter_keys
from blotter.operators.aggregates import union_by_name, count_by, distinct_values
from blotter.operators.components import build_shared_link_edges, with_component
from blotter.operators.joins import lookup
from blotter.operators.similarity import explode_one_edit_patterns
from blotter.runtime import checkpoint_dataframe


def cluster_reporters(reporters: DataFrame) -> DataFrame:
    """Cluster reporter ids by shared name and address, returning each with its cluster's lowest id and size."""
    edges = build_shared_link_edges(
        select_reporter_keys(reporters), "reporter_id", PERSON_KEYS
    )
    members = with_component(
        distinct_values(reporters, "reporter_id"), "reporter_id", edges
    )
    clusters = members.groupBy("component").agg(
        F.min("reporter_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup(members, clusters, "component").drop("component")


def cluster_spellings(offences: DataFrame) -> DataFrame:
    """Cluster offence spellings linked by single edits, mapping each to its cluster's most frequent spelling."""
    spellings = checkpoint_dataframe(
        count_by(offences, ["offence_type"], "offence_rows")
        .groupBy(match_key("offence_type").alias("spelling"))
        .agg(F.sum("offence_rows").alias("offence_rows"))
        .filter(all_not_null("spelling"))
        .withColumn("spelling_id", F.monotonically_increasing_id())
    )
    edges = build_shared_link_edges(
        explode_one_edit_patterns(spellings, "spelling"), "spelling_id", ["gap", "rest"]
    )
    members = with_component(spellings, "spelling_id", edges)
    clusters = members.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("offence_rows"), "spelling")).alias(
            "preferred_spelling"
        ),
        F.count("*").alias("group_spellings"),
    )
    return lookup(members, clusters, "component").drop("spelling_id", "component")


def cluster_cases(statements: DataFrame) -> DataFrame:
    """Cluster crimes by shared witnesses, returning each with its cluster's lowest id and crime and witness counts."""
    pairs = statements.select("s_reported_crime_id", "d_witness_id").toDF(
        "crime_id", "witness_id"
    )
    pairs = pairs.filter(all_not_null("crime_id", "witness_id"))
    # A witness's crimes are all in one cluster, so counting them only at their lowest crime id avoids double counting.
    min_crime_per_witness = pairs.groupBy("witness_id").agg(
        F.min("crime_id").alias("crime_id")
    )
    crimes = (
        union_by_name([pairs.select("crime_id"), min_crime_per_witness])
        .groupBy("crime_id")
        .agg(F.count("witness_id").alias("witnesses"))
    )
    members = with_component(
        crimes, "crime_id", build_shared_link_edges(pairs, "crime_id", ["witness_id"])
    )
    clusters = members.groupBy("component").agg(
        F.min("crime_id").alias("group_id"),
        F.count("*").alias("group_crimes"),
        F.sum("witnesses").alias("group_witnesses"),
    )
    return lookup(members, clusters, "component").drop("witnesses", "component")
