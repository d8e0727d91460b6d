"""Exact link counts for each text within its connected component, without materialising the pairs.

Each text is delta-encoded as ``departures``: the symmetric difference between its shingles and the consensus set
of its component. At a threshold p / q its ``slack`` is ``(q - p) size - (q + p) |departures|``. Two texts are linked
if and only if the sum of their slacks, plus ``2 (q + p)`` for each delta shingle they share, is at least 0.

Texts with non-negative slack are therefore all linked to each other and only need to be counted. Any number of
texts with the same slack and shared delta shingles collapse into one ``variant``. Only variants with negative slack
are compared with the rest of their component, in tiles, and only the small deltas are shuffled.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import unpack_list_array, offsets_to_row_indices, concat_ranges
from blotter.llm.tasks import Columns, map_groups
from blotter.llm.tiles import TILE_KEYS, replicate_to_tiles
from blotter.operators.aggregates import count_by
from blotter.operators.joins import inner_join
from blotter.runtime import checkpoint_dataframe

# Members sampled for the majority-vote consensus set. Any set gives the same counts; a good one reduces work.
_CONSENSUS_SAMPLE_SIZE = 15
# Fixed overhead of a variant in a tile, measured in shingles, on top of the size of its delta.
_VARIANT_WEIGHT = 64


def count_links_per_text(
    members: DataFrame, threshold: Fraction, shingles_per_task: int
) -> DataFrame:
    """Return ``n_links`` per ``node``: the number of other rows linked to each copy of that text.

    ``members`` has one row per distinct text, with ``component``, ``node``, ``copies``, ``size`` and ``shingles``.
    """
    overlap_weight = 2 * (threshold.denominator + threshold.numerator)
    texts = checkpoint_dataframe(
        _assign_variants(
            checkpoint_dataframe(_delta_encode_shingles(members, threshold))
        )
    )
    variants = texts.groupBy(
        "component", F.col("variant").alias("node"), "slack", "departures"
    )
    link_counts = _reach(
        checkpoint_dataframe(variants.agg(F.sum("copies").alias("copies"))),
        overlap_weight,
        shingles_per_task,
    )
    # Exact duplicates are always linked, even when distinct texts of the same variant are not.
    is_self_linked = (
        2 * F.col("slack") + overlap_weight * F.size("departures").cast("long") >= 0
    )
    n_links = F.col("reach") + F.when(is_self_linked, 0).otherwise(F.col("copies")) - 1
    return inner_join(texts, link_counts, {"variant": "node"}).select(
        "node", n_links.alias("n_links")
    )


def _delta_encode_shingles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace each member's shingles with its ``slack`` and its delta from the consensus set (``departures``)."""

    def compute_consensus(rows: pa.Table) -> Iterator[Columns]:
        shingles, counts = np.unique(
            unpack_list_array(rows["shingles"])[0], return_counts=True
        )
        yield rows["component"][:1], [shingles[2 * counts > rows.num_rows]]

    sample_rank = F.row_number().over(Window.partitionBy("component").orderBy("node"))
    sample = members.select("component", "shingles", sample_rank.alias("draw")).filter(
        F.col("draw") <= _CONSENSUS_SAMPLE_SIZE
    )
    consensus_sets = map_groups(
        sample,
        ["component"],
        [],
        compute_consensus,
        "component long, centre array<long>",
    )
    delta = F.concat(
        F.array_except("shingles", "centre"), F.array_except("centre", "shingles")
    )
    encoded = inner_join(members, consensus_sets, "component").withColumn(
        "departures", delta
    )
    p, q = threshold.as_integer_ratio()
    slack = (q - p) * F.col("size") - (q + p) * F.size("departures").cast("long")
    return encoded.select(
        "component", "node", "copies", slack.alias("slack"), "departures"
    )


def _assign_variants(texts: DataFrame) -> DataFrame:
    """Keep only delta shingles shared with another text in the component, then add a hashed ``variant`` id."""
    postings = texts.select(
        "component", "node", F.explode("departures").alias("shingle")
    )
    shared_shingles = count_by(postings, ["component", "shingle"], "holders").filter(
        F.col("holders") > 1
    )
    shared_deltas = inner_join(
        postings, shared_shingles, ["component", "shingle"]
    ).groupBy("node")
    shared_deltas = shared_deltas.agg(
        F.sort_array(F.collect_list("shingle")).alias("departures")
    )
    texts = texts.drop("departures").join(shared_deltas, "node", "left")
    texts = texts.withColumn("departures", F.coalesce("departures", F.array()))
    return texts.withColumn("variant", F.xxhash64("component", "slack", "departures"))


def _reach(
    variants: DataFrame, overlap_weight: int, shingles_per_task: int
) -> DataFrame:
    """Return ``reach`` for each variant's ``node``: the total row count of the variants linked to it."""

    def count_tile_links(rows: pa.Table) -> Iterator[Columns]:
        is_probe = rows["as_probe"].to_numpy()
        nodes, slack, copies = (
            rows[name].to_numpy() for name in ("node", "slack", "copies")
        )
        candidate_slack = slack[~is_probe]
        candidate_copies = copies[~is_probe]
        link_counts = np.zeros_like(copies)
        candidate_link_counts = np.zeros_like(candidate_copies)
        overlaps = _intersection_sizes(
            rows["departures"].filter(is_probe), rows["departures"].filter(~is_probe)
        )
        for probe, overlap in zip(np.flatnonzero(is_probe), overlaps, strict=True):
            is_linked = overlap_weight * overlap + candidate_slack >= -slack[probe]
            link_counts[probe] = candidate_copies @ is_linked
            candidate_link_counts += copies[probe] * is_linked
        # Variants with negative slack are also probes, so their links are counted on the probe side only.
        link_counts[~is_probe] = candidate_link_counts * (candidate_slack >= 0)
        yield nodes, link_counts

    core = variants.filter(F.col("slack") >= 0)
    core_counts = inner_join(
        core, core.groupBy("component").agg(F.sum("copies").alias("reach")), "component"
    )
    tiles = replicate_to_tiles(
        variants,
        "component",
        F.col("slack") < 0,
        F.size("departures") + _VARIANT_WEIGHT,
        shingles_per_task,
    )
    tile_counts = map_groups(
        tiles, ["component", *TILE_KEYS], [], count_tile_links, "node long, reach long"
    )
    return (
        tile_counts.union(core_counts.select("node", "reach"))
        .groupBy("node")
        .agg(F.sum("reach").alias("reach"))
    )


def _intersection_sizes(
    probes: pa.ChunkedArray, candidates: pa.ChunkedArray
) -> Iterator[np.ndarray]:
    """For each set in ``probes``, yield the size of its intersection with every set in ``candidates``."""
    (probe_elements, probe_offsets), (elements, offsets) = unpack_list_array(
        probes
    ), unpack_list_array(candidates)
    order = np.argsort(elements)
    postings = offsets_to_row_indices(offsets)[order]
    left, right = (
        np.searchsorted(elements[order], probe_elements, side)
        for side in ("left", "right")
    )
    for start, end in itertools.pairwise(probe_offsets):
        matches = concat_ranges(left[start:end], right[start:end] - left[start:end])
        yield np.bincount(postings[matches], minlength=len(candidates))
