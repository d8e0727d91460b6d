"""Partition a corpus into blocks such that texts in different blocks are guaranteed to be dissimilar.

Unrelated texts have a Jaccard distance of almost exactly 1 from each other and from any pivot, so the triangle
inequality cannot prune them. An overlap bound can: of a text's n shingles, at most ``n - ceil(threshold n)`` are
missing from any similar text. This blocking step does no pairwise comparison or linking and has no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import to_list_array
from blotter.llm.shingles import shingle_sets
from blotter.llm.tasks import Columns, map_batches
from blotter.operators.aggregates import count_by
from blotter.operators.components import connected_components
from blotter.operators.joins import inner_join

# Ratio of shingles sampled to the number of unique shingles needed to prove that a text has no match.
_OVERSAMPLING = 1.5


def profile_texts(
    texts_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle count (``size``) and an ``is_alone`` flag for each distinct ``node``.

    ``is_alone`` is true if a text has too many unique shingles to be similar to any other. Only shingles in one hash
    range, the same for all texts, are sampled; the flag is false when the sample is inconclusive.
    """
    max_hash = min(int(_OVERSAMPLING * (1 - threshold) * 2**64), 2**64 - 1)

    def sample_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = shingle_sets(batch["text"], shingle_size)
        nodes = batch["node"].to_numpy()
        sizes = np.diff(offsets)
        sampled_indices = np.flatnonzero(shingles <= max_hash)
        sample_counts = np.diff(np.searchsorted(sampled_indices, offsets))
        yield shingles[sampled_indices].view(np.int64), nodes.repeat(
            sample_counts
        ), np.zeros(len(sampled_indices), np.int64)
        # Emit one extra row per text, keyed by its node id, to carry its size through the aggregation.
        yield nodes, nodes, sizes

    shingle_stats = map_batches(
        texts_df, sample_shingles, "shingle long, node long, size long"
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.min("node").alias("node"),
        F.max("node").alias("other"),
        F.max("size").alias("size"),
    )
    unique_counts = shingle_stats.filter(F.col("node") == F.col("other")).groupBy(
        "node"
    )
    unique_counts = unique_counts.agg(
        F.max("size").alias("size"), (F.count("*") - 1).alias("own")
    )
    return unique_counts.select(
        "node",
        "size",
        _is_below_threshold(F.col("size") - F.col("own"), threshold).alias("is_alone"),
    )


def shingle_texts(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``node``, ``size`` and ``shingles`` for each row of ``texts_df``."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = shingle_sets(batch["text"], shingle_size)
        yield batch["node"], np.diff(offsets), to_list_array(
            shingles.view(np.int64), offsets
        )

    return map_batches(
        texts_df, shingle_batch, "node long, size long, shingles array<long>"
    )


def assign_regions(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``region``, a blocking key shared by any two similar sets. Sets that cannot have a match are dropped.

    Uses prefix filtering: with shingles ordered from rare to common, the first one that two similar sets share must
    come early enough in both for the threshold to be reachable. Regions are the connected components of sets linked
    by these prefix shingles. Shingles that occur in the same sets are grouped together, and a widely quoted passage
    falls outside the prefix, so it does not link the texts that quote it.
    """
    postings_df = sets_df.select("node", F.explode("shingles").alias("shingle"))
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor("node").alias("tie")
    )
    shared_df = inner_join(
        postings_df, shingle_stats_df.filter(F.col("holders") > 1), "shingle"
    )
    shingle_groups_df = count_by(
        shared_df, ["node", "holders", "tie"], "shingles"
    ).join(sets_df.select("node", "size"), "node")

    suffix_window = Window.partitionBy("node").orderBy(F.desc("holders"), "tie")
    shingle_groups_df = shingle_groups_df.withColumn(
        "remaining", F.sum("shingles").over(suffix_window)
    )
    prefix_df = shingle_groups_df.filter(
        ~_is_below_threshold(F.col("remaining"), threshold)
    )
    regions_df = connected_components(
        prefix_df.select(F.col("node").alias("a"), F.col("tie").alias("b"))
    )
    return sets_df.join(regions_df.withColumnRenamed("component", "region"), "node")


def _is_below_threshold(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator < F.col("size") * threshold.numerator
