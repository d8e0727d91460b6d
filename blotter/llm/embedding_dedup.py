"""Near-duplicate embedding detection with sorted LSH passes (after Charikar, "Similarity estimation techniques").

Each pass computes a random-hyperplane hash key per vector, sorts by that key, and compares each vector with the next
``window`` vectors. Similar vectors tend to share a long key prefix and therefore sort close together. The verified
pairs from all passes are merged into connected components.

In a dense cluster, more than ``window`` vectors can share a prefix. Rows are therefore counted per prefix bucket, and
oversized buckets are compared in tiles, skipping pairs already in the same component. Two vectors with a common
prefix are thus always compared, regardless of how the others are distributed.

Every pass shuffles the table, so vectors are quantized to int8 to reduce shuffle size. Quantization introduces a
known angular error; only pairs within that error margin of the threshold are verified at full precision.

A window cannot cover every match in a large cluster of duplicates, so links are then counted exactly within each
component. Vectors within half the threshold angle of the centroid all link to each other and are counted without
comparison; the rest are compared with the whole component, in tiles.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
)
from blotter.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    short_lived_shuffles,
    with_computed_columns,
)
from blotter.llm.tiles import TILE_KEYS, replicate_to_tiles
from blotter.llm.vectors import (
    group_by_dimension,
    is_valid_vector,
    to_matrix,
    random_projection,
)
from blotter.operators.aggregates import union_by_name, count_by
from blotter.operators.components import connected_components
from blotter.operators.joins import inner_join, lookup
from blotter.operators.ordering import add_row_numbers
from blotter.runtime import checkpoint_dataframe

_KEY_BITS = 63
_WINDOWS_PER_BLOCK = 16
# Limits disk usage: only one job's shuffle files are kept at a time.
_PASSES_PER_JOB = 8
# Upper bounds on the rounding error of a cosine similarity in double and single precision.
_ROUNDING, _SINGLE_ROUNDING = 1e-9, 1e-4


def find_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 512,
    recall: float = 0.995,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` for each row.

    Two vectors are linked if their cosine similarity is at least ``threshold``; there are no false positives. The
    number of passes is chosen so that an isolated pair exactly at the threshold is found with probability
    ``recall``, even inside a cluster.

    Only ``vec_id`` and ``embedding`` are read. Null, empty and zero vectors, and those with null or non-finite
    values, are never linked, nor are vectors of different dimensions. Duplicate rows link to each other. A null id
    is never the smallest, and is kept only if its component has no other id. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1 or window < 1:
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the window be positive"
        )
    vector = F.when(is_valid_vector("embedding"), F.col("embedding")).alias("vector")
    rows = checkpoint_dataframe(
        embeddings.select(
            "vec_id", vector, F.monotonically_increasing_id().alias("node")
        )
    )
    vectors = rows.filter(F.col("vector").isNotNull())
    count = vectors.count()
    jobs = list(
        itertools.batched(
            range(estimate_num_passes(count, threshold, window, recall)),
            _PASSES_PER_JOB,
        )
    )
    with short_lived_shuffles(embeddings.sparkSession):
        candidates = union_by_name(
            [
                checkpoint_dataframe(
                    _run_sorted_passes(vectors, passes, threshold, window)
                )
                for passes in jobs
            ]
        )
        members = checkpoint_dataframe(
            vectors.join(
                connected_components(
                    _verify_candidate_pairs(candidates, vectors, threshold)
                ),
                "node",
            )
        )
        if count > window:
            distinct_vectors = checkpoint_dataframe(
                _deduplicate_vectors(vectors, members)
            )
            prefix_bits = _prefix_bits(count, window)
            candidates = [
                checkpoint_dataframe(
                    _run_tiled_passes(
                        distinct_vectors, job, prefix_bits, threshold, window, tile_rows
                    )
                )
                for job in jobs
            ]
            missed_edges = checkpoint_dataframe(
                _verify_candidate_pairs(union_by_name(candidates), vectors, threshold)
            )
            if not missed_edges.isEmpty():
                edges = missed_edges.union(members.select("node", "component"))
                members = checkpoint_dataframe(
                    vectors.join(connected_components(edges), "node")
                )

    min_ids = members.groupBy("component").agg(F.min("vec_id").alias("lowest"))
    linked = lookup(members.select("node", "component"), min_ids, "component")
    linked = linked.join(_count_links(members, threshold, tile_rows), "node", "left")
    component_id = F.coalesce("lowest", "vec_id")
    return rows.join(linked, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def estimate_num_passes(
    vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the number of passes needed to reach ``recall``.

    A pair collides if its keys share a prefix of ``_prefix_bits`` bits. The probability depends only on its angle.
    """
    if vectors <= window or threshold == 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        vectors, window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _prefix_bits(vectors: int, window: int) -> int:
    """Return the prefix length at which uniformly distributed vectors fill at most half a window per bucket."""
    return math.ceil(math.log2(2 * vectors / window))


def _keys(vectors: pa.Array, pass_id: int) -> np.ndarray:
    return (random_projection(vectors, _KEY_BITS, seed=pass_id) > 0) @ (
        1 << np.arange(_KEY_BITS)
    )


def _run_sorted_passes(
    vectors: DataFrame, passes: Sequence[int], threshold: float, window: int
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the definite matches, plus borderline pairs that could merge components."""

    def compute_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        for pass_id in passes:
            key = _keys(batch["vector"], pass_id)
            yield np.full(len(key), pass_id), batch[
                "vector"
            ].value_lengths(), key, batch["vec_id"], batch["node"]

    def compare_neighbours(rows: pa.Table) -> Iterator[Columns]:
        nodes, (unit_vectors, candidate_cutoff, match_cutoff) = rows[
            "node"
        ].to_numpy(), _dequantize(rows, threshold)
        roots = np.arange(len(nodes))
        for start in range(0, len(nodes), window):
            cosines = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
            )
            pairs = np.array(
                np.unravel_index(
                    np.flatnonzero(cosines >= candidate_cutoff), cosines.shape
                )
            )
            pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[1] <= pairs[0] + window)]
            roots = _union_components(
                roots, start + pairs[:, cosines[*pairs] >= match_cutoff]
            )
            unmerged_pairs = start + pairs[:, np.not_equal(*roots[start + pairs])]
            yield *nodes[unmerged_pairs], np.zeros(unmerged_pairs.shape[1], bool)
        merged = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes[merged], nodes[roots[merged]], np.ones(len(merged), bool)

    # Sort only the keys, then join the vectors directly to their blocks, which overlap by one window.
    keyed = map_batches(
        vectors, compute_keys, "pass long, length int, key long, vec_id long, node long"
    )
    ranked = add_row_numbers(keyed, "place", ["pass", "length", "key", "vec_id"])
    blocks = (
        F.floor((F.col("place") - offset) / (window * _WINDOWS_PER_BLOCK))
        for offset in (0, window)
    )
    ranked = ranked.withColumn(
        "block", F.explode(F.array_distinct(F.array(*blocks)))
    ).drop("key", "vec_id")
    quantized = with_computed_columns(
        vectors, F.col("vector"), _quantize, "code binary, turn double"
    )
    ranked = ranked.join(quantized.select("node", "code", "turn"), "node")
    schema = "a long, b long, is_sure boolean"
    return map_groups(
        ranked, ["block", "pass", "length"], ["place"], compare_neighbours, schema
    )


def _deduplicate_vectors(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """Return one ``node`` and a count of ``copies`` per ``vector`` and ``component`` (null for singletons)."""
    grouped = members.groupBy("component", "vector").agg(
        F.min("node").alias("node"), F.count("*").alias("copies")
    )
    singletons = vectors.join(members.select("node"), "node", "left_anti").select(
        "vector", "node", F.lit(1).alias("copies")
    )
    return grouped.unionByName(singletons, allowMissingColumns=True)


def _run_tiled_passes(
    distinct_vectors: DataFrame,
    passes: Sequence[int],
    prefix_bits: int,
    threshold: float,
    window: int,
    tile_rows: int,
) -> DataFrame:
    """Like ``_run_sorted_passes``, but compare all cross-component pairs in prefix buckets larger than ``window``."""

    def compute_prefixes(vectors: pa.Array) -> Columns:
        keys = np.column_stack([_keys(vectors, pass_id) for pass_id in passes])
        return [
            to_list_array(
                keys.ravel() >> (_KEY_BITS - prefix_bits),
                len(passes) * np.arange(len(vectors) + 1),
            )
        ]

    def compare_tile(rows: pa.Table) -> Iterator[Columns]:
        nodes, (unit_vectors, candidate_cutoff, match_cutoff) = rows[
            "node"
        ].to_numpy(), _dequantize(rows, threshold)
        _, first_indices, groups = np.unique(
            rows["group"].to_numpy(), return_index=True, return_inverse=True
        )
        initial_roots = first_indices[groups]
        as_probe = rows["as_probe"].to_numpy()
        probes = np.flatnonzero(as_probe)
        targets = np.flatnonzero(~as_probe)
        cosines = unit_vectors[probes] @ unit_vectors[targets].T
        candidate_indices = np.nonzero(
            (cosines >= candidate_cutoff)
            & (initial_roots[probes, None] != initial_roots[targets])
        )
        pairs = np.array([probes[candidate_indices[0]], targets[candidate_indices[1]]])
        roots = _union_components(
            initial_roots.copy(), pairs[:, cosines[candidate_indices] >= match_cutoff]
        )
        unmerged_pairs = pairs[:, np.not_equal(*roots[pairs])]
        yield *np.sort(nodes[unmerged_pairs], axis=0), np.zeros(
            unmerged_pairs.shape[1], bool
        )
        merged = first_indices[roots[first_indices] != first_indices]
        yield nodes[merged], nodes[roots[merged]], np.ones(len(merged), bool)

    schema = "code binary, turn double, prefixes array<long>"
    keyed = with_computed_columns(
        distinct_vectors,
        F.col("vector"),
        lambda vectors: [*_quantize(vectors), *compute_prefixes(vectors)],
        schema,
    )
    keyed = checkpoint_dataframe(
        keyed.withColumn("length", F.size("vector")).drop("vector")
    )
    buckets = F.transform(
        "prefixes", lambda prefix, pass_index: F.xxhash64(pass_index, "length", prefix)
    )
    keyed = keyed.withColumn("bucket", F.explode(buckets)).drop("prefixes")

    # Skip comparisons within each bucket's largest component, so cost stays linear for a cluster of near-duplicates.
    sizes = keyed.groupBy("bucket", "component").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("vectors")
    )
    largest = F.max(
        F.when(F.col("component").isNotNull(), F.struct("vectors", "component"))
    )["component"]
    bucket_stats = sizes.groupBy("bucket").agg(
        F.sum("rows").alias("rows"), largest.alias("largest")
    )
    oversized = inner_join(keyed, bucket_stats.filter(F.col("rows") > window), "bucket")
    group = F.coalesce("component", "node")
    is_probe = ~group.eqNullSafe(F.col("largest"))
    oversized = oversized.select(
        "bucket",
        "length",
        "node",
        "code",
        "turn",
        group.alias("group"),
        is_probe.alias("probes"),
    )
    tiles = replicate_to_tiles(
        oversized, "bucket", F.col("probes"), F.lit(1), tile_rows
    )
    return map_groups(
        tiles,
        ["bucket", "length", *TILE_KEYS],
        [],
        compare_tile,
        "a long, b long, is_sure boolean",
    )


def _dequantize(rows: pa.Table, threshold: float) -> tuple[np.ndarray, float, float]:
    """Return the dequantized unit vectors and their cosine cutoffs for a candidate pair and a definite match."""
    unit_vectors = (
        unpack_binary_array(rows["code"], np.int8)[0]
        .astype(np.float32)
        .reshape(len(rows), -1)
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    angle = math.acos(threshold)
    margin = 2 * rows["turn"].to_numpy().max()
    return (
        unit_vectors,
        math.cos(angle + margin) - _SINGLE_ROUNDING,
        math.cos(max(angle - margin, 0)) + _SINGLE_ROUNDING,
    )


def _quantize(vectors: pa.Array) -> Columns:
    """Quantize each vector's direction to int8 and return the codes with their angular error."""
    normalized, offsets = unpack_list_array(_l2_normalize(vectors))
    max_abs = np.maximum.reduceat(np.abs(normalized), offsets[:-1])
    codes = np.rint(127 * normalized / max_abs.repeat(np.diff(offsets))).astype(np.int8)
    chord_lengths = np.sqrt(
        np.add.reduceat(
            (
                unpack_list_array(_l2_normalize(to_list_array(codes, offsets)))[0]
                - normalized
            )
            ** 2,
            offsets[:-1],
        )
    )
    return to_binary_array(codes, offsets), 2 * np.arcsin(chord_lengths / 2)


def _verify_candidate_pairs(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the definite matches, plus the borderline pairs that meet the threshold at full precision."""

    def verify(batch: pa.RecordBatch) -> Iterator[Columns]:
        for indices, left in group_by_dimension(batch["first"]):
            left = _rescale_rows(left)
            right = _rescale_rows(to_matrix(batch["second"].take(indices)))
            cosines = np.vecdot(left, right) / (
                np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            )
            yield batch.select(["a", "b"]).take(indices[cosines >= threshold]).columns

    pairs = candidates.filter(~F.col("is_sure")).distinct()
    for node_col, vector_col in [("a", "first"), ("b", "second")]:
        pairs = pairs.join(
            vectors.select("node", "vector").toDF(node_col, vector_col), node_col
        )
    return (
        candidates.filter("is_sure")
        .select("a", "b")
        .union(map_batches(pairs, verify, "a long, b long"))
    )


def _count_links(members: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Compute ``n_links`` for each ``node``: the number of other nodes in its ``component`` that it links to."""

    def count_tile_links(rows: pa.Table) -> Iterator[Columns]:
        matrix = to_matrix(rows["vector"])
        nodes = rows["node"].to_numpy()
        as_probe = rows["as_probe"].to_numpy()
        is_link = _cosine_similarities(matrix[as_probe], matrix[~as_probe]) >= threshold
        is_link &= nodes[as_probe, None] != nodes[~as_probe]
        in_core = rows["in_core"].to_numpy()[~as_probe]
        yield nodes[as_probe], is_link.sum(axis=1)
        yield nodes[~as_probe][in_core], is_link.sum(axis=0)[in_core]

    members = checkpoint_dataframe(_with_core_flag(members, threshold))
    core = members.filter("in_core").select("component", "node")
    core_counts = inner_join(
        core, count_by(core, ["component"], "size"), "component"
    ).select("node", F.col("size") - 1)
    tiles = replicate_to_tiles(
        members, "component", ~F.col("in_core"), F.lit(1), tile_rows
    )
    tile_counts = map_groups(
        tiles, ["component", *TILE_KEYS], [], count_tile_links, "node long, links long"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add ``in_core``, true for members within half the threshold angle of their component's mean direction."""

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    members = with_computed_columns(
        members,
        F.col("vector"),
        lambda vectors: [_l2_normalize(vectors)],
        "unit array<double>",
    )
    sums = (
        members.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING
    in_core = (
        dot("unit", "centre") > min_cosine * F.sqrt(dot("centre", "centre"))
    ).alias("in_core")
    return inner_join(members, centroids, "component").select(
        "component", "node", "vector", in_core
    )


def _l2_normalize(vectors: pa.Array) -> pa.LargeListArray:
    values, offsets = unpack_list_array(vectors)
    values = values.astype(np.float64)
    return to_list_array(
        values
        / np.hypot.reduceat(np.abs(values), offsets[:-1]).repeat(np.diff(offsets)),
        offsets,
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def _union_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run union-find with path compression on ``pairs``, so each row points to the lowest row in its component."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
