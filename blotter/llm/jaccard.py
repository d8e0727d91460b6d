"""An exact Jaccard self-join of documents on word shingles, implemented as a metric-space similarity join.

Each neighbourhood of the corpus starts as one region. Pivots partition a region into Voronoi regions, documents
near a boundary are replicated into window regions, and the child regions are joined recursively: by Spark while
they are too large for one task, then locally within a task. A region that pivots cannot split is skewed around its
central pivot; only members not anchored to that pivot are compared with the rest, in tiles. Results are never
truncated or approximated.

Texts and shingles are identified by 64-bit hashes, so expect about one false duplicate pair in six billion texts.
"""

import itertools
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import to_list_array, lengths_to_offsets
from blotter.llm.link_counts import count_links_per_text
from blotter.llm.neighbourhoods import assign_regions, profile_texts, shingle_texts
from blotter.llm.tasks import (
    Columns,
    map_groups,
    short_lived_shuffles,
    sanitize_text,
    temp_column_name,
)
from blotter.llm.tiles import TILE_KEYS, replicate_to_tiles
from blotter.llm.voronoi import (
    PIVOT_CANDIDATES,
    MAX_SPLIT_COST_RATIO,
    Edges,
    Sets,
    Split,
    find_region_edges,
    find_probe_edges,
)
from blotter.operators.aggregates import union_by_name, count_by
from blotter.operators.components import connected_components
from blotter.operators.joins import broadcast_if_small, inner_join, lookup
from blotter.runtime import checkpoint_dataframe

# Shingle limit for a region joined in a single task, and for each side of a tile.
MAX_SHINGLES_PER_TASK = 2**18
# Lists of texts grow with the corpus, so broadcast them only while their hash table fits in about 10 MB.
BROADCAST_TEXTS = 100_000

_LINKS_SCHEMA = "a long, b long"


def find_similarity_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    shingles_per_task: int = MAX_SHINGLES_PER_TASK,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if their shingle sets (n-grams of length ``words``) have a Jaccard similarity of at
    least ``threshold``. Only ``doc_id`` and ``text`` are read, and texts are never truncated. Null texts and texts
    without words have no shingles and no links. Repeated rows are treated as duplicates, null ids are ignored when
    choosing the smallest id, and empty input returns no rows.

    ``count_links`` adds ``n_links``, the exact number of other rows directly linked to each row.
    """
    doc_nodes = checkpoint_dataframe(
        docs.select("doc_id", _text_node_id().alias("node"))
    )
    components, sets = _cluster_distinct_texts(
        docs, words, threshold, shingles_per_task
    )
    texts = (
        doc_nodes.groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .join(components, "node")
    )
    min_doc_ids = (
        texts.filter(F.col("size") > 0)
        .groupBy("component")
        .agg(F.min("first").alias("lowest"))
    )
    columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "doc_id").alias("component_id"),
    ]
    if count_links:
        components = _with_link_counts(
            texts, sets, _as_fraction(threshold), shingles_per_task
        )
        columns.append("n_links")
    return lookup(
        doc_nodes, lookup(components, min_doc_ids, "component"), "node"
    ).select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    shingles_per_task: int = MAX_SHINGLES_PER_TASK,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component from ``find_similarity_components``.

    All columns are preserved and repeated rows are deduplicated. Rows without words belong to no component and are
    all kept.
    """
    components, _ = _cluster_distinct_texts(docs, words, threshold, shingles_per_task)
    row_counts = docs.groupBy(_text_node_id().alias("node"), "doc_id").agg(
        F.count("*").alias("rows")
    )
    row_counts = checkpoint_dataframe(
        inner_join(row_counts, components.filter(F.col("size") > 0), "node")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "node")
    ranked = inner_join(
        row_counts,
        row_counts.groupBy("component").agg(F.min(sort_key).alias("best")),
        "component",
    )

    # Most rows pass through, so list only the duplicate keys and broadcast them if small to avoid shuffling text.
    node_col = temp_column_name()
    keep_col = temp_column_name()
    rank_col = temp_column_name()
    duplicate_keys = ranked.withColumn(keep_col, sort_key == F.col("best")).filter(
        ~F.col(keep_col) | (F.col("rows") > 1)
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys.select(F.col("node").alias(node_col), "doc_id", keep_col),
        BROADCAST_TEXTS,
    )
    flagged = lookup(
        docs.withColumn(node_col, _text_node_id()),
        duplicate_keys,
        [node_col, "doc_id"],
        null_safe=True,
    )
    tied_rows = flagged.filter(F.col(keep_col)).withColumn(
        rank_col, F.to_json(F.struct("*"))
    )
    tied_rows = tied_rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(node_col).orderBy(rank_col))
    )
    deduplicated = flagged.filter(F.col(keep_col).isNull()).union(
        tied_rows.filter(F.col(rank_col) == 1).drop(rank_col)
    )
    return deduplicated.drop(node_col, keep_col)


def find_spanning_links(
    regions: DataFrame,
    threshold: Fraction,
    shingles_per_task: int = MAX_SHINGLES_PER_TASK,
) -> DataFrame:
    """Return enough similar pairs ``(a, b)`` to span the connected components of each region's similarity graph.

    ``regions`` has the columns ``region``, ``node``, ``size`` and ``shingles``. Each level's links are checkpointed
    before the next level starts, so no query plan, or task's copy of it, contains joins from more than one level.
    """

    def join_region(rows: pa.Table) -> Iterator[Columns]:
        return _links_to_batches(find_region_edges(Sets.of(rows), threshold))

    links = []
    for depth in itertools.count():
        regions = checkpoint_dataframe(regions)
        region_stats = regions.groupBy("region").agg(
            F.sum("size").alias("weight"), F.count("*").alias("members")
        )
        oversized = broadcast_if_small(
            region_stats.filter(
                (F.col("weight") > shingles_per_task) & (F.col("members") > 1)
            )
        )
        local_links = map_groups(
            regions.join(oversized, "region", "left_anti"),
            ["region"],
            ["node"],
            join_region,
            _LINKS_SCHEMA,
        )
        if oversized.isEmpty():
            links.append(local_links)
            break

        assignments = checkpoint_dataframe(
            _split_regions(
                regions.join(oversized, "region"), depth, threshold, shingles_per_task
            )
        )
        anchor_links = (
            assignments.filter(F.col("node") != F.col("anchor"))
            .select("node", "anchor")
            .toDF("a", "b")
        )
        children = assignments.withColumn("child", F.explode("children"))
        child_sizes = (
            children.groupBy("region", "members", "child")
            .count()
            .groupBy("region", "members")
        )
        cost_ratios = child_sizes.agg(
            F.sum((F.col("count") / F.col("members")) ** 2).alias("share")
        )
        splittable = broadcast_if_small(
            cost_ratios.filter(F.col("share") <= MAX_SPLIT_COST_RATIO).select("region")
        )
        skewed_links = _join_skewed_regions(
            assignments.join(splittable, "region", "left_anti"),
            threshold,
            shingles_per_task,
        )
        links.append(
            checkpoint_dataframe(
                union_by_name([local_links, anchor_links, skewed_links])
            )
        )
        if splittable.isEmpty():
            break
        child_region_id = F.xxhash64("region", "child").alias("region")
        regions = children.join(splittable, "region").select(
            child_region_id, "node", "size", "shingles"
        )
    return union_by_name(links)


def _text_node_id() -> Column:
    return F.xxhash64(sanitize_text("text"))


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)


def _cluster_distinct_texts(
    docs: DataFrame, words: int, min_similarity: float, shingles_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``node``, ``size`` and ``component`` per distinct text, and the shingle sets of match candidates."""
    if words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "words must be positive, and the threshold above 0 and at most 1"
        )
    threshold = _as_fraction(min_similarity)
    texts = docs.select(
        _text_node_id().alias("node"), sanitize_text("text").alias("text")
    )
    with short_lived_shuffles(docs.sparkSession):
        profiles = checkpoint_dataframe(profile_texts(texts, words, threshold))
        candidate_nodes = profiles.filter(
            ~F.col("is_alone") & (F.col("size") > 0)
        ).select("node")
        candidate_nodes = broadcast_if_small(candidate_nodes, BROADCAST_TEXTS)
        sets = checkpoint_dataframe(
            shingle_texts(
                texts.join(candidate_nodes, "node", "left_semi").distinct(), words
            )
        )
        components = connected_components(
            find_spanning_links(
                assign_regions(sets, threshold), threshold, shingles_per_task
            )
        )
        component = F.coalesce("component", "node").alias("component")
        return (
            checkpoint_dataframe(
                profiles.join(components, "node", "left").select(
                    "node", "size", component
                )
            ),
            sets,
        )


def _with_link_counts(
    texts: DataFrame, sets: DataFrame, threshold: Fraction, shingles_per_task: int
) -> DataFrame:
    """Add ``n_links``. A text in a singleton component links only to its exact duplicates, and only if it has words."""
    with short_lived_shuffles(texts.sparkSession):
        non_singletons = count_by(texts, ["component"], "texts").filter(
            F.col("texts") > 1
        )
        linked_texts = inner_join(texts, non_singletons, "component").select(
            "component", "node", "copies"
        )
        linked_texts = broadcast_if_small(linked_texts, BROADCAST_TEXTS)
        link_counts = checkpoint_dataframe(
            count_links_per_text(
                sets.join(linked_texts, "node"), threshold, shingles_per_task
            )
        )
    duplicate_count = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
    return texts.join(link_counts, "node", "left").withColumn(
        "n_links", F.coalesce("n_links", duplicate_count)
    )


def _split_regions(
    regions: DataFrame, depth: int, threshold: Fraction, shingles_per_task: int
) -> DataFrame:
    """Assign each member its child regions (``children``) and its ``anchor``, if any.

    Each region is hash-partitioned into blocks, and the same small sample of pivot candidates is replicated to each.
    """

    def split_block(rows: pa.Table) -> Iterator[Columns]:
        sets = Sets.of(rows)
        is_candidate = rows["is_candidate"].to_numpy()
        if not is_candidate.all():
            split = Split.of(
                sets.take(~is_candidate), sets.take(is_candidate), threshold
            )
            children = to_list_array(
                np.nonzero(split.inside.T)[1],
                lengths_to_offsets(split.inside.sum(axis=0)),
            )
            members = rows.filter(~is_candidate).select(
                ["region", "members", "node", "size", "shingles"]
            )
            yield *members.columns, children, pa.array(
                split.anchors, mask=~split.is_anchored
            )

    n_blocks = F.least(F.ceil(F.col("weight") / shingles_per_task), F.col("members"))
    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("node", F.lit(depth)), "node")
    )
    candidates = (
        regions.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= PIVOT_CANDIDATES)
        .drop("draw")
    )
    candidates = candidates.select(
        "*", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"), F.lit(True)
    )
    block_id = F.pmod(F.xxhash64("node"), n_blocks).alias("block")
    block_rows = regions.select(
        "*", block_id, F.lit(False).alias("is_candidate")
    ).union(candidates)
    schema = "region long, members long, node long, size long, shingles array<long>, children array<long>, anchor long"
    return map_groups(block_rows, ["region", "block"], ["node"], split_block, schema)


def _join_skewed_regions(
    assignments: DataFrame, threshold: Fraction, shingles_per_task: int
) -> DataFrame:
    def join_tile(rows: pa.Table) -> Iterator[Columns]:
        sets = Sets.of(rows)
        is_probe = rows["as_probe"].to_numpy()
        is_anchored = rows["is_anchored"].to_numpy()
        return _links_to_batches(
            find_probe_edges(
                sets.take(is_probe),
                sets.take(~is_probe),
                is_anchored[~is_probe],
                threshold,
            )
        )

    members = assignments.select(
        "region",
        "node",
        "size",
        "shingles",
        F.col("anchor").isNotNull().alias("is_anchored"),
    )
    tiles = replicate_to_tiles(
        members, "region", ~F.col("is_anchored"), F.col("size"), shingles_per_task
    )
    return map_groups(tiles, ["region", *TILE_KEYS], ["node"], join_tile, _LINKS_SCHEMA)


def _links_to_batches(links: Iterable[Edges]) -> Iterator[Columns]:
    endpoints = np.hstack([np.empty((2, 0), np.int64), *links])
    yield endpoints[:, endpoints[0] != endpoints[1]]
