"""Connected components by randomised contraction.

In each pass, every task contracts each locally connected set of nodes into the node with the lowest random
priority. The contracted graph is the input to the next pass, so even a long chain needs only a
logarithmic number of passes (compare Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.conditions import all_not_null
from blotter.operators.joins import inner_join, lookup
from blotter.runtime import checkpoint_dataframe

# Maximum number of Arrow batches (10,000 edges each by default) that a task merges in memory at a time.
MAX_BATCHES = 400
# At or below this edge count, finish in a single task to avoid several more distributed passes.
MAX_FINAL_PASS_EDGES = 200_000


def build_shared_link_edges(
    memberships: DataFrame, node: str, link_keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes sharing the same non-null ``link_keys``.

    Each node is connected to the lowest node id in its group, so n nodes need n - 1 edges instead of all pairs.
    """
    members = memberships.filter(all_not_null(node, *link_keys)).select(
        F.col(node).alias("a"), *link_keys
    )
    groups = members.groupBy(*link_keys).agg(
        F.min("a").alias("b"), F.max("a").alias("_highest")
    )
    shared_links = groups.filter(F.col("b") < F.col("_highest"))
    return (
        inner_join(members, shared_links, link_keys)
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def with_component(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node id of each row's connected component. Ids must be integers."""
    labelled = lookup(df, connected_components(edges), {node: "node"})
    return checkpoint_dataframe(
        labelled.withColumn("component", F.coalesce("component", node))
    )


def connected_components(
    edges: DataFrame, max_final_pass_edges: int = MAX_FINAL_PASS_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the undirected edges ``(a, b)``."""
    labels_by_pass, is_last = [], False
    for seed in itertools.count():
        contracted = checkpoint_dataframe(_merge_pass(edges, seed, is_last))
        is_resolved = F.col("root") == F.col("component")
        labels_by_pass.append(
            contracted.filter(is_resolved).select("node", "component")
        )
        edges = contracted.filter(~is_resolved).select(
            F.col("root").alias("a"), F.col("component").alias("b")
        )
        if not (edge_count := edges.count()):
            break
        is_last = edge_count <= max_final_pass_edges

    labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        final_labels = labels.withColumnRenamed("component", "final")
        labels = lookup(pass_labels, final_labels, {"component": "node"})
        labels = labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _merge_pass(edges: DataFrame, seed: int, is_last: bool) -> DataFrame:
    """Run a contraction pass. Return a row per node and task-local ``root``, with its lowest root as ``component``."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # Rebalancing co-locates a node's edges unless there are too many for one task. Any partitioning is correct.
    partitioned = (
        edges.repartition(1)
        if is_last
        else edges.distinct().select(F.inline(both_directions)).hint("rebalance", "a")
    )
    priorities = [F.xxhash64(end, F.lit(seed)).alias(f"{end}_priority") for end in "ab"]
    roots = partitioned.select("a", "b", *priorities).mapInArrow(
        _make_partition_merger(), "node bigint, root bigint"
    )
    # A node has at most one row per few million edges here, so its window partition is small.
    return roots.withColumn(
        "component", F.min("root").over(Window.partitionBy("node"))
    ).distinct()


def _make_partition_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function. A closure is pickled by value, so executors do not need this package."""

    def contract_edges(edges: pa.Table) -> pa.RecordBatch:
        a, b, a_priority, b_priority = (column.to_numpy() for column in edges.columns)
        # Reindex the nodes from 0 in priority order.
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(
            np.concatenate([a_priority, b_priority])[first_indices], kind="stable"
        )
        nodes = nodes[priority_order].astype(np.int64)
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)

        # Union-find: link each root to its lowest neighbour and compress paths until no edge spans two trees.
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    return lambda batches: (
        contract_edges(pa.Table.from_batches(chunk))
        for chunk in itertools.batched(batches, MAX_BATCHES)
    )
