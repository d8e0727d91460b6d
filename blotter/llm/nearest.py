"""Approximate Euclidean nearest neighbours through a few stable projections (Sun, Wang, Qin, Zhang and Lin, "SRS").

Under m Gaussian projections, a squared distance is multiplied by a chi-square variable with m degrees of freedom.
A kd-tree hands out points by their projected distance, and each is verified on the original vectors. The search
stops once the projected distance is so large that, by the chi-square distribution, a point nearer than the k-th
found would have come up already with the chance ``confidence``.

The top of the tree parts the table into cells, and tasks hold the subtrees. A query first searches its own cell;
the same test then says which other cells it has to visit.
"""

import bisect
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.kd_tree import KdCuts, KdTree
from blotter.llm.tasks import (
    Columns,
    split_batches_by_key,
    map_partitions,
    with_computed_columns,
)
from blotter.llm.vectors import is_valid_vector, to_matrix, random_projection
from blotter.operators.aggregates import first_per_key
from blotter.operators.joins import broadcast_if_small
from blotter.runtime import checkpoint_dataframe

_SEED = 0
_SHARD_KEYS = ("cell", "length", "shard")
# Equal vectors may be projected a rounding error apart. This share of a query's squared length covers that.
_ROUNDING_TOLERANCE = 1e-24


@dataclass(frozen=True)
class ProjectionIndex:
    """``rows`` has every usable vector with its cell and shard, and ``shards`` the number of shards of each cell."""

    projections: int
    cuts: KdCuts
    rows: DataFrame
    shards: DataFrame


def build_index(
    embeddings: DataFrame,
    projections: int = 16,
    cell_rows: int = 8192,
    max_sample: int = 2**17,
) -> ProjectionIndex:
    """Index all rows by ``vec_id`` and ``embedding``. The top cuts are fitted on about ``max_sample`` of them.

    A cell with more than twice ``cell_rows``, such as one full of copies, is dealt out into shards. Rows with a
    null id, or a vector that is null, empty or zero or holds a null or non-finite number, take no part. Of the
    usable rows that share an id, the one with the lowest vector stands for it.
    """
    rows = checkpoint_dataframe(_filter_valid_vectors(embeddings))
    total = rows.count()
    sample = rows.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(total, 1))) < max_sample
    )
    sample = with_computed_columns(
        sample,
        F.col("vector"),
        lambda v: [list(random_projection(v, projections, _SEED))],
        "p array<double>",
    )
    points = sample.select("p").toArrow()["p"]
    cuts, _ = KdCuts.fit(
        to_matrix(points) if len(points) else np.empty((0, projections)),
        total / cell_rows,
    )

    rows = with_computed_columns(
        rows,
        F.col("vector"),
        lambda v: [cuts.leaf_of(random_projection(v, projections, _SEED))],
        "cell long",
    )
    shards = rows.groupBy("cell", "length").agg(
        F.ceil(F.count("*") / (2 * cell_rows)).alias("shards")
    )
    shards = broadcast_if_small(shards)
    rows = rows.join(shards, ["cell", "length"]).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    )
    return ProjectionIndex(
        projections, cuts, rows.select(*_SHARD_KEYS, "vec_id", "vector"), shards
    )


def search(
    index: ProjectionIndex, queries: DataFrame, k: int = 10, confidence: float = 0.98
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the exact distance, and ties go to the smaller id. ``queries`` is read like the indexed table. A
    query's candidates are the vectors of its length with another id; if there are fewer than ``k`` it gets them
    all, and without any it has no row.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and the confidence lie between 0 and 1")
    cuts, projections = index.cuts, index.projections
    stretch = chi_square_quantile(confidence, projections)

    def own_cell(vectors: pa.Array) -> Columns:
        return [cuts.leaf_of(random_projection(vectors, projections, _SEED))]

    def cells_in_reach(asked: pa.StructArray) -> Columns:
        cells = []
        for point, bound in zip(
            random_projection(asked.field("vector"), projections, _SEED),
            asked.field("bound"),
            strict=True,
        ):
            cells.append(
                cuts.leaves_within(point, _reach(point, bound.as_py(), stretch))
            )
        return [cells]

    asked = checkpoint_dataframe(
        with_computed_columns(
            _filter_valid_vectors(queries), F.col("vector"), own_cell, "cell long"
        )
    )
    at_home = checkpoint_dataframe(
        _select_top_k(
            _search_cells(
                index, asked.withColumn("bound", F.lit(math.inf)), k, stretch
            ),
            k,
        )
    )
    bounds = (
        at_home.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "bound")
    )
    asked = asked.join(bounds, "vec_id", "left").fillna({"bound": math.inf})
    asked = with_computed_columns(
        asked, F.struct("vector", "bound"), cells_in_reach, "cells array<long>"
    )
    away = asked.withColumn("cell", F.explode(F.array_except("cells", F.array("cell"))))
    return _select_top_k(
        at_home.drop("rank").union(_search_cells(index, away, k, stretch)), k
    )


def chi_square_quantile(chance: float, degrees: int) -> float:
    """The least multiple of 0.001 that a chi-square variable stays below with the given chance."""

    def below(thousandths: int) -> float:
        x = max(thousandths / 2000, 1e-300)
        shapes = (degrees / 2 + term for term in range(2 * math.ceil(x) + 100))
        return sum(
            math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
            for shape in shapes
        )

    return (
        bisect.bisect_left(range(1000 * (4 * degrees + 100)), chance, key=below) / 1000
    )


class Shard:
    """Vectors of one length, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: pa.Array, projections: int):
        self._ids = ids
        self._vectors = to_matrix(vectors)
        self._tree = KdTree(random_projection(vectors, projections, _SEED))

    def nearest(
        self,
        own_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        bound: float,
        k: int,
        stretch: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and distances of up to ``k`` vectors within ``bound`` of one whose projection is ``point``."""
        ids, distances = self._ids[:0], np.empty(0)
        for rows, unseen in self._tree.by_distance(point):
            if len(rows):
                measured = np.linalg.norm(self._vectors[rows] - vector, axis=1)
                is_rival = (measured <= bound) & (self._ids[rows] != own_id)
                ids = np.append(ids, self._ids[rows[is_rival]])
                distances = np.append(distances, measured[is_rival])
                best = np.lexsort((ids, distances))[:k]
                ids, distances = ids[best], distances[best]
                bound = distances[-1] if len(best) == k else bound
            if unseen > _reach(point, bound, stretch):
                break
        return ids, distances


def _reach(point: np.ndarray, distance: float, stretch: float) -> float:
    """The squared projected distance beyond which the stopping test holds for a k-th neighbour at ``distance``."""
    return stretch * distance * distance + _ROUNDING_TOLERANCE * (point @ point)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )
    rows = first_per_key(
        rows.filter(F.col("vec_id").isNotNull() & is_valid_vector("vector")),
        ["vec_id"],
        ["vector"],
    )
    return rows.withColumn("length", F.size("vector"))


def _search_cells(
    index: ProjectionIndex, visits: DataFrame, k: int, stretch: float
) -> DataFrame:
    """Search each query's ``cell``. A shard's rows reach its task first, and the queries then stream past them."""
    projections = index.projections

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        held_key = None
        for (*key, is_query), slices in itertools.groupby(
            split_batches_by_key(batches, [*_SHARD_KEYS, "is_query"]), itemgetter(0)
        ):
            if not is_query:
                held_key = key
                held = pa.concat_batches([rows for _, rows in slices])
            elif key == held_key:
                shard = Shard(held["vec_id"].to_numpy(), held["vector"], projections)
                yield from (answer(shard, asked) for _, asked in slices)

    def answer(shard: Shard, asked: pa.RecordBatch) -> Columns:
        own_ids = asked["vec_id"].to_numpy()
        bounds = asked["bound"].to_numpy()
        vectors = to_matrix(asked["vector"])
        points = random_projection(asked["vector"], projections, _SEED)
        found = (
            shard.nearest(*query, k, stretch)
            for query in zip(own_ids, vectors, points, bounds, strict=True)
        )
        ids, distances = zip(*found, strict=True)
        return (
            own_ids.repeat(list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(distances),
        )

    visits = visits.join(index.shards, ["cell", "length"])
    visits = visits.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    rows = index.rows.withColumns({"bound": F.lit(0.0), "is_query": F.lit(0)})
    dealt = rows.union(
        visits.select(*index.rows.columns, "bound", F.lit(1))
    ).repartition(*_SHARD_KEYS)
    dealt = dealt.sortWithinPartitions(*_SHARD_KEYS, "is_query", "vec_id")
    return map_partitions(
        dealt, search_shards, "query_id long, vec_id long, score double"
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return found.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)
