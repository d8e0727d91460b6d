"""Tests for embedding deduplication and nearest-neighbour search against a brute-force baseline."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import nearest
from blotter.llm.embedding_dedup import find_duplicate_groups, estimate_num_passes
from blotter.llm.kd_tree import KdTree
from blotter.llm.vectors import random_projection
from tests.llm.samples import INVALID_VECTORS, embeddings, compute_component_min_ids
from tests.support import bag

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def round_to_float32(vectors):
    return vectors.astype(np.float32).astype(np.float64)


def test_duplicate_groups_match_brute_force_when_clusters_exceed_window(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    clusters = [
        base_vectors[n] + rng.normal(0, stddev, (80, 24))
        for n, stddev in enumerate([0, 0.05, 0.3])
    ]
    scaled_neighbours = (base_vectors[10:50] + rng.normal(0, 0.4, (40, 24))) * 5
    vectors = round_to_float32(
        rng.permutation(np.vstack([base_vectors, *clusters, scaled_neighbours]))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    min_ids = compute_component_min_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    result_df = find_duplicate_groups(
        embeddings(spark, list(enumerate(vectors.tolist()))), window=32, tile_rows=30
    )
    assert bag(result_df) == bag(
        [
            (n, adjacency[n].sum(), min_ids[n], n == min_ids[n])
            for n in range(len(unit_vectors))
        ]
    )


def test_finds_pairs_near_threshold_with_skewed_cluster(spark):
    rng = np.random.default_rng(0)

    def rotate_randomly(unit_vectors, cosine):
        orthogonal = rng.normal(size=unit_vectors.shape)
        orthogonal -= np.vecdot(orthogonal, unit_vectors)[:, None] * unit_vectors
        return cosine * unit_vectors + np.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    cluster = rotate_randomly(np.full((500, 64), 1 / 8), np.sqrt(0.75))
    neighbours = rotate_randomly(cluster, 0.9005)
    duplicates = cluster[:1].repeat(50, axis=0)
    vectors = round_to_float32(
        np.vstack([cluster, neighbours, duplicates, rng.normal(size=(2100, 64))])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )

    result = find_duplicate_groups(
        embeddings(spark, list(enumerate(vectors.tolist()))), window=8, tile_rows=100
    )
    result = result.toPandas().sort_values("vec_id")
    same_component = np.equal.outer(*[result.component_id.to_numpy()] * 2)
    assert same_component[:500, 500:1000].diagonal().mean() >= 0.99
    assert result.n_links.tolist() == (adjacency & same_component).sum(axis=1).tolist()


def test_invalid_vectors_are_isolated_and_null_or_duplicate_ids_are_allowed(spark):
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, start=10))
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [3e38, 1.0]),
        (2, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    assert bag(find_duplicate_groups(embeddings(spark, rows + invalid_rows))) == bag(
        [
            (1, 2, 1, True),
            (1, 2, 1, True),
            (None, 2, 1, False),
            (2, 0, 2, True),
            (None, 0, None, True),
        ]
        + [(n, 0, n, True) for n, _ in invalid_rows]
    )


def test_num_passes_grows_with_vector_count():
    assert (
        1
        == estimate_num_passes(500, 0.9, 512, 0.99)
        < estimate_num_passes(10**6, 0.9, 512, 0.99)
        < 50
    )
    assert estimate_num_passes(10**9, 0.9, 512, 0.99) > 100


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert find_duplicate_groups(empty_df).isEmpty()
    assert nearest.search(nearest.build_index(empty_df), empty_df).isEmpty()


@pytest.mark.parametrize(
    ("chance", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 16, 32.0)],
)
def test_chi_square_quantile_matches_reference_values(chance, degrees, tabled):
    assert nearest.chi_square_quantile(chance, degrees) == pytest.approx(
        tabled, abs=0.002
    )


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).integers(9, size=(3000, 3)).astype(float)
    query, visited = np.array([2.5, 7.0, -1.0]), []
    squared_distances = ((points - query) ** 2).sum(axis=1)
    for indices, lower_bound in KdTree(points).by_distance(query):
        visited += indices.tolist()
        assert lower_bound <= np.delete(squared_distances, visited).min(initial=np.inf)
    assert sorted(visited) == list(range(len(points)))
    assert squared_distances[visited].tolist() == sorted(squared_distances)


def test_early_termination_skips_most_of_clustered_shard(monkeypatch):
    rng = np.random.default_rng(0)
    visited = []
    by_distance = KdTree.by_distance
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    column = pa.array(list(vectors))

    def by_distance_spy(tree, point):
        for indices, lower_bound in by_distance(tree, point):
            visited.extend(indices)
            yield indices, lower_bound

    monkeypatch.setattr(KdTree, "by_distance", by_distance_spy)
    shard = nearest.Shard(np.arange(4000), column, 16)
    projected_query = random_projection(column, 16, seed=0)[0]
    ids, _ = shard.nearest(
        0,
        vectors[0],
        projected_query,
        np.inf,
        10,
        nearest.chi_square_quantile(0.98, 16),
    )
    assert (
        ids.tolist()
        == np.linalg.norm(vectors - vectors[0], axis=1).argsort()[1:11].tolist()
    )
    assert len(visited) < 200


def test_search_has_high_recall_and_exact_scores_with_many_duplicates(spark):
    vectors = round_to_float32(np.random.default_rng(0).normal(size=(3000, 48)))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = nearest.build_index(embeddings_df, cell_rows=200, max_sample=500)
    assert max(Counter(index.rows.select("cell", "shard").collect()).values()) < 600

    result = (
        nearest.search(index, embeddings_df.where("vec_id % 20 = 0"))
        .toPandas()
        .sort_values("rank")
    )
    recalls = []
    assert len(result) == 1500
    for query_id, neighbours in result.groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert list(neighbours.score) == pytest.approx(
            sorted(distances[neighbours.vec_id]), abs=1e-12
        )
        recalls.append(
            np.isin(neighbours.vec_id, distances.argsort(kind="stable")[:10]).mean()
        )
        assert query_id % 3 or recalls[-1] == 1
    assert np.mean(recalls) >= 0.95


def test_search_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [
        (0, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (-3, [2.0, 1.0]),
        (7, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, (100, [1.0, 1.0, 1.0]), *enumerate(INVALID_VECTORS, start=198)]
    )
    result_df = nearest.search(
        nearest.build_index(embeddings_df), embeddings_df.where("vec_id % 100 = 0")
    )
    assert bag(result_df) == bag([(0, 1, 7, 0.0), (0, 2, -3, 1.0), (0, 3, 5, 1.0)])
