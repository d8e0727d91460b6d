"""Tests for the Jaccard similarity join against a brute-force baseline."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import jaccard
from blotter.llm.voronoi import Sets, Split, find_region_edges
from blotter.runtime import UNKNOWN_BYTES, estimate_size_in_bytes
from tests.llm.samples import (
    all_pairs,
    documents,
    compute_component_min_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in all_pairs(sets)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) > 0
    ]


def brute_force_clusters(rows, shingle_size, threshold):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, shingle_size) for _, text in rows]
    pairs = find_similar_pairs(sets, threshold)
    link_counts = Counter(i for pair in pairs for i in pair)
    return [
        (ids[i], len(sets[i]), min_id, link_counts[i])
        for i, min_id in enumerate(compute_component_min_ids(ids, pairs))
    ]


def generate_near_duplicate_texts(rng):
    """Generate overlapping excerpts, near-duplicates above and below the threshold, and texts sharing a passage."""
    corpus = generate_text(rng, 700).split()
    passage = generate_text(rng, 60)
    texts = [
        " ".join(corpus[start : start + rng.randint(90, 110)])
        for start in rng.sample(range(600), 90)
    ]
    for base in (corpus[:100], generate_text(rng, 150).split()):
        texts += [
            " ".join(
                word if rng.random() > 0.015 else generate_text(rng, 1) for word in base
            )
            for _ in range(50)
        ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(30)]
    return [
        *texts,
        "one two",
        "ONE\ttwo ",
        "one two three",
        "é",
        "É",
        "a\xa0b",
        "a b",
        "a a a a a a a",
        "a a a a a",
    ]


def generate_overlapping_sets(rng):
    starts = (rng.randrange(60) for _ in range(80))
    return [
        {start, *(start + n for n in range(rng.randint(1, 30)) if rng.random() < 0.95)}
        for start in starts
    ]


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)],
    ids=str,
)
@pytest.mark.parametrize("seed", range(5))
def test_regions_colocate_similar_pairs_and_preserve_connected_components(
    seed, threshold
):
    raw_sets = generate_overlapping_sets(random.Random(seed))
    sets = Sets.of(
        pa.table(
            {"node": range(len(raw_sets)), "shingles": list(map(sorted, raw_sets))}
        )
    )
    similar_pairs = find_similar_pairs(raw_sets, threshold)
    membership = Split.of(sets, sets.take(np.arange(8)), threshold).inside
    assert all((membership[:, a] & membership[:, b]).any() for a, b in similar_pairs)

    edges = {
        (min(pair), max(pair))
        for endpoints in find_region_edges(sets, threshold)
        for pair in zip(*endpoints, strict=True)
    }
    assert {(a, b) for a, b in edges if a != b} <= set(similar_pairs)
    assert compute_component_min_ids(sets.nodes, edges) == compute_component_min_ids(
        sets.nodes, similar_pairs
    )


@pytest.mark.parametrize(
    ("size", "threshold", "task_shingles"),
    [(4, "0.85", jaccard.MAX_SHINGLES_PER_TASK), (5, "0.8", 2000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, size, threshold, task_shingles
):
    rows = [
        *make_edge_case_documents(),
        *enumerate(generate_near_duplicate_texts(random.Random(size)), start=100),
    ]
    result_df = jaccard.find_similarity_components(
        documents(spark, rows), size, float(threshold), task_shingles, count_links=True
    )
    assert bag(result_df) == bag(brute_force_clusters(rows, size, Fraction(threshold)))


def test_template_variants_link_only_to_template_and_exact_duplicates(spark):
    template = " ".join(map(str, range(17)))
    variants = [f"{template} a{n} b{n} c{n}" for n in range(5)]
    docs_df = documents(
        spark,
        list(enumerate([template, *variants, variants[0], "", "", "twice", "twice"])),
    )
    result_df = jaccard.find_similarity_components(
        docs_df, words=1, threshold=0.85, count_links=True
    )
    assert [row.n_links for row in sorted(result_df.collect())] == [
        6,
        2,
        1,
        1,
        1,
        1,
        2,
        0,
        0,
        1,
        1,
    ]


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    def make_text(start, num_words):
        return " ".join(map(str, range(start, start + num_words)))

    expected_rows = [
        (1, make_text(0, 20)),
        (4, make_text(50, 20)),
        (5, make_text(50, 16)),
        (None, "alone"),
        (6, None),
        (7, ""),
        (7, ""),
    ]
    duplicate_rows = [
        (2, make_text(0, 17)),
        (3, make_text(0, 20)),
        (None, make_text(0, 20)),
        expected_rows[0],
        expected_rows[3],
    ]
    docs_df = documents(spark, duplicate_rows + expected_rows)
    result_df = jaccard.drop_near_duplicates(docs_df, words=1, threshold=0.85)
    assert result_df.dtypes == docs_df.dtypes
    assert bag(result_df.select("doc_id", "text")) == bag(expected_rows)


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_components(spark, count_links):
    result_df = jaccard.find_similarity_components(
        documents(spark, []), count_links=count_links
    )
    assert result_df.isEmpty()
    assert (
        result_df.columns
        == ["doc_id", "n_shingles", "component_id"] + ["n_links"] * count_links
    )


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Lower the broadcast threshold to ten texts and record the row count of each DataFrame marked for broadcast."""
    row_counts, original_broadcast = [], F.broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    monkeypatch.setattr(jaccard, "BROADCAST_TEXTS", 10)
    return row_counts


def make_near_duplicate_pairs(spark, num_pairs):
    """Build a DataFrame in which documents ``2n`` and ``2n + 1`` differ only in the last of their 41 words."""
    word_lists = (
        [*(f"{n // 2}.{position}" for position in range(40)), str(n)]
        for n in range(2 * num_pairs)
    )
    return documents(spark, list(enumerate(map(" ".join, word_lists))))


def test_deduplication_respects_broadcast_threshold(spark, broadcast_rows):
    deduplicated_df = jaccard.drop_near_duplicates(make_near_duplicate_pairs(spark, 20))
    assert bag(deduplicated_df.select("doc_id")) == bag(zip(range(0, 40, 2)))
    assert max(broadcast_rows, default=0) <= 10


def test_count_links_respects_broadcast_threshold_and_bounds_size_estimate(
    spark, broadcast_rows
):
    result_df = jaccard.find_similarity_components(
        make_near_duplicate_pairs(spark, 20), count_links=True
    )
    assert bag(result_df) == bag([(n, 37, n - n % 2, 1) for n in range(40)])
    assert max(broadcast_rows, default=0) <= 10
    # The result joins six checkpoints; their upstream lineage must not inflate the size estimate.
    assert estimate_size_in_bytes(result_df) <= UNKNOWN_BYTES**6
