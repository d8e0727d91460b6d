"""Tests comparing connected components, fuzzy matching and frequent pairs with brute force. Strings are random."""

import itertools
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from blotter.operators import components, cooccurrence, similarity
from tests.support import bag, make_df


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def generate_typo_variants(rng, lengths, copies=6):
    """Return sorted, distinct variants of one random string per length, each with up to three random edits."""
    alphabet, texts = "abŵ𝔉 ", set()
    for length in lengths:
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(copies):
            text = original
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(text) + 1)
                text = (
                    text[:position]
                    + rng.choice(["", *alphabet])
                    + text[position + rng.randrange(2) :]
                )
            texts.add(text)
    return sorted(texts)


def collect_groups(node_labels):
    groups = defaultdict(list)
    for node, label in node_labels:
        groups[label].append(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.usefixtures("tiny_partitions")
@pytest.mark.parametrize(
    ("last_pass_edges", "few"),
    [(0, range(3, 20)), (components.MAX_FINAL_PASS_EDGES, [2])],
)
def test_connected_components_converge_in_few_passes_on_chain_hub_and_small_graphs(
    spark, last_pass_edges, few
):
    chain = [(node, node + 1) for node in range(3_000)]
    hub = [(-1, node) for node in range(10_000, 13_000)]
    small_components = [(2**62, -(2**62)), (-(2**62), 2**62), (20_000, 20_000)]
    edges_df = make_df(spark, "a long, b long", chain + hub + small_components)
    with mock.patch.object(
        components, "_merge_pass", wraps=components._merge_pass
    ) as merge_pass_spy:
        labels = components.connected_components(edges_df, last_pass_edges).collect()
    assert collect_groups(labels) == [
        [-(2**62), 2**62],
        [-1, *range(10_000, 13_000)],
        list(range(3_001)),
        [20_000],
    ]
    assert merge_pass_spy.call_count in few


@pytest.mark.usefixtures("tiny_partitions")
def test_connected_components_match_brute_force_on_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    labels = {node: node for node in range(400)}
    for a, b in edges:
        old_label, new_label = labels[a], labels[b]
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }
    result_df = components.with_component(
        spark.range(400), "id", make_df(spark, "a long, b long", edges)
    )
    assert collect_groups(result_df.collect()) == collect_groups(labels.items())


def test_shared_link_edges_form_star_instead_of_clique(spark):
    members_df = make_df(
        spark,
        "id long, link string",
        [(3, "x"), (1, "x"), (2, "x"), (4, None), (5, None), (6, "y")],
    )
    assert bag(components.build_shared_link_edges(members_df, "id", ["link"])) == bag(
        [(2, 1), (3, 1)]
    )


def test_strings_share_pattern_iff_edit_distance_is_one(spark):
    texts = generate_typo_variants(random.Random(1), [1, 2, 5, 62, 63, 64, 65, 150])
    texts_by_pattern = defaultdict(set)
    for text, *pattern in similarity.explode_one_edit_patterns(
        make_df(spark, "text string", list(zip(texts))), "text"
    ).collect():
        texts_by_pattern[tuple(pattern)].add(text)
    actual = {
        pair
        for group in texts_by_pattern.values()
        for pair in itertools.combinations(sorted(group), 2)
    }
    assert actual == {
        pair for pair in itertools.combinations(texts, 2) if edit_distance(*pair) == 1
    }


@pytest.mark.parametrize("direct_limit", [0, 2, 1_000])
def test_finds_all_one_edit_pairs_in_normal_and_oversized_blocks(spark, direct_limit):
    rng = random.Random(direct_limit)
    texts = sorted(
        {
            "",
            "é",
            "éß語",
            "éß語𝔸",
            "ß語𝔸",
            *generate_typo_variants(rng, [*range(1, 9), 29, 30, 31], copies=10),
        }
    )
    references = rng.sample(texts, 3 * len(texts) // 4)
    input_dfs = (
        make_df(spark, "text string", list(zip([*rows, *rows, None])))
        for rows in (texts, references)
    )
    result_df = similarity.find_one_edit_pairs(*input_dfs, "text", direct_limit)
    assert bag(result_df) == bag(
        [
            pair
            for pair in itertools.product(texts, references)
            if edit_distance(*pair) <= 1
        ]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("direct_limit", [0, 10, 1_000])
def test_finds_all_similar_pairs_in_normal_and_oversized_blocks(
    spark, max_edits, direct_limit
):
    rng = random.Random(max_edits)
    limit = similarity.VARIANT_LENGTH_LIMIT
    texts = generate_typo_variants(
        rng, [1, 3, 9, *range(limit - 2, limit + 4), 2 * limit], copies=10
    )
    probes = [(block, text) for block in ("crowded", "quiet") for text in texts]
    references = [("crowded", text) for text in rng.sample(texts, 50)] + [
        ("quiet", text) for text in texts[:5]
    ]
    distances = [
        (block, probe, ref, edit_distance(probe, ref))
        for block, probe in probes
        for ref_block, ref in references
        if block == ref_block
    ]

    input_dfs = (
        make_df(spark, "block string, text string", rows)
        for rows in (probes * 2, references)
    )
    result_df = similarity.find_similar_pairs(
        *input_dfs, "block", "text", max_edits, direct_limit
    )
    assert bag(result_df) == bag([pair for pair in distances if pair[-1] <= max_edits])


def test_oversized_block_avoids_all_pairs_comparison(spark):
    text = F.substring(F.md5(F.col("id").cast("string")), 1, 14)
    block_df = spark.range(2_000).select(F.lit("x").alias("block"), text.alias("text"))
    assert (
        similarity.generate_candidate_pairs(
            block_df, block_df, "block", "text", max_edits=2
        ).count()
        < 2_100
    )


def test_long_strings_with_common_prefix_avoid_all_pairs_comparison(spark):
    common_prefix = F.lit("".join(random.Random(1).choices("abcdefgh ", k=90)))
    unique_suffix = F.substring(F.md5(F.col("id").cast("string")), 1, 14)
    block_df = spark.range(200).select(
        F.lit("x").alias("block"), F.concat(common_prefix, unique_suffix).alias("text")
    )
    truncated_df = block_df.withColumn("text", F.substring("text", 2, 102))
    pairs = similarity.generate_candidate_pairs(
        truncated_df, block_df, "block", "text", max_edits=2
    ).collect()
    assert len(pairs) == 200
    assert all(pair.text == pair.match[1:-1] for pair in pairs)


@pytest.mark.parametrize("tile_size", [4, 256])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, tile_size):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 30, 30, 12, *rng.choices([1, 2, 3], k=80)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    items_df = make_df(
        spark,
        "crime long, thing long",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )
    result_df = cooccurrence.find_frequent_pairs(items_df, "crime", "thing", tile_size)
    assert bag(result_df) == bag(
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    )


def test_frequent_pairs_avoid_pair_explosion_for_oversized_basket(spark):
    large_basket_df = spark.range(100_000).select(
        F.lit(0).alias("crime"), F.col("id").alias("thing")
    )
    items_df = large_basket_df.union(
        make_df(spark, "crime long, thing long", [(1, 5), (1, 6), (2, 7)])
    )
    assert bag(cooccurrence.find_frequent_pairs(items_df, "crime", "thing")) == bag(
        [(5, 6, 2)]
    )
