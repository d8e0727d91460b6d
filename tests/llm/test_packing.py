"""Tests that sequence packing emits every token exactly once, in order, using minimum-cost splits."""

import itertools
import random
from collections import Counter

import pytest

from blotter.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from blotter.llm.tokenizer import tokenizer_path
from tests.llm.samples import (
    WORD_BPE,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    unpack_token_ids,
)
from tests.support import bag


def pack(docs_df, **options):
    return pack_documents(docs_df, tokenizer_path(WORD_BPE), end_id=1, **options)


@pytest.mark.parametrize("seed", range(20))
def test_optimal_splits_have_minimum_cost(seed):
    rng, max_length = random.Random(seed), 10
    positions = list(
        itertools.accumulate((rng.randint(1, 7) for _ in range(11)), initial=0)
    )
    penalties = {position: rng.choice([0, 3, 20]) for position in positions}

    def compute_cost(splits):
        spans = list(itertools.pairwise(splits))
        return sum(
            max_length
            - (end - start)
            + penalties[end]
            + 10**6 * (end - start > max_length)
            for start, end in spans
        )

    candidates = (
        interior
        for size in range(11)
        for interior in itertools.combinations(positions[1:-1], size)
    )
    splits = find_optimal_splits(positions, list(penalties.values()), max_length)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *interior, positions[-1]]) for interior in candidates
    )


@pytest.mark.parametrize("run_documents", [2, 1000])
def test_packed_sequences_reconstruct_all_documents_in_order(spark, run_documents):
    rows = make_edge_case_documents()
    chunks = pack(
        documents(spark, rows), sequence_length=64, run_documents=run_documents
    ).collect()
    sequence_lengths, reconstructed = Counter(), []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        if chunk.start == 0:
            reconstructed.append([chunk.doc_id, chunk.doc_tokens])
        assert (chunk.offset, chunk.start) == (
            sequence_lengths[chunk.sequence_id],
            len(reconstructed[-1]) - 2,
        )
        assert chunk.length == len(unpack_token_ids(chunk.ids)) > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
        reconstructed[-1] += unpack_token_ids(chunk.ids)

    expected = [
        (doc_id, [*encode_with_reference_tokenizer(WORD_BPE, text), 1])
        for doc_id, text in rows
    ]
    assert bag(reconstructed) == bag(
        [(doc_id, len(ids), *ids) for doc_id, ids in expected]
    )
    sort_keys = [(doc_id is not None, doc_id or 0) for doc_id, *_ in reconstructed]
    assert sort_keys == sorted(sort_keys)
    assert max(sequence_lengths.values()) <= 64


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    docs_df, reversed_df = (
        documents(spark, rows)
        for rows in (make_edge_case_documents(), make_edge_case_documents()[::-1])
    )
    assert bag(pack(docs_df, run_documents=5)) == bag(
        pack(reversed_df.repartition(2), run_documents=5)
    )


def test_splits_at_sentence_boundary_only_when_savings_exceed_penalty(spark):
    docs_df = documents(spark, [(n, "a b . c d .") for n in range(3)])
    low_penalty_df, high_penalty_df = (
        pack(docs_df, sequence_length=11, sentence_penalty=penalty)
        for penalty in (10, 12)
    )
    assert bag(low_penalty_df.select("doc_id", "length", "sequence_id")) == bag(
        [(0, 7, 0), (1, 3, 0), (1, 4, 1), (2, 7, 1)]
    )
    assert bag(high_penalty_df.select("doc_id", "length", "sequence_id")) == bag(
        [(0, 7, 0), (1, 7, 1), (2, 7, 2)]
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    packed_df = pack(
        documents(spark, [(1, "a a a"), (2, "a a a a a"), (3, None)]), sequence_length=8
    )
    sequences = (
        build_padded_sequences(packed_df, pad_id=0, sequence_length=8)
        .sort("sequence_id")
        .collect()
    )
    a_ids = encode_with_reference_tokenizer(WORD_BPE, "a")
    assert [unpack_token_ids(row.ids) for row in sequences] == [
        a_ids * 3 + [1],
        a_ids * 5 + [1, 1, 0],
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, [])).isEmpty()
