"""Tests that token ids and counts match the reference tokenizer libraries run on full texts."""

import base64
import json
import weakref
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from pyspark.sql import functions as F

from blotter.llm import token_counts
from blotter.llm.arrays import hash_strings
from blotter.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    with_decoded_bytes,
    with_token_ids,
)
from blotter.llm.perfect_hash import PerfectHash
from blotter.llm.tokenizer import TextEncoder, tokenizer_path
from blotter.llm.words import WordCache
from tests.llm.samples import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    edge_case_texts,
)
from tests.support import bag, get_physical_plan

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


@cache
def encoder(name):
    return TextEncoder(tokenizer_path(name))


@cache
def counter():
    return token_counts.PrefixCounter(encoder(BYTE_BPE))


@cache
def codecs(name):
    """Return the ``ByteBpe`` codec and the equivalent tiktoken reference encoding."""
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(tokenizer_path(name)), reference


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None)
@given(edge_case_texts)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


def test_cross_word_normalizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text("utf-8"))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    custom_encoder = TextEncoder(str(tmp_path / "other.json"))
    assert custom_encoder.encode(pa.array(["a b"])).to_pylist() == [
        encode_with_reference_tokenizer(BYTE_BPE, "c")
    ]
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.PrefixCounter(custom_encoder)


@pytest.mark.parametrize(("max_bytes", "computed"), [(2**20, 3), (0, 6)])
def test_word_cache_avoids_recomputation_until_full(max_bytes, computed):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.large_list(pa.int32()))

    word_cache = WordCache(max_bytes)
    for _ in range(2):
        assert word_cache(
            pa.array(["", "ab ab ab.", "ab"])[1:], compute_lengths
        ).to_pylist() == [[2, 3, 3, 1], [2]]
    assert len(cache_misses) == computed


def test_encoder_and_cache_are_freed_as_soon_as_unreferenced():
    text_encoder = TextEncoder(tokenizer_path(BYTE_BPE))
    text_encoder.encode(pa.array(["some words"]))
    encoder_ref = weakref.ref(text_encoder)
    del text_encoder
    assert encoder_ref() is None


@pytest.mark.parametrize("size", [1, 2, 7, 3000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = pa.array([b"key %d" % n for n in range(size)], pa.large_binary())
    table = PerfectHash(keys)
    assert (
        sorted(table.slots(hash_strings(keys)))
        == table.find(keys).tolist()
        == list(range(size))
    )
    assert (
        table.find(pa.array([b"", b"key", b"key -1"], pa.large_binary())).tolist()
        == [-1] * 3
    )


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None)
@given(edge_case_texts)
def test_byte_bpe_matches_tiktoken_and_round_trips(name, texts):
    codec, reference = codecs(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("bad_id", [-1, 50_256, None])
def test_decode_rejects_out_of_vocabulary_id(bad_id):
    with pytest.raises(ValueError, match="vocabulary"):
        codecs(BPE_RANKS_FILE)[0].decode(pa.array([[1, bad_id]]))


def test_edge_case_documents_round_trip(spark):
    rows = make_edge_case_documents()
    path = tokenizer_path(BPE_RANKS_FILE)
    result_rows = with_decoded_bytes(
        with_token_ids(documents(spark, rows), path), path
    ).collect()
    assert bag([row[:2] for row in result_rows]) == bag(rows)
    for row in result_rows:
        assert (row.ids, row.decoded) == (
            codecs(BPE_RANKS_FILE)[1].encode_ordinary(row.text or ""),
            (row.text or "").encode(),
        )
    assert with_token_ids(documents(spark, []), path).isEmpty()


@settings(deadline=None)
@given(edge_case_texts)
def test_prefix_counts_match_encoding_each_prefix(texts):
    expected = [
        [
            len(encode_with_reference_tokenizer(BYTE_BPE, text[:end]))
            for end in range(len(text) + 1)
        ]
        for text in texts
    ]
    assert counter().count(pa.array(texts, pa.string())).to_pylist() == expected


def test_stored_prefix_counts_support_token_budget_queries_without_tokenizer(
    spark, out_dir
):
    rows = [*make_edge_case_documents(), (77, "The international organization")]
    token_counts.with_prefix_counts(
        documents(spark, rows), tokenizer_path(BYTE_BPE)
    ).write.parquet(out_dir)
    exprs = (
        token_counts.token_count(),
        token_counts.token_count(9),
        token_counts.truncate_to_tokens(F.lit(3)),
    )
    result_df = spark.read.parquet(out_dir).select(
        "doc_id", "text", *exprs, token_counts.longest_prefix_within(-1)
    )
    assert "Python" not in get_physical_plan(result_df)

    def compute_expected(text):
        counts = np.array(
            [
                len(encode_with_reference_tokenizer(BYTE_BPE, text[:end]))
                for end in range(100)
            ]
        )
        return (
            len(encode_with_reference_tokenizer(BYTE_BPE, text)),
            counts[9],
            text[: np.flatnonzero(counts <= 3)[-1]],
            0,
        )

    assert bag(result_df) == bag(
        [(doc_id, text, *compute_expected(text or "")) for doc_id, text in rows]
    )
    assert token_counts.with_prefix_counts(
        documents(spark, []), tokenizer_path(BYTE_BPE)
    ).isEmpty()
