"""Byte-level BPE tokenizer for ``.tiktoken`` rank files, with a fast path and a fallback.

Most pre-tokens in natural text are vocabulary entries, which are looked up in batches with a minimal perfect hash.
The rest fall back to BPE merges over a linked list of bytes. A min-heap yields the lowest-ranked pair, so even a
million-byte pre-token takes only O(n log n) steps.
"""

import base64
import heapq
import itertools
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
)
from blotter.llm.perfect_hash import PerfectHash
from blotter.llm.tasks import Columns, sanitize_text, with_computed_columns
from blotter.llm.words import WordCache

# Pre-tokenization pattern used with the rank files.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def with_token_ids(
    docs: DataFrame, ranks_file: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add an ``ids`` column of token ids and, with ``round_trip``, a ``decoded`` column of the decoded bytes.

    Special tokens are encoded as ordinary text, and pairs of equal rank are merged leftmost first. Null or empty
    text produces no ids, and long text is never truncated. All rows and columns are preserved, including duplicate
    rows; existing columns with the output names are overwritten.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks_file))

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer.value.encode(texts)
        return [ids, tokenizer.value.decode(ids)] if round_trip else [ids]

    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        encode,
        "ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def with_decoded_bytes(
    encoded: DataFrame, ranks_file: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Null lists are treated as empty; unknown or null ids raise."""
    tokenizer = encoded.sparkSession.sparkContext.broadcast(ByteBpe(ranks_file))
    return with_computed_columns(
        encoded,
        F.col(ids_col),
        lambda id_lists: [tokenizer.value.decode(id_lists)],
        "decoded binary",
    )


class ByteBpe:
    """Batch BPE encoder and decoder. The rank file has one ``<base64 token> <rank>`` line per token."""

    def __init__(self, ranks_file: str):
        entries = itertools.batched(Path(ranks_file).read_bytes().split(), 2)
        self._rank_of = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in self._rank_of for byte in range(256)):
            raise ValueError(f"{ranks_file} lacks a token for some single byte")
        self._ranks = np.fromiter(self._rank_of.values(), np.int32)
        self._vocabulary = PerfectHash(pa.array(self._rank_of, pa.large_binary()))
        rank_to_token = {rank: token for token, rank in self._rank_of.items()}
        self._tokens = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.large_binary()
        )
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode each text as a list of token ids."""
        return self._memo(texts, self._encode_words)

    def decode(self, id_lists: pa.Array) -> pa.LargeBinaryArray:
        """Decode each list of token ids to bytes."""
        ids, offsets = unpack_list_array(id_lists)
        if (
            not ((ids >= 0) & (ids < len(self._tokens))).all()
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = unpack_binary_array(tokens)
        return to_binary_array(data, token_offsets[offsets])

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        pre_tokens = pa.array(
            map(SPLIT_PATTERN.findall, words),
            pa.large_list(pa.large_binary()),
            size=len(words),
        )
        positions = self._vocabulary.find(pre_tokens.values)
        is_miss = positions < 0
        merged_ids, merged_lengths = [], []
        for piece in pre_tokens.values.filter(is_miss).to_numpy(zero_copy_only=False):
            tokens = self._merge(piece)
            merged_ids += tokens
            merged_lengths.append(len(tokens))

        lengths = np.ones(len(positions), np.int64)
        lengths[is_miss] = merged_lengths
        ids = np.repeat(self._ranks[positions], lengths)
        ids[np.repeat(is_miss, lengths)] = merged_ids
        return to_list_array(ids, lengths_to_offsets(lengths)[pre_tokens.offsets])

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent symbols, lowest rank first. Symbols form a doubly linked list indexed by start offset."""
        get_rank, size = self._rank_of.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            right = next_start[start]
            if right < 0 or next_start[right] != end:
                continue
            next_start[start], next_start[right], prev_start[end] = end, -1, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, next_start[end]))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(next_start)
            if 0 < end <= size
        ]
