"""Exact token counts for every prefix of a text, so token budgets and truncation need no re-encoding.

A prefix may tokenize differently from the start of the full text: its last word is truncated and merges differently,
so the count can even decrease as the prefix grows. However, a token sequence is a valid byte-pair encoding if and only
if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE tokenization"). Of the tokens ending at a given
position, only one can therefore follow the last token of the prefix before it, and the count is that prefix's plus one.
"""

import itertools
import re
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.arrays import to_list_array, unpack_list_array, lengths_to_offsets
from blotter.llm.tasks import sanitize_text, with_computed_columns
from blotter.llm.tokenizer import TextEncoder
from blotter.llm.words import WordCache

PREFIX_TOKENS = "prefix_tokens"

_PAIR_CACHE_SIZE = 2**18
# Exclude the four separator control characters, which Python treats as whitespace but the tokenizer does not.
_TWO_SPACES = re.compile(r"[^\S\x1c-\x1f]{2}")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def with_prefix_counts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, an array whose element ``n`` is the token count of the first ``n`` code points.

    Requires a byte-level BPE tokenizer. Special tokens count as one token each. Null or empty text yields
    ``[0]``, and long text is never truncated. All rows (including duplicates) and columns are preserved; an existing
    ``prefix_tokens`` is replaced. The other functions in this module read this column, even after a storage round trip.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(TextEncoder(tokenizer_file))
    )
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [broadcast_counter.value.count(texts)],
        f"{PREFIX_TOKENS} array<int>",
    )


def token_count(prefix_length: Column | int | None = None) -> Column:
    """Return the token count of the first ``prefix_length`` code points, or of the full text by default."""
    total = F.element_at(PREFIX_TOKENS, -1)
    if prefix_length is None:
        return total.cast("long")
    return F.coalesce(
        F.get(PREFIX_TOKENS, F.greatest(F.lit(prefix_length), F.lit(0)).cast("int")),
        total,
    ).cast("long")


def longest_prefix_within(max_tokens: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``max_tokens`` tokens, or 0 if none fits."""
    position_from_end = F.array_position(
        F.reverse(F.transform(PREFIX_TOKENS, lambda count: count <= max_tokens)), True
    )
    return (F.size(PREFIX_TOKENS) - position_from_end) % F.size(PREFIX_TOKENS)


def truncate_to_tokens(max_tokens: Column | int, text_col: str = "text") -> Column:
    """Truncate the text to its longest prefix with at most ``max_tokens`` tokens."""
    return F.left(
        sanitize_text(text_col), longest_prefix_within(max_tokens).cast("int")
    )


class PrefixCounter:
    """Computes prefix token counts for a batch of texts, processing each distinct word once."""

    def __init__(self, encoder: TextEncoder):
        if not encoder.is_byte_level_bpe:
            raise ValueError(
                "prefix counts need a byte-level BPE tokenizer that does not normalise its input"
            )
        self._encoder, self._memo = encoder, WordCache()

    def count(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token count of every prefix of each text, from the empty prefix to the full text."""
        deltas, offsets = unpack_list_array(self._memo(texts, self._solver.steps))
        totals = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        totals -= np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return to_list_array(totals, offsets)

    @cached_property
    def _solver(self) -> "_WordSolver":
        return _WordSolver(self._encoder)


class _WordSolver:
    """Computes prefix token counts for individual words using dynamic programming."""

    def __init__(self, encoder: TextEncoder):
        self._split = encoder.library.pre_tokenizer.pre_tokenize_str
        self._ids = encoder.library.get_vocab(with_added_tokens=False)
        # Maximum token length for each two-byte suffix, which limits how far back to search.
        self._reach = {token[-2:]: len(token) for token in sorted(self._ids, key=len)}
        special_tokens = sorted(encoder.special_strings, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, encoder.library)
        )

    def steps(self, words: list[str]) -> pa.LargeListArray:
        """Return the token count delta at each code point of each word."""
        offsets = lengths_to_offsets([len(word) for word in words])
        counts = np.fromiter(
            itertools.chain.from_iterable(map(self._counts, words)),
            np.int32,
            offsets[-1],
        )
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas.astype(np.int16), offsets)

    def _counts(self, word: str) -> list[int]:
        """Return the token count of each non-empty prefix, treating incomplete special tokens as ordinary text."""
        if not self._special.search(word):
            return self._ordinary_counts(word)
        counts, start = [0], 0
        for match in self._special.finditer(word):
            counts += [
                counts[start] + count
                for count in self._counts(word[start : match.end() - 1])
            ]
            counts.append(counts[match.start()] + 1)
            start = match.end()
        return counts[1:] + [
            counts[start] + count for count in self._ordinary_counts(word[start:])
        ]

    def _ordinary_counts(self, word: str) -> list[int]:
        counts = []
        base_count = 0
        prev_pretoken = ""
        prev_base_count = 0
        for pretoken, (start, end) in self._split(word):
            counts_by_byte = self._piece_counts(pretoken, base_count)
            if len(pretoken) == end - start:
                counts += counts_by_byte[1:]
            else:
                counts += [
                    counts_by_byte[offset]
                    for offset in itertools.accumulate(
                        len(c.encode()) for c in word[start:end]
                    )
                ]
            # A prefix is pre-tokenized like the full text, except that trailing whitespace stays in one
            # pre-token, and a partial contraction splits into an apostrophe and a letter.
            if start and _TWO_SPACES.match(word, start - 1):
                counts[start] = self._piece_counts(
                    prev_pretoken + pretoken[: len(word[start].encode())],
                    prev_base_count,
                )[-1]
            elif pretoken in _LONG_CONTRACTIONS:
                counts[start + 1] = base_count + 2
            prev_pretoken = pretoken
            prev_base_count = base_count
            base_count = counts_by_byte[-1]
        return counts

    def _piece_counts(self, pretoken: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each prefix of ``pretoken`` (one character per byte)."""
        get_token_id = self._ids.get
        get_max_length = self._reach.get
        is_valid_pair = self._can_follow
        counts = [base_count, base_count + 1]
        last_token_ids = [None, get_token_id(pretoken[0])]
        for end in range(2, len(pretoken) + 1):
            min_start = end - get_max_length(pretoken[end - 2 : end], 1)
            for start in range(min_start if min_start > 0 else 0, end):
                token_id = get_token_id(pretoken[start:end])
                if token_id is not None and is_valid_pair(
                    last_token_ids[start], token_id
                ):
                    break
            last_token_ids.append(token_id)
            counts.append(counts[start] + 1)
        return counts


def _is_valid_token_pair(library: Tokenizer, first: int | None, second: int) -> bool:
    """Check that the pair's bytes re-encode to the same tokens. If ``first`` is None, check ``second`` alone."""
    ids = [second] if first is None else [first, second]
    return [
        token.id
        for token in library.model.tokenize("".join(map(library.id_to_token, ids)))
    ] == ids
