"""Batch word tokenization and caching, so that expensive transforms run once per distinct word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    to_list_array,
    lengths_to_offsets,
)

MAX_MEMO_BYTES = 64 * 2**20

WordTransform = Callable[[list[str]], pa.LargeListArray]


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


_ASCII_LETTERS = build_byte_mask(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = build_byte_mask(b"\xc2\x80\x81\x9a\xa0")


def split_words(texts: pa.Array, is_word_byte: np.ndarray) -> pa.LargeListArray:
    """Split each text into maximal runs of word bytes, returned as binary values."""
    data, offsets = unpack_binary_array(texts)
    in_word = np.append(is_word_byte.take(data), False)
    continues_word = np.append(False, in_word[:-1]) & in_word
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return to_list_array(
        to_binary_array(data[in_word[:-1]], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def pretokenize(texts: pa.Array) -> pa.LargeListArray:
    """Split each text losslessly where whitespace begins, and between a letter and a full stop or comma.

    A split pattern that separates letters, punctuation and whitespace always ends a pre-token at these boundaries,
    regardless of what follows, so the segments can be encoded independently.
    """
    data, offsets = unpack_binary_array(texts)
    positions = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    prev_byte, second_prev_byte = (
        data.take(positions - lag, mode="clip") for lag in (1, 2)
    )
    follows_non_space = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_WIDE_SPACE_BYTES.take(second_prev_byte)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= ord(" "), follows_non_space, _ASCII_LETTERS.take(prev_byte)
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, bounds).view(pa.large_string()),
        np.searchsorted(bounds, offsets),
    )


class WordCache:
    """Apply ``transform`` to the segments from ``pretokenize`` and concatenate the resulting lists for each text.

    Results are cached across batches, and the cache is cleared when it exceeds ``max_bytes``. Every call must pass
    the same ``transform``; storing it would keep the cache's owner alive in a worker after the job ends.
    """

    def __init__(self, max_bytes: int = MAX_MEMO_BYTES):
        self._max_bytes = max_bytes
        self._words = None
        self._results = None

    def __call__(self, texts: pa.Array, transform: WordTransform) -> pa.LargeListArray:
        words = pretokenize(texts)
        encoded = words.values.dictionary_encode()
        results = self._results_of(encoded.dictionary, transform).take(encoded.indices)
        return to_list_array(results.values, results.offsets.take(words.offsets))

    def _results_of(
        self, distinct_words: pa.Array, transform: WordTransform
    ) -> pa.LargeListArray:
        if (
            self._words is None
            or self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._words, self._results = pa.array([], pa.large_string()), transform([])
        # Build the hash table on the batch's words, since there are fewer of them than cached words.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, transform(misses.to_numpy(zero_copy_only=False).tolist())]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._results.take(cache_indices)
