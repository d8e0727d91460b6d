"""Input features for the toxicity network: sliding windows of words, plus character n-grams for each word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    unpack_binary_array,
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from blotter.llm.words import build_byte_mask, split_words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
NGRAM_BUCKETS = 2**19

_NGRAM_SIZES = (4, 6)
_WORD_BYTES = build_byte_mask(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(0x80, 0x100))
)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Windows:
    """The words in a batch of texts and the sliding windows that cover them.

    ``codes`` holds the dictionary-encoded words of all texts, with text ``i`` starting at ``word_offsets[i]``.
    Each distinct word has an entry in ``hashes`` and a slice of n-grams in ``grams``, indexed by ``gram_offsets``.
    The windows of text ``i`` start at ``window_offsets[i]``; window ``j`` covers ``codes[starts[j]:ends[j]]``.
    """

    codes: np.ndarray
    word_offsets: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray
    window_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Lowercase the texts and split them into words and windows. A text without words has no windows."""
        words = split_words(pc.utf8_lower(texts), _WORD_BYTES)
        encoded_words = words.values.dictionary_encode()
        word_offsets = words.offsets.to_numpy()
        word_counts = np.diff(word_offsets)
        window_offsets = lengths_to_offsets(
            (word_counts > 0)
            - np.minimum(WINDOW_WORDS - word_counts, 0) // WINDOW_STRIDE
        )
        text_indices = offsets_to_row_indices(window_offsets)
        starts = word_offsets[text_indices] + WINDOW_STRIDE * (
            np.arange(len(text_indices)) - window_offsets[text_indices]
        )
        ends = np.minimum(starts + WINDOW_WORDS, word_offsets[text_indices + 1])
        vocab_features = hash_strings(encoded_words.dictionary), *_hash_char_ngrams(
            encoded_words.dictionary
        )
        return cls(
            encoded_words.indices.to_numpy(),
            word_offsets,
            *vocab_features,
            window_offsets,
            starts,
            ends
        )

    def words_in(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the word codes of the given windows with shape (step, window), padded with -1 past a text's end."""
        positions = self.starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self.ends[window_indices],
            self.codes.take(positions, mode="clip"),
            -1,
        )

    def grams_of(self, word_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-grams of the given distinct words, and their offsets."""
        counts = self.gram_offsets[word_codes + 1] - self.gram_offsets[word_codes]
        return self.grams[
            concat_ranges(self.gram_offsets[word_codes], counts)
        ], lengths_to_offsets(counts)


def _hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the 4-byte and 6-byte n-grams of each space-padded word. Every word yields at least one per size."""
    data, offsets = unpack_binary_array(words)
    padded = np.append(np.insert(data, offsets, ord(" ")), np.zeros(8, np.uint8))
    space_positions = offsets + np.arange(len(offsets))
    counts = np.maximum(np.diff(offsets) - 1, 1)
    starts = concat_ranges(space_positions[:-1], counts)
    packed_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[starts]
    remaining_bytes = np.repeat(space_positions[1:] + 1, counts) - starts
    ngrams = np.empty((len(starts), len(_NGRAM_SIZES)), np.int32)
    for column, size in enumerate(_NGRAM_SIZES):
        ngrams[:, column] = mix64(
            packed_bytes & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, size)]
        ) & (NGRAM_BUCKETS - 1)
    return ngrams.ravel(), lengths_to_offsets(counts) * len(_NGRAM_SIZES)
