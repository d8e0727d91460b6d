"""Convert texts to sets of hashed word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import hash_strings, lengths_to_offsets, concat_ranges, mix64
from blotter.llm.words import build_byte_mask, split_words

_WORD_BYTES = ~build_byte_mask(b" \t\n\v\f\r")


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles, and per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_size`` words
    produces a single shingle containing all of them, and a text with no words produces none.
    """
    word_lists = split_words(pc.ascii_lower(texts), _WORD_BYTES)
    encoded = word_lists.values.dictionary_encode()
    word_offsets = word_lists.offsets.to_numpy()
    # Zero-pad after each text so that a short text still forms a full shingle.
    word_hashes = np.insert(
        hash_strings(encoded.dictionary).take(encoded.indices),
        np.repeat(word_offsets[1:], shingle_size),
        0,
    )
    window_hashes = np.zeros(max(len(word_hashes) - shingle_size, 0), np.uint64)
    for position in range(shingle_size):
        window_hashes = mix64(
            window_hashes + word_hashes[position : position + len(window_hashes)]
        )

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = window_hashes[
        concat_ranges(
            word_offsets[:-1] + shingle_size * np.arange(len(texts)), shingle_counts
        )
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return shingles[first_indices[:-1]], np.searchsorted(first_indices, offsets)
