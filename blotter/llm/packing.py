"""Pack documents into training sequences, preserving order, by dynamic programming over candidate split points.

A sequence may end at a document or sentence boundary, and mid-sentence only if the sentence exceeds the sequence
length. The splits minimise padding plus a penalty for each split inside a document. Padding is linear in a
sequence's length, so the best start for each end is a sliding-window minimum, which a monotonic queue finds in
amortised constant time. Each chunk of the token stream, of up to a thousand sequences, is solved exactly.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import decoders

from blotter.llm.arrays import to_binary_array
from blotter.llm.tasks import Columns
from blotter.llm.token_stream import DOCUMENTS_PER_RUN, DocumentChunk, map_runs
from blotter.llm.tokenizer import TextEncoder

_SENTENCE_END = re.compile(r"""[.!?…。！？\n]["')\]”’»]*\s*(</w>)?$""")
_SEQUENCE_BITS = 40
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    sentence_penalty: int = 32,
    truncation_penalty: int = 256,
    run_documents: int = DOCUMENTS_PER_RUN,
) -> DataFrame:
    """Return one row per piece (the part of a document in one sequence). Each token is in exactly one piece.

    A piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian unsigned 32-bit integers.
    Sequence ids increase with ``doc_id`` but are not consecutive. Penalties are measured in padding tokens:
    ``sentence_penalty`` for a split between sentences of a document, ``truncation_penalty`` for one mid-sentence.

    Only ``doc_id`` and ``text`` are read. A null or empty text encodes to just ``end_id``, a long text spans multiple
    sequences, duplicate rows are each packed, null ids sort first, and empty input gives empty output. Ties between
    equal-cost packings are broken in favour of later splits.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = TextEncoder(tokenizer_file)
    is_sentence_end = _sentence_end_mask(encoder, end_id)

    def pack_run(run_id: int, chunks: Iterator[DocumentChunk]) -> Iterator[Columns]:
        first_sequence_id = run_id << _SEQUENCE_BITS
        for chunk in chunks:
            positions, penalties = _find_candidate_splits(
                chunk,
                is_sentence_end,
                sequence_length,
                sentence_penalty,
                truncation_penalty,
            )
            splits = np.array(
                find_optimal_splits(positions.data, penalties.data, sequence_length)
            )
            yield _split_into_pieces(chunk, splits, first_sequence_id)
            first_sequence_id += len(splits) - 1

    return map_runs(docs, encoder, end_id, pack_run, _PIECES_SCHEMA, run_documents)


def build_padded_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``, right-padded with ``pad_id``.

    A sequence whose length is a power of two is not padded, since it fits a shorter batch exactly.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = F.rpad("ids", 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost path from the first to the last of the ascending ``positions``.

    Each step spans at most ``max_length`` and costs its padding up to that length plus its end position's penalty.
    """
    predecessors = np.zeros(len(positions), np.int64).data
    # Candidate starts as (cumulative cost + position, position, index). The first two both increase along the queue.
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        adjusted_cost, _, predecessors[index] = queue[0]
        adjusted_cost += max_length + penalties[index]
        while queue and queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _sentence_end_mask(encoder: TextEncoder, end_id: int) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that end a sentence or a line."""
    vocabulary = encoder.library.get_vocab()
    decoder = encoder.library.decoder or decoders.ByteLevel()
    mask = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if _SENTENCE_END.search(decoder.decode([token]))
        ]
    ] = True
    return mask


def _find_candidate_splits(
    chunk: DocumentChunk,
    is_sentence_end: np.ndarray,
    max_length: int,
    sentence_penalty: int,
    truncation_penalty: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a sequence may end, at most ``max_length`` apart, and their penalties."""
    forbidden = -1
    penalties = np.full(len(chunk.ids) + 1, forbidden, np.int32)
    penalties[1:][is_sentence_end.take(chunk.ids)] = sentence_penalty
    # Keep the end-of-document token with the document's last sentence.
    penalties[chunk.offsets[1:] - 1] = forbidden
    penalties[chunk.offsets] = 0
    positions = np.flatnonzero(penalties != forbidden)
    for sentence_index in np.flatnonzero(np.diff(positions) > max_length):
        penalties[positions[sentence_index] + 1 : positions[sentence_index + 1]] = (
            truncation_penalty
        )
    positions = np.flatnonzero(penalties != forbidden)
    return positions, penalties[positions]


def _split_into_pieces(
    chunk: DocumentChunk, splits: np.ndarray, first_sequence_id: int
) -> Columns:
    boundaries = np.union1d(splits, chunk.offsets)
    starts = boundaries[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, "right") - 1
        for bounds in (chunk.offsets, splits)
    )
    return (
        chunk.doc_ids.take(doc_indices),
        starts - chunk.offsets[doc_indices],
        np.diff(boundaries),
        np.diff(chunk.offsets)[doc_indices],
        first_sequence_id + sequence_indices,
        starts - splits[sequence_indices],
        to_binary_array(chunk.ids.astype("<u4"), boundaries),
    )
