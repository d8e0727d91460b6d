"""Stream a corpus's token ids in ascending ``doc_id`` order, split into chunks for parallel processing.

Texts are tokenized map-side, so only their token ids are shuffled, at two bytes each if the vocabulary allows.
A *run* is a range of consecutive documents. Run boundaries depend only on document ids, not on Spark's sampled
range bounds, so chunking is deterministic across clusters and retries.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import to_binary_array, unpack_binary_array, unpack_list_array
from blotter.llm.tasks import (
    Columns,
    split_batches_by_key,
    map_batches,
    map_partitions,
    sanitize_text,
)
from blotter.llm.tokenizer import TextEncoder
from blotter.operators.ordering import add_row_numbers

DOCUMENTS_PER_RUN = 2048
# Cap the run count, making runs larger if needed, so a table with one row per run can be broadcast.
MAX_RUNS = 2**20
# A task buffers this many tokens at a time, plus the rest of the document that crosses the limit.
TOKENS_PER_CHUNK = 2**21


@dataclass(frozen=True)
class DocumentChunk:
    """A chunk of consecutive whole documents. The tokens of document ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def map_runs(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    func: Callable[[int, Iterator[DocumentChunk]], Iterable[Columns]],
    schema: str,
    run_documents: int = DOCUMENTS_PER_RUN,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and apply ``func`` to each run's id and chunks.

    Each row of ``docs`` is a document. Null document ids sort first, and ties are ordered deterministically.
    """
    dtype = (
        "<u2" if max(end_id, *encoder.library.get_vocab().values()) < 2**16 else "<u4"
    )
    doc_id = F.col("doc_id").cast("long")
    keyed_df = docs.select(
        doc_id,
        F.coalesce(doc_id, F.lit(-(2**63))).alias("key"),
        sanitize_text("text").alias("text"),
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (encoder, _compute_run_boundaries(keyed_df, run_documents))
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoder, run_boundaries = broadcast_state.value
        ids, offsets = unpack_list_array(encoder.encode(batch["text"]))
        ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        # If a skewed doc_id spans several runs, distribute its rows across them with a content-based salt.
        start_runs, stop_runs = (
            np.searchsorted(run_boundaries, batch["key"].to_numpy(), side)
            for side in ("left", "right")
        )
        run_ids = start_runs + np.add.reduceat(
            ids, offsets[:-1], dtype=np.int64
        ) % np.maximum(stop_runs - start_runs, 1)
        yield run_ids, batch["doc_id"], to_binary_array(ids, offsets)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (run_id,), slices in itertools.groupby(
            split_batches_by_key(batches, ["run"]), itemgetter(0)
        ):
            yield from func(run_id, _iter_chunks(map(itemgetter(1), slices), dtype))

    encoded_df = map_batches(
        keyed_df, encode_batch, "run long, doc_id long, ids binary"
    )
    return map_partitions(
        encoded_df.repartition("run").sortWithinPartitions("run", "doc_id", "ids"),
        process_partition,
        schema,
    )


def _compute_run_boundaries(df: DataFrame, run_documents: int) -> np.ndarray:
    numbered_df = add_row_numbers(df.select("key"), "place", ["key"])
    run_size = max(run_documents, math.ceil(numbered_df.count() / MAX_RUNS))
    return np.sort(
        numbered_df.filter(F.col("place") % run_size == 0).toArrow()["key"].to_numpy()
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], dtype: str
) -> Iterator[DocumentChunk]:
    """Chunk a run's documents by start offset in buckets of ``TOKENS_PER_CHUNK``, regardless of batch boundaries."""

    def assign_chunk_ids() -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            lengths = (
                pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
                // np.dtype(dtype).itemsize
            )
            yield batch.append_column(
                "stretch",
                pa.array(
                    (token_offset + np.cumsum(lengths) - lengths) // TOKENS_PER_CHUNK
                ),
            )
            token_offset += lengths.sum()

    for _, slices in itertools.groupby(
        split_batches_by_key(assign_chunk_ids(), ["stretch"]), itemgetter(0)
    ):
        table = pa.Table.from_batches(map(itemgetter(1), slices))
        yield DocumentChunk(
            table["doc_id"].combine_chunks(), *unpack_binary_array(table["ids"], dtype)
        )
