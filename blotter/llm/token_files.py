"""Storage for a tokenized corpus: blocks of ids split into bit or byte planes, each compressed with Zstandard.

The high bits of token ids vary far less than the low bits and compress better when stored together. Directory layout:

``segments/``
    One record per chunk of whole documents, in ``doc_id`` order. ``payload`` concatenates the compressed planes of
    its blocks; every block but the last has ``block_ids`` ids. ``chunk_ends`` holds the end offset of each plane,
    allowing random access to any block. ``doc_ids`` and ``doc_ends`` map token ranges to documents.
``runs/``
    The corpus offset at which each run of segments starts. Written last.

Records are stored as uncompressed Parquet, so Spark handles commits on any file system and retries failed tasks.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from blotter.llm.tasks import Columns, map_batches
from blotter.llm.token_stream import DOCUMENTS_PER_RUN, DocumentChunk, map_runs
from blotter.llm.tokenizer import TextEncoder

_SEGMENTS_SCHEMA = (
    "run long, offset long, n_ids long, id_bytes int, plane_bits int, block_ids int, "
    "doc_ids array<long>, doc_ends array<long>, chunk_ends array<long>, payload binary"
)
_RUNS_SCHEMA = "run long, run_start long"
# Keep row groups small: records are megabytes in size, and a reader buffers a whole row group.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class PlaneCodec:
    """Bit-plane or byte-plane codec for blocks of ``block_ids`` token ids, each ``id_bytes`` bytes wide."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    def compress(self, ids: np.ndarray, level: int) -> tuple[bytes, np.ndarray]:
        """Compress each block's planes with checksums, returning the payload and the end offset of each plane."""
        compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        blocks = (
            ids[start : start + self.block_ids]
            for start in range(0, len(ids), self.block_ids)
        )
        chunks = [
            compressor.compress(plane.tobytes())
            for block in blocks
            for plane in self._to_planes(block)
        ]
        return (
            b"".join(chunks),
            lengths_to_offsets([len(chunk) for chunk in chunks])[1:],
        )

    def read(
        self, payload: pa.Buffer | bytes, chunk_ends: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decompressing only the blocks that contain them."""
        decompressor = zstandard.ZstdDecompressor()
        num_planes = 8 * self.id_bytes // self.plane_bits
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        offsets = np.append(0, chunk_ends)[
            start_block * num_planes : stop_block * num_planes + 1
        ].tolist()
        chunks = (
            decompressor.decompress(payload[begin:end])
            for begin, end in itertools.pairwise(offsets)
        )
        blocks = [
            self._from_planes(
                np.frombuffer(b"".join(block), np.uint8).reshape(num_planes, -1)
            )
            for block in itertools.batched(chunks, num_planes)
        ]
        return np.concatenate(blocks)[start - start_block * self.block_ids :][
            : stop - start
        ]

    def _to_planes(self, ids: np.ndarray) -> np.ndarray:
        byte_matrix = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes)
        )
        return (
            byte_matrix.T
            if self.plane_bits == 8
            else np.packbits(np.unpackbits(byte_matrix, axis=1).T, axis=1)
        )

    def _from_planes(self, planes: np.ndarray) -> np.ndarray:
        byte_matrix = (
            planes.T
            if self.plane_bits == 8
            else np.packbits(np.unpackbits(planes, axis=1).T, axis=1)
        )
        return np.frombuffer(byte_matrix.tobytes(), f"<u{self.id_bytes}")[
            : self.block_ids
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = 2**16,
    level: int = 3,
    run_documents: int = DOCUMENTS_PER_RUN,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Reads only ``doc_id`` and ``text``. Null or empty text is stored as just ``end_id``, and long text spans multiple
    blocks. Duplicate rows are preserved, null document ids sort first, and empty input produces files with no records.
    """
    if plane_bits not in (1, 8) or block_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and block_ids positive")

    def compress_run(
        run_id: int, doc_chunks: Iterator[DocumentChunk]
    ) -> Iterator[Columns]:
        offset = 0
        for doc_chunk in doc_chunks:
            payload, chunk_ends = PlaneCodec(
                doc_chunk.ids.itemsize, plane_bits, block_ids
            ).compress(doc_chunk.ids, level)
            header = (
                run_id,
                offset,
                len(doc_chunk.ids),
                doc_chunk.ids.itemsize,
                plane_bits,
                block_ids,
            )
            indexes = (
                to_list_array(values, [0, len(values)])
                for values in (doc_chunk.doc_ids, doc_chunk.offsets[1:], chunk_ends)
            )
            yield *([value] for value in header), *indexes, [payload]
            offset += len(doc_chunk.ids)

    spark = docs.sparkSession
    segments_df = map_runs(
        docs,
        TextEncoder(tokenizer_file),
        end_id,
        compress_run,
        _SEGMENTS_SCHEMA,
        run_documents,
    )
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/segments")

    # Safe to collect to the driver: one row per run, and at most MAX_RUNS runs.
    stored_df = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    run_sizes = (
        stored_df.groupBy("run")
        .agg(F.sum("n_ids").alias("n_ids"))
        .toArrow()
        .sort_by("run")
    )
    run_starts = pa.table(
        {
            "run": run_sizes["run"],
            "run_start": lengths_to_offsets(run_sizes["n_ids"])[:-1],
        }
    )
    spark.createDataFrame(run_starts, _RUNS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/runs"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` without a shuffle.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt plane raises a checksum error.
    """

    def decode_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        for segment in batch.to_struct_array():
            offsets = np.append(0, segment["doc_ends"].values.to_numpy())
            ids = to_binary_array(_decode_segment_ids(segment, 0, offsets[-1]), offsets)
            yield segment["doc_ids"].values, segment["start"].as_py() + offsets[
                :-1
            ], np.diff(offsets), ids

    return map_batches(
        _read_segments(spark, path),
        decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus token range ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping segment."""

    def decode_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        for segment in batch.to_struct_array():
            segment_start = segment["start"].as_py()
            slice_start = max(start - segment_start, 0)
            slice_stop = min(stop - segment_start, segment["n_ids"].as_py())
            yield [segment_start + slice_start], [
                _decode_segment_ids(segment, slice_start, slice_stop).tobytes()
            ]

    # Resolve the run range first so predicate pushdown can skip the row groups of other runs.
    first_run, last_run = (
        _read_runs(spark, path)
        .agg(
            *(
                F.max(F.when(F.col("run_start") <= max(offset, 0), F.col("run")))
                for offset in (start, stop)
            )
        )
        .first()
    )
    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(stop)
    )
    overlapping_df = _read_segments(spark, path).filter(
        F.col("run").between(first_run, last_run) & overlaps
    )
    return map_batches(
        overlapping_df.drop("doc_ids", "doc_ends"),
        decode_slices,
        "start long, ids binary",
    )


def _read_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_RUNS_SCHEMA).parquet(f"{path}/runs")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    segments_df = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    joined_df = segments_df.join(F.broadcast(_read_runs(spark, path)), "run")
    return joined_df.withColumn("start", F.col("run_start") + F.col("offset"))


def _decode_segment_ids(segment: pa.StructScalar, start: int, stop: int) -> np.ndarray:
    codec = PlaneCodec(
        *(segment[name].as_py() for name in ("id_bytes", "plane_bits", "block_ids"))
    )
    ids = codec.read(
        segment["payload"].as_buffer(),
        segment["chunk_ends"].values.to_numpy(),
        start,
        stop,
    )
    return ids.astype("<u4")
