"""Tests that token files round-trip losslessly."""

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from blotter.llm.token_files import (
    PlaneCodec,
    read_token_files,
    read_token_range,
    write_token_files,
)
from blotter.llm.token_stream import TOKENS_PER_CHUNK
from blotter.llm.tokenizer import tokenizer_path
from tests.llm.samples import (
    BYTE_BPE,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    unpack_token_ids,
)
from tests.support import bag


@pytest.fixture
def store(spark, out_dir):
    def write_and_read(rows, end_id=2, **options):
        write_token_files(
            documents(spark, rows), out_dir, tokenizer_path(BYTE_BPE), end_id, **options
        )
        return read_token_files(spark, out_dir)

    return write_and_read


@pytest.mark.parametrize("id_bytes", [2, 4])
@pytest.mark.parametrize("plane_bits", [1, 8])
def test_codec_round_trips_arbitrary_ranges(id_bytes, plane_bits):
    ids = np.random.default_rng(0).integers(256**id_bytes, size=45)
    codec = PlaneCodec(id_bytes, plane_bits, 13)
    compressed = codec.compress(ids, level=3)
    for start, stop in [(0, 45), (0, 1), (12, 14), (13, 26), (44, 45)]:
        assert codec.read(*compressed, start, stop).tolist() == ids[start:stop].tolist()


def test_corrupt_block_raises_and_other_blocks_remain_readable():
    ids, codec = np.arange(200), PlaneCodec(2, 8, 100)
    payload, chunk_ends = codec.compress(ids, level=3)
    # Flip a bit in the last byte to corrupt the final block.
    corrupted = payload[:-1] + bytes([payload[-1] ^ 1])
    assert codec.read(corrupted, chunk_ends, 0, 100).tolist() == list(range(100))
    with pytest.raises(zstandard.ZstdError):
        codec.read(corrupted, chunk_ends, 100, 200)


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 2), (1, 70_000)])
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, store, out_dir, plane_bits, end_id
):
    rows = make_edge_case_documents()
    result_rows = store(
        rows, end_id, plane_bits=plane_bits, block_ids=1000, run_documents=4
    ).collect()
    result_rows.sort(key=lambda row: row.start)
    assert bag(
        [(row.doc_id, *unpack_token_ids(row.ids)) for row in result_rows]
    ) == bag(
        [
            (doc_id, *encode_with_reference_tokenizer(BYTE_BPE, text), end_id)
            for doc_id, text in rows
        ]
    )
    assert [row.doc_id for row in result_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in result_rows] == np.cumsum(
        [0] + [row.n_tokens for row in result_rows[:-1]]
    ).tolist()

    corpus = unpack_token_ids(b"".join(row.ids for row in result_rows))
    parts = sorted(read_token_range(spark, out_dir, 500, len(corpus) - 900).collect())
    assert unpack_token_ids(b"".join(part.ids for part in parts)) == corpus[500:-900]


def test_run_exceeding_chunk_size_is_split_into_segments(spark, store, out_dir):
    num_words = TOKENS_PER_CHUNK * 2 // 3
    result_df = store([(n, " a" * num_words) for n in range(3)])
    assert bag(result_df.drop("ids")) == bag(
        [(n, n * (num_words + 1), num_words + 1) for n in range(3)]
    )
    assert spark.read.parquet(f"{out_dir}/segments").count() == 2


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, store, out_dir
):
    assert store([]).isEmpty()
    assert read_token_range(spark, out_dir, 0, 10).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store([(1, "a")])
