"""Tests for the corpus jobs on the sample tables, and for the pipeline on a synthetic corpus."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import jobs
from blotter.llm.sampling import is_in_fold
from tests.llm.samples import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.llm.test_pii import find_reference_base_spans
from tests.support import bag, make_df

pytestmark = pytest.mark.usefixtures("scalable_plans_only")


@pytest.fixture(scope="module")
def sample(sample_dir):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").sort_values("doc_id")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_jobs_match_reference_tokenizer(spark, sample_dir, sample):
    expected_counts = []
    expected_digests = []
    expected_file_rows = []
    offset = 0
    for doc_id, text in zip(sample.doc_id, sample.text, strict=True):
        token_ids = encode_with_reference_tokenizer(BYTE_BPE, text)
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 512)
        )
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text),
            )
        )
        expected_file_rows.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 2], "<u4")),
            )
        )
        offset += len(token_ids) + 1
    assert bag(jobs.token_counts(spark, sample_dir).drop("chars_within_limit")) == bag(
        expected_counts
    )
    assert bag(jobs.bpe_round_trip(spark, sample_dir)) == bag(expected_digests)
    assert bag(jobs.token_files(spark, sample_dir)) == bag(expected_file_rows)


def test_personal_data_job_reports_all_base_spans(spark, sample_dir, sample):
    result = jobs.personal_data(spark, sample_dir).toPandas().merge(sample)
    assert len(result) == len(sample)
    for row in result.itertuples():
        base_spans = [
            ":".join(map(str, span)) for span in find_reference_base_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample, out_dir
):
    # Deliberately corrupt the held-out labels so the classifiers cannot benefit from them.
    corruptions = [
        ("documents", "lang", jobs.LANGUAGE_TEST_FOLD, "xx"),
        ("labels", "toxic", jobs.TOXICITY_TEST_FOLD, 1),
    ]
    for table, label_col, fold, dummy_label in corruptions:
        source_df = jobs.read_corpus_table(spark, sample_dir, table)
        corrupted_df = source_df.withColumn(
            label_col,
            F.when(is_in_fold(*fold), dummy_label).otherwise(F.col(label_col)),
        )
        corrupted_df.write.parquet(f"{out_dir}/{table}.parquet")

    result = jobs.language_id(spark, out_dir).toPandas().merge(sample)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.99
    result = jobs.toxicity_scores(spark, out_dir).toPandas().merge(sample).dropna()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.predicted == result.toxic)[result.held_out].mean() > 0.9


def write_corpus(spark, corpus_dir, rows, labels):
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, out_dir):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(150)} | {
        150: generate_text(rng, 20_000)
    }
    toxic_texts = {
        doc_id: f"{generate_text(rng, 50)} zorblat {generate_text(rng, 50)}"
        for doc_id in range(200, 240)
    }
    edge_case_rows = [
        (300, None),
        (301, ""),
        (302, "1234"),
        (303, clean_texts[1] + " tane"),
        (304, clean_texts[2]),
        (3, clean_texts[3]),
    ]
    rows = [
        *(
            clean_texts | toxic_texts | {0: f"{clean_texts[0]} ann@mail.example.com"}
        ).items(),
        *edge_case_rows,
    ]
    labels = [
        (doc_id, int(doc_id in toxic_texts))
        for doc_id in [*range(100), *range(200, 230)]
    ]
    data_dir = write_corpus(
        spark, tmp_path / "in", [(*row, "en") for row in rows], labels
    )

    packing_plan = corpus_pipeline.run(spark, data_dir, out_dir)
    stage_outputs = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_outputs] == [194, 154, 151, 151]
    assert all(
        df.dtypes == jobs.read_corpus_table(spark, data_dir, "documents").dtypes
        for df in stage_outputs
    )
    clean_texts[0] += " [EMAIL]"
    assert bag(stage_outputs[-1].select("doc_id", "text", "n_chars")) == bag(
        [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]
    )
    packed_lengths = dict(packing_plan.groupBy("doc_id").sum("length").collect())
    assert packed_lengths == {
        doc_id: len(encode_with_reference_tokenizer(WORD_BPE, text)) + 1
        for doc_id, text in clean_texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
