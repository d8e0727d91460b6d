"""Job entry points that each run one operator, with its production settings, on a full table in a data directory.

A data directory contains ``documents.parquet`` (doc_id, text, lang), ``labels.parquet`` (doc_id, toxic) and
``embeddings.parquet`` (vec_id, embedding). Large outputs are reported as digests that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import with_token_ids
from blotter.llm.embedding_dedup import find_duplicate_groups
from blotter.llm.jaccard import find_similarity_components
from blotter.llm.language import LanguageModel, fit_languages, with_language
from blotter.llm.nearest import build_index, search
from blotter.llm.packing import pack_documents
from blotter.llm.pii import fit_pii, with_pii
from blotter.llm.sampling import is_in_fold
from blotter.llm.tasks import sanitize_text
from blotter.llm.token_counts import (
    longest_prefix_within,
    token_count,
    with_prefix_counts,
)
from blotter.llm.token_files import read_token_files, write_token_files
from blotter.llm.tokenizer import tokenizer_path
from blotter.llm.toxicity import fit_toxicity, with_toxicity
from blotter.llm.toxicity_model import ToxicityModel
from blotter.runtime import job, new_scratch_path

# The fold held out from training to evaluate each classifier: (fold index, number of folds).
LANGUAGE_TEST_FOLD = (0, 5)
TOXICITY_TEST_FOLD = (2, 4)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the Parquet table ``table_name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language classifier on the documents in ``data_dir``, excluding the test fold."""
    return fit_languages(
        read_corpus_table(spark, data_dir, "documents").filter(
            ~is_in_fold(*LANGUAGE_TEST_FOLD)
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity network on the labels in ``data_dir``, excluding the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_in_fold(*TOXICITY_TEST_FOLD)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


@job
def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether it was held out from training."""
    predictions = with_language(
        read_corpus_table(spark, data_dir, "documents"),
        train_language_model(spark, data_dir),
    )
    return predictions.select(
        "doc_id",
        is_in_fold(*LANGUAGE_TEST_FOLD).alias("held_out"),
        "lang_pred",
        "score",
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    predictions = with_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return predictions.select(
        "doc_id",
        is_in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


@job
def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and return each document's base span counts by kind, a digest of its base spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("pii", lambda span: span.is_base)
    return with_pii(docs, fit_pii(docs)).select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii")).alias("spans"),
    )


@job
def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_similarity_components(docs, words=4, threshold=0.85, count_links=True)


@job
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at a cosine threshold of 0.9, its duplicate group, and whether it is kept."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


@job
def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % query_every == 0),
        k,
    )


@job
def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds ``limit``, and how many characters fit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_prefix_counts(
        docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > limit).alias("over_limit"),
        longest_prefix_within(limit).alias("chars_within_limit"),
    )


@job
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_ids(
        docs, tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read the files back and return a summary per document."""
    output_path = out_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


@job
def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents, in order, into 2,048-token sequences and return the position of each chunk."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` with the production settings and return the chunks, with a checksum in place of their token ids."""
    chunks = pack_documents(
        docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
