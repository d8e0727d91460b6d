"""Turn raw documents into packed training sequences: filter, deduplicate, redact, pack.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, from which the two
classifiers read their labelled training data. Every stage except the last preserves its input columns, and all
stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.jobs import (
    train_language_model,
    build_packing_plan,
    read_corpus_table,
    train_toxicity_model,
)
from blotter.llm.language import filter_by_language_score
from blotter.llm.pii import fit_pii, redact
from blotter.llm.toxicity import filter_non_toxic
from blotter.runtime import new_scratch_path


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language the model was trained on."""
    return filter_by_language_score(docs, train_language_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage. Null and empty texts are kept."""
    return filter_non_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the lowest ID per cluster. Texts without words are kept."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and adjust ``n_chars`` by the change in length. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact(docs, fit_pii(docs))
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), fit_pii(docs)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one row per document chunk. Null text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language", filter_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under ``out_dir`` (by default in the cluster's shared
    scratch directory) and read back, so losing an executor only reruns tasks from the current stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_path = out_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
