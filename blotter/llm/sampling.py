"""Sample labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.tasks import sanitize_text
from blotter.operators.aggregates import count_by, first_per_key
from blotter.runtime import checkpoint_dataframe

MAX_CLASSES = 256
# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_TEXT_SHARE = 1 / 16


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect ``text`` and ``label`` for up to ``max_documents`` untruncated documents within ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The sample is roughly balanced
    across classes, as far as class sizes allow; ``size`` is the total document count of the class. Sampling is
    based on a hash of the id, so it is deterministic and only the selected texts are shuffled.
    """
    labelled_df = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled_df = checkpoint_dataframe(
        labelled_df.join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = (
        count_by(labelled_df, ["label"], "size").limit(MAX_CLASSES + 1).toArrow()
    )
    if class_sizes.num_rows > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} distinct values")

    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) * F.col("size").cast("double")
    ranked_df = labelled_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(class_sizes)), "label"
    ).withColumn("turn", sort_key)
    selected_df = ranked_df.orderBy("turn", "doc_id").limit(max_documents)
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(selected_df), "doc_id"
    )
    texts_df = texts_df.withColumn("bytes", F.octet_length("text")).filter(
        F.col("bytes") <= max_bytes * _MAX_TEXT_SHARE
    )
    texts_df = checkpoint_dataframe(
        first_per_key(texts_df, ["doc_id"], [F.desc("bytes"), "text"])
    )

    text_sizes = texts_df.select("turn", "bytes").toArrow().sort_by("turn")
    over_budget_keys = text_sizes["turn"].to_numpy()[
        np.cumsum(text_sizes["bytes"].to_numpy(), dtype=np.int64) > max_bytes
    ]
    sample = (
        texts_df.filter(F.col("turn") < float(over_budget_keys.min(initial=np.inf)))
        .toArrow()
        .sort_by("turn")
    )
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("text", "label", "size")}
    )
