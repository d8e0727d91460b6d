"""Toxicity scoring with a bidirectional gated recurrent network over character and word inputs.

Each text is split into overlapping windows, and attention pooling yields one logit per window. The most toxic window
drives the score, so a clearly abusive passage is not diluted by a long clean text. A borderline passage is weighted up
if other passages support it, and down in a long text, which is more likely to contain one by chance.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import labelled_sample
from blotter.llm.tasks import filter_by, sanitize_text, with_computed_columns
from blotter.llm.toxicity_model import ToxicityModel, train

THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 2**24,
) -> ToxicityModel:
    """Train on a sample of the documents that have a ``toxic`` label, capped at ``max_documents`` and ``max_bytes``.

    Null labels are ignored, and a document with multiple labels takes the maximum. With no toxic examples the model
    scores every text near 0, and with only toxic examples near 1.
    """
    label = (F.col("toxic").cast("int") > 0).alias("label")
    sample = labelled_sample(
        docs, labels.select("doc_id", label), max_documents, max_bytes
    )
    is_toxic = np.asarray(sample["label"], bool)
    class_sizes = np.asarray(sample["size"])
    toxic_count, non_toxic_count = (
        class_sizes[class_mask].max(initial=1) for class_mask in (is_toxic, ~is_toxic)
    )
    return train(sample["text"], is_toxic, prior_odds=toxic_count / non_toxic_count)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1, based only on the full text) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Text that is null or has no words scores 0. All rows (including duplicates) and columns are preserved; existing
    ``score`` and ``predicted`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored_df = with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [broadcast_model.value.score(texts)],
        "score double",
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_non_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_toxicity`` would score below ``threshold``, with their columns unchanged."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_by(
        docs,
        sanitize_text(text_col),
        lambda texts: broadcast_model.value.score(texts) < threshold,
    )
