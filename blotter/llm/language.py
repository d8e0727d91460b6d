"""Hierarchical language identification: predict the family, then the language within it.

Families differ in their most common n-grams, but closely related languages differ in only a few. Each language pair
within a family therefore gets its own linear SVM, trained on that pair alone so it can focus on those few features.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import unpack_binary_array
from blotter.llm.sampling import labelled_sample
from blotter.llm.svm import OneVersusOne
from blotter.llm.tasks import filter_by, sanitize_text, with_computed_columns

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted languages are classified within the family "other".
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
}

_NGRAM_SIZES = (2, 3)
_FEATURE_BITS = 12
_BATCH_ROWS = 256
_EXCERPT_CHARACTERS = 60


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    family: OneVersusOne
    within: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its score, P(family) * P(language | family)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(_has_letter(texts)) if self.within else []
        for start in range(0, len(valid_rows), _BATCH_ROWS):
            rows = valid_rows[start : start + _BATCH_ROWS]
            features = extract_ngram_features(texts.take(rows))
            families, scores[rows] = self.family.predict(features)
            for family, classifier in self.within.items():
                in_family = families == family
                languages[rows[in_family]], probabilities = classifier.predict(
                    features[in_family]
                )
                scores[rows[in_family]] *= probabilities
        return languages, scores


def fit_languages(
    docs: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 2**24,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` from a sample limited to ``max_documents`` and ``max_bytes``.

    The training set is augmented with a short excerpt of each text so that the margins also suit short texts.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    sample = sample.filter(_has_letter(sample["text"]))
    excerpts = [
        text[len(text) // 2 :][:_EXCERPT_CHARACTERS]
        for text in sample["text"].to_pylist()
    ]
    texts = pa.concat_arrays([sample["text"], pa.array(excerpts, sample["text"].type)])
    features = np.empty((len(texts), 2**_FEATURE_BITS), np.float32)
    for start in range(0, len(texts), _BATCH_ROWS):
        features[start : start + _BATCH_ROWS] = extract_ngram_features(
            texts.slice(start, _BATCH_ROWS)
        )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    lang_labels = np.array(sample["label"].to_pylist() * 2, object)
    family_labels = np.array(
        [
            family_by_code.get(code.lower().partition("-")[0], "other")
            for code in lang_labels
        ],
        object,
    )
    classifiers = {
        name: OneVersusOne.fit(
            features, lang_labels, np.unique(lang_labels[family_labels == name])
        )
        for name in set(family_labels)
    }
    return LanguageModel(
        OneVersusOne.fit(features, family_labels, np.unique(family_labels)), classifiers
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full text alone.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model had no training data.
    Ties are broken alphabetically by family and language. All rows and columns are preserved, including duplicate
    rows; existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: broadcast_model.value.predict(texts),
        schema,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, for which ``with_language`` predicts a known language scoring at least ``min_score``.

    A model with no training data cannot score texts, so it drops only those without letters.
    """
    if not model.within:
        return filter_by(docs, sanitize_text(text_col), _has_letter)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_identified(texts: pa.Array) -> np.ndarray:
        languages, scores = broadcast_model.value.predict(texts)
        return (languages != UNDETERMINED) & (scores >= min_score)

    return filter_by(docs, sanitize_text(text_col), is_identified)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square-rooted relative frequencies of hashed lowercase byte 2- and 3-grams."""
    data, offsets = unpack_binary_array(pc.utf8_lower(texts))
    # Pad with two spaces between texts so that no n-gram spans two texts.
    padded = np.insert(data, np.repeat(offsets, 2), ord(" ")).astype(np.uint32)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets) + 2
    )
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    for size in _NGRAM_SIZES:
        buckets = row_offsets + (
            (trigrams & (256**size - 1)) * 0x9E3779B1 >> (32 - _FEATURE_BITS)
        )
        counts += np.bincount(buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), 2**_FEATURE_BITS)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}"), bool)
