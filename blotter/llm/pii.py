"""Detect and redact personally identifiable information (PII) using weak supervision.

Regex patterns generate candidate spans and labelers vote on them. Spark counts the vote combinations across the
corpus, expectation-maximisation uses these counts to estimate each labeler's accuracy per PII kind, and the
resulting soft labels train the final classifier. Well-formed e-mail addresses, IPv4 addresses, card numbers and
international phone numbers are *base* spans, which are reported regardless of the classifier's score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    SHAPE_CARDINALITIES,
    extract_shape_features,
)
from blotter.llm.tasks import Columns, map_batches, sanitize_text, with_computed_columns
from blotter.llm.weak_supervision import SpanClassifier

# The models see only a candidate's kind, votes and shape features, encoded as a cell index into these dimensions.
_CELL_DIMS = (len(PII_KINDS), *[3] * len(LABELERS), *SHAPE_CARDINALITIES)
_SPANS_SCHEMA = "pii array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    is_base: bool
    score: float


@dataclass(frozen=True)
class PiiModel:
    """One span classifier for each entry in ``PII_KINDS``."""

    classifiers: Sequence[SpanClassifier]

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated accuracy of each labeler, by PII kind."""
        pairs = zip(PII_KINDS, self.classifiers, strict=True)
        return {
            kind.name: dict(zip(LABELERS, clf.labels.accuracies.tolist(), strict=True))
            for kind, clf in pairs
        }

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans in each text, ordered by kind (as in ``PII_KINDS``) and then by start."""
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, classifier, candidates in zip(
            PII_KINDS, self.classifiers, _find_candidates(texts), strict=True
        ):
            scores = classifier.chance(*_decode_votes_and_features(candidates[:, -1]))
            for (row, start, end, is_base, _), score in zip(
                candidates.tolist(), scores.tolist(), strict=True
            ):
                if is_base or score > 0.5:
                    spans_by_row[row].append(
                        Span(kind.name, start, end, bool(is_base), score)
                    )
        return [_drop_covered_spans(spans) for spans in spans_by_row]


def fit_pii(docs: DataFrame, text_col: str = "text") -> PiiModel:
    """Fit the models on the labeler votes for all candidates. Requires no labels and works with zero candidates."""

    def count_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield np.unique(
            np.concatenate(list(_find_candidates(batch[0])))[:, -1], return_counts=True
        )

    # Safe to collect at any corpus size: there is at most one row per cell, and few cells occur.
    grouped_by_cell = map_batches(
        docs.select(sanitize_text(text_col)), count_cells, "cell long, n long"
    ).groupBy("cell")
    cell_counts = grouped_by_cell.agg(F.sum("n").alias("n")).toArrow().sort_by("cell")
    cells = cell_counts["cell"].to_numpy()
    counts = cell_counts["n"].to_numpy().astype(float)
    kind_masks = (
        cells // math.prod(_CELL_DIMS[1:]) == kind_index
        for kind_index in range(len(PII_KINDS))
    )
    return PiiModel(
        [
            SpanClassifier.fit(*_decode_votes_and_features(cells[mask]), counts[mask])
            for mask in kind_masks
        ]
    )


def with_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add a ``pii`` column of all detected spans, each with ``kind``, ``start``, ``end``, ``is_base`` and ``score``.

    A null or empty text has no spans. Spans may overlap, but a non-base span contained in another is dropped. All
    rows (including duplicates) and columns are preserved; an existing ``pii`` column is overwritten.
    """
    return with_computed_columns(
        docs, sanitize_text(text_col), lambda texts: [model.find(texts)], _SPANS_SCHEMA
    )


def redact(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each span detected by ``with_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null texts stay null, and all rows and other columns
    are preserved.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        spans_by_row = model.find(texts.fill_null(""))
        redacted_texts = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return [
            pc.replace_with_mask(
                texts,
                pa.array(map(bool, spans_by_row), pa.bool_()),
                pa.array(redacted_texts, texts.type),
            )
        ]

    return with_computed_columns(
        docs,
        F.when(F.col(text_col).isNotNull(), sanitize_text(text_col)),
        redact_batch,
        f"`{text_col}` string",
    )


def _find_candidates(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one array per PII kind, with a (text index, start, end, is_base, cell) row for each candidate."""
    rows_by_hint = {
        hint: np.flatnonzero(pc.match_substring_regex(texts, hint))
        for hint in {kind.hint for kind in PII_KINDS}
    }
    for kind_index, kind in enumerate(PII_KINDS):
        rows = rows_by_hint[kind.hint]
        candidate_records = [
            (
                row,
                start,
                end,
                is_base,
                *kind.votes(text, start, end),
                *extract_shape_features(text, start, end),
            )
            for row, text in zip(rows, texts.take(rows).to_pylist(), strict=True)
            for start, end, is_base in kind.candidates(text)
        ]
        columns = (
            np.array(candidate_records, np.int64).reshape(-1, 3 + len(_CELL_DIMS)).T
        )
        span_columns, votes, shape_features = np.split(columns, [4, 4 + len(LABELERS)])
        yield np.column_stack(
            [
                *span_columns,
                np.ravel_multi_index(
                    (kind_index, *votes + 1, *shape_features), _CELL_DIMS
                ),
            ]
        )


def _decode_votes_and_features(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, *coords = np.unravel_index(cells, _CELL_DIMS)
    one_hot_features = [
        np.eye(size)[values]
        for size, values in zip(
            SHAPE_CARDINALITIES, coords[len(LABELERS) :], strict=True
        )
    ]
    return np.column_stack(coords[: len(LABELERS)]) - 1, np.hstack(one_hot_features)


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    covered, max_end = set(), 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, not span.is_base)
    ):
        if span.end <= max_end and not span.is_base:
            covered.add(span)
        max_end = max(max_end, span.end)
    return [span for span in spans if span not in covered]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
