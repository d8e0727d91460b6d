"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from blotter.llm.pii import fit_pii, redact, with_pii
from blotter.llm.weak_supervision import LabelModel, SpanClassifier
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import bag

REDACTIONS = {
    "😀 write to ann.lee@mail.example.com.": "😀 write to [EMAIL].",
    "from 10.0.0.1 and 203.0.113.9": "from [IP] and [IP]",
    "pay 4111 1111 1111 1111 now": "pay [CARD] now",
    "+1 (319) 555-0132 4111111111111111": "[PHONE] [CARD]",
    "203.0.113.9 4111111111111111": "[IP] [CARD]",
    "call 319-555-0132 today": "call [PHONE] today",
    "mail ann [at] gmail [dot] com": "mail [EMAIL]",
    "bank GB82 WEST 1234 5698 7654 32 please": "bank [IBAN] please",
    "ssn 219-09-9999": "ssn [NATIONAL_ID]",
    'token = "0641917ea4e9feb9cda8"': 'token = "[SECRET]"',
    "she lives at 14 Larkspur Terrace": "she lives at [ADDRESS]",
    "ask John Smith or Dr. Quarrington": "ask [NAME] or Dr. [NAME]",
}
NON_PII_TEXTS = [
    "version 1.2.3.999 of the Apache License",
    "order 4111111111111112",
    "invoice 319-555-0132x7",
    "password: required",
    "The The The end",
]


def find_reference_base_spans(text):
    def extract_digits(span):
        return [int(character) for character in span if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda span: 13 <= len(extract_digits(span)) <= 19
            and passes_luhn(extract_digits(span)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda span: 9 <= len(extract_digits(span)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 9)} {text} {generate_text(rng, 9)}"
        for text in [*REDACTIONS, *NON_PII_TEXTS] * 20
    ]
    return fit_pii(documents(spark, list(enumerate(texts))))


@settings(deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.sampled_from(
            [*"@.-_+ (a1é", "b.c", "a@b.c", "0255.", "1.2.", "256", "0000", "+4"]
        )
    )
)
def test_base_spans_match_reference_regexes(model, fragments):
    text = "".join(fragments) * 2
    assert [
        span[:3] for span in model.find(pa.array([text]))[0] if span.is_base
    ] == find_reference_base_spans(text)


def test_redacts_pii_and_preserves_other_text(spark, model):
    non_pii_rows = [*make_edge_case_documents(), *enumerate(NON_PII_TEXTS)]
    docs_df = documents(spark, [*enumerate(REDACTIONS), *non_pii_rows])
    redacted_df = redact(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert bag(redacted_df.select("doc_id", "text")) == bag(
        [*enumerate(REDACTIONS.values()), *non_pii_rows]
    )


@pytest.mark.parametrize("candidates", [10, 100_000])
@pytest.mark.parametrize(("bare", "cued"), [(0.4, 0.1), (0, 0.02), (0, 0)])
def test_redacts_phones_and_names_with_context_cues_despite_frequent_boilerplate(
    spark, candidates, bare, cued
):
    pii_line = "call 319-555-0132 today for Dr. Quarrington"
    boilerplate = "Customer Service on 800-555-0199 today"
    lines = [pii_line] * max(int(cued * candidates), 1) + [
        "on 319-555-0177 today"
    ] * int(bare * candidates)
    lines += [boilerplate] * (candidates - len(lines))
    fitted_model = fit_pii(spark.createDataFrame(pa.table({"text": lines})))

    expected = {
        pii_line: "call [PHONE] today for Dr. [NAME]",
        "ask John Smith": "ask [NAME]",
    }
    expected |= {"see Dr. Zelda Quarrington": "see Dr. [NAME]"} | {
        text: text for text in [boilerplate, *NON_PII_TEXTS]
    }
    redacted_df = redact(documents(spark, list(enumerate(expected))), fitted_model)
    assert bag(redacted_df.select("doc_id", "text")) == bag(
        list(enumerate(expected.values()))
    )


def test_detects_phone_when_frequent_boilerplate_shares_its_context_cue(spark):
    lines = (
        ["call 800-555-0199 today"] * 5000
        + ["on 319-555-0177 today"] * 4000
        + ["call 319-555-0132 today"]
    )
    fitted_model = fit_pii(spark.createDataFrame(pa.table({"text": lines})))
    assert [
        [span.kind for span in spans]
        for spans in fitted_model.find(pa.array(lines[-2:]))
    ] == [["phone"], ["phone"]]


def test_model_fitted_on_empty_input_finds_spans_with_code_point_offsets(spark):
    result_rows = with_pii(
        documents(spark, [(1, "😀 a@b.c"), (2, None)]), fit_pii(documents(spark, []))
    ).collect()
    assert {row.doc_id: [span[:4] for span in row.pii] for row in result_rows} == {
        1: [("email", 2, 7, True)],
        2: [],
    }


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1 ", "a@", "Ab ", "token=", "a at "]
)
def test_long_repetitive_texts_take_linear_time(model, unit):
    start = time.process_time()
    model.find(pa.array([unit * 100_000 + " " + " ".join(REDACTIONS)]))
    assert time.process_time() - start < 10


def test_expectation_maximisation_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.8)
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [label_model.rate, *label_model.accuracies] == pytest.approx(
        [0.3, *accuracies], abs=0.02
    )


@pytest.mark.parametrize("copies", [1, 10**9])
def test_classifier_uses_features_when_all_labeling_functions_abstain(copies):
    votes = np.array([[1, 1], [-1, -1]])
    features = np.eye(2)
    classifier = SpanClassifier.fit(votes, features, np.array([100.0, 300.0]) * copies)
    assert list(classifier.chance(0 * votes, features) > 0.5) == [True, False]


@pytest.mark.parametrize("split", [1.0, 30.0, 3000.0])
def test_classifier_rejects_tied_votes_despite_positive_class_majority(split):
    votes = np.array([[1, 1], [-1, 1]])
    features = np.ones((2, 4))
    classifier = SpanClassifier.fit(votes, features, np.array([10_000, split]))
    assert list(classifier.chance(votes, features) > 0.5) == [True, False]
