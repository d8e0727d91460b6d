"""Tests for the language and toxicity classifiers, using held-out texts with synthetic languages and insults."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import gru, language, toxicity
from blotter.llm.sampling import labelled_sample
from blotter.llm.toxicity_inputs import WINDOW_STRIDE, WINDOW_WORDS, Windows
from blotter.llm.toxicity_model import train
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import bag, make_df

# Languages in the same family share all but two syllables.
SYLLABLES = {
    "da": "sk en er og de ti ha me øj æg",
    "sv": "sk en er og de ti ha me öj äg",
    "no": "sk en er og de ti ha me øy eg",
    "es": "la qu os ar co te ri mo ñe ión",
    "pt": "la qu os ar co te ri mo nh ção",
    "xx": "山 川 田 中 木",
}
INSULTS = ["zorblat", "grimsnack", "fuzzwit"]


def test_labelled_sample_is_balanced_and_respects_limits_without_truncating_texts(
    spark,
):
    docs = documents(spark, [(doc_id, "x" * 100) for doc_id in range(1000)] * 2)
    labels = spark.range(2000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).alias("label")
    )
    sample = labelled_sample(docs, labels, max_documents=100, max_bytes=10**6)
    assert sample.num_rows == 100
    assert 35 < sum(sample["label"].to_pylist()) < 65
    assert (
        labelled_sample(docs, labels, max_documents=100, max_bytes=2050) == sample[:20]
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, rng.randint(20, 200), SYLLABLES[code]), code)
        for doc_id, code in enumerate([*SYLLABLES] * 40)
    ]
    return language.fit_languages(
        documents(
            spark, [*rows, (900, None, "fr"), (901, "123", "fr"), (902, "la", None)]
        )
    )


def test_distinguishes_languages_within_a_family(languages):
    classifier_counts = {
        family: model.weights.shape[1] for family, model in languages.within.items()
    }
    assert classifier_counts == {"germanic": 3, "romance": 1, "other": 0}
    rng, codes = random.Random(1), [*SYLLABLES] * 50
    predicted, scores = languages.predict(
        pa.array([generate_text(rng, 30, SYLLABLES[code]).upper() for code in codes])
    )
    assert np.mean(predicted == codes) > 0.97
    assert np.median(scores) > 0.9


def test_language_prediction_uses_full_text(languages):
    rng = random.Random(2)
    text = f"{generate_text(rng, 3_000, SYLLABLES['da'])} {generate_text(rng, 30_000, SYLLABLES['pt'])}"
    assert languages.predict(pa.array([text]))[0] == ["pt"]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, languages):
    rows = [*make_edge_case_documents(), (70, "12 ½ !?"), (71, "山川")]
    predictions = language.with_language(documents(spark, rows), languages).collect()
    assert bag([row[:2] for row in predictions]) == bag(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    filtered_df = language.filter_by_language_score(
        documents(spark, rows), languages, min_score=0.6
    ).select("doc_id", "text")
    assert bag(filtered_df) == bag([row[:2] for row in predictions if row.score >= 0.6])


def test_models_handle_empty_training_data(spark):
    texts = pa.array(["some words"])
    empty_df = documents(spark, [])
    empty_model = language.fit_languages(empty_df)
    assert [list(output) for output in empty_model.predict(texts)] == [["und"], [0]]
    filtered_df = language.filter_by_language_score(
        documents(spark, [(1, "words"), (2, "123"), (3, None)]), empty_model
    )
    assert bag(filtered_df.select("doc_id")) == bag([(1,)])
    assert (
        toxicity.fit_toxicity(empty_df, make_df(spark, "doc_id long, toxic int")).score(
            texts
        )
        < 0.001
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in gru.initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    d_logits = rng.normal(size=2)
    d_weights, d_inputs = gru.ForwardPass(weights, inputs, for_training=True).gradients(
        d_logits
    )
    baseline_logits = gru.ForwardPass(weights, inputs).logits
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                (gru.ForwardPass(weights, inputs).logits - baseline_logits)
                @ d_logits
                / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize(
    "words", [1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE + 1, 1000]
)
def test_every_short_phrase_is_contained_in_a_window(words):
    windows = Windows.of(pa.array(["", " ".join(map(str, range(words))), "?"]))
    window_word_sets = [
        set(window)
        for window in windows.words_in(np.arange(len(windows.starts))).T.tolist()
    ]
    phrases = (
        set(range(words)[start : start + WINDOW_WORDS - WINDOW_STRIDE + 1])
        for start in range(words)
    )
    assert all(
        any(phrase <= window for window in window_word_sets) for phrase in phrases
    )
    assert windows.window_offsets.tolist() == [
        0,
        0,
        len(window_word_sets),
        len(window_word_sets),
    ]


def generate_comment(rng, is_toxic):
    words = generate_text(rng, rng.randint(5, 300)).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def abuse(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    docs = documents(
        spark,
        [(doc_id, generate_comment(rng, toxic)) for doc_id, toxic in labels]
        + [(400, None), (401, "no label")],
    )
    return toxicity.fit_toxicity(
        docs,
        make_df(
            spark, "doc_id long, toxic int", [*labels, (400, 1), (401,), (None, 1)]
        ),
    )


def test_toxicity_model_is_accurate_on_held_out_texts(abuse):
    rng = random.Random(1)
    is_toxic = np.arange(300) % 3 == 0
    scores = abuse.score(pa.array([generate_comment(rng, toxic) for toxic in is_toxic]))
    assert np.mean((scores >= toxicity.THRESHOLD) == is_toxic) > 0.99


def test_detects_toxicity_at_end_of_long_text_and_in_unseen_spellings(abuse):
    long_text = generate_text(random.Random(2), 50_000)
    scores = abuse.score(
        pa.array([long_text, f"{long_text} fuzzwit", "tane GRIMSNACKS mori, zorblatty"])
    )
    assert list(scores >= toxicity.THRESHOLD) == [False, True, True]


def test_adding_clean_text_does_not_lower_toxicity_score_of_long_text(abuse):
    page = generate_text(random.Random(4), 20 * WINDOW_STRIDE)
    short_score, long_score = abuse.score(
        pa.array([f"{page} " * num_pages + "fuzzwit" for num_pages in (1, 500)])
    )
    assert 1 - long_score <= 1.001 * (1 - short_score)


def test_ambiguous_word_is_toxic_when_repeated_but_not_once_in_long_text():
    rng = random.Random(3)

    def make_text(num_passages, occurrences):
        selected = rng.sample(range(num_passages), occurrences)
        return " ".join(
            generate_text(rng, 40) + " snark" * (passage in selected)
            for passage in range(num_passages)
        )

    toxic_texts = [make_text(6, occurrences=4) for _ in range(100)]
    clean_texts = [make_text(rng.randint(1, 6), occurrences=0) for _ in range(200)] + [
        make_text(30, occurrences=1) for _ in range(50)
    ]
    model = train(
        pa.array(toxic_texts + clean_texts), np.arange(350) < 100, prior_odds=100 / 250
    )
    scores = model.score(
        pa.array([make_text(6, occurrences=4), make_text(30, occurrences=1), ""])
    )
    assert list(scores >= toxicity.THRESHOLD) == [True, False, False]
    assert list(model.score(pa.array(["", "?"]))) == [0, 0]


def test_toxicity_scoring_handles_edge_case_documents(spark, abuse):
    clean_rows = make_edge_case_documents()
    docs = documents(spark, [*clean_rows, (70, "zorblat fuzzwit")])
    predictions = toxicity.with_toxicity(docs, abuse).collect()
    assert [row.doc_id for row in predictions if row.predicted] == [70]
    assert all(0 <= row.score <= bool(row.text) for row in predictions)
    assert bag(toxicity.filter_non_toxic(docs, abuse).select("doc_id", "text")) == bag(
        clean_rows
    )
