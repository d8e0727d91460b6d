"""GRU toxicity classifier, its embeddings and its training loop.

Labels are document-level, so training uses multiple-instance learning: every window of a clean document is a
negative example, and a toxic document is represented by its highest-scoring window under the current model.

To bootstrap window selection and learn from few labels, the first feature of every word and character n-gram is a
count-based toxicity score rather than a learned weight. Training uses out-of-fold scores to prevent target
leakage; otherwise the network would overfit to rare tokens that happen to occur in a toxic document.

Finally, a logistic regression calibrates a document's window logits into a toxicity probability.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import offsets_to_row_indices, sigmoid
from blotter.llm.gru import Adam, ForwardPass, Weights, initial_weights
from blotter.llm.logistic import fit_logistic
from blotter.llm.toxicity_inputs import NGRAM_BUCKETS, WINDOW_WORDS, Windows

_WORD_FEATURES = 4
_CHARACTER_FEATURES = 4
_HIDDEN = 12
_WORDS_AT_A_TIME, _WINDOWS_AT_A_TIME = 4096, 512
_MIN_WORD_DOCUMENTS = 3
_FOLDS = 5
_EPOCHS = 3
_STEPS_PER_EPOCH = 80
_WINDOWS_PER_KIND = 24
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.01
# Longer texts have more windows that score high by chance. Cap the length correction at this many windows so
# that a large amount of clean text cannot mask a toxic passage.
_FULL_ALLOWANCE_WINDOWS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, embedding tables and document-level ``calibration`` coefficients.

    ``vocabulary`` holds sorted word hashes; out-of-vocabulary words get a zero word embedding.
    """

    vocabulary: np.ndarray
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: Weights
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text, based on all its windows."""
        windows = Windows.of(texts)
        scores = np.zeros(len(texts))
        has_words, features = _extract_calibration_features(
            windows, self.logits(windows, np.arange(len(windows.starts)))
        )
        scores[has_words] = sigmoid(features @ self.calibration)
        return scores

    def logits(self, windows: Windows, chosen: np.ndarray) -> np.ndarray:
        """Compute the logits of the windows indexed by ``chosen``."""
        embeddings = self.embed(windows, np.arange(len(windows.hashes)))
        logits = np.empty(len(chosen))
        for start in range(0, len(logits), _WINDOWS_AT_A_TIME):
            inputs = embeddings.take(
                windows.words_in(chosen[start : start + _WINDOWS_AT_A_TIME]), axis=0
            )
            logits[start : start + _WINDOWS_AT_A_TIME] = ForwardPass(
                self.weights, inputs.mT
            ).logits
        return logits

    def embed(self, windows: Windows, word_ids: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with its max-pooled n-gram embeddings, and append a zero padding row."""
        embeddings = np.zeros(
            (len(word_ids) + 1, _WORD_FEATURES + _CHARACTER_FEATURES), np.float32
        )
        in_vocab, rows = self.word_rows(windows.hashes[word_ids])
        embeddings[:-1][in_vocab, :_WORD_FEATURES] = self.word_table[rows]
        for start in range(0, len(word_ids), _WORDS_AT_A_TIME):
            ngrams, offsets = windows.grams_of(
                word_ids[start : start + _WORDS_AT_A_TIME]
            )
            pooled = np.maximum.reduceat(
                self.gram_table.take(ngrams, axis=0), offsets[:-1]
            )
            embeddings[start : start + len(pooled), _WORD_FEATURES:] = pooled
        return embeddings

    def word_rows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an in-vocabulary mask and the embedding row indices of the matching words."""
        rows = np.searchsorted(self.vocabulary, hashes)
        in_vocab = rows < len(self.vocabulary)
        in_vocab[in_vocab] = self.vocabulary[rows[in_vocab]] == hashes[in_vocab]
        return in_vocab, rows[in_vocab]


def train(
    texts: pa.Array, is_toxic: np.ndarray, prior_odds: float, seed: int = 0
) -> ToxicityModel:
    """Fit a model to in-memory texts with class balancing, then calibrate it to the ``prior_odds`` of toxicity."""
    rng = np.random.default_rng(seed)
    windows = Windows.of(texts)
    fold_ids = np.argsort(np.argsort(is_toxic, kind="stable")) % _FOLDS
    word_counts = _count_documents(
        windows, fold_ids, is_toxic, len(windows.hashes), lambda ids: ids
    )
    ngram_counts = _count_documents(
        windows, fold_ids, is_toxic, NGRAM_BUCKETS, lambda ids: windows.grams_of(ids)[0]
    )
    vocab_ids = np.flatnonzero(word_counts.sum(axis=(0, 1)) >= _MIN_WORD_DOCUMENTS)
    vocab_ids = vocab_ids[np.argsort(windows.hashes[vocab_ids])]
    word_scores = _out_of_fold_scores(word_counts[..., vocab_ids])
    ngram_scores = _out_of_fold_scores(ngram_counts)
    model = ToxicityModel(
        windows.hashes[vocab_ids],
        0.001 * rng.standard_normal((len(vocab_ids), _WORD_FEATURES), np.float32),
        0.001 * rng.standard_normal((NGRAM_BUCKETS, _CHARACTER_FEATURES), np.float32),
        initial_weights(_WORD_FEATURES + _CHARACTER_FEATURES, _HIDDEN, rng),
        np.array([1, 0, 0, np.log(prior_odds)]),
    )

    def hold_out_fold(fold: int) -> None:
        model.word_table[:, 0], model.gram_table[:, 0] = (
            word_scores[fold],
            ngram_scores[fold],
        )

    doc_ids = offsets_to_row_indices(windows.window_offsets)
    targets = is_toxic[doc_ids]
    if targets.all() or not targets.any():
        model.calibration[-1] = 20 if targets.any() else -20
        return model

    folds = {
        fold: np.flatnonzero(fold_ids[doc_ids] == fold)
        for fold in np.unique(fold_ids[doc_ids])
    }

    def select_top_windows(
        fold: int, score_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Return the highest-scoring window of each document in the fold."""
        hold_out_fold(fold)
        ranked = folds[fold][
            np.argsort(-score_fn(model, windows, folds[fold]), kind="stable")
        ]
        return ranked[np.unique(doc_ids[ranked], return_index=True)[1]]

    optimiser = Adam(model.weights)
    for epoch in range(_EPOCHS):
        pools = {}
        for fold, window_ids in folds.items():
            top_ids = select_top_windows(
                fold, ToxicityModel.logits if epoch else _max_word_score
            )
            pools[fold] = (
                top_ids[targets[top_ids]],
                top_ids[~targets[top_ids]],
                window_ids[~targets[window_ids]],
            )
        for fold in np.resize(list(folds), _STEPS_PER_EPOCH):
            hold_out_fold(fold)
            batch = np.concatenate(
                [
                    rng.choice(pool, _WINDOWS_PER_KIND)
                    for pool in pools[fold]
                    if len(pool)
                ]
            )
            _train_step(
                model, optimiser, windows, batch, targets[batch], pace=0.4**epoch
            )

    logits = np.empty(len(doc_ids))
    for fold, window_ids in folds.items():
        hold_out_fold(fold)
        logits[window_ids] = model.logits(windows, window_ids)
    has_words, features = _extract_calibration_features(windows, logits)
    _calibrate(model, features, is_toxic[has_words], prior_odds)
    hold_out_fold(_FOLDS)
    return model


def _extract_calibration_features(
    windows: Windows, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of texts that contain words, and their features: max logit, support, length and intercept.

    Support is based on the sum of positive logits from windows that do not overlap the highest-scoring one.
    """
    counts = np.diff(windows.window_offsets)
    has_words = counts > 0
    doc_starts = windows.window_offsets[:-1][has_words]
    counts = counts[has_words]
    top_ids = np.lexsort((-logits, offsets_to_row_indices(windows.window_offsets)))[
        doc_starts
    ]
    is_disjoint = (
        np.abs(windows.starts - windows.starts[top_ids].repeat(counts)) >= WINDOW_WORDS
    )
    support = np.add.reduceat(np.maximum(logits, 0) * is_disjoint, doc_starts)
    log_length = np.log(np.minimum(counts, _FULL_ALLOWANCE_WINDOWS))
    return has_words, np.column_stack(
        [logits[top_ids], np.log1p(support), log_length, np.ones(len(top_ids))]
    )


def _calibrate(
    model: ToxicityModel, features: np.ndarray, is_toxic: np.ndarray, prior_odds: float
) -> None:
    """Fit the calibration coefficients in place, reweighting the classes to match ``prior_odds``."""
    sample_weights = np.where(
        is_toxic, prior_odds * (~is_toxic).sum() / is_toxic.sum(), 1.0
    )
    model.calibration[:] = fit_logistic(
        features, is_toxic, sample_weights, default=model.calibration
    )


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    windows: Windows,
    batch: np.ndarray,
    targets: np.ndarray,
    pace: float,
) -> None:
    """Take one gradient step on the cross-entropy loss. Embeddings use plain SGD to keep rare-word updates small."""
    codes = windows.words_in(batch)
    word_ids = np.unique(codes[codes >= 0])
    indices = np.where(codes >= 0, np.searchsorted(word_ids, codes), -1)
    embeddings = model.embed(windows, word_ids)
    forward = ForwardPass(model.weights, embeddings[indices].mT, for_training=True)
    d_weights, d_inputs = forward.gradients(
        (sigmoid(forward.logits) - targets) / len(batch)
    )
    optimiser.step(d_weights, _NETWORK_RATE * pace)

    updates = np.zeros_like(embeddings)
    np.add.at(updates, indices, d_inputs.mT * (-_EMBEDDING_RATE * pace))
    in_vocab, rows = model.word_rows(windows.hashes[word_ids])
    model.word_table[rows] += updates[:-1][in_vocab, :_WORD_FEATURES]
    ngrams, offsets = windows.grams_of(word_ids)
    word_idx = offsets_to_row_indices(offsets)
    ngram_idx, feature = np.nonzero(
        model.gram_table[ngrams] == embeddings[word_idx, _WORD_FEATURES:]
    )
    np.add.at(
        model.gram_table,
        (ngrams[ngram_idx], feature),
        updates[word_idx[ngram_idx], _WORD_FEATURES + feature],
    )


def _max_word_score(
    model: ToxicityModel, windows: Windows, chosen: np.ndarray
) -> np.ndarray:
    word_scores = model.embed(windows, np.arange(len(windows.hashes)))[
        :, [0, _WORD_FEATURES]
    ].sum(axis=1)
    return word_scores[windows.words_in(chosen)].max(axis=0)


def _count_documents(
    windows: Windows,
    fold_ids: np.ndarray,
    is_toxic: np.ndarray,
    size: int,
    term_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return document frequencies, indexed by (fold, label, term)."""
    counts = np.zeros((_FOLDS, 2, size), np.float32)
    for fold, label, words in zip(
        fold_ids,
        is_toxic,
        np.split(windows.codes, windows.word_offsets[1:]),
        strict=False,
    ):
        counts[fold, int(label), term_fn(words)] += 1
    return counts


def _out_of_fold_scores(counts: np.ndarray) -> list[np.ndarray]:
    """Return the scores with each fold held out, followed by the scores over all folds."""
    total = counts.sum(axis=0)
    return [_wilson_scores(*(total - held_out)) for held_out in (*counts, 0)]


def _wilson_scores(clean: np.ndarray, toxic: np.ndarray, z: float = 2.0) -> np.ndarray:
    """Score each term from 0 to 1 by how far the Wilson lower bound of its toxicity rate exceeds the base rate."""
    total = clean + toxic
    lower = (
        toxic
        + z * z / 2
        - z * np.sqrt(clean * toxic / np.maximum(total, 1) + z * z / 4)
    ) / (total + z * z)
    base_rate = toxic.sum() / (1.001 * total.sum() + 1)
    return np.maximum(lower - base_rate, 0) / (1 - base_rate)
