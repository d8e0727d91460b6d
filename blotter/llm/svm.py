"""One-vs-one multiclass classification with linear support vector machines."""

import itertools
from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import sigmoid

_COST = 1.0
_TOLERANCE = 0.05


def fit_svm(
    features: np.ndarray, row_indices: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return weights that minimise the squared hinge loss on the given rows, labelled +1 or -1 by ``signs``.

    Runs dual coordinate descent (Hsieh et al., 2008) until no row violates the optimality conditions. The objective
    is strongly convex, so it converges in few passes. No intercept is fitted, so all-zero features give a zero margin.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(row_indices))
    ridge, rng = 0.5 / _COST, np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for index in rng.permutation(len(row_indices)):
            row = features[row_indices[index]]
            sign = signs[index]
            dual = duals[index]
            gradient = sign * (row @ weights) - 1 + ridge * dual
            if dual > 0 or gradient < 0:
                duals[index] = max(dual - gradient / (row @ row + ridge), 0.0)
                weights += float((duals[index] - dual) * sign) * row
                max_violation = max(max_violation, abs(gradient))
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """``weights`` has one column per pair of ``classes``, scaled so the margin is the log-odds of the first class."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: np.ndarray
    ) -> "OneVersusOne":
        """Fit a binary SVM for each pair of ``classes`` on the rows that have either label."""
        pairs = list(itertools.combinations(classes, 2))
        weights = np.zeros((features.shape[1], len(pairs)), features.dtype)
        for column, pair in enumerate(pairs):
            row_indices = np.flatnonzero(np.isin(labels, pair))
            signs = np.where(labels[row_indices] == pair[0], 1.0, -1.0)
            pair_weights = fit_svm(features, row_indices, signs)
            weights[:, column] = pair_weights * _platt_scale(
                (features @ pair_weights)[row_indices] * signs
            )
        return cls(classes, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes, and its probability.

        Ties are broken by higher probability, then by class order.
        """
        first, second = np.triu_indices(len(self.classes), 1)
        margins = (features @ self.weights).astype(np.float64).clip(-30, 30).T
        votes, odds_against = np.zeros((2, len(self.classes), len(features)))
        for class_indices, class_margins in ((first, margins), (second, -margins)):
            np.add.at(votes, class_indices, class_margins > 0)
            np.add.at(odds_against, class_indices, np.exp(-class_margins))
        probabilities = 1 / (1 + odds_against)
        best_indices = (votes + probabilities).argmax(axis=0)
        return (
            self.classes[best_indices],
            probabilities[best_indices, np.arange(len(features))],
        )


def _platt_scale(margins: np.ndarray) -> float:
    """Return the scale that best calibrates margins (positive if correct) to log-odds, using Platt's smoothed targets."""
    scales = np.geomspace(0.5, 50, 60)
    target = (len(margins) + 2) / (len(margins) + 4)
    gradients = ((sigmoid(np.outer(scales, margins)) - target) * margins).sum(axis=1)
    return float(scales[np.abs(gradients).argmin()])
