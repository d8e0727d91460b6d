"""Logistic regression for small in-memory datasets."""

import numpy as np

from blotter.llm.arrays import sigmoid

_LEAST_CURVATURE, _TOLERANCE = 0.01, 1e-4


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, default: np.ndarray
) -> np.ndarray:
    """Fit MAP weights under a unit-variance Gaussian prior centred on ``default``, weighting rows by ``counts``.

    Targets may be probabilities. Newton steps are damped so that no logit changes by more than 1 per iteration.
    """
    weights, step = np.zeros(len(default)), np.inf
    while np.abs(step).max() > _TOLERANCE:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probabilities - targets)) + weights - default
        curvature = counts * np.maximum(
            probabilities * (1 - probabilities), _LEAST_CURVATURE
        )
        step = np.linalg.solve(
            (features.T * curvature) @ features + np.eye(len(weights)), gradient
        )
        weights -= step / max(1.0, np.abs(features @ step).max(initial=0))
    return weights
