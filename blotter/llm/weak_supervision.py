"""Weak supervision models trained on labeler votes instead of ground-truth labels.

Both models are fitted on distinct examples and their counts, so Spark can aggregate a corpus of any size into a
small table without sampling.
"""

from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import sigmoid
from blotter.llm.logistic import fit_logistic

# Prior positive rate, prior labeler accuracy, and the prior's strength as a pseudo-count of candidates.
_PRIOR_RATE = 0.3
_PRIOR_ACCURACY = 0.8
_PRIOR_WEIGHT = 20
# Add this fraction of the candidates to the pseudo-count, so no corpus size makes a vote certain or uninformative.
_PRIOR_SHARE = 0.01
_SMOOTHING, _TOLERANCE = 0.05, 1e-7
_VOTES = _NO, _ABSTAIN, _YES = range(3)


@dataclass(frozen=True)
class LabelModel:
    """The positive class rate and each labeler's class-conditional probabilities of no, abstain and yes.

    ``vote_rates`` is indexed by class (negative, positive), labeler and vote.
    """

    rate: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run Dawid-Skene expectation-maximisation until convergence. ``votes`` are +1, -1 or 0."""
        one_hot_votes = np.eye(len(_VOTES))[votes + 1]
        # The prior assumes that a labeler abstains equally often in both classes.
        coverage = (counts @ (votes != 0) + 1) / (counts.sum() + 2)
        rates_if_true = np.column_stack(
            [coverage * (1 - _PRIOR_ACCURACY), 1 - coverage, coverage * _PRIOR_ACCURACY]
        )
        model = cls(_PRIOR_RATE, np.array([rates_if_true[:, ::-1], rates_if_true]))
        prior_counts = (_PRIOR_WEIGHT + _PRIOR_SHARE * counts.sum()) * np.array(
            [1 - _PRIOR_RATE, _PRIOR_RATE]
        )
        prior_votes = prior_counts[:, None, None] * model.vote_rates
        while True:
            posterior = model.chance(votes)
            expected_counts = counts * np.array([1 - posterior, posterior])
            class_counts = expected_counts.sum(axis=1) + prior_counts
            vote_rates = (
                np.tensordot(expected_counts, one_hot_votes, 1) + prior_votes
            ) / class_counts[:, None, None]
            previous = model
            model = cls(float(class_counts[1] / class_counts.sum()), vote_rates)
            if np.abs(model.log_odds - previous.log_odds).max() < _TOLERANCE:
                return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each labeler's estimated accuracy, excluding abstentions."""
        joint_neg = (1 - self.rate) * self.vote_rates[0]
        joint_pos = self.rate * self.vote_rates[1]
        correct = joint_neg[:, _NO] + joint_pos[:, _YES]
        incorrect = joint_neg[:, _YES] + joint_pos[:, _NO]
        return correct / (correct + incorrect)

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratios of the positive to the negative class, indexed by vote and labeler."""
        return np.log(self.vote_rates[1] / self.vote_rates[0]).T

    @property
    def log_odds(self) -> np.ndarray:
        """Log-odds coefficients: the all-abstain intercept, the labelers' yes weights, then their no weights."""
        no, abstain, yes = self.evidence
        return np.concatenate(
            [[_logit(self.rate) + abstain.sum()], yes - abstain, no - abstain]
        )

    def chance(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each candidate is positive, given its votes."""
        return _constrain_probabilities(
            sigmoid(_build_features(votes) @ self.log_odds), votes
        )


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on votes and span features that no labeler uses, fitted to a label model's soft labels."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, span_features: np.ndarray, counts: np.ndarray
    ) -> "SpanClassifier":
        """Fit on each example with and without its votes, so span features can resolve conflicting votes."""
        model = LabelModel.fit(votes, counts)
        features = np.vstack(
            [
                _build_features(votes, span_features),
                _build_features(0 * votes, span_features),
            ]
        )
        targets = np.tile(model.chance(votes).clip(_SMOOTHING, 1 - _SMOOTHING), 2)
        counts = np.tile(counts, 2)
        # Weights fall back to the label model's where the corpus has no examples. A masked vote is encoded like an
        # abstention, so a no vote is measured against whichever of the two favours the positive class more.
        no, abstain, yes = model.evidence
        prior = np.concatenate(
            [
                model.log_odds[:1],
                yes - abstain,
                no - abstain.clip(0),
                np.zeros(span_features.shape[1]),
            ]
        )
        return cls(model, fit_logistic(features, targets, counts, prior))

    def chance(self, votes: np.ndarray, span_features: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is positive."""
        return _constrain_probabilities(
            sigmoid(_build_features(votes, span_features) @ self.weights), votes
        )


def _constrain_probabilities(
    probabilities: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Floor unopposed yes votes at their probability under the prior, and cap majority-no spans at the prior rate.

    This keeps the classes identifiable. Otherwise they would collapse into one frequent line and everything else.
    """
    margin = votes.sum(axis=1)
    lower_bound = sigmoid(_logit(_PRIOR_RATE) + margin * _logit(_PRIOR_ACCURACY))
    is_unopposed = (margin > 0) & (votes >= 0).all(axis=1)
    return probabilities.clip(
        np.where(is_unopposed, lower_bound, 0), np.where(margin < 0, _PRIOR_RATE, 1)
    )


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))


def _build_features(votes: np.ndarray, *span_features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, *span_features])
