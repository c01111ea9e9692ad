"""Weak supervision: train a classifier from noisy labeler votes, without ground-truth labels."""

from dataclasses import dataclass

import numpy as np

# Prior probability of voting no, abstaining or voting yes (columns) on false and true spans (rows).
_VOTE_PRIOR = np.array([[0.45, 0.52, 0.03], [0.10, 0.35, 0.55]])
_PRIOR_STRENGTH = 20
_EM_ITERATIONS = 1_000
_DESCENT_ITERATIONS = 150
_REGULARISATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: votes are conditionally independent given a span's true label.

    ``reliability[labeler, label, vote + 1]`` is the conditional probability of a vote, and
    ``share`` is the positive class prior.
    """

    reliability: np.ndarray
    share: float

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation over distinct vote patterns and their counts.

        A weak prior that labelers are better than chance breaks the symmetry between the classes.
        """
        one_hot = np.eye(3)[votes + 1]
        model = cls(np.tile(_VOTE_PRIOR, (votes.shape[1], 1, 1)), 0.5)
        for _ in range(_EM_ITERATIONS):
            positives = counts * model.probabilities(votes)
            vote_counts = (
                np.einsum("tr,rlv->ltv", [counts - positives, positives], one_hot)
                + _PRIOR_STRENGTH * _VOTE_PRIOR
            )
            class_prior = (positives.sum() + _PRIOR_STRENGTH / 2) / (
                counts.sum() + _PRIOR_STRENGTH
            )
            model = cls(
                vote_counts / vote_counts.sum(axis=2, keepdims=True), class_prior
            )
        return model

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        p_neg, p_pos = (
            self.reliability[np.arange(votes.shape[1]), :, votes + 1].prod(axis=1).T
        )
        return self.share * p_pos / (self.share * p_pos + (1 - self.share) * p_neg)


def fit_classifier(
    features: np.ndarray, targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit a logistic regression on soft targets and return its weights.

    Each row of ``features`` lists its active feature indices, all below ``num_features``.
    Each step minimises a separable upper bound on the loss, with Nesterov momentum.
    """
    feature_ids, indices = np.unique(features, return_inverse=True)
    indices = indices.reshape(features.shape)
    row_width = features.shape[1]
    curvature = (
        np.bincount(indices.ravel(), minlength=len(feature_ids)) * row_width / 4
        + _REGULARISATION
    )
    weights = lookahead = np.zeros(len(feature_ids))
    for step in range(_DESCENT_ITERATIONS):
        errors = (classify(indices, lookahead) - targets).repeat(row_width)
        gradient = (
            np.bincount(indices.ravel(), errors, len(feature_ids))
            + _REGULARISATION * lookahead
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return np.bincount(feature_ids, weights, num_features)


def classify(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the predicted positive-class probability for each row of feature indices."""
    return (1 + np.tanh(weights[features].sum(axis=1) / 2)) / 2
