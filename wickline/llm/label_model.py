"""Weak supervision label model that learns from noisy labelers without ground truth (after Dawid and Skene, 1979).

Both fitting functions take one row per distinct vote or feature pattern, weighted by its span count. Their input size
is therefore bounded by the number of labelers and features, regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

# The prior treats each labeler as 80% accurate over 20 pseudo-votes. Estimates are clipped above chance and below 1.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
RELIABILITY_RANGE = (0.55, 0.99)
# Probability that a candidate is a true positive when every labeler abstains.
BACKGROUND_RATE = 0.1
# L2 regularization strength: roughly the number of spans needed to move a classifier weight from its initial value.
PRIOR_STRENGTH = 2.0

_MAX_ITERATIONS = 500


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each span is a true positive, given independent votes of 1, -1 or 0 (abstain)."""
    return np.where(
        votes.any(axis=1), _sigmoid(votes @ log_odds(reliabilities)), BACKGROUND_RATE
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        positive_probs = posterior(votes, reliabilities)[:, None]
        correct_votes = (
            counts @ ((votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs))
            + PRIOR_RELIABILITY * PRIOR_VOTES
        )
        total_votes = counts @ (votes != 0) + PRIOR_VOTES
        previous = reliabilities
        reliabilities = np.clip(correct_votes / total_votes, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to soft labels by damped Newton steps, with a ridge penalty towards `initial_weights`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = PRIOR_STRENGTH / 2 * np.square(weights - initial_weights).sum()
        return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = initial_weights
    for _ in range(_MAX_ITERATIONS):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (
            counts * (probabilities - targets)
        ) + PRIOR_STRENGTH * (weights - initial_weights)
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
