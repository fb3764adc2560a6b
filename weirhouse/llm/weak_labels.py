"""Weak supervision from labelling function votes. Both models are fitted on distinct rows and their counts."""

import numpy as np

_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return P(positive) for each row, given independent votes of 1 (positive), -1 (negative) or 0 (abstain)."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: float = 0.8,
    prior_votes: float = 10,
    max_steps: int = 1000,
) -> np.ndarray:
    """Estimate each labelling function's accuracy, excluding abstentions, by expectation-maximisation.

    Only rows with multiple votes are informative. Each estimate is smoothed with ``prior_votes`` pseudo-counts at
    accuracy ``prior``, and every labelling function is assumed to be better than chance.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], prior)
    for _ in range(max_steps):
        positive_probs = posterior(votes, reliabilities)[:, None]
        n_correct = counts @ (
            (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
        )
        updated = np.clip(
            (n_correct + prior * prior_votes) / (counts @ (votes != 0) + prior_votes),
            0.6,
            0.99,
        )
        max_delta = np.abs(updated - reliabilities).max()
        reliabilities = updated
        if max_delta < _TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.01,
    max_steps: int = 200,
) -> np.ndarray:
    """Fit a logistic regression to soft labels by Newton's method, scaling steps to change each weight by at most 1."""
    weights = np.zeros(features.shape[1])
    for _ in range(max_steps):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
