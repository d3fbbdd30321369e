"""Logistic regression on a bounded sample. The fitted weights are applied as column expressions."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STEPS = 100
TOLERANCE = 1e-7


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return (1 + F.tanh(log_odds / 2)) / 2


def with_intercept(*features: np.ndarray) -> np.ndarray:
    """Stack the features into a design matrix with a leading intercept column of ones."""
    return np.column_stack([np.ones(len(features[0])), *features])


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    l2_penalty: float = 1.0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method. ``targets`` may be probabilities.

    ``l2_penalty`` shrinks the weights towards ``prior`` (zeros by default), so empty input returns ``prior``.
    """
    prior = np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
        return log_loss + l2_penalty * np.sum((weights - prior) ** 2) / 2

    weights = prior
    for _ in range(MAX_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (sample_weight * (probs - targets)) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weight * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            gradient @ step > TOLERANCE and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        if gradient @ step <= TOLERANCE:
            break
        weights = weights - step
    return weights
