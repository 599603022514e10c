"""The logistic function and Platt scaling for one-dimensional scores."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-margins))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_platt(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to probabilities of label 1, from a histogram of examples.

    Platt's smoothed targets keep the fit finite when the classes are perfectly separable or a class is absent.
    """
    positives = counts[labels == 1].sum()
    negatives = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        margins = design @ coefs
        return counts @ (np.logaddexp(0, margins) - targets * margins)

    coefs = np.zeros(2)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.pinv(hessian) @ (design.T @ (counts * (targets - probs)))
        while loss(coefs + step) > loss(coefs) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        coefs += step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return float(coefs[0]), float(coefs[1])
