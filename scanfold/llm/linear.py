"""Small linear models fitted with numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def _descend(x: np.ndarray, slope, weight: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent on a smooth loss plus a quadratic penalty on all but the last coefficient."""
    v = np.ones(x.shape[1])
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    rate = 1 / (2 * np.linalg.norm(x.T @ (weight * (x @ v))) + penalty + 1e-9)
    shrink = np.full(x.shape[1], penalty)
    shrink[-1] = 0
    w = ahead = np.zeros(x.shape[1])
    for i in range(steps):
        new = ahead - rate * (x.T @ (weight * slope(x @ ahead)) + shrink * ahead)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def balanced(positive: np.ndarray) -> np.ndarray:
    """Weights that give both classes the same total."""
    share = positive.mean()
    return np.where(positive, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(positive)


def support_vector_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """A linear machine with squared hinge loss; the last coefficient is the bias."""
    y = np.where(positive, 1.0, -1.0)
    x = np.column_stack([x, np.ones(len(x))])
    return _descend(x, lambda f: -2 * y * np.maximum(0, 1 - y * f), balanced(positive), penalty, steps)


def logistic_regression(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 2000) -> np.ndarray:
    """Log-odds coefficients; the last one is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    return _descend(x, lambda f: 1 / (1 + np.exp(-np.clip(f, -40, 40))) - positive, np.full(len(x), 1 / len(x)), penalty, steps)
