"""A small multinomial logistic classifier."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores, row by row."""
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 400, shrink: float = 1e-5) -> np.ndarray:
    """Weights of a multinomial logistic regression, the constant last, by accelerated gradient descent."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    goal = np.eye(classes, dtype=np.float32)[y]
    w = ahead = np.zeros((x.shape[1], classes), np.float32)
    rate = 2 / (np.square(x).sum(axis=1).mean() + shrink)
    for step in range(steps):
        new = ahead - rate * (x.T @ (softmax(x @ ahead) - goal) / len(x) + shrink * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w
