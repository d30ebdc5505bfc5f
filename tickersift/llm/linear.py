"""Sparse multinomial logistic regression, trained with the follow-the-regularised-leader method.

Weights follow from the sum of all gradients so far: features whose evidence stays under the L1 penalty have
a weight of exactly 0, and the L2 penalty holds the others back. Training reads a bounded sample, row by
row, in one task; everything that prepares rows or applies a model is spread over the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LinearModel:
    """``weights`` has a row for each class and a last column for the intercept."""

    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return (self.weights[:, indices] @ values + self.weights[:, -1]) / self.temperature

    def probabilities(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(self.scores(indices, values))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, features: int, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 1.0, l2: float = 1.0, epochs: int = 3, seed: int = 11) -> LinearModel:
    """Fit ``rows`` of (indices, values, class). The intercept is learned without penalties."""
    z = np.zeros((classes, features + 1))
    n = np.zeros((classes, features + 1))
    order = np.random.default_rng(seed)

    def weights(zs, ns, free):
        w = -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2)
        w[np.abs(zs) <= l1] = 0.0
        w[:, free] = -zs[:, free] / ((beta + np.sqrt(ns[:, free])) / alpha)
        return w

    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            indices, values, target = rows[r]
            at = np.append(indices, features)
            x = np.append(values, 1.0)
            zs, ns = z[:, at], n[:, at]
            w = weights(zs, ns, -1)
            error = softmax(w @ x)
            error[target] -= 1.0
            g = error[:, None] * x
            grown = ns + g * g
            z[:, at] = zs + g - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[:, at] = grown
    final = -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2)
    final[np.abs(z) <= l1] = 0.0
    final[:, -1] = -z[:, -1] / ((beta + np.sqrt(n[:, -1])) / alpha)
    return LinearModel(final.astype(np.float32))


def calibrated(model: LinearModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> LinearModel:
    """``model`` with the temperature that gives rows outside its training the highest likelihood."""
    if not rows:
        return model
    scores = np.array([model.scores(i, v) for i, v, _ in rows]) * model.temperature
    target = np.array([c for _, _, c in rows])
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(target)), target] + 1e-12).mean() for t in grid]
    return LinearModel(model.weights, float(grid[int(np.argmin(loss))]))
