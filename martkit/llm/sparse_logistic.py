"""Sparse multinomial logistic regression trained with follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


class SparseLogistic:
    """Linear scores per class over hashed features, turned into calibrated probabilities.

    Training follows the proximal form of follow-the-regularised-leader: each weight keeps its
    summed gradient ``z`` and squared gradient ``n``, and is rebuilt from them whenever it is
    needed. The ``l1`` penalty leaves weights at exactly zero until their evidence exceeds it, the
    ``l2`` penalty shrinks the rest.
    """

    def __init__(self, classes: list, n_features: int, alpha: float = 0.5, beta: float = 1.0,
                 l1: float = 0.05, l2: float = 0.01):
        self.classes = list(classes)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        shape = (n_features, len(self.classes))
        self.z, self.n = np.zeros(shape), np.zeros(shape)
        self.weights = np.zeros(shape, dtype=np.float32)
        self.temperature = 1.0

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        active = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -active / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(self, rows: list[tuple], epochs: int = 5, held_back: int = 5, seed: int = 7) -> SparseLogistic:
        """Train on ``(class position, feature indices, values)`` rows.

        Every ``held_back``-th row is left out of training and sets the temperature.
        """
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(rows))
        calibration, training = order[::held_back], np.delete(order, np.s_[::held_back])
        for _ in range(epochs):
            for at in rng.permutation(training):
                label, index, value = rows[at]
                z, n = self.z[index], self.n[index]
                weights = self._weights(z, n)
                error = softmax(value @ weights)
                error[label] -= 1.0
                gradient = np.outer(value, error)
                squares = n + gradient ** 2
                self.z[index] = z + gradient - (np.sqrt(squares) - np.sqrt(n)) / self.alpha * weights
                self.n[index] = squares
        self.weights = self._weights(self.z, self.n).astype(np.float32)
        self.z = self.n = np.zeros((0, 0))
        self._calibrate([rows[at] for at in calibration])
        return self

    def _calibrate(self, rows: list[tuple]) -> None:
        """Choose the temperature with the lowest log loss on rows that training did not see."""
        if not rows:
            return
        scores = np.array([value @ self.weights[index] for _, index, value in rows])
        labels = np.array([label for label, _, _ in rows])

        def loss(temperature: float) -> float:
            scaled = scores / temperature
            top = scaled.max(axis=1)
            return float(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
                                 - scaled[np.arange(len(labels)), labels]))
        self.temperature = float(min(np.geomspace(0.1, 10.0, 81), key=loss))

    def probabilities(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        return softmax((value @ self.weights[index]) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()
