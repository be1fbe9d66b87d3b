"""Multinomial logistic regression on sparse rows: FTRL-Proximal training and temperature scaling."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows in coordinate (COO) format, with entries sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def between(self, start: int, end: int) -> "SparseRows":
        span = slice(*np.searchsorted(self.rows, [start, end]))
        return SparseRows(
            min(end, self.count) - start,
            self.rows[span] - start,
            self.columns[span],
            self.values[span],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the dense matrix `weights`, which has one row per column of this matrix."""
        sums = [
            np.bincount(self.rows, self.values * column.take(self.columns), self.count)
            for column in weights.T
        ]
        return np.stack(sums, axis=1).astype(float)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates and elastic-net penalties (McMahan et al., 2013)."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    batch_rows: int = 128

    def _weights(self, linear: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Solve for the weights in closed form. A weight is exactly 0 where `abs(linear)` is at most `l1`."""
        thresholded = np.maximum(np.abs(linear) - self.l1, 0)
        return (
            -np.sign(linear)
            * thresholded
            / ((self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2)
        )

    def fit(
        self, examples: SparseRows, labels: np.ndarray, width: int, n_classes: int
    ) -> np.ndarray:
        """Fit and return a `width` x `n_classes` weight matrix. The examples must already be shuffled."""
        linear, grad_sq_sum = np.zeros((2, width, n_classes))
        for start in [*range(0, examples.count, self.batch_rows)] * self.epochs:
            batch = examples.between(start, start + self.batch_rows)
            active, columns = np.unique(batch.columns, return_inverse=True)
            weights = self._weights(linear[active], grad_sq_sum[active])
            errors = np.exp(
                log_softmax(
                    SparseRows(batch.count, batch.rows, columns, batch.values).times(
                        weights
                    )
                )
            )
            errors[np.arange(batch.count), labels[start : start + batch.count]] -= 1
            gradient = SparseRows(len(active), columns, batch.rows, batch.values).times(
                errors
            )
            new_grad_sq_sum = grad_sq_sum[active] + gradient**2
            linear[active] += (
                gradient
                - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[active]))
                / self.rate
                * weights
            )
            grad_sq_sum[active] = new_grad_sq_sum
        return self._weights(linear, grad_sq_sum)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises the likelihood of the held-out labels, or 1 if there are none.

    Targets use add-one (Laplace) smoothing, so that a perfectly classified sample does not produce overconfident
    probabilities.
    """
    n_samples, n_classes = logits.shape
    if not n_samples or n_classes == 1:
        return 1.0
    targets = (n_samples * np.eye(n_classes)[labels] + 1) / (n_samples + n_classes)
    return float(
        min(
            np.geomspace(0.05, 20, 121),
            key=lambda t: -(targets * log_softmax(logits / t)).sum(),
        )
    )
