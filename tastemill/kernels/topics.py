"""Cluster texts with spherical k-means so that the texts in each cell share a small subset of the vocabulary."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tastemill.kernels.sparse import SparseRows

_PROJECTION_DIM = 1024
_ITERATIONS = 5


def _project_to_dense(vectors: SparseRows) -> np.ndarray:
    """Project sparse vectors to a fixed-width dense matrix by taking column indices modulo `_PROJECTION_DIM`."""
    matrix = np.zeros((len(vectors), _PROJECTION_DIM), np.float32)
    matrix[vectors.rows, vectors.columns % _PROJECTION_DIM] = vectors.values
    return matrix


def _order_by_similarity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids greedily by nearest neighbour so that range splits rarely separate similar topics."""
    similarities, order = centroids @ centroids.T, [0]
    while len(order) < len(centroids):
        similarities[:, order[-1]] = -np.inf
        order.append(similarities[order[-1]].argmax())
    return centroids[order]


@dataclass(frozen=True)
class TopicModel:
    """Unit-norm centroids (`centres`) and the variance of unit vectors explained per binary topic split (`gain`)."""

    centres: np.ndarray
    gain: float

    @classmethod
    def fit(cls, sample: SparseRows, count: int) -> Self:
        """Fit up to `count` topics to a non-empty, randomly ordered sample of unit-norm text vectors."""
        vectors = _project_to_dense(sample)
        centroids = vectors[:count]
        for _ in range(_ITERATIONS):
            assignments = np.eye(len(centroids), dtype=np.float32)[
                (vectors @ centroids.T).argmax(axis=1)
            ]
            sums = assignments.T @ vectors
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-30)
        explained = (
            (sums**2).sum(axis=1) @ (1 / assignments.sum(axis=0).clip(1)) / len(vectors)
        )
        return cls(
            _order_by_similarity(centroids),
            float(explained - (vectors.mean(axis=0) ** 2).sum())
            / np.log2(len(centroids) + 1),
        )

    def of(self, vectors: SparseRows) -> np.ndarray:
        """Return the index of the nearest topic for each text vector."""
        return (_project_to_dense(vectors) @ self.centres.T).argmax(axis=1)
