"""Synthetic vector tables and their exact nearest neighbours, computed by brute force on dense matrices."""

from dataclasses import dataclass

import numpy as np

from tastemill.kernels.nearest import COSINE
from tastemill.operators.joins import materialize
from tastemill.operators.vectors import VECTOR_SCHEMA
from tastemill.sources.tables import literal_table


@dataclass(frozen=True)
class Vectors:
    """Synthetic feature vectors whose ids are their row indices."""

    texts: np.ndarray
    tags: np.ndarray
    numerics: np.ndarray

    @classmethod
    def hybrid(cls, size, seed=0):
        rng = np.random.default_rng(seed)
        term_weights = rng.random((size, 60)) * (rng.random((size, 60)) < 0.1)
        term_weights /= np.linalg.norm(term_weights, axis=1, keepdims=True).clip(1e-9)
        tags = np.minimum(rng.geometric(0.3, (size, 2)), 9) + [0, 10]
        return cls(term_weights, tags, rng.standard_t(4, (size, 3)))

    @classmethod
    def topical(cls, num_topics, size):
        """Generate vectors of term counts only, each with terms from one topic plus a few shared by all topics."""
        rng = np.random.default_rng(0)
        term_counts = np.zeros((size, 10 + 20 * num_topics))
        for row, counts in enumerate(term_counts):
            np.add.at(
                counts,
                [
                    *rng.integers(10, size=2),
                    *10 + 20 * (row % num_topics) + rng.integers(20, size=15),
                ],
                1,
            )
        return cls(term_counts, np.empty((size, 0), int), np.empty((size, 0)))

    def take(self, rows):
        return Vectors(self.texts[rows], self.tags[rows], self.numerics[rows])

    def table(self, spark, partitions=4):
        rows = [
            (
                vector_id,
                20 + np.flatnonzero(term_weights),
                term_weights[term_weights != 0],
                tags,
                numerics,
            )
            for vector_id, (term_weights, tags, numerics) in enumerate(
                zip(self.texts, self.tags, self.numerics)
            )
        ]
        return materialize(
            literal_table(spark, VECTOR_SCHEMA, rows).repartition(partitions)
        )

    def scores(self, rows, metric):
        """Return the cosine similarity or Euclidean distance between each of `rows` and every vector."""
        matrix = np.hstack(
            [self.texts, np.eye(20)[self.tags].sum(axis=1), self.numerics]
        )
        if metric == COSINE:
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)
            return matrix[rows] @ matrix.T
        return np.array([np.linalg.norm(matrix - matrix[row], axis=1) for row in rows])

    def best(self, rows, metric, k):
        """Return (row, rank, neighbour, score) for each row's exact `k` nearest neighbours, excluding itself."""
        neighbours = []
        for row, scores in zip(rows, self.scores(rows, metric)):
            order = np.argsort(
                (-scores if metric == COSINE else scores**2).round(9), kind="stable"
            )
            neighbours += [
                (row, rank + 1, int(n), float(scores[n]))
                for rank, n in enumerate(order[order != row][:k])
            ]
        return neighbours
