"""Estimate the recall of an approximate nearest-neighbour search on a sample of its queries."""

import json
from collections import Counter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_fraction
from tastemill.kernels.nearest import EUCLIDEAN
from tastemill.operators.joins import Sized
from tastemill.operators.neighbours import nearest
from tastemill.sources.storage import checkpoint

# This sample size keeps the standard error of the measured recall below 1%.
SAMPLE_SIZE = 400

_TOLERANCE = 1e-9


class RecallEvaluator:
    """Measures recall against the exact `k` nearest neighbours of about `SAMPLE_SIZE` queries, computed in one scan.

    `needed` lists the ground-truth (query, neighbour) pairs that cannot be replaced by an equally distant item.
    """

    def __init__(self, queries: Sized, items: DataFrame, metric: str, k: int):
        sample = queries.rows.filter(
            random_fraction(DEFAULT_SEED, "recall", "id") * queries.count < SAMPLE_SIZE
        )
        self._remoteness = F.col("score") if metric == EUCLIDEAN else -F.col("score")
        exact = (
            nearest(sample, items, k + 1, [metric])
            .select("query_id", "rank", "id", self._remoteness)
            .collect()
        )
        self._radii, self._sizes = {}, Counter()
        for query, rank, _, distance in sorted(exact, key=lambda hit: hit[-1]):
            if rank <= k:
                self._radii[query] = distance + _TOLERANCE
                self._sizes[query] += 1
        tied_queries = {
            query
            for query, rank, _, distance in exact
            if rank > k and distance <= self._radii[query]
        }
        self.needed = [
            (query, item)
            for query, rank, item, _ in exact
            if rank <= k and query not in tied_queries
        ]

    def best_possible(self, n_missed: int) -> float:
        """Return the upper bound on recall for a search that misses `n_missed` of the `needed` pairs."""
        return (
            (self._sizes.total() - n_missed) / self._sizes.total()
            if self._sizes
            else 1.0
        )

    def checkpoint(self, hits: DataFrame) -> tuple[DataFrame, float]:
        """Checkpoint `hits` and measure their recall in the same pass.

        Expects distinct hits, a few per `query_id`. A hit that ties with the last true neighbour counts as correct.
        """
        is_sampled = F.expr(
            f"query_id IN ({', '.join(f'{query}L' for query in self._radii) or 'NULL'})"
        )
        sampled = F.when(is_sampled, F.struct("query_id", self._remoteness.alias("at")))
        observation = Observation()
        checkpointed = checkpoint(
            hits.observe(observation, F.to_json(F.collect_list(sampled)).alias("hits"))
        )
        hit_counts = Counter(
            hit["query_id"]
            for hit in json.loads(observation.get["hits"])
            if hit["at"] <= self._radii[hit["query_id"]]
        )
        return checkpointed, (
            (hit_counts & self._sizes).total() / self._sizes.total()
            if self._sizes
            else 1.0
        )
