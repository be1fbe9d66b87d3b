"""Top-k nearest-neighbour search for a block of queries, updated incrementally over a stream of item blocks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tastemill.kernels.sparse import SparseRows, blocks, find

# PROJECTION is cosine similarity times the query norm. For a mean of unit vectors, this equals their mean cosine.
COSINE = "cosine"
EUCLIDEAN = "euclidean"
PROJECTION = "projection"

# `score` is the similarity or the distance. `cost` is the ranking key (lower is better): the negated
# similarity or the squared distance, rounded.
HIT_SCHEMA = "metric string, query_id bigint, id bigint, cost double, score double"

_QUERY_BLOCK = 1024
_ITEM_BLOCK = 2048
_RELATIVE_ERROR = 1e-14


def _inverse_norms(vectors: SparseRows) -> np.ndarray:
    return np.divide(
        1,
        np.sqrt(vectors.squares),
        out=np.zeros(len(vectors)),
        where=vectors.squares > 0,
    )


def exact_costs(
    metric: str,
    queries: SparseRows,
    query_rows: np.ndarray,
    items: SparseRows,
    item_rows: np.ndarray,
    decimals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the costs and scores of the given pairs. Results are bitwise identical regardless of batching."""
    dots, squared_distances = queries.compare(query_rows, items, item_rows)
    if metric == EUCLIDEAN:
        return squared_distances.round(decimals), np.sqrt(squared_distances)
    norms = np.sqrt(
        (queries.squares[query_rows] if metric == COSINE else 1)
        * items.squares[item_rows]
    )
    similarities = np.divide(
        dots, norms, out=np.zeros(len(dots)), where=norms > 0
    ).clip(-1, 1)
    return 0.0 - similarities.round(decimals), similarities


class _TopKHits:
    """Tracks the top `k` hits for each query in a block under a single metric."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        queries: SparseRows,
        metric: str,
        k: int,
        decimals: int,
    ):
        self._query_ids = batch["id"].to_numpy()
        self._queries = queries
        self._metric = metric
        self._k = k
        self._decimals = decimals
        has_limits = "worst_cost" in batch.schema.names
        self._limits = (
            batch["worst_cost"].to_numpy().copy()
            if has_limits
            else np.full(len(queries), np.inf)
        )
        self._excluded = batch["excluded"] if "excluded" in batch.schema.names else None
        self._hits = np.empty(
            0, [("query", "i8"), ("id", "i8"), ("cost", "f8"), ("score", "f8")]
        )

    def _estimate(self, dots: np.ndarray, items: SparseRows) -> np.ndarray:
        if self._metric == COSINE:
            costs = dots * -_inverse_norms(items)
            costs *= _inverse_norms(self._queries)[:, None]
        elif self._metric == PROJECTION:
            costs = dots * -_inverse_norms(items)
        else:
            costs = dots * -2.0
            costs += items.squares
            costs += self._queries.squares[:, None]
        return costs

    def _rule_out(self, ids: np.ndarray, costs: np.ndarray) -> None:
        id_order = np.argsort(ids)
        found, positions = find(ids[id_order], self._excluded.flatten().to_numpy())
        costs[
            self._excluded.value_parent_indices().to_numpy()[found], id_order[positions]
        ] = np.inf

    def _contenders(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and item indices of candidate pairs that may still rank in the top `k` after rounding."""
        n_items = costs.shape[1]
        unbounded = np.isinf(self._limits)
        if n_items >= self._k and unbounded.any():
            self._limits[unbounded] = np.partition(costs[unbounded], self._k - 1)[
                :, self._k - 1
            ]
        margin = 2 * 10.0**-self._decimals + _RELATIVE_ERROR * (
            self._queries.squares + np.abs(self._limits)
        )
        return np.divmod(
            np.flatnonzero(costs < (self._limits + margin)[:, None]), n_items
        )

    def offer(self, ids: np.ndarray, items: SparseRows, dots: np.ndarray) -> None:
        """Merge a block of items into each query's top `k`, breaking ties by lowest id."""
        costs = self._estimate(dots, items)
        if self._excluded is not None:
            self._rule_out(ids, costs)
        query_rows, item_rows = self._contenders(costs)
        candidates = np.empty(len(item_rows), self._hits.dtype)
        candidates["query"], candidates["id"] = query_rows, ids[item_rows]
        candidates["cost"] = costs[query_rows, item_rows].round(self._decimals)

        merged = np.concatenate([candidates, self._hits])
        order = np.lexsort((merged["id"], merged["cost"], merged["query"]))
        sorted_query_rows = merged["query"][order]
        ranks = np.arange(len(order)) - np.searchsorted(
            sorted_query_rows, sorted_query_rows
        )
        top_k_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        new_idx = top_k_idx[top_k_idx < len(candidates)]
        merged["cost"][new_idx], merged["score"][new_idx] = exact_costs(
            self._metric,
            self._queries,
            query_rows[new_idx],
            items,
            item_rows[new_idx],
            self._decimals,
        )
        self._limits[merged["query"][kth_idx]] = merged["cost"][kth_idx]
        self._hits = merged[top_k_idx]

    def to_arrow(self) -> pa.RecordBatch:
        columns = {
            name: np.ascontiguousarray(self._hits[name])
            for name in ("id", "cost", "score")
        }
        metric = pa.repeat(self._metric, len(self._hits))
        return pa.record_batch(
            {
                "metric": metric,
                "query_id": self._query_ids[self._hits["query"]],
                **columns,
            }
        )


def best_hits(
    queries: pa.Table,
    items: Iterable[pa.RecordBatch],
    metrics: Sequence[str],
    k: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` items per query and metric in `HIT_SCHEMA`. Dot products are reused across metrics.

    Both inputs need `id`, `columns` and `values`. A query may also have a `worst_cost` and an array of `excluded` ids;
    items that exceed that cost or are excluded are skipped.
    """
    searches = []
    for batch in blocks(queries.combine_chunks().to_batches(), _QUERY_BLOCK):
        query_vectors = SparseRows.from_arrow(batch)
        searches.append(
            (
                query_vectors,
                [
                    _TopKHits(batch, query_vectors, metric, k, decimals)
                    for metric in metrics
                ],
            )
        )
    for batch in blocks(items, _ITEM_BLOCK):
        ids = batch["id"].to_numpy()
        item_vectors = SparseRows.from_arrow(batch)
        for query_vectors, collectors in searches:
            dots = query_vectors.dots(item_vectors)
            for collector in collectors:
                collector.offer(ids, item_vectors, dots)
    for _, collectors in searches:
        yield from (collector.to_arrow() for collector in collectors)
