"""Top-k search for a batch of queries over a stream of item batches, scanning the candidate cells in each."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tastemill.kernels.cells import (
    COST_MARGIN,
    CellTree,
    ProjectedVectors,
    CellSummaries,
)
from tastemill.kernels.nearest import best_hits

_PROBE_SAMPLE_SIZE = 64
# Above this fraction of candidate cells, a full scan of the batch is cheaper than scanning cell by cell.
_FULL_SCAN_THRESHOLD = 0.4
_QUERY_BATCH_SIZE = 8192


class QuerySearchState:
    """Tracks each query's top hits and `worst_cost` threshold. A (query, item) pair must not be scored twice."""

    def __init__(self, batch: pa.RecordBatch, metric: str, k: int, decimals: int):
        self._ids = batch["id"]
        self._metric = metric
        self._k = k
        self._decimals = decimals
        vectors = batch.select(
            ["columns", "values", *{"excluded"}.intersection(batch.schema.names)]
        )
        self._vectors = pa.table(
            vectors.append_column("id", pa.array(np.arange(len(batch))))
        )
        self._found: list[pa.RecordBatch] = []
        self.worst_costs = batch["worst_cost"].to_numpy().copy()
        self.pairs = 0
        self._unsettled = 0

    def visit(self, query_rows: np.ndarray, items: pa.RecordBatch) -> None:
        self.pairs += len(query_rows) * len(items)
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            batch_rows = query_rows[start : start + _QUERY_BATCH_SIZE]
            queries = self._vectors.take(batch_rows).append_column(
                "worst_cost", pa.array(self.worst_costs[batch_rows])
            )
            for hits in filter(
                len,
                best_hits(queries, [items], [self._metric], self._k, self._decimals),
            ):
                self._found.append(hits)
                self._unsettled += len(hits)
        if self._unsettled >= self._k * len(self._ids):
            self._settle()

    def _settle(self) -> None:
        """Keep the top `k` hits per query and tighten its cost threshold to the cost of the k-th hit."""
        hits = pa.concat_batches(self._found)
        rows, ids, costs = (
            hits[name].to_numpy() for name in ("query_id", "id", "cost")
        )
        order = np.lexsort((ids, costs, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth_idx = order[ranks == self._k - 1]
        self.worst_costs[rows[kth_idx]] = np.minimum(
            self.worst_costs[rows[kth_idx]], costs[kth_idx]
        )
        self._found, self._unsettled = [hits.take(order[ranks < self._k])], 0

    def hits(self) -> list[pa.RecordBatch]:
        if self._unsettled:
            self._settle()
        return [
            hits.set_column(1, "query_id", self._ids.take(hits["query_id"]))
            for hits in self._found
        ]


def visit_own_cells(
    queries: pa.RecordBatch,
    packs: Iterable[pa.RecordBatch],
    metric: str,
    k: int,
    decimals: int,
) -> tuple[list[pa.RecordBatch], int]:
    """Return the top `k` hits in each query's own cell and the scored pair count. Inputs must be sorted by `cell`."""
    unbounded_queries = queries.append_column(
        "worst_cost", pa.repeat(np.inf, len(queries))
    )
    search = QuerySearchState(unbounded_queries, metric, k, decimals)
    query_cells = queries["cell"].to_numpy()
    for items in packs:
        item_cells = items["cell"].to_numpy()
        for cell in np.intersect1d(query_cells, item_cells):
            query_range, item_range = (
                np.searchsorted(side, [cell, cell + 1])
                for side in (query_cells, item_cells)
            )
            search.visit(np.arange(*query_range), items[slice(*item_range)])
    return search.hits(), search.pairs


def visit_cells(
    queries: pa.RecordBatch,
    packs: Iterable[pa.RecordBatch],
    tree: CellTree,
    summaries: CellSummaries,
    metric: str,
    k: int,
    decimals: int,
) -> tuple[list[pa.RecordBatch], int]:
    """Return the top `k` hits within each query's `worst_cost` and outside its own `cell`, and the scored pair count.

    Each item batch must be sorted by `cell`. A query's optional `limit` prunes cells whose cost lower bound exceeds it.
    """
    search = QuerySearchState(queries, metric, k, decimals)
    projected = ProjectedVectors(queries)
    query_cells = queries["cell"].to_numpy()
    is_exact = "limit" not in queries.schema.names
    for items in packs:
        item_cells = items["cell"].to_numpy()
        start = int(item_cells[0])
        stop = int(item_cells[-1]) + 1
        limits = np.minimum(
            search.worst_costs + COST_MARGIN,
            np.inf if is_exact else queries["limit"].to_numpy(),
        )
        subtree = tree.only(start, stop)
        rows = np.flatnonzero(
            summaries.merged(subtree.cells).least_box_costs(projected, metric) <= limits
        )
        is_outside = (query_cells[rows] < start) | (query_cells[rows] >= stop)
        if is_exact and is_outside.sum() > _PROBE_SAMPLE_SIZE:
            sample_rows = rows[is_outside][:: is_outside.sum() // _PROBE_SAMPLE_SIZE]
            n_probes = subtree.promising(
                summaries, projected, metric, limits, sample_rows
            ).shape[1]
            if n_probes > _FULL_SCAN_THRESHOLD * len(sample_rows) * (stop - start):
                search.visit(rows[is_outside], items)
                rows = rows[~is_outside]
        probes = subtree.promising(summaries, projected, metric, limits, rows)
        rows, cells = probes[:, probes[1] != query_cells[probes[0]]]
        for cell in np.unique(cells):
            query_slice, item_slice = (
                slice(*np.searchsorted(side, [cell, cell + 1]))
                for side in (cells, item_cells)
            )
            search.visit(rows[query_slice], items[item_slice])
    return search.hits(), search.pairs
