"""Partition similar vectors into cells and compute cost bounds for pruning cells during a search.

A vector's projection (the `outline` column) holds its tags, tag block norms, text block norm and numeric features.
Excluding the tags, a projection has the same norm as its vector, and the dot product of two projections is an upper
bound on that of the vectors, even after omitting blocks whose tags differ. A cell's summary holds the bounding box of
its projections and the maximum weight of each term, which bounds the cell's text similarity to a query.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tastemill.kernels.nearest import COSINE, EUCLIDEAN
from tastemill.kernels.sparse import SparseRows, concat_ranges, to_matrix

# Term weights are quantized to this many levels, rounding up, so each upper bound fits in one byte.
QUANTIZATION_LEVELS = 255
# Costs are rounded, so a bound must exceed a query's worst cost by this margin before a cell is pruned.
COST_MARGIN = 1e-8

_TINY = 1e-100
_PAIR_BATCH_SIZE = 4096


def _find_best_split(
    sample: np.ndarray, n_tags: int, topic_gain: float
) -> tuple[int, float] | None:
    """Find a near-median split: on a tag if any varies, else on the highest-variance numeric or topic (last axis)."""
    is_splittable = np.ptp(sample, axis=0) > 1e-9
    is_splittable[n_tags : 2 * n_tags + 1] = False
    if not is_splittable.any():
        return None
    gains = np.where(
        is_splittable, np.append(sample[:, :-1].var(axis=0), topic_gain), -np.inf
    )
    axis = int(
        np.argmax(is_splittable) if is_splittable[:n_tags].any() else np.argmax(gains)
    )
    values, counts = np.unique(sample[:, axis], return_counts=True)
    return axis, float(
        values[np.argmin(np.abs(np.cumsum(counts)[:-1] - len(sample) / 2))]
    )


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", a, b)


def _cosine_upper_bound(
    directions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return an upper bound on direction . x / |x| over all x in the bounding box.

    The optimal x is a multiple of the direction, clipped to the box, and a few iterations usually find it. The
    tangent plane at that point bounds the gain from any other x, so the result holds even without convergence.
    """
    best = np.clip(directions, low, high)
    for _ in range(2):
        clipped = best * ((best == low) | (best == high))
        scale = (_dot(clipped, clipped) + _TINY) / np.maximum(
            _dot(clipped, directions), _TINY
        )
        best = np.clip(directions * scale[:, None], low, high)
    unit = best / np.sqrt(_dot(best, best) + _TINY)[:, None]
    best_score = np.maximum(_dot(directions, unit), 0)
    slope = directions - best_score[:, None] * unit
    gain = np.maximum(_dot(slope, np.where(slope > 0, high, low)), 0)
    min_norm = np.linalg.norm(np.clip(0, low, high), axis=-1)
    return np.minimum(
        best_score + gain / np.maximum(min_norm, _TINY),
        np.sqrt(_dot(directions, directions)),
    )


def cost_lower_bound(
    projections: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    n_tags: int,
    metric: str,
    text_cosines: np.ndarray | float = 1.0,
    other_tags: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return a lower bound on each query's cost for any vector whose projection lies between `low` and `high`.

    `text_cosines` holds upper bounds on text similarity. If a query has several tags in one block, its projection
    uses the highest-weighted tag, and `other_tags` holds the second-highest weight.
    """
    tags = projections[:, :n_tags]
    features = projections[:, n_tags:]
    matchable = features.copy()
    in_range = (low[..., :n_tags] <= tags) & (tags <= high[..., :n_tags])
    matchable[:, :n_tags] = np.where(in_range, features[:, :n_tags], other_tags)
    matchable[:, n_tags] *= text_cosines
    low, high = low[..., n_tags:], high[..., n_tags:]
    if metric == EUCLIDEAN:
        closest = np.clip(matchable, low, high)
        return _dot(features, features) + _dot(closest, closest - 2 * matchable)
    return -_cosine_upper_bound(matchable, low, high) / (
        np.sqrt(_dot(features, features) + _TINY) if metric == COSINE else 1
    )


class ProjectedVectors:
    """A vector batch prepared for computing bounds: projections (`outlines`), unit-norm `texts` and `other_tags`."""

    def __init__(self, batch: pa.RecordBatch):
        texts = SparseRows.from_arrow(batch).last(batch["n_terms"].to_numpy())
        self.outlines = to_matrix(batch["outline"])
        self.texts = SparseRows(
            texts.lengths,
            texts.columns,
            texts.values / np.sqrt(texts.squares + _TINY)[texts.rows],
        )
        has_other_tags = "other_tags" in batch.schema.names
        self.other_tags = (
            to_matrix(batch["other_tags"])
            if has_other_tags
            else np.zeros((len(batch), 1))
        )


class CellSummaries(NamedTuple):
    """Per-cell bounding boxes (`low`, `high`) and the maximum term weight in each hash bucket (`ceilings`)."""

    n_tags: int
    low: np.ndarray
    high: np.ndarray
    ceilings: np.ndarray

    def merged(self, cells: slice) -> Self:
        """Merge the summaries of a range of cells into one."""
        bounds = (
            self.low[cells].min(axis=0),
            self.high[cells].max(axis=0),
            self.ceilings[cells].max(axis=0),
        )
        return type(self)(self.n_tags, *(bound[None] for bound in bounds))

    def text_cosines(
        self, texts: SparseRows, rows: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Upper-bound each row's cosine similarity to any text in its cell, using maximum weights and term overlap."""
        lengths = texts.lengths[rows]
        n_buckets = self.ceilings.shape[1]
        entries = concat_ranges(texts.starts[rows], lengths)
        pair_ids = np.repeat(np.arange(len(rows)), lengths)
        max_weights = self.ceilings[cells[pair_ids], texts.columns[entries] % n_buckets]
        weights = texts.values[entries]
        weight_bounds = (
            np.bincount(pair_ids, weights * max_weights, len(rows))
            / QUANTIZATION_LEVELS
        )
        return np.minimum(
            weight_bounds,
            np.sqrt(np.bincount(pair_ids, weights**2 * (max_weights > 0), len(rows))),
        )

    def least_box_costs(self, queries: ProjectedVectors, metric: str) -> np.ndarray:
        """Return a cheaper, looser lower bound on each query's cost for a single summary, assuming identical texts."""
        return cost_lower_bound(
            queries.outlines,
            self.low,
            self.high,
            self.n_tags,
            metric,
            1.0,
            queries.other_tags,
        )

    def least_costs(
        self,
        queries: ProjectedVectors,
        rows: np.ndarray,
        cells: np.ndarray,
        metric: str,
    ) -> np.ndarray:
        """For each (query, cell) pair, return a lower bound on the query's cost for any vector in the cell."""
        if len(rows) > _PAIR_BATCH_SIZE:
            batches = (
                slice(start, start + _PAIR_BATCH_SIZE)
                for start in range(0, len(rows), _PAIR_BATCH_SIZE)
            )
            return np.concatenate(
                [
                    self.least_costs(queries, rows[batch], cells[batch], metric)
                    for batch in batches
                ]
            )
        box = (self.low[cells], self.high[cells])
        text_cosines = self.text_cosines(queries.texts, rows, cells)
        return cost_lower_bound(
            queries.outlines[rows],
            *box,
            self.n_tags,
            metric,
            text_cosines,
            queries.other_tags[rows],
        )


@dataclass(frozen=True)
class CellTree:
    """A k-d tree over projections and topics with `cells` as leaves. Fitted on a sample, like a range partitioner."""

    cells: slice
    cut: tuple[int, float] | None = None
    halves: tuple[Self, ...] = ()

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_tags: int,
        leaf_size: int,
        topic_gain: float,
        cell_ids: Iterator[int] | None = None,
    ) -> Self:
        """Split recursively until each cell has at most `leaf_size` sample points or cannot be split further."""
        cell_ids = cell_ids or count()
        split = (
            _find_best_split(sample, n_tags, topic_gain)
            if len(sample) > leaf_size
            else None
        )
        if split is None:
            return cls(slice(cell_id := next(cell_ids), cell_id + 1))
        is_left = sample[:, split[0]] <= split[1]
        children = tuple(
            cls.fit(sample[mask], n_tags, leaf_size, topic_gain, cell_ids)
            for mask in (is_left, ~is_left)
        )
        return cls(
            slice(children[0].cells.start, children[1].cells.stop), split, children
        )

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point (a projection followed by its topic)."""
        cell_ids = np.full(len(points), self.cells.start, np.int32)
        if self.cut and len(points):
            is_left = points[:, self.cut[0]] <= self.cut[1]
            for child, mask in zip(self.halves, (is_left, ~is_left)):
                cell_ids[mask] = child.cells_of(points[mask])
        return cell_ids

    def only(self, start: int, stop: int) -> Self:
        """Return the tree pruned to the non-empty cell range [`start`, `stop`)."""
        children = [
            child.only(start, stop)
            for child in self.halves
            if child.cells.start < stop and start < child.cells.stop
        ]
        cells = slice(max(start, self.cells.start), min(stop, self.cells.stop))
        return (
            children[0]
            if len(children) == 1
            else replace(self, cells=cells, halves=tuple(children))
        )

    def promising(
        self,
        summaries: CellSummaries,
        queries: ProjectedVectors,
        metric: str,
        max_costs: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return two arrays pairing each query row with every cell that may contain a vector within its cost limit."""
        lower_bounds = summaries.merged(self.cells).least_costs(
            queries, rows, np.zeros_like(rows), metric
        )
        rows = rows[lower_bounds <= max_costs[rows]]
        if self.halves and len(rows):
            return np.hstack(
                [
                    child.promising(summaries, queries, metric, max_costs, rows)
                    for child in self.halves
                ]
            )
        return np.array([rows, np.full_like(rows, self.cells.start)], np.int32)
