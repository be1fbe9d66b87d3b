"""The local join step of nearest-neighbour descent (NN-Descent): compare each hub's neighbours pairwise."""

import numpy as np
import pyarrow as pa

from tastemill.kernels.nearest import EUCLIDEAN, exact_costs
from tastemill.kernels.sparse import SparseRows, find, lists_by_row, concat_ranges

_MIN_GAIN = 1e-8
_EDGE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "cost": pa.float64(),
        "score": pa.float64(),
    }
)


def _generate_candidate_pairs(hub_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of rows that share a hub, where at least one row is a new neighbour of that hub."""
    hubs, is_new = (
        field.to_numpy(zero_copy_only=False) for field in hub_lists.flatten().flatten()
    )
    order = np.lexsort((~is_new, hubs))
    hubs = hubs[order]
    rows = hub_lists.value_parent_indices().to_numpy()[order]
    new_indices = np.flatnonzero(is_new[order])
    pair_counts = np.searchsorted(hubs, hubs[new_indices], "right") - new_indices - 1
    left = np.repeat(rows[new_indices], pair_counts)
    right = rows[concat_ranges(new_indices + 1, pair_counts)]
    pair_keys = np.sort(
        (np.minimum(left, right) * len(hub_lists) + np.maximum(left, right))[
            left != right
        ]
    )
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(hub_lists))


def find_closer_neighbours(
    nodes: pa.Table, metric: str, degree: int, decimals: int
) -> tuple[pa.Table, int]:
    """Return up to `degree` new edges per node that cost less than its `worst_cost`, and the number of pairs scored.

    Each node has `id`, `columns`, `values`, its current neighbours (`known`), and its adjacent hubs (`circles`).
    """
    (batch,) = nodes.sort_by("id").combine_chunks().to_batches()
    ids = batch["id"].to_numpy()
    vectors = SparseRows.from_arrow(batch)
    left, right = _generate_candidate_pairs(batch["circles"])
    can_improve = batch["worst_cost"].to_numpy() > -np.inf
    should_score = can_improve[left] | can_improve[right]
    left = left[should_score]
    right = right[should_score]
    dots = vectors.paired_dots(left, right)
    squared_norms = (vectors.squares[left], vectors.squares[right])
    costs = (
        np.add(*squared_norms) - 2 * dots
        if metric == EUCLIDEAN
        else -dots / np.sqrt(np.multiply(*squared_norms) + 1e-300)
    )

    rows = np.concatenate([left, right])
    candidates = np.concatenate([right, left])
    costs = np.tile(costs, 2)
    in_batch, known = find(ids, batch["known"].flatten().to_numpy())
    known = np.sort(
        batch["known"].value_parent_indices().to_numpy()[in_batch] * len(ids) + known
    )
    selected = np.flatnonzero(costs < batch["worst_cost"].to_numpy()[rows] - _MIN_GAIN)
    selected = selected[
        ~find(known, rows[selected] * len(ids) + candidates[selected])[0]
    ]
    selected = selected[np.lexsort((costs[selected], rows[selected]))]
    selected = selected[
        np.arange(len(selected)) - np.searchsorted(rows[selected], rows[selected])
        < degree
    ]
    costs, scores = exact_costs(
        metric, vectors, rows[selected], vectors, candidates[selected], decimals
    )
    edges = {
        "query_id": ids[rows[selected]],
        "id": ids[candidates[selected]],
        "cost": costs,
        "score": scores,
    }
    return pa.table(edges), len(left)


def _select_top_edges(edge_tables: list[pa.Table], degree: int) -> pa.Table:
    """Deduplicate the edges and return up to `degree` with the lowest cost for each node."""
    edges = pa.concat_tables(edge_tables)
    query_ids, ids, costs = (
        edges[name].to_numpy() for name in ("query_id", "id", "cost")
    )
    order = np.lexsort((ids, costs, query_ids))
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    return edges.take(
        order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < degree
        ]
    )


def find_closer_neighbours_in_region(
    nodes: pa.Table, hubs_per_block: int, metric: str, degree: int, decimals: int
) -> tuple[pa.Table, int]:
    """Run `find_closer_neighbours` over blocks of consecutive hub ids. The blocks share one copy of each node."""
    hub_lists = nodes["circles"].combine_chunks()
    vectors = nodes.drop_columns("circles").combine_chunks()
    entries = hub_lists.flatten()
    rows = hub_lists.value_parent_indices().to_numpy()
    block_ids = entries.field("hub").to_numpy() // hubs_per_block
    order = np.argsort(block_ids, kind="stable")
    edge_tables = []
    n_scored = 0
    for entry_indices in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
        block_rows, parent_indices = np.unique(rows[entry_indices], return_inverse=True)
        block_hub_lists = lists_by_row(
            parent_indices, entries.take(entry_indices), len(block_rows)
        )
        block = vectors.take(block_rows).append_column("circles", block_hub_lists)
        edges, n_pairs = find_closer_neighbours(block, metric, degree, decimals)
        edge_tables.append(edges.cast(_EDGE_SCHEMA))
        n_scored += n_pairs
    return _select_top_edges(edge_tables, degree), n_scored
