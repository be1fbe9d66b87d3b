"""Breadth-first search over the directed graph from recipes to their recommendations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import Sized, materialize
from tastemill.sources.storage import checkpoint, scratch

_MAX_UNMERGED_LEVELS = 6
_BYTES_PER_ID = 8


def _union_levels(levels: list[Sized]) -> Sized:
    rows = reduce(DataFrame.union, (level.rows for level in levels))
    return Sized(
        rows, sum(level.count for level in levels), sum(level.bytes for level in levels)
    )


def _expand_frontier(
    frontier: Sized, adjacency: DataFrame, max_out_degree: int, visited: Sized
) -> DataFrame:
    """Return the unvisited recipes one hop from the frontier. A small frontier avoids shuffling the other tables."""
    candidates = adjacency.join(frontier.for_join(), "id").select(
        F.explode("targets").alias("id"), "hops", "start_id"
    )
    visited_ids = visited.narrowed(visited.rows.select("id"))
    max_candidates = frontier.count * max_out_degree
    candidate_ids = Sized(
        candidates.select("id"), max_candidates, max_candidates * _BYTES_PER_ID
    )
    if candidate_ids.is_small and not visited_ids.is_small:
        visited_ids = candidate_ids.narrowed(
            visited_ids.rows.join(candidate_ids.for_join(), "id", "left_semi")
        )
    unvisited = candidates.join(visited_ids.for_join(), "id", "left_anti")
    return unvisited.groupBy("id").agg(
        (F.min("hops") + 1).alias("hops"), F.min("start_id").alias("start_id")
    )


def compute_hop_distances(start_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `id` reachable from the distinct `start_ids` along `edges`, assuming a small out-degree.

    `hops` is the shortest path length and `start_id` is the lowest start id at that distance. Each iteration expands
    only the current frontier and materializes the result as a new level, until no unvisited recipes are found.
    """
    with scratch() as keep:
        adjacency = checkpoint(
            edges.groupBy("id").agg(F.collect_list("neighbour_id").alias("targets"))
        )
        max_out_degree = adjacency.agg(F.max(F.size("targets"))).first()[0] or 0
        frontier = materialize(
            start_ids.select(
                "id", F.lit(0).alias("hops"), F.col("id").alias("start_id")
            )
        )
        levels = [frontier]
        while frontier.count:
            frontier = materialize(
                _expand_frontier(
                    frontier, adjacency, max_out_degree, _union_levels(levels)
                )
            )
            levels = sorted([*levels, frontier], key=lambda level: -level.count)
            if len(levels) >= 2 * _MAX_UNMERGED_LEVELS:
                smallest_levels = _union_levels(levels[_MAX_UNMERGED_LEVELS:])
                levels[_MAX_UNMERGED_LEVELS:] = [
                    materialize(smallest_levels.rows.hint("rebalance"))
                ]
        return keep(checkpoint(_union_levels(levels).rows))
