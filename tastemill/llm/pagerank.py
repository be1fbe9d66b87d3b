"""Personalized PageRank for multiple random walks at once, implemented with joins and aggregations."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup_join, materialize
from tastemill.session import rebind_to_session, compute_task_count
from tastemill.sources.storage import bucketed, checkpoint

_STEPS_PER_CHECKPOINT = 4
_LEAST_MOVES_PER_BUCKET = 50_000
_MOST_MOVES_PER_BUCKET = 2_000_000
_ORIGIN_COLUMNS = ["walk", "origin", "origin_part"]


def _has_converged(ranks: DataFrame, prev_ranks: DataFrame, tolerance: float) -> bool:
    """Check whether every walk's L1 rank change is at most `tolerance` times its total rank."""
    combined = ranks.withColumn("change", F.col("rank")).unionByName(
        prev_ranks.withColumns({"change": -F.col("rank"), "rank": F.lit(0.0)})
    )
    by_node = combined.filter(F.col("part") == 0).groupBy("walk", "node")
    deltas = by_node.agg(
        F.abs(F.sum("change")).alias("change"), F.sum("rank").alias("rank")
    )
    walk_totals = deltas.groupBy("walk").agg(F.sum("change"), F.sum("rank")).collect()
    return not any(delta > tolerance * total for _, delta, total in walk_totals)


def _run_power_iteration(
    transitions: DataFrame, damping: float, max_iter: int | None, tolerance: float
) -> DataFrame:
    """Run power iteration over `transitions` and return the checkpointed, unnormalized ranks."""
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    incoming_rank = F.sum(
        F.col("given") + F.col("passed") * F.zeroifnull("rank")
    ).alias("rank")
    with_ranks = transitions.withColumn("rank", F.lit(0.0))
    prev_ranks = None
    for iteration in count():
        ranks = (
            with_ranks.withColumn("part", all_salts)
            .groupBy("walk", "node", "part")
            .agg(incoming_rank)
        )
        if iteration == max_iter:
            return checkpoint(ranks)
        if (iteration + 1) % _STEPS_PER_CHECKPOINT == 0:
            if prev_ranks is None:
                # Any initial vector has the same limit. Scaling up to the expected total rank speeds up convergence.
                ranks = ranks.withColumn(
                    "rank", F.col("rank") / (1 - damping**_STEPS_PER_CHECKPOINT)
                )
            ranks = checkpoint(ranks)
            if prev_ranks is not None and _has_converged(ranks, prev_ranks, tolerance):
                return ranks
            prev_ranks = ranks
        with_ranks = transitions.join(
            ranks.toDF(*_ORIGIN_COLUMNS, "rank").hint("merge"), _ORIGIN_COLUMNS, "left"
        )


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    max_iter: int | None = None,
    edges_per_salt: int = 100_000,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the `rank` of every (`walk`, `node`) reachable from the walk's seeds.

    Power iteration runs until each walk's L1 rank change between two checkpoints is at most `tolerance`.
    There is no iteration limit by default; set `max_iter` to stop early with an approximate result.

    `edges` has `walk`, `node`, `target` and a positive `weight`; `seeds` has `walk`, `node` and a positive `weight`.
    A walk restarts at a seed with probability 1 - `damping`, and always from a dangling node. Its ranks sum to 1.
    Edges of high-degree nodes are salted, with the rank replicated per salt, so no task has to hold them all.
    Edges are bucketed by source node once, so each iteration shuffles only ranks.
    """
    keys = ["walk", "node"]
    degrees = checkpoint(
        edges.groupBy(*keys).agg(
            F.sum("weight").alias("total"),
            F.ceil(F.count("*") / edges_per_salt).alias("parts"),
        )
    )
    salt = F.pmod(F.xxhash64("target"), "parts")
    damped_weight = damping * F.col("weight") / F.col("total")
    edge_transitions = lookup_join(edges, degrees, keys).select(
        *keys, salt, "target", damped_weight, F.lit(0.0)
    )
    # Model restarts as transitions with a constant contribution, so each iteration is one join and one aggregation
    # that share a shuffle.
    restarts = seeds.select(*keys, F.lit(0), "node", F.lit(0.0), "weight")
    transitions = edge_transitions.union(restarts).toDF(
        *_ORIGIN_COLUMNS, "node", "passed", "given"
    )
    transitions = materialize(
        lookup_join(transitions, degrees.drop("total"), keys, "left").fillna(
            {"parts": 1}
        )
    )
    spark = edges.sparkSession
    max_buckets = max(math.ceil(transitions.count / _LEAST_MOVES_PER_BUCKET), 1)
    num_buckets = min(
        compute_task_count(spark, transitions.count, _MOST_MOVES_PER_BUCKET),
        max_buckets,
    )
    with bucketed(transitions.rows, _ORIGIN_COLUMNS, num_buckets) as by_origin:
        ranks = rebind_to_session(
            spark, _run_power_iteration(by_origin, damping, max_iter, tolerance)
        )
    ranks = ranks.filter((F.col("part") == 0) & (F.col("rank") > 0))
    # Rank lost at dangling nodes would restart at the seeds, scaling a walk's ranks uniformly, so normalizing suffices.
    totals = ranks.groupBy("walk").agg(F.sum("rank").alias("total"))
    return lookup_join(ranks, totals, ["walk"]).select(
        *keys, (F.col("rank") / F.col("total")).alias("rank")
    )
