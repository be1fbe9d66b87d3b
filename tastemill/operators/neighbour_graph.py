"""Approximate k-nearest-neighbour graph construction with NN-Descent (Dong et al., 2011).

Each vector has a fixed number of edges, initialized from hash buckets. A neighbour of a neighbour is likely to be a
neighbour too, so each iteration runs a local join: every vector acts as a hub whose neighbours are compared pairwise.
The per-vector cost of both steps is independent of the table size.
"""

import logging
import math

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastemill.kernels.descent import find_closer_neighbours_in_region
from tastemill.kernels.nearest import COSINE
from tastemill.operators.hash_tables import (
    BUCKET_ROWS,
    ApproximateSearchResult,
    HashTables,
    top_k_distinct_hits,
)
from tastemill.operators.joins import Sized, materialize, bloom_prefilter
from tastemill.operators.ordering import SCORE_DECIMALS, top_per_group
from tastemill.operators.recall import RecallEvaluator
from tastemill.operators.vectors import as_sparse
from tastemill.session import run_concurrently, compute_task_count
from tastemill.sources.storage import release_checkpoint, scratch

_SPARE_LINKS = 14
_HUBS_PER_BLOCK = 256
_HUBS_PER_TASK = 25_000
# NN-Descent has stalled when an iteration replaces less than this fraction of the edges.
_LEAST_CHANGE = 0.01

_log = logging.getLogger(__name__)


def _filter_edges_by_source(query_ids: Sized | None, edges: DataFrame) -> DataFrame:
    """Return the edges whose source is in `query_ids`, or all edges if it is None."""
    if query_ids is None:
        return edges
    return edges.join(
        query_ids.narrowed(query_ids.rows.toDF("query_id")).for_join(),
        "query_id",
        "left_semi",
    )


def _build_hub_neighbourhoods(
    edges: DataFrame,
    tables: HashTables,
    degree: int,
    hubs_per_region: int,
    query_ids: Sized | None,
) -> DataFrame:
    """Collect the hub neighbourhoods (`circles`) that each `id` belongs to, per `region` of nearby hubs.

    A neighbourhood holds a hub's neighbours and its `degree` nearest reverse neighbours, so its size is bounded even
    if a third of all vectors link to the hub. Hubs are identified by their position in the last hash table. Most
    neighbourhoods that contain none of the `query_ids` are filtered out.
    """
    directions = (
        F.struct(
            F.col(hub).alias("hub"),
            F.col(member).alias("id"),
            F.lit(hub == "id").alias("is_reverse"),
        )
        for hub, member in (("query_id", "id"), ("id", "query_id"))
    )
    bidirectional_edges = edges.select(F.inline(F.array(*directions)), "cost", "is_new")
    if query_ids:
        hubs = materialize(
            bidirectional_edges.join(query_ids.for_join(), "id", "left_semi")
            .select("hub")
            .distinct()
        )
        bidirectional_edges = bloom_prefilter(bidirectional_edges, hubs, "hub")
    hub_positions = tables.rows.select("id", F.element_at("places", -1)).toDF(
        "hub", "place"
    )
    return (
        top_per_group(
            bidirectional_edges, ["hub"], ["is_reverse", "cost", "id"], 2 * degree
        )
        .join(hub_positions.hint("merge"), "hub")
        .select("id", "place", "is_new")
        .repartition("id")
        .groupBy(
            "id", F.floor(F.col("place") / hubs_per_region).cast("int").alias("region")
        )
        .agg(
            F.collect_list(F.struct(F.col("place").alias("hub"), "is_new")).alias(
                "circles"
            )
        )
    )


def _refine_edges(
    edges: DataFrame,
    tables: HashTables,
    degree: int,
    pair_counter: Accumulator,
    query_ids: Sized | None = None,
) -> DataFrame:
    """Return the candidate edges found by one NN-Descent iteration for `query_ids` (default: all ids).

    Each vector is shuffled once to each region that needs it, and the compared pairs are never materialized as rows.
    """
    metric = tables.metric
    n_regions = compute_task_count(edges.sparkSession, tables.count, _HUBS_PER_TASK)
    hubs_per_region = _HUBS_PER_BLOCK * max(
        math.ceil(tables.count / n_regions / _HUBS_PER_BLOCK), 1
    )

    def run_local_join(members: pa.Table) -> pa.Table:
        candidates, n_pairs = find_closer_neighbours_in_region(
            members, _HUBS_PER_BLOCK, metric, degree, SCORE_DECIMALS
        )
        pair_counter.add(n_pairs)
        return candidates

    worst_cost = (
        F.when(F.count("*") == degree, F.max("cost"))
        .otherwise(math.inf)
        .alias("worst_cost")
    )
    adjacency = (
        _filter_edges_by_source(query_ids, edges)
        .groupBy("query_id")
        .agg(F.collect_list("id").alias("known"), worst_cost)
    )
    # Vectors outside `query_ids` get a cost threshold of -inf, which no candidate can beat.
    defaults = {
        "known": F.coalesce("known", F.array()),
        "worst_cost": F.coalesce("worst_cost", F.lit(-math.inf)),
    }
    vectors = (
        as_sparse(tables.rows.drop("places"))
        .join(adjacency.withColumnRenamed("query_id", "id").hint("merge"), "id", "left")
        .withColumns(defaults)
    )
    return (
        _build_hub_neighbourhoods(edges, tables, degree, hubs_per_region, query_ids)
        .join(vectors.hint("merge"), "id")
        .repartitionById(n_regions, "region")
        .groupBy("region")
        .applyInArrow(
            run_local_join, "query_id bigint, id bigint, cost double, score double"
        )
    )


def build_neighbour_graph(
    vectors: Sized,
    k: int = 10,
    metric: str = COSINE,
    recall: float = 0.95,
    judged_on: Sized | None = None,
    bucket_rows: int = BUCKET_ROWS,
    only_judged: bool = False,
) -> ApproximateSearchResult:
    """Find `k` approximate nearest neighbours for each row of a stored vector table, or all other rows if fewer exist.

    After each iteration, recall is measured on a sample of `judged_on` (default: all vectors), and the search stops
    once it reaches `recall`. If progress stalls first, more buckets are probed for new edges, eventually all of them,
    so any target recall is reachable on any data. Results do not depend on the partitioning.

    With `only_judged`, only the vectors in `judged_on` get neighbours. Their results are unchanged, but the last
    iteration can skip refining the rest of the graph.
    """
    judged_on, degree = judged_on or vectors, k + _SPARE_LINKS
    tables, evaluator = run_concurrently(
        vectors.rows.sparkSession,
        lambda: HashTables.of(vectors.rows, metric, max(bucket_rows, degree)),
        lambda: RecallEvaluator(judged_on, vectors.rows, metric, k),
    )
    pair_counter, n_probes = vectors.rows.sparkSession.sparkContext.accumulator(0), 1

    def merge_edges(
        candidates: DataFrame, edges: DataFrame | None = None
    ) -> tuple[DataFrame, float, int]:
        """Merge candidate and existing edges, returning the top edges, their recall and the number of new edges."""
        candidates = candidates.withColumn("is_new", F.lit(True))
        observation = Observation()
        all_edges = (
            candidates
            if edges is None
            else candidates.unionByName(edges.withColumn("is_new", F.lit(False)))
        )
        top_edges, measured_recall = evaluator.checkpoint(
            top_k_distinct_hits(all_edges, degree).observe(
                observation, F.count_if("is_new").alias("n")
            )
        )
        _log.info(
            "%d new links bring the recall to %.3f with %d probes",
            observation.get["n"],
            measured_recall,
            n_probes,
        )
        return top_edges, measured_recall, observation.get["n"]

    def run_iteration(
        edges: DataFrame, query_ids: Sized | None = None
    ) -> tuple[DataFrame, float, int]:
        return merge_edges(
            _refine_edges(edges, tables, degree, pair_counter, query_ids),
            _filter_edges_by_source(query_ids, edges),
        )

    with scratch() as keep:
        eval_ids = materialize(judged_on.rows.select("id")) if only_judged else None
        edges, _, _ = merge_edges(tables.hits(k, range(n_probes)))
        while True:
            refined_edges, measured_recall, n_new = run_iteration(edges, eval_ids)
            if measured_recall >= recall or n_probes == tables.buckets:
                return ApproximateSearchResult.of(
                    keep(refined_edges),
                    k,
                    measured_recall,
                    tables.pairs(tables.count, n_probes) + pair_counter.value,
                )
            if eval_ids:
                release_checkpoint(refined_edges)
                refined_edges, _, n_new = run_iteration(edges)
            release_checkpoint(edges)
            edges = refined_edges
            if n_new < _LEAST_CHANGE * degree * tables.count:
                next_probes = range(
                    n_probes, n_probes := min(2 * n_probes, tables.buckets)
                )
                edges, _, _ = merge_edges(tables.hits(k, next_probes), refined_edges)
                release_checkpoint(refined_edges)
