"""Nearest-neighbour search for any number of queries, by cosine similarity or Euclidean distance.

Pairs are scored as matrix products inside tasks, and only the top hits per query are emitted as rows. Small
query sets are answered in one scan of the items. For large ones, the items are partitioned into cells, and a
query probes only the cells that could improve on the hits from its own cell. Both strategies are exact.
A `recall` below 1 always uses the cell search and probes fewer cells. That suits external queries; for
neighbours of the items themselves, `build_neighbour_graph` scales better.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_fraction
from tastemill.kernels.cells import COST_MARGIN, ProjectedVectors
from tastemill.kernels.nearest import COSINE, HIT_SCHEMA, best_hits
from tastemill.kernels.visits import visit_cells, visit_own_cells
from tastemill.operators.blockwise import (
    SearchKernel,
    can_broadcast_queries,
    pack_vectors,
    search_by_cell,
    search_by_packs,
    search_by_scan,
)
from tastemill.operators.cells import SEARCH_COLUMNS, Cells, with_outline
from tastemill.operators.joins import Sized, lookup_join, materialize
from tastemill.operators.ordering import SCORE_DECIMALS, top_per_group
from tastemill.operators.vectors import VECTOR_COLUMNS, as_sparse, squared_length
from tastemill.session import run_concurrently
from tastemill.sources.storage import checkpoint, scratch
from tastemill.sources.tables import literal_table

_VECTOR = ("id", "columns", "values")
# One row per metric and query, with hits sorted best first.
_LIST_SCHEMA = "metric string, query_id bigint, id array<bigint>, score array<double>"
_CALIBRATION_QUERIES = 600
# Sentinel for a query that has not been assigned to a cell.
_NO_CELL = -1

# Unit text vectors with no shared terms have squared distance 2, so the slack never needs to exceed it.
_MAX_SLACK = 2.0


def _kernel(metrics: Sequence[str], k: int) -> SearchKernel:
    return partial(best_hits, metrics=tuple(metrics), k=k, decimals=SCORE_DECIMALS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["metric", "query_id"], ["cost", "id"], k)


def _sample(df: DataFrame, fraction: float, salt: str) -> DataFrame:
    return df.filter(random_fraction(DEFAULT_SEED, salt, "id") < fraction)


def _fingerprint() -> Column:
    """Return a 128-bit hash of a vector's content."""
    columns = ("terms", "weights", "tags", "numerics")
    return F.array(F.xxhash64(*columns), F.xxhash64(F.lit("again"), *columns)).alias(
        "fingerprint"
    )


def _crowds(vectors: DataFrame, max_copies: int) -> Sized:
    """Find fingerprints with more than `max_copies` rows, with their `first_id` and lowest excess id (`surplus_id`)."""
    lowest_ids = top_per_group(
        vectors.select("id", _fingerprint()), ["fingerprint"], ["id"], max_copies + 1
    )
    surplus_id = F.max(F.when(F.col("rank") > max_copies, F.col("id"))).alias(
        "surplus_id"
    )
    return materialize(
        lowest_ids.groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"), surplus_id)
        .dropna()
    )


def _deduplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` lowest ids per distinct vector, in sparse form with the `outline` used by `kernels.cells`.

    Only fingerprints are shuffled, unless the duplicate groups over the limit are too many to broadcast.
    """
    duplicate_groups = _crowds(vectors, max_copies)
    joined = lookup_join(
        vectors.select(*VECTOR_COLUMNS, _fingerprint()),
        duplicate_groups,
        ["fingerprint"],
        "left",
    )
    deduped = with_outline(
        joined.filter("surplus_id IS NULL OR id < surplus_id OR id = first_id")
    ).select(*SEARCH_COLUMNS)
    return deduped if duplicate_groups.is_small else checkpoint(deduped)


def _find_duplicate_vectors(vectors: DataFrame) -> Sized:
    """Map the `id` of each duplicate to `first_id`, the lowest id with the same vector."""
    duplicates = lookup_join(
        vectors.select("id", _fingerprint()), _crowds(vectors, 1), ["fingerprint"]
    )
    return materialize(duplicates.filter("id > first_id").select("id", "first_id"))


def _pack_items(cells: Cells) -> DataFrame:
    """Pack the cells' items and distribute them across cores. Every pass and metric reuses this single shuffle."""
    return pack_vectors(
        cells.items.select(*_VECTOR, "cell"),
        cells.items.sparkSession.sparkContext.defaultParallelism,
    )


class _CellSearch:
    """Top-`k` search under one metric over `cells`, whose items are stored in `packed_items`."""

    def __init__(self, cells: Cells, packed_items: DataFrame, metric: str, k: int):
        self._cells = cells
        self._packs = packed_items
        self._metric = metric
        self._k = k
        self._kernel = _kernel([metric], k)
        n_tags = cells.summaries.n_tags
        text_norm_sq = F.pow(F.col("outline")[2 * n_tags], 2)
        norm_sq = squared_length(F.slice("outline", n_tags + 1, F.size("outline")))
        self._text_share = (
            F.zeroifnull(F.try_divide(text_norm_sq, norm_sq))
            if metric == COSINE
            else text_norm_sq
        )

    def _visit(
        self, queries: DataFrame, probe_fn: Callable, same_cells: bool = False
    ) -> DataFrame:
        kernel = partial(
            probe_fn, metric=self._metric, k=self._k, decimals=SCORE_DECIMALS
        )
        with scratch() as keep:
            return keep(
                search_by_packs(
                    pack_vectors(queries), self._packs, kernel, HIT_SCHEMA, same_cells
                )
            )

    def _at_home(self, queries: DataFrame) -> DataFrame:
        query_vectors = queries.select(
            *_VECTOR, "cell", *{"excluded"}.intersection(queries.columns)
        )
        return self._visit(query_vectors, visit_own_cells, same_cells=True)

    def _further(self, queries: DataFrame) -> DataFrame:
        """Return the top hits within each query's `worst_cost` from cells other than its own."""
        probe_fn = partial(
            visit_cells, tree=self._cells.tree, summaries=self._cells.summaries
        )
        return self._visit(queries.drop("n_tags"), probe_fn)

    def _true_cells(self, queries: DataFrame) -> Sized:
        """Return the `true_cell` of each brute-force neighbour for a random sample of the queries (`id`)."""
        sample = materialize(
            _sample(
                queries, _CALIBRATION_QUERIES / queries.count(), "calibration"
            ).select(*_VECTOR)
        )
        items = self._cells.items.select(*_VECTOR)
        if can_broadcast_queries(sample):
            hits = search_by_scan(sample, items, self._kernel, HIT_SCHEMA)
        else:
            single_cell_dfs = (
                df.withColumn("cell", F.lit(0)) for df in (sample.rows, items)
            )
            hits = search_by_cell(*single_cell_dfs, self._kernel, HIT_SCHEMA)
        true_neighbours = _best(hits, self._k).filter(F.col("id") != F.col("query_id"))
        neighbour_cells = self._cells.items.join(F.broadcast(true_neighbours), "id")
        return materialize(
            neighbour_cells.selectExpr("query_id AS id", "cell AS true_cell")
        )

    def _affordable_slack(
        self, queries: DataFrame, true_cells: Sized, recall: float
    ) -> float:
        """Estimate how far pruning thresholds can be lowered, per unit of text weight, while still meeting `recall`.

        The exact bound is loose: it assumes a cell contains text identical to the query's, which is rarely true.
        """
        columns = [
            "cell",
            "true_cell",
            "limit",
            self._text_share.alias("text"),
            *SEARCH_COLUMNS,
        ]
        pairs = queries.join(true_cells.for_join(), "id").select(columns).toArrow()
        if not len(pairs):
            return 0.0
        query_cells, cells, limits, text_share = (
            column.to_numpy() for column in pairs.columns[:4]
        )
        query_vectors = ProjectedVectors(pairs.combine_chunks().to_batches()[0])
        margins = limits - self._cells.summaries.least_costs(
            query_vectors, np.arange(len(pairs)), cells, self._metric
        )
        slack = np.divide(
            margins,
            text_share,
            out=np.full(len(pairs), _MAX_SLACK),
            where=(text_share > 0) & (cells != query_cells),
        )
        return float(
            np.clip(
                np.quantile(slack, 1 - recall, method="lower") - COST_MARGIN,
                0,
                _MAX_SLACK,
            )
        )

    def within(self, queries: DataFrame) -> DataFrame:
        """Return the top hits from all cells that can meet each query's `worst_cost`. Queries need an `outline`."""
        return _best(
            self._further(queries.withColumn("cell", F.lit(_NO_CELL))), self._k
        )

    def run(self, queries: DataFrame, recall: float) -> DataFrame:
        """Return the top hits per query, probing its assigned cell first and then all other candidate cells."""
        own_cell_hits, true_cells = run_concurrently(
            queries.sparkSession,
            lambda: self._at_home(queries),
            lambda: self._true_cells(queries) if recall < 1 else None,
        )
        kth_hits = _best(own_cell_hits, self._k).filter(F.col("rank") == self._k)
        worst_costs = materialize(
            kth_hits.selectExpr("query_id AS id", "cost AS worst_cost")
        )
        bounded_queries = queries.join(worst_costs.for_join(), "id", "left").fillna(
            {"worst_cost": math.inf}
        )
        if true_cells:
            bounded_queries = bounded_queries.withColumn(
                "limit", F.col("worst_cost") + COST_MARGIN
            )
            slack = self._affordable_slack(bounded_queries, true_cells, recall)
            bounded_queries = bounded_queries.withColumn(
                "limit", F.col("limit") - slack * self._text_share
            )
        return _best(own_cell_hits.unionByName(self._further(bounded_queries)), self._k)


def _search_cells(
    queries: DataFrame, items: DataFrame, metrics: Sequence[str], k: int, recall: float
) -> DataFrame:
    """Return each query's neighbour list, searching each distinct vector once and reusing the result for duplicates.

    Only the `k` lowest ids among identical items are searched: ties go to the lower id, so no other can be a hit.
    """
    spark = items.sparkSession
    with scratch() as keep:
        candidates, duplicates = run_concurrently(
            spark,
            lambda: _deduplicate_vectors(items, k),
            lambda: _find_duplicate_vectors(queries),
        )
        n_items = candidates.count()
        if not n_items:
            return literal_table(spark, _LIST_SCHEMA)
        cells = Cells(candidates, n_items)

        def deduplicate_queries() -> DataFrame:
            if queries is items and duplicates.is_small:
                return cells.items.join(duplicates.for_join(), "id", "left_anti")
            return cells.place(
                with_outline(
                    queries.join(duplicates.for_join(), "id", "left_anti")
                ).select(*SEARCH_COLUMNS)
            )

        unique_queries, packed_items = run_concurrently(
            spark, deduplicate_queries, lambda: _pack_items(cells)
        )
        searches = (
            partial(
                _CellSearch(cells, packed_items, metric, k).run, unique_queries, recall
            )
            for metric in metrics
        )
        hits = reduce(DataFrame.unionByName, run_concurrently(spark, *searches))
        sorted_hits = F.sort_array(
            F.collect_list(F.struct("cost", "id", "score"))
        ).alias("hits")
        lists = (
            hits.groupBy("metric", "query_id")
            .agg(sorted_hits)
            .select("metric", "query_id", "hits.id", "hits.score")
        )
        lists = keep(checkpoint(lists))
        if duplicates.count:
            shared_lists = lists.withColumnRenamed("query_id", "first_id")
            first_ids = duplicates.narrowed(
                duplicates.rows.select("first_id").distinct()
            )
            shared_lists = shared_lists.join(
                first_ids.for_join(), "first_id", "left_semi"
            )
            duplicate_lists = lookup_join(
                duplicates.rows.withColumnRenamed("id", "query_id"),
                shared_lists,
                ["first_id"],
            )
            lists = lists.union(keep(checkpoint(duplicate_lists.select(lists.columns))))
        return lists


def _rank_excluding_self(lists: DataFrame, k: int) -> DataFrame:
    """Explode each neighbour list into its top `k` ranked rows, excluding self-matches."""
    neighbours = F.filter(
        F.arrays_zip("id", "score"), lambda hit: hit["id"] != F.col("query_id")
    )
    exploded = lists.select(
        "metric",
        "query_id",
        F.posexplode(F.slice(neighbours, 1, k)).alias("place", "hit"),
    )
    return exploded.select(
        "metric", "query_id", (F.col("place") + 1).alias("rank"), "hit.id", "hit.score"
    )


def nearest(
    queries: DataFrame | Sized,
    items: DataFrame,
    k: int = 10,
    metrics: Sequence[str] = (COSINE,),
    recall: float = 1.0,
) -> DataFrame:
    """Return the `k` nearest items per query and metric, as `metric`, `query_id`, `rank`, `id` and `score`.

    Both inputs must be vector tables from the same fitted model. An item with the query's id is excluded, but other
    identical vectors are not. Ties after rounding go to the lower id. The zero vector has similarity 0 to everything.
    With `recall` below 1, roughly that fraction of the true neighbours is found; scores are always exact.
    If a query has a `worst_cost`, hits above that threshold may be omitted from the end of its list.
    """
    queries = queries if isinstance(queries, Sized) else materialize(queries)
    if recall != 1 or not can_broadcast_queries(queries):
        return _rank_excluding_self(
            _search_cells(queries.rows, items, metrics, k + 1, recall), k
        )
    broadcast_queries = queries.narrowed(
        as_sparse(queries.rows).select(
            *_VECTOR, *{"worst_cost"} & {*queries.rows.columns}
        )
    )
    hits = search_by_scan(
        broadcast_queries,
        as_sparse(items).select(*_VECTOR),
        _kernel(metrics, k + 1),
        HIT_SCHEMA,
    )
    neighbours = hits.filter(F.col("id") != F.col("query_id"))
    return _best(neighbours, k).select("metric", "query_id", "rank", "id", "score")


def nearest_for_external_queries(
    queries: Sized, items: DataFrame, k: int, metric: str
) -> DataFrame:
    """Return the exact top `k` hits for queries outside `items`, each with an `outline` and optional `excluded` ids."""
    if can_broadcast_queries(queries):
        return _best(
            search_by_scan(
                queries,
                as_sparse(items).select(*_VECTOR),
                _kernel([metric], k),
                HIT_SCHEMA,
            ),
            k,
        )
    max_excluded = (
        queries.rows.agg(F.max(F.size("excluded"))).first()[0]
        if "excluded" in queries.rows.columns
        else 0
    )
    with scratch() as keep:
        candidates = _deduplicate_vectors(items, k + max_excluded)
        n_items = candidates.count()
        if not n_items:
            return _best(literal_table(items.sparkSession, HIT_SCHEMA), k)
        cells = Cells(candidates, n_items)
        search = _CellSearch(cells, _pack_items(cells), metric, k)
        return keep(checkpoint(search.run(cells.place(queries.rows), recall=1.0)))


def nearest_within_threshold(
    queries: DataFrame, items: Sized, k: int, metric: str = COSINE
) -> DataFrame:
    """Return the top `k` items whose rounded cost is at most the query's `worst_cost`, for any number of queries.

    A small item table is broadcast. Otherwise each query probes only the cells that can meet its threshold.
    """
    if not can_broadcast_queries(items):
        with scratch() as keep:
            candidates = _deduplicate_vectors(items.rows, k)
            cells = Cells(candidates, candidates.count())
            search = _CellSearch(cells, _pack_items(cells), metric, k)
            return keep(
                checkpoint(
                    search.within(
                        with_outline(queries).select(*SEARCH_COLUMNS, "worst_cost")
                    )
                )
            )
    kernel = _kernel([metric], k)

    def search_query_batches(
        item_table: pa.Table, query_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in query_batches:
            yield from kernel(
                pa.Table.from_batches([batch]), item_table.combine_chunks().to_batches()
            )

    broadcast_items = items.narrowed(as_sparse(items.rows).select(*_VECTOR))
    return search_by_scan(
        broadcast_items,
        as_sparse(queries).select(*_VECTOR, "worst_cost"),
        search_query_batches,
        HIT_SCHEMA,
    )
