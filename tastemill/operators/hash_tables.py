"""Approximate nearest neighbour search within a vector table using multi-probe locality-sensitive hashing (LSH).

Each hash table sorts the vectors by a coarse-to-fine hash key and splits them into equal-sized buckets. Dense
regions, even of identical vectors, span as many buckets as needed, while sparse regions share a bucket with
nearby vectors (Bawa et al., 2005). A query probes its own bucket and then the adjacent ones, nearer side first.
The cost per query is tables x probes x bucket size, independent of the number of vectors. Adjacent
buckets are searched together to avoid replicating a vector for each probe.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.kernels.hashing import vector_keys
from tastemill.kernels.nearest import HIT_SCHEMA
from tastemill.kernels.sparse import blocks
from tastemill.kernels.visits import QuerySearchState
from tastemill.operators.joins import Sized
from tastemill.operators.ordering import SCORE_DECIMALS, with_row_index, top_per_group
from tastemill.operators.recall import RecallEvaluator
from tastemill.operators.vectors import VECTOR_COLUMNS, as_sparse
from tastemill.session import compute_task_count
from tastemill.sources.storage import checkpoint

TABLES = 6
BUCKET_ROWS = 256

_BLOCK_ROWS = 4096
# Size limits for a range of adjacent buckets (a "stretch") that one task searches together.
_SHORTEST_STRETCH, _LONGEST_STRETCH = 8, 128
_RANGES_PER_TABLE = 4
_VISITS_PER_TASK = 200_000


@dataclass(frozen=True)
class ApproximateSearchResult:
    """Neighbour `lists` (`query_id`, `rank`, `id`, exact `score`), measured `recall` and number of `pairs` scored."""

    lists: DataFrame
    recall: float
    pairs: int

    @classmethod
    def of(cls, hits: DataFrame, k: int, recall: float, n_pairs: int) -> Self:
        ranked = top_per_group(hits, ["query_id"], ["cost", "id"], k)
        return cls(ranked.select("query_id", "rank", "id", "score"), recall, n_pairs)


def top_k_distinct_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct hits per query, merging duplicates by taking the minimum of each column."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy("cost", "id"))
    min_values = (
        F.min(name).alias(name)
        for name in hits.columns
        if name not in ("query_id", "id")
    )
    return (
        hits.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("query_id", "id")
        .agg(*min_values)
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _probed_bucket_array(
    place: np.ndarray, probe: np.ndarray | int, bucket_rows: int, buckets: int
) -> np.ndarray:
    """NumPy equivalent of `HashTables._probed_bucket`."""
    home_bucket = np.minimum(place // bucket_rows, buckets - 1)
    is_forward = (2 * (place - home_bucket * bucket_rows) >= bucket_rows) == (
        probe % 2 == 1
    )
    return (home_bucket + np.where(is_forward, 1, -1) * ((probe + 1) // 2)) % buckets


@dataclass(frozen=True)
class HashTables:
    """An LSH index of `count` vectors. In `rows`, `places` holds each vector's zero-based, gapless index per table."""

    rows: DataFrame
    count: int
    metric: str
    bucket_rows: int

    @classmethod
    def of(
        cls, vectors: DataFrame, metric: str, bucket_rows: int = BUCKET_ROWS
    ) -> Self:
        """Build the index, sorting only ids and hash keys. `vectors` is read twice, so it should be cheap to scan."""

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, _BLOCK_ROWS):
                for table in range(TABLES):
                    yield pa.record_batch(
                        {"key": vector_keys(batch, metric, table), "id": batch["id"]}
                    )

        vectors = vectors.select(*VECTOR_COLUMNS)
        ordered = with_row_index(
            vectors.mapInArrow(hash_batches, "key binary, id bigint")
            .orderBy("key", "id")
            .drop("key")
        )
        count = ordered.count // TABLES
        positions = F.transform(
            F.sort_array(F.collect_list("row_no")),
            lambda row_no: row_no % max(count, 1),
        )
        indexed = vectors.join(
            ordered.rows.groupBy("id").agg(positions.alias("places")).hint("merge"),
            "id",
        )
        return cls(checkpoint(indexed), count, metric, bucket_rows)

    @property
    def buckets(self) -> int:
        """The number of buckets per table. Any remaining rows go into the last bucket."""
        return max(self.count // self.bucket_rows, 1)

    def pairs(self, n_queries: int, n_probes: int) -> int:
        """Return the number of pairs scored for `n_queries` queries with `n_probes` probes per table."""
        return n_queries * TABLES * n_probes * self.count // self.buckets

    def _probed_bucket(self, probe_index: int) -> Column:
        """Return the bucket that the given probe searches for a vector at `place`. Bucket indices wrap around."""
        place, probe = F.col("place"), F.lit(probe_index)
        home_bucket = F.least(
            _integer_divide(place, self.bucket_rows), F.lit(self.buckets - 1)
        )
        is_forward = (
            2 * (place - home_bucket * self.bucket_rows) >= self.bucket_rows
        ) == (probe % 2 == 1)
        return F.pmod(
            home_bucket
            + F.when(is_forward, 1).otherwise(-1) * _integer_divide(probe + 1, 2),
            F.lit(self.buckets),
        )

    def hits(self, k: int, probes: range, query_ids: Sized | None = None) -> DataFrame:
        """Find the top `k` hits per probed bucket range, excluding self-matches.

        `query_ids` must be distinct. If it is omitted, every vector is a query.
        """
        if k >= self.bucket_rows:
            raise ValueError(
                f"Buckets of {self.bucket_rows} rows cannot give {k} neighbours"
            )
        vectors, metric = (
            as_sparse(self.rows).withColumn("asks", F.lit(True)),
            self.metric,
        )
        if query_ids:
            query_flags = query_ids.narrowed(
                query_ids.rows.select("id", F.lit(True).alias("asks"))
            )
            vectors = (
                vectors.drop("asks")
                .join(query_flags.for_join(), "id", "left")
                .fillna({"asks": False})
            )
        range_size = min(
            max(self.buckets // _RANGES_PER_TABLE, _SHORTEST_STRETCH), _LONGEST_STRETCH
        )
        n_ranges = max(self.buckets // range_size, 1)
        get_bucket = partial(
            _probed_bucket_array, bucket_rows=self.bucket_rows, buckets=self.buckets
        )

        def get_range_id(probe: int) -> Column:
            return F.least(
                _integer_divide(self._probed_bucket(probe), range_size),
                F.lit(n_ranges - 1),
            )

        def run_probes(probe_indices: Sequence[int]) -> DataFrame:
            def search_range(group: pa.Table) -> pa.Table:
                (batch,) = group.sort_by("id").combine_chunks().to_batches()
                queries = batch.filter(batch["is_query"])
                items = batch.filter(batch["is_item"])
                state = QuerySearchState(queries, metric, k + 1, SCORE_DECIMALS)
                positions = queries["place"].to_numpy()
                # Queries that share their first two buckets follow the same probe path.
                path_keys = get_bucket(positions, 0) << 32 | get_bucket(positions, 1)
                _, first_indices, path_ids = np.unique(
                    path_keys, return_index=True, return_inverse=True
                )
                paths = get_bucket(
                    positions[first_indices, None], np.array(probe_indices)
                )
                item_buckets = get_bucket(items["place"].to_numpy(), 0)
                for bucket in np.intersect1d(item_buckets, paths):
                    state.visit(
                        np.flatnonzero((paths == bucket).any(axis=1)[path_ids]),
                        items.filter(item_buckets == bucket),
                    )
                return (
                    pa.Table.from_batches(hit_batches)
                    if (hit_batches := state.hits())
                    else pa.table({})
                )

            # Probes span at most `range_size` buckets in each direction, so the endpoints identify all probed ranges.
            probed_ranges = F.array(
                *map(get_range_id, sorted({*probe_indices[:2], *probe_indices[-2:]}))
            )
            is_query = F.col("asks") & F.array_contains(probed_ranges, F.col("stretch"))
            n_tasks = compute_task_count(
                vectors.sparkSession,
                self.count * TABLES * len(probe_indices),
                _VISITS_PER_TASK,
            )
            return (
                vectors.select(
                    "id",
                    "columns",
                    "values",
                    "asks",
                    F.posexplode("places").alias("table", "place"),
                )
                .withColumn(
                    "stretch",
                    F.explode(F.array_union(probed_ranges, F.array(get_range_id(0)))),
                )
                .withColumns(
                    {
                        "is_query": is_query,
                        "is_item": F.col("stretch") == get_range_id(0),
                    }
                )
                .filter("is_query OR is_item")
                .withColumn(
                    "group", (F.col("table") * n_ranges + F.col("stretch")).cast("int")
                )
                .repartitionById(min(n_tasks, TABLES * n_ranges), "group")
                .withColumn("worst_cost", F.lit(math.inf))
                .groupBy("group")
                .applyInArrow(search_range, HIT_SCHEMA)
            )

        all_hits = reduce(
            DataFrame.union, map(run_probes, batched(probes, 2 * range_size))
        )
        return all_hits.filter(F.col("id") != F.col("query_id")).drop("metric")

    def _least_probes(
        self, evaluator: RecallEvaluator, recall: float, n_probes: int
    ) -> int:
        """Double `n_probes` until the positions of the ground-truth neighbours show that `recall` is achievable."""
        if n_probes >= self.buckets or not evaluator.needed:
            return min(n_probes, self.buckets)
        id_literals = ", ".join(
            f"{vector_id}L" for vector_id in np.unique(evaluator.needed)
        )
        positions = dict(
            self.rows.filter(f"id IN ({id_literals})")
            .select("id", F.slice("places", 1, TABLES))
            .collect()
        )
        query_pos, item_pos = (
            np.array([positions[vector_id] for vector_id in ids])
            for ids in zip(*evaluator.needed)
        )
        get_bucket = partial(
            _probed_bucket_array, bucket_rows=self.bucket_rows, buckets=self.buckets
        )
        item_buckets = get_bucket(item_pos, 0)
        is_missed = np.ones(len(query_pos), bool)
        for probe in range(self.buckets):
            if probe == n_probes:
                if evaluator.best_possible(is_missed.sum()) >= recall:
                    break
                n_probes *= 2
            is_missed &= (get_bucket(query_pos, probe) != item_buckets).all(axis=1)
        return min(n_probes, self.buckets)

    def nearest(
        self,
        query_ids: Sized,
        k: int,
        evaluator: RecallEvaluator,
        recall: float,
        n_probes: int = 2,
    ) -> ApproximateSearchResult:
        """Find `k` approximate neighbours for the distinct `query_ids`, doubling `n_probes` until `recall` is met."""
        n_probes = self._least_probes(evaluator, recall, n_probes)
        hits = None
        new_hits = self.hits(k, range(n_probes), query_ids)
        while True:
            hits, measured_recall = evaluator.checkpoint(
                top_k_distinct_hits(
                    new_hits if hits is None else new_hits.unionByName(hits), k
                )
            )
            if measured_recall >= recall or n_probes == self.buckets:
                return ApproximateSearchResult.of(
                    hits, k, measured_recall, self.pairs(query_ids.count, n_probes)
                )
            next_probes = range(n_probes, min(2 * n_probes, self.buckets))
            new_hits = self.hits(k, next_probes, query_ids)
            n_probes = next_probes.stop
