"""A vector table partitioned by cell on disk, so that searches with few queries can prune partitions."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.kernels.cells import COST_MARGIN, ProjectedVectors, CellSummaries
from tastemill.kernels.nearest import HIT_SCHEMA, best_hits
from tastemill.kernels.sparse import to_lists, to_matrix
from tastemill.operators.cells import SEARCH_COLUMNS, Cells, with_outline
from tastemill.operators.joins import materialize
from tastemill.operators.ordering import SCORE_DECIMALS, top_per_group
from tastemill.operators.vectors import VECTOR_COLUMNS, VECTOR_SCHEMA
from tastemill.sources.tables import literal_table

_SCHEMA = f"{VECTOR_SCHEMA}, title string"
_SUMMARY_SCHEMA = (
    "cell int, n_tags int, low array<double>, high array<double>, ceilings binary"
)


@dataclass(frozen=True)
class CellStore:
    """Vectors and titles stored under `folder/vectors/cell=<n>`, with `summaries` of the non-empty `cells`."""

    spark: SparkSession
    folder: str
    cells: np.ndarray
    summaries: CellSummaries | None

    @staticmethod
    def write(vectors: DataFrame, folder: str) -> DataFrame:
        """Write a vector table to a new folder and return the `id`, `title` and `cell` of every row."""
        spark = vectors.sparkSession
        items = materialize(vectors.select(*VECTOR_COLUMNS, "title"))
        assigned = items.rows.withColumn("cell", F.lit(0))
        summaries = literal_table(spark, _SUMMARY_SCHEMA)
        if items.count:
            cells = Cells(with_outline(items.rows), items.count)
            assigned, (n_tags, low, high, max_weights) = (
                cells.items.select(assigned.columns),
                cells.summaries,
            )
            fields = (
                range(len(low)),
                [n_tags] * len(low),
                to_lists(low),
                to_lists(high),
                list(map(bytes, max_weights)),
            )
            summaries = spark.createDataFrame(
                pa.table(dict(zip(summaries.columns, fields))), _SUMMARY_SCHEMA
            )
        assigned.hint("rebalance", "cell").write.parquet(
            f"{folder}/vectors", partitionBy="cell"
        )
        summaries.join(
            assigned.select("cell").distinct(), "cell", "left_semi"
        ).write.parquet(f"{folder}/summaries")
        return assigned.select("id", "title", "cell")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a store, loading only the cell summaries, which are bounded in size."""
        summary_table = (
            spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(f"{folder}/summaries")
            .toArrow()
            .sort_by("cell")
        )
        if not len(summary_table):
            return cls(spark, folder, np.empty(0, int), None)
        max_weights = np.array(
            [
                np.frombuffer(row, np.uint8)
                for row in summary_table["ceilings"].to_pylist()
            ]
        )
        bounds = to_matrix(summary_table["low"]), to_matrix(summary_table["high"])
        summaries = CellSummaries(
            summary_table["n_tags"][0].as_py(), *bounds, max_weights
        )
        return cls(spark, folder, summary_table["cell"].to_numpy(), summaries)

    def read(self, cells: Iterable[int] | None = None) -> DataFrame:
        """Read the vectors and titles of the given cells (all by default) without listing other partitions."""
        paths = (
            f"{self.folder}/vectors/cell={cell}"
            for cell in sorted(set(self.cells if cells is None else cells))
        )
        return self.spark.read.schema(_SCHEMA).parquet(*paths)

    def _hits(
        self, queries: pa.Table, cells: Iterable[int], metric: str, k: int
    ) -> DataFrame:
        items = with_outline(self.read(cells)).select("id", "columns", "values")
        kernel = partial(
            best_hits, queries, metrics=[metric], k=k + 1, decimals=SCORE_DECIMALS
        )
        hits = items.mapInArrow(lambda batches: kernel(batches), HIT_SCHEMA)
        return top_per_group(
            hits.filter(F.col("id") != F.col("query_id")),
            ["query_id"],
            ["cost", "id"],
            k,
        )

    def nearest(
        self, cell_by_seed: Mapping[int, int], metric: str, k: int
    ) -> DataFrame:
        """Return the exact `k` nearest neighbours of a few stored ids, excluding self-matches.

        The seeds' own cells are searched first, and the cost of each seed's kth hit is used to prune the other
        cells. The result has the columns `query_id`, `rank`, `id`, `title` and `score`.
        """
        if not cell_by_seed:
            return literal_table(
                self.spark,
                "query_id bigint, rank int, id bigint, title string, score double",
            )
        candidate_cells = set(cell_by_seed.values())
        seeds = (
            with_outline(
                self.read(candidate_cells).filter(F.col("id").isin(*cell_by_seed))
            )
            .select(*SEARCH_COLUMNS)
            .toArrow()
        )
        kth_hits = self._hits(seeds, candidate_cells, metric, k).filter(
            F.col("rank") == k
        )
        max_costs = dict(kth_hits.select("query_id", "cost").collect())
        queries = ProjectedVectors(seeds.combine_chunks().to_batches()[0])
        cell_indices = np.arange(len(self.cells))
        for row, seed_id in enumerate(seeds["id"].to_pylist()):
            lower_bounds = self.summaries.least_costs(
                queries, np.full_like(cell_indices, row), cell_indices, metric
            )
            candidate_cells.update(
                self.cells[
                    lower_bounds <= max_costs.get(seed_id, np.inf) + COST_MARGIN
                ].tolist()
            )
        top_hits = self._hits(seeds, candidate_cells, metric, k)
        hits_with_titles = self.read(candidate_cells).join(
            materialize(top_hits).for_join(), "id"
        )
        return hits_with_titles.select("query_id", "rank", "id", "title", "score")
