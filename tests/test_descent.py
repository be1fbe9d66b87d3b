from pyspark.sql import functions as F

from tastemill.kernels.nearest import COSINE
from tastemill.operators import neighbour_graph
from tastemill.operators.hash_tables import HashTables, top_k_distinct_hits
from tastemill.operators.joins import measure_size
from tastemill.sources.storage import checkpoint
from tests.support import assert_same_rows
from tests.vectors import Vectors


def test_edges_are_deduplicated_across_blocks_within_region(spark, monkeypatch):
    hash_tables = HashTables.of(
        Vectors.hybrid(600).table(spark).rows, COSINE, bucket_rows=12
    )
    edges = checkpoint(
        top_k_distinct_hits(hash_tables.hits(3, range(1)), 12).withColumn(
            "is_new", F.lit(True)
        )
    )

    def refine_edges(hubs_per_block):
        monkeypatch.setattr(neighbour_graph, "_HUBS_PER_BLOCK", hubs_per_block)
        return checkpoint(
            neighbour_graph._refine_edges(
                edges, hash_tables, 12, spark.sparkContext.accumulator(0)
            )
        )

    small_block_edges = refine_edges(5)
    max_occurrences = (
        small_block_edges.groupBy("query_id", "id")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_occurrences <= spark.sparkContext.defaultParallelism
    assert_same_rows(
        top_k_distinct_hits(small_block_edges, 12),
        top_k_distinct_hits(refine_edges(600), 12),
        tolerance=0,
    )


def test_query_subset_matches_full_graph_with_fewer_comparisons(spark):
    table = Vectors.hybrid(1000).table(spark)
    subset = measure_size(table.rows.filter("id < 20"))
    full_graph, partial_graph = (
        neighbour_graph.build_neighbour_graph(
            table, recall=1.0, judged_on=subset, bucket_rows=20, only_judged=subset_only
        )
        for subset_only in (False, True)
    )
    assert_same_rows(
        partial_graph.lists, full_graph.lists.filter("query_id < 20"), tolerance=0
    )
    assert (
        partial_graph.recall == full_graph.recall
        and partial_graph.pairs < full_graph.pairs
    )
