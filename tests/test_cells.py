import logging

import numpy as np
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tastemill.kernels.cells import ProjectedVectors
from tastemill.kernels.nearest import COSINE, EUCLIDEAN
from tastemill.operators import title_index
from tastemill.operators.blockwise import TILE_SETTING
from tastemill.operators.cell_store import CellStore
from tastemill.operators.cells import Cells, with_outline
from tastemill.operators.neighbours import nearest
from tastemill.operators.title_index import METHODS, TitleIndex
from tastemill.plans.inputs import stop_words
from tastemill.session import clone_session
from tastemill.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows
from tests.vectors import Vectors


@pytest.mark.parametrize(
    "vectors", [Vectors.hybrid(400), Vectors.topical(6, 400)], ids=["hybrid", "topical"]
)
def test_cell_summary_gives_lower_bound_on_cost(spark, vectors):
    cells = Cells(with_outline(vectors.table(spark).rows), 400)
    (batch,) = cells.items.toArrow().sort_by("id").combine_chunks().to_batches()
    query_ids, item_ids = np.divmod(np.arange(400**2), 400)
    costs = {
        COSINE: -vectors.scores(range(400), COSINE),
        EUCLIDEAN: vectors.scores(range(400), EUCLIDEAN) ** 2,
    }
    for metric, cost in costs.items():
        bounds = cells.summaries.least_costs(
            ProjectedVectors(batch),
            query_ids,
            batch["cell"].to_numpy()[item_ids],
            metric,
        )
        assert (bounds <= cost.ravel() + 1e-9).all()


def test_bag_of_words_search_prunes_unrelated_cells_and_stays_exact(spark, caplog):
    session = clone_session(spark, {TILE_SETTING: 500})
    scored_fractions = []
    for num_topics, size in (6, 900), (60, 9000):
        # Duplicate the first rows to create ties, and include one zero vector.
        vectors = Vectors.topical(num_topics, size).take(
            [n % 3 if n < 45 else n for n in range(size)]
        )
        vectors.texts[50] = 0
        table = vectors.table(session)
        caplog.clear()
        with caplog.at_level(logging.INFO, "tastemill.operators.blockwise"):
            hits_df = nearest(table, table.rows).filter("query_id < 200").drop("metric")
        assert_same_rows(hits_df, vectors.best(range(200), COSINE, 10))
        scored_fractions.append(
            sum(record.args[0] for record in caplog.records) / size**2
        )
    assert scored_fractions[1] < scored_fractions[0] / 2 and scored_fractions[1] < 0.15


@pytest.mark.parametrize(
    ("vectors", "metric"),
    [(Vectors.hybrid(12_000), EUCLIDEAN), (Vectors.topical(30, 6000), COSINE)],
    ids=["knn", "bow"],
)
def test_single_query_prunes_most_store_partitions(
    spark, tmp_path, monkeypatch, vectors, metric
):
    assignments_df = CellStore.write(
        vectors.table(spark).rows.withColumn("title", F.lit("Pie")), str(tmp_path)
    )
    store = CellStore.open(spark, str(tmp_path))
    paths_read = set()
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda self, *paths: paths_read.update(paths) or read_parquet(self, *paths),
    )
    path_counts = []
    for query_id, _, cell in assignments_df.filter("id < 3").collect():
        paths_read.clear()
        assert_same_rows(
            store.nearest({query_id: cell}, metric, 10).drop("title"),
            vectors.best([query_id], metric, 10),
        )
        path_counts.append(len(paths_read))
    assert np.mean(path_counts) < len(list(tmp_path.glob("vectors/cell=*"))) / 2


def test_bulk_and_small_batch_title_queries_return_same_results(
    spark, table_sets, tmp_path, monkeypatch
):
    data_dir = table_sets("awkward").folder
    TitleIndex.build(
        read_table(spark, data_dir, "recipes"),
        stop_words(spark, data_dir),
        str(tmp_path),
    )
    index = TitleIndex.load(spark, str(tmp_path))
    queries_df = read_table(spark, data_dir, "test_users").select(
        F.col("liked_title").alias("query_title")
    )
    small_batch_results = {
        method: collect_rows(index.answer(queries_df, method))
        for method in METHODS[::2]
    }
    monkeypatch.setattr(title_index, "FEW_TITLES", 0)
    for method, expected in small_batch_results.items():
        assert_same_rows(index.answer(queries_df, method), expected, tolerance=0)
