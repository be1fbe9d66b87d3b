import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tastemill.llm import hamming_search, queries
from tastemill.llm.hamming_search import nearest_codes, sign_code
from tastemill.operators.blockwise import TILE_SETTING
from tastemill.session import clone_session
from tastemill.sources.tables import literal_table
from tests.llm.support import runs_on_corpus
from tests.support import assert_same_rows

CODES_SCHEMA = "id bigint, code array<bigint>"


def brute_force_neighbours(ids, vectors, query_ids, k):
    signs = np.array(vectors) > 0
    for query_id in query_ids:
        distances = (signs != signs[ids.index(query_id)]).sum(axis=1).tolist()
        for rank, (distance, neighbour_id) in enumerate(
            sorted(zip(distances, ids))[:k], start=1
        ):
            yield query_id, rank, neighbour_id, distance


def encode_vectors(spark, vectors, n_bits):
    vectors_df = literal_table(
        spark, "id bigint, vector array<double>", list(enumerate(vectors))
    )
    return vectors_df.select("id", sign_code(F.col("vector"), n_bits).alias("code"))


@runs_on_corpus(queries.nearest_embeddings)
def test_nearest_embeddings_match_brute_force(outcome, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_neighbours(
        table["vec_id"],
        table["embedding"],
        [n for n in table["vec_id"] if n % 100 == 0],
        10,
    )
    assert_same_rows(outcome.rows, list(expected))


def test_long_clustered_and_duplicate_codes_match_brute_force_with_small_tiles(
    spark, at_scale
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6, 70))[rng.integers(6, size=400)] + rng.normal(
        size=(400, 70)
    ) * rng.random((400, 1))
    vectors[::3] = vectors[0]
    codes = encode_vectors(spark, vectors.tolist(), 70)
    expected = brute_force_neighbours(list(range(400)), vectors, range(0, 400, 10), 7)
    assert_same_rows(
        nearest_codes(codes.filter("id % 10 = 0"), codes, 70, k=7), list(expected)
    )


def test_hot_pages_are_probed_in_batches_without_shuffling_index(
    spark, monkeypatch, capsys
):
    vectors = np.random.default_rng(1).normal(1, size=(300, 16))
    batches = []
    original_visits = hamming_search._visits
    monkeypatch.setattr(
        hamming_search,
        "_visits",
        lambda *args: batches.append(list(original_visits(*args))) or batches[-1],
    )
    codes = encode_vectors(
        clone_session(spark, {TILE_SETTING: 1}), vectors.tolist(), 16
    )

    def explain_and_checkpoint(df):
        df.explain()
        return df.checkpoint()

    monkeypatch.setattr(hamming_search, "checkpoint", explain_and_checkpoint)
    assert_same_rows(
        nearest_codes(codes, codes, 16, k=3),
        list(brute_force_neighbours(list(range(300)), vectors, range(300), 3)),
    )
    search_plans = capsys.readouterr().out.split("FlatMapCoGroupsInArrow")[1:]
    assert len(batches[0]) > 1 and len(search_plans) == sum(map(len, batches))
    for plan in search_plans:
        plan_above_scan, is_bucketed, _ = plan.partition("Bucketed: true")
        assert is_bucketed and "Exchange" not in plan_above_scan


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [None, [], [1.0, None, float("nan"), 0.0, 2.0], [-1.0] * 63 + [1.0, 1.0]]
    assert_same_rows(
        encode_vectors(spark, vectors, 65),
        [(0, None), (1, None), (2, [17, 0]), (3, [-(2**63), 1])],
    )


def test_handles_edge_case_rows_and_fewer_than_k_items(spark):
    rows = [
        (1, [0]),
        (1, [0]),
        (1, [3]),
        (2, [3]),
        (None, [0]),
        (3, None),
        (4, [None]),
        (5, [0, 0]),
    ]
    codes = literal_table(spark, CODES_SCHEMA, rows).withColumns(
        {name: F.lit(9) for name in ("rank", "cell", "distance")}
    )
    assert_same_rows(
        nearest_codes(codes, codes, 2),
        [(1, 1, 1, 0), (1, 2, 2, 2), (2, 1, 2, 0), (2, 2, 1, 2)],
    )
    assert (
        nearest_codes(codes, codes.limit(0), 2).count()
        == 0
        == nearest_codes(codes.limit(0), codes, 2).count()
    )
