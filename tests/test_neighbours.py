import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.kernels.cells import cost_lower_bound
from tastemill.kernels.nearest import COSINE, EUCLIDEAN
from tastemill.kernels.sparse import SparseRows
from tastemill.operators.blockwise import TILE_SETTING
from tastemill.operators.features import HybridFeatureModel
from tastemill.operators.neighbours import nearest
from tastemill.operators.vectors import BLOCKS, without_block
from tastemill.plans.inputs import hybrid_catalogue, stop_words
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

_VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<double>, tags array<bigint>, numerics array<double>"
_METRICS = (COSINE, EUCLIDEAN)


def _vectors(spark, tables):
    recipes = hybrid_catalogue(spark, tables.folder)
    return checkpoint(
        HybridFeatureModel.fit(recipes, stop_words(spark, tables.folder)).vectors(
            recipes
        )
    )


def _points_table(spark, points):
    return literal_table(
        spark, _VECTOR_SCHEMA, [(n, [], [], [], point) for n, point in points.items()]
    )


def _expected_hits(catalogue, metrics):
    return [
        (metric, seed, hit["rank"], hit["id"], hit["score"])
        for metric in metrics
        for seed in catalogue.row_of
        for hit in catalogue.best(seed, metric)
    ]


@pytest.fixture
def small_tiles(spark):
    spark.conf.set(TILE_SETTING, "1000")
    yield
    spark.conf.unset(TILE_SETTING)


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 80), st.integers(1, 80), st.integers(0, 2**32))
def test_sparse_products_match_dense_products(n_left, n_right, seed):
    rng = np.random.default_rng(seed)
    density = rng.random(40) ** 6
    left, right = (
        rng.normal(size=(n, 40)) * (rng.random((n, 40)) < density)
        for n in (n_left, n_right)
    )
    a, b = (
        SparseRows((m != 0).sum(axis=1), np.nonzero(m)[1], m[m != 0])
        for m in (left, right)
    )
    assert np.allclose(a.dots(b), left @ right.T)
    left_indices = rng.integers(n_left, size=20)
    right_indices = rng.integers(n_right, size=20)
    dots, squared_distances = a.compare(left_indices, b, right_indices)
    assert np.allclose(dots, (left[left_indices] * right[right_indices]).sum(axis=1))
    assert np.allclose(
        squared_distances,
        ((left[left_indices] - right[right_indices]) ** 2).sum(axis=1),
    )


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2), st.integers(1, 6), st.integers(0, 2**32))
def test_cost_lower_bound_holds_for_every_vector_in_cell(n_tags, n_items, seed):
    rng = np.random.default_rng(seed)

    def generate_vectors(size):
        tags = rng.integers(-1, 3, (size, n_tags))
        text = rng.random((size, 2)) * rng.integers(2, size=(size, 1))
        numerics = rng.standard_cauchy((size, 2)) * rng.integers(2, size=(size, 1))
        vectors = np.hstack(
            [np.eye(4)[tags][..., :3].reshape(size, -1), text, numerics]
        )
        return vectors, np.hstack(
            [tags, tags >= 0, np.linalg.norm(text, axis=1, keepdims=True), numerics]
        )

    (queries, query_summaries), (items, item_summaries) = generate_vectors(
        50
    ), generate_vectors(n_items)
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    ).clip(1e-300)
    costs = {
        COSINE: -queries @ items.T / norm_products,
        EUCLIDEAN: ((queries[:, None] - items) ** 2).sum(axis=2),
    }
    for metric, cost in costs.items():
        bound = cost_lower_bound(
            query_summaries,
            item_summaries.min(axis=0),
            item_summaries.max(axis=0),
            n_tags,
            metric,
        )
        assert (bound <= cost.min(axis=1) + 1e-9 * (1 + np.abs(bound))).all()


def test_metrics_can_rank_differently_and_zero_vector_has_zero_similarity(spark):
    items = _points_table(spark, {1: [10.0, 0.0], 2: [1.0, 1.5], 3: [0.0, 0.0]})
    hits = (
        nearest(_points_table(spark, {0: [1.0, 0.0]}), items, metrics=_METRICS)
        .orderBy("metric", "rank")
        .collect()
    )
    assert [hit.id for hit in hits] == [1, 2, 3, 3, 2, 1]
    assert hits[2].score == 0


def test_equal_vectors_score_exactly_and_scores_are_symmetric(spark, table_sets):
    vectors = _vectors(spark, table_sets("awkward"))
    scores = {
        (h.metric, h.query_id, h.id): h.score
        for h in nearest(vectors, vectors, metrics=_METRICS).collect()
    }
    assert scores[COSINE, 134, 100] == 1 and scores[EUCLIDEAN, 134, 100] == 0
    assert all(
        scores.get((metric, b, a), score) == score
        for (metric, a, b), score in scores.items()
    )


def test_ties_are_broken_by_lowest_id_across_blocks(spark):
    ids = random.Random(0).sample(range(1, 9001), 9000)
    items = _points_table(spark, {n: [1.0, float(n % 2)] for n in ids}).coalesce(1)
    assert [
        h.id
        for h in nearest(_points_table(spark, {0: [1.0, 0.0]}), items, k=3)
        .orderBy("rank")
        .collect()
    ] == [2, 4, 6]


def test_cell_search_matches_brute_force(spark, table_sets, small_tiles):
    tables = table_sets("sf0.01")
    vectors = _vectors(spark, tables)
    expected = _expected_hits(brute_force.hybrid_catalogue(tables), _METRICS)
    assert_same_rows(nearest(vectors, vectors, metrics=_METRICS), expected)


@pytest.mark.parametrize("block", BLOCKS)
def test_cell_search_matches_brute_force_with_feature_block_removed(
    spark, table_sets, at_scale, block
):
    tables = table_sets("awkward")
    vectors = without_block(_vectors(spark, tables), block)
    expected = _expected_hits(
        brute_force.hybrid_catalogue(tables).without(block), _METRICS
    )
    assert_same_rows(nearest(vectors, vectors, metrics=_METRICS), expected)


def test_approximate_cell_search_recall_is_near_target(spark, table_sets, small_tiles):
    tables = table_sets("sf0.01")
    vectors = _vectors(spark, tables)
    actual = collect_rows(nearest(vectors, vectors, metrics=_METRICS, recall=0.96))
    expected = _expected_hits(brute_force.hybrid_catalogue(tables), _METRICS)
    expected_pairs = {(metric, seed, hit) for metric, seed, _, hit, _ in expected}
    recall = len(
        expected_pairs
        & set(brute_force.select_columns(actual, "metric", "query_id", "id"))
    ) / len(expected)
    assert len(actual) == len(expected) and 0.94 < recall < 1


def test_approximate_search_is_independent_of_memory_settings(
    spark, table_sets, request
):
    vectors = _vectors(spark, table_sets("sf0.001"))
    baseline_hits = collect_rows(nearest(vectors, vectors, recall=0.9))
    assert sorted(
        brute_force.select_columns(baseline_hits, "query_id", "id")
    ) != sorted(nearest(vectors, vectors).select("query_id", "id").collect())
    request.getfixturevalue("at_scale")
    assert_same_rows(nearest(vectors, vectors, recall=0.9), baseline_hits, tolerance=0)


def test_empty_items_return_no_hits(spark, at_scale):
    queries = _points_table(spark, {n: [float(n)] for n in range(50)})
    assert nearest(queries, queries.filter("id < 0")).count() == 0
