"""Test that expanding a candidate pool for many users shuffles only eligible recipes."""

import numpy as np

from tastemill.operators.diversity import _build_candidate_pools
from tastemill.operators.joins import materialize
from tastemill.operators.recommenders import Recommender
from tests.traffic import traffic
from tests.vectors import Vectors


def test_pool_expansion_does_not_shuffle_recipes_dissimilar_to_seed(spark):
    text_features = np.random.default_rng(0).random((4000, 2)) * [0.1, 1] + [0, 1]
    text_features[:220] = text_features[:220, ::-1]
    vectors = (
        Vectors(text_features, np.empty((4000, 0), int), np.empty((4000, 0)))
        .table(spark, partitions=8)
        .rows
    )
    seeds = materialize(spark.range(100).selectExpr("id AS user_id", "0L AS seed_id"))
    recommender = Recommender(
        vectors.selectExpr("id", "string(id) AS title"), vectors, seeds
    )
    with traffic(spark) as shuffle_metrics:
        pool = _build_candidate_pools(recommender, 10, 50, 0.06).collect()
    assert (
        sorted(row.id for row in pool)
        == sorted(row.rank for row in pool)
        == list(range(1, 220))
    )
    assert shuffle_metrics.rows < 2500
