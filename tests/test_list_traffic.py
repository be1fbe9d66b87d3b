"""Test that evaluation shuffles each recommendation list as a single row."""

import pytest

from tastemill.operators.list_metrics import (
    evaluate,
    summarize_weights,
    title_sets,
    title_weights,
)
from tests.traffic import traffic


def test_evaluate_does_not_shuffle_individual_list_entries(spark):
    lists = spark.range(20_000, numPartitions=2).selectExpr(
        "'knn' AS method",
        "string(nullif(id div 10, 3)) AS user_id",
        "string(nullif(pmod(xxhash64(id), 40), 0)) AS title",
    )
    with traffic(spark) as shuffle_metrics:
        (actual,) = evaluate(lists, "method", ["knn"], 100).collect()
    (expected,) = summarize_weights(
        title_weights(title_sets(lists, "method"), "method"), "method"
    ).collect()
    assert (actual.n_users, actual.n_titles) == (1999, 39)
    assert actual.personalization == pytest.approx(expected.personalization, abs=1e-12)
    assert shuffle_metrics.rows < 2500
