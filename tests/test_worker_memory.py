"""Test that matching and search use one Python worker per task and keep its peak memory low."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tastemill.kernels.cells import ProjectedVectors, CellSummaries
from tastemill.kernels.matching import best_matches
from tastemill.kernels.nearest import COSINE
from tastemill.kernels.sparse import to_lists
from tastemill.operators.titles import (
    _score_candidates,
    banded_candidates,
    covering_candidates,
)


def _measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("candidates", [banded_candidates, covering_candidates])
def test_candidate_scoring_plan_has_single_python_operator(spark, candidates):
    titles_df = spark.range(200, numPartitions=2).selectExpr(
        "md5(string(id)) AS title", "id"
    )
    queries_df = titles_df.filter("id = 7").selectExpr(
        "substr(title, 2) AS query", "0.95d AS floor"
    )
    scored_df = _score_candidates(candidates(queries_df, titles_df))
    plan = scored_df._jdf.queryExecution().sparkPlan().toString()
    assert re.findall("MapInArrow|ArrowEvalPython", plan) == ["MapInArrow"]
    assert {match.id for match in scored_df.collect()} == {7}


def test_scanning_anagram_titles_stays_within_memory_limit():
    rng = np.random.default_rng(0)
    anagrams = ["".join(rng.permutation(list("abcdefghijklmnop"))) for _ in range(4096)]
    titles = pa.record_batch({"title": anagrams, "id": np.arange(len(anagrams))})
    queries = pa.table({"query": anagrams[::16], "floor": np.full(256, 0.9)})
    (matches,), peak_mb = _measure_peak_memory_mb(
        lambda: list(best_matches(queries, [titles]))
    )
    assert (
        sorted(matches["id"].to_pylist()) == list(range(0, 4096, 16)) and peak_mb < 60
    )


def test_computing_lower_bounds_for_query_batch_stays_within_memory_limit():
    rng = np.random.default_rng(0)
    num_queries = 30_000
    num_terms = 40
    columns = {
        "columns": rng.integers(500, size=(num_queries, num_terms)),
        "values": rng.random((num_queries, num_terms)),
    }
    list_arrays = {
        name: to_lists(matrix)
        for name, matrix in (
            columns | {"outline": rng.random((num_queries, 3))}
        ).items()
    }
    queries = ProjectedVectors(
        pa.record_batch(list_arrays | {"n_terms": np.full(num_queries, num_terms)})
    )
    summaries = CellSummaries(
        0,
        np.zeros((2, 3)) + 0.5,
        np.ones((2, 3)),
        rng.integers(30, size=(2, 500), dtype=np.uint8),
    )
    rows = np.arange(num_queries)
    costs, peak_mb = _measure_peak_memory_mb(
        lambda: summaries.least_costs(queries, rows, rows % 2, COSINE)
    )
    assert costs[::99] == pytest.approx(
        summaries.least_costs(queries, rows[::99], rows[::99] % 2, COSINE), abs=1e-12
    )
    assert len(costs) == num_queries and peak_mb < 15
