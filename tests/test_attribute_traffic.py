"""Check that joining titles to a large result set does not shuffle the whole catalogue."""

from tastemill.operators.joins import BROADCAST_SETTING, materialize
from tastemill.operators.recommenders import find_similar_recipes
from tastemill.session import clone_session
from tests.traffic import traffic
from tests.vectors import Vectors


def test_shuffles_only_titles_of_recommended_recipes(spark):
    session = clone_session(spark, {BROADCAST_SETTING: 20_000})
    items = Vectors.hybrid(600).table(session).rows
    queries = materialize(items.filter("id < 8"))
    titles = session.range(50_000).selectExpr("id", "concat('Pie ', id) AS title")
    with traffic(session) as shuffle_metrics:
        hits_with_titles = find_similar_recipes(queries, items, titles, k=50).collect()
    expected = find_similar_recipes(queries, items, k=50).collect()
    assert len(expected) == 400 and shuffle_metrics.rows < 10_000
    assert sorted(
        (hit.query_id, hit.rank, hit.title) for hit in hits_with_titles
    ) == sorted((hit.query_id, hit.rank, f"Pie {hit.id}") for hit in expected)
