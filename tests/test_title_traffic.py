"""Test that title matching repartitions the catalogue once, regardless of the number of downstream joins."""

from tastemill.operators.titles import closest_titles
from tests.traffic import traffic


def test_titles_are_not_reshuffled_for_each_join(spark):
    recipes = spark.range(3000, numPartitions=2).selectExpr(
        "id", "md5(string(id)) AS title"
    )
    queries = recipes.filter("id = 7").selectExpr("substr(title, 3) AS query")
    with traffic(spark) as shuffle_metrics:
        (match,) = closest_titles(
            queries, recipes, tolerance=0.019, search_from=0.8
        ).collect()
    assert match.id == 7 and shuffle_metrics.rows < 3 * 3000
