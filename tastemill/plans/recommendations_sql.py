"""SQL equivalents of the recommendation jobs that do not require fuzzy title matching.

Unlike the jobs, these queries compare all pairs by brute force, so they are only suitable for small tables.
"""

from tastemill.plans.features_sql import (
    BOW_COUNT_VECTORS,
    HYBRID_FEATURES,
    hybrid_features_sql,
)
from tastemill.plans.inputs_sql import REVISED_RECIPES, TEXT_RECIPES, complete_rows_sql

_TITLES = f"""(
    SELECT lower(title) AS title_key, min(id) AS seed_id, arg_min(title, id) AS first_title, count(*) AS n_matches
    FROM {TEXT_RECIPES} GROUP BY ALL)"""

_RANK = "(row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 9) DESC, id))::INT"

LOOKUP_TITLE = f"""
SELECT DISTINCT request_id, seed_id AS id, first_title AS title, coalesce(n_matches, 0) AS n_matches
FROM title_requests LEFT JOIN {_TITLES} ON title_key = lower(query_title)
"""


def word_count_lists(seeds_table: str) -> str:
    """Build a subquery for the top ten bag-of-words recommendations per `seed_id` in `seeds_table`.

    The subquery returns `seed_id`, `id`, `similarity` and `rank`.
    """
    return f"""(
    WITH unit AS (
        SELECT id, term, occurrences / sqrt(sum(occurrences * occurrences) OVER (PARTITION BY id)) AS value
        FROM ({BOW_COUNT_VECTORS})),
    asked AS MATERIALIZED (SELECT DISTINCT seed_id FROM {seeds_table} WHERE seed_id IS NOT NULL),
    asked_terms AS MATERIALIZED (SELECT seed_id, term, value FROM asked JOIN unit ON id = seed_id),
    products AS (
        SELECT seed_id, id, a.value * b.value AS product FROM asked_terms a JOIN unit b USING (term)
        UNION ALL SELECT seed_id, id, 0 FROM asked, {TEXT_RECIPES}),
    pairs AS (SELECT seed_id, id, sum(product) AS similarity FROM products WHERE id <> seed_id GROUP BY ALL)
    SELECT *, {_RANK} AS rank FROM pairs QUALIFY rank <= 10)"""


def _hybrid_lists(seed_features_sql: str) -> str:
    """Build a subquery for the top ten recipes per seed by cosine similarity over the hybrid features.

    All hybrid vectors include the numeric features, so joining on `feature` does not drop any pairs.
    """
    normalized_value = "coalesce(value / nullif(sqrt(sum(value * value) OVER (PARTITION BY id)), 0), 0) AS value"
    return f"""(
    WITH pairs AS (
        SELECT a.id AS seed_id, b.id, sum(a.value * b.value) AS similarity
        FROM (SELECT id, feature, {normalized_value} FROM ({seed_features_sql})) a
        JOIN (SELECT id, feature, {normalized_value} FROM ({HYBRID_FEATURES})) b USING (feature)
        WHERE a.id <> b.id GROUP BY ALL)
    SELECT *, {_RANK} AS rank FROM pairs QUALIFY rank <= 10)"""


RECOMMEND_BOW = f"""
WITH seeds AS (SELECT user_id, seed_id FROM user_likes JOIN {_TITLES} ON title_key = lower(liked_title))
SELECT user_id, rank, seed_id, id, title, similarity
FROM seeds JOIN {word_count_lists("seeds")} USING (seed_id) JOIN recipes USING (id)
"""

ALL_RECIPE_NEIGHBOURS = f"""
SELECT seed_id AS id, rank, hit.id AS neighbour_id, similarity FROM {_hybrid_lists(HYBRID_FEATURES)} AS hit
"""

RECOMMEND_FOR_NEW_RECIPES = f"""
WITH added AS (SELECT * FROM {complete_rows_sql(REVISED_RECIPES)} WHERE id NOT IN (SELECT id FROM recipes))
SELECT seed_id AS new_id, rank, id, title, similarity
FROM {_hybrid_lists(hybrid_features_sql("added"))} JOIN recipes USING (id)
"""
