"""Shared fragments of the jobs' reference SQL."""


def complete_rows_sql(table: str) -> str:
    """Build a subquery selecting the rows of `table` with all seven recipe fields populated."""
    return f"""(
    SELECT * FROM {table}
    WHERE title IS NOT NULL AND ingredients IS NOT NULL AND category IS NOT NULL AND cuisine IS NOT NULL
      AND isfinite(rating_avg) AND rating_val IS NOT NULL AND total_time IS NOT NULL)"""


def term_counts(table: str, text_column: str) -> str:
    """Build a subquery that tokenizes `text_column`, drops stop words and returns `id`, `term` and `occurrences`."""
    return rf"""(
    SELECT id, term, count(*) AS occurrences
    FROM (SELECT id, unnest(regexp_extract_all(lower({text_column}), '[\pL\pN_]{{2,}}')) AS term FROM {table})
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL)"""


COMPLETE_RECIPES = complete_rows_sql("recipes")

RECIPE_COUNT = f"(SELECT count(*) FROM {COMPLETE_RECIPES})"

RATED_RECIPES = (
    "(SELECT * FROM recipes WHERE isfinite(rating_avg) AND rating_val IS NOT NULL)"
)

TEXT_RECIPES = (
    "(SELECT * FROM recipes WHERE title IS NOT NULL AND ingredients IS NOT NULL)"
)

REVISED_RECIPES = """(
    SELECT * FROM recipes WHERE id NOT IN (SELECT id FROM recipe_revisions)
    UNION ALL
    SELECT id, title, ingredients, category, cuisine, rating_avg, rating_val, total_time
    FROM recipe_revisions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_id DESC) = 1
        AND NOT is_deleted)"""

# Each user's mean cosine similarity to the recommender's other users, computed with an all-pairs self-join.
USER_SIMILARITY = """(
    WITH sets AS (SELECT DISTINCT recommender, user_id, title FROM shown_lists WHERE title IS NOT NULL),
    users AS (SELECT recommender, user_id, list(title) AS titles FROM sets GROUP BY ALL)
    SELECT a.recommender, a.user_id, len(a.titles) AS n_titles,
        avg(len(list_intersect(a.titles, b.titles)) / sqrt(len(a.titles) * len(b.titles))) AS mean_similarity
    FROM users a LEFT JOIN users b ON a.recommender = b.recommender AND a.user_id <> b.user_id
    GROUP BY ALL)"""

ORDER_BY_RATING = "ORDER BY round(rating_avg, 9) DESC, rating_val DESC, title"
