"""Reference SQL for the jobs that evaluate logged recommendations."""

from tastemill.plans.inputs_sql import COMPLETE_RECIPES, RECIPE_COUNT, USER_SIMILARITY

LIST_COVERAGE = f"""
WITH shown AS (
    SELECT DISTINCT recommender, make_timestamp(epoch_us(shown_at))::DATE AS shown_day, title
    FROM shown_lists WHERE title IS NOT NULL),
days AS (SELECT recommender, shown_day, count(*) AS n_titles FROM shown GROUP BY ALL)
SELECT days.*, count(DISTINCT title) AS n_titles_so_far,
    count(DISTINCT title) / nullif({RECIPE_COUNT}, 0) AS coverage
FROM days JOIN shown ON shown.recommender = days.recommender AND shown.shown_day <= days.shown_day
GROUP BY days.recommender, days.shown_day, n_titles
"""

LIST_PERSONALIZATION = f"""
SELECT *, coalesce(1 - avg(mean_similarity) OVER (PARTITION BY recommender), 1) AS personalization
FROM {USER_SIMILARITY}
"""

TITLE_EXPOSURE = f"""
WITH listed AS (SELECT title, count(*) AS n_recipes FROM {COMPLETE_RECIPES} GROUP BY title),
seen AS (
    SELECT title, count(DISTINCT (list_id, list_rank)) AS n_shown, count(DISTINCT user_id) AS n_users,
        min(list_rank) AS best_rank
    FROM shown_lists WHERE title IS NOT NULL GROUP BY title)
SELECT title, coalesce(n_recipes, 0) AS n_recipes, coalesce(n_shown, 0) AS n_shown,
    coalesce(n_users, 0) AS n_users, best_rank
FROM listed FULL JOIN seen USING (title)
"""

LIST_RELEVANCE = """
WITH entries AS (
  SELECT DISTINCT recommender, list_id, list_rank, user_id, title, shown_at FROM shown_lists WHERE title IS NOT NULL
), judged AS (
  SELECT recommender, list_id, row_number() OVER (PARTITION BY recommender, list_id ORDER BY list_rank) AS place,
         EXISTS (FROM title_requests r WHERE r.user_id = e.user_id AND lower(r.query_title) = lower(e.title)
                 AND r.requested_at > e.shown_at) AS hit
  FROM entries e
), lists AS (
  SELECT recommender, count(*) AS entries, count(*) FILTER (hit) AS hits, min(place) FILTER (hit) AS first_hit
  FROM judged GROUP BY recommender, list_id
)
SELECT recommender, count(*) AS n_lists, sum(entries)::BIGINT AS n_entries, sum(hits)::BIGINT AS n_hits,
       sum(hits) / sum(entries) AS "precision", count(first_hit) / count(*) AS hit_rate,
       avg(coalesce(1 / first_hit, 0)) AS mean_reciprocal_rank
FROM lists GROUP BY recommender"""
