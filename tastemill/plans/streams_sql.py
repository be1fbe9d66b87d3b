"""SQL equivalents of the streaming jobs' results after all input has been processed."""

from tastemill.plans.inputs_sql import (
    ORDER_BY_RATING,
    RECIPE_COUNT,
    REVISED_RECIPES,
    USER_SIMILARITY,
    complete_rows_sql,
)
from tastemill.plans.recommendations_sql import LOOKUP_TITLE, word_count_lists

STREAM_FETCH_OUTCOMES = """
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS n_fetches,
    count(*) FILTER (http_status < 400 AND html IS NOT NULL) AS n_good,
    count(*) FILTER (http_status >= 400) AS n_http_error, count(*) FILTER (http_status IS NULL) AS n_no_answer,
    count(*) FILTER (http_status < 400 AND html IS NULL) AS n_no_body
FROM recipe_pages GROUP BY ALL
"""

STREAM_TITLE_RATINGS = f"""
WITH totals AS (
    SELECT title, count(*) AS n_recipes, avg(rating_avg) AS rating_avg, sum(rating_val)::BIGINT AS rating_val
    FROM {complete_rows_sql(REVISED_RECIPES)} WHERE rating_val >= 5 GROUP BY title)
SELECT *, if(row_number() OVER ranking <= 10, row_number() OVER ranking, NULL)::INT AS top_rank
FROM totals WINDOW ranking AS ({ORDER_BY_RATING})
"""

STREAM_RECOMMEND_REQUESTS = f"""
WITH seeds AS (SELECT request_id, id AS seed_id FROM ({LOOKUP_TITLE}))
SELECT request_id, coalesce(rank, 0) AS rank, id, similarity
FROM seeds LEFT JOIN {word_count_lists("seeds")} USING (seed_id)
"""

STREAM_LIST_METRICS = f"""
WITH titles AS (SELECT recommender, count(DISTINCT title) AS n_titles FROM shown_lists GROUP BY recommender)
SELECT recommender, count(*) AS n_users, n_titles, n_titles / nullif({RECIPE_COUNT}, 0) AS coverage,
    coalesce(1 - avg(mean_similarity), 1) AS personalization
FROM (SELECT recommender, mean_similarity FROM {USER_SIMILARITY}) JOIN titles USING (recommender)
GROUP BY recommender, n_titles
"""
