"""Reference SQL for the feature jobs."""

from tastemill.plans.inputs_sql import (
    COMPLETE_RECIPES,
    RECIPE_COUNT,
    REVISED_RECIPES,
    TEXT_RECIPES,
    complete_rows_sql,
    term_counts,
)

_PLAIN_RATING = r"""CASE
    WHEN rating_avg::VARCHAR LIKE '%e%'
        THEN regexp_replace(rating_avg::VARCHAR::DECIMAL(38, 20)::VARCHAR, '(\.\d+?)0*$', '\1')
    WHEN isfinite(rating_avg) THEN rating_avg::VARCHAR END"""

COMBINED_FEATURE_TEXT = f"""
SELECT id, concat_ws(' ', 'title_' || title, 'rating_' || {_PLAIN_RATING},
    'reviews_' || rating_val, 'time_' || total_time, 'cat_' || category, 'cuisine_' || cuisine,
    'ingr_' || replace(ingredients, ',', ' ')) AS combined_text
FROM {TEXT_RECIPES}
"""

BOW_COUNT_VECTORS = f"""
SELECT * FROM {term_counts(f"({COMBINED_FEATURE_TEXT})", "combined_text")}
QUALIFY count(*) OVER (PARTITION BY term) >= 2
"""

INGREDIENT_VOCABULARY = f"""
SELECT term, count(*) AS doc_freq, sum(occurrences)::BIGINT AS total_count,
    ln((1 + {RECIPE_COUNT}) / (1 + count(*))) + 1 AS idf
FROM {term_counts(COMPLETE_RECIPES, "ingredients")} GROUP BY term HAVING count(*) >= 2
"""


def _tfidf(table: str) -> str:
    return f"""
    SELECT id, term, occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM {term_counts(table, "ingredients")} JOIN ({INGREDIENT_VOCABULARY}) USING (term)"""


def _z_score(column: str) -> str:
    mean, std = (
        f"(SELECT {statistic}({column}) FROM {COMPLETE_RECIPES})"
        for statistic in ("avg", "stddev_pop")
    )
    return f"coalesce(({column} - {mean}) / nullif({std}, 0), 0)"


def hybrid_features_sql(table: str) -> str:
    """Build a query that featurizes `table` using statistics fitted on the complete recipes."""
    return f"""
    SELECT id, 'ingr:' || term AS feature, weight AS value FROM ({_tfidf(table)})
    UNION ALL
    SELECT id, 'cat:' || category, 1 FROM {table} SEMI JOIN {COMPLETE_RECIPES} USING (category)
    UNION ALL
    SELECT id, 'cuisine:' || cuisine, 1 FROM {table} SEMI JOIN {COMPLETE_RECIPES} USING (cuisine)
    UNION ALL
    SELECT id, unnest(['num:rating_avg', 'num:rating_val', 'num:total_time']),
        unnest([{_z_score("rating_avg")}, {_z_score("rating_val")}, {_z_score("total_time")}])
    FROM {table}"""


INGREDIENT_TFIDF = _tfidf(COMPLETE_RECIPES)

ONE_HOT_FEATURES = " UNION ALL ".join(f"""
    SELECT id, '{column}' AS block, {column} AS level, (dense_rank() OVER (ORDER BY {column}) - 1)::INT AS level_no,
        (count(DISTINCT {column}) OVER ())::INT AS n_levels
    FROM {COMPLETE_RECIPES}""" for column in ("category", "cuisine"))

STANDARDIZED_NUMERICS = f"""
SELECT id, {_z_score("rating_avg")} AS z_rating_avg, {_z_score("rating_val")} AS z_rating_val,
    {_z_score("total_time")} AS z_total_time
FROM {COMPLETE_RECIPES}
"""

HYBRID_FEATURES = hybrid_features_sql(COMPLETE_RECIPES)

_REVISIONS = complete_rows_sql(
    "(SELECT DISTINCT * REPLACE (revision_id AS id) FROM recipe_revisions WHERE NOT is_deleted)"
)

FEATURIZE_REVISIONS = (
    f"SELECT id AS revision_id, feature, value FROM ({hybrid_features_sql(_REVISIONS)})"
)

VOCABULARY_REFRESH = f"""
WITH revised AS {complete_rows_sql(REVISED_RECIPES)},
holders AS (
    SELECT term, false AS is_new FROM {term_counts(COMPLETE_RECIPES, "ingredients")}
    UNION ALL SELECT term, true FROM {term_counts("revised", "ingredients")}),
counts AS (
    SELECT term, count(*) FILTER (NOT is_new) AS old_doc_freq, count(*) FILTER (is_new) AS new_doc_freq
    FROM holders GROUP BY term)
SELECT *, CASE WHEN old_doc_freq < 2 THEN 'entered' WHEN new_doc_freq < 2 THEN 'left' ELSE 'stayed' END AS change,
    if(new_doc_freq >= 2, ln((1 + (SELECT count(*) FROM revised)) / (1 + new_doc_freq)) + 1, NULL) AS new_idf
FROM counts WHERE greatest(old_doc_freq, new_doc_freq) >= 2
"""
