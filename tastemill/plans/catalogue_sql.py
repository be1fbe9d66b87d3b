"""Reference SQL for the catalogue jobs."""

from tastemill.plans.inputs_sql import (
    COMPLETE_RECIPES,
    RATED_RECIPES,
    REVISED_RECIPES,
    TEXT_RECIPES,
)

CLEAN_RECIPES = f"SELECT * FROM {COMPLETE_RECIPES}"

CLEANING_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, (SELECT count(*) FROM recipes) AS n_before, count(*) AS n_after,
        count(*) FILTER (rating_val >= 5) AS n_significant
    FROM {subquery}"""
    for rule, subquery in {
        "all_columns": COMPLETE_RECIPES,
        "text": TEXT_RECIPES,
        "ratings": RATED_RECIPES,
    }.items()
)

_SUSPECT_PREDICATES = {
    **{
        column: rf"regexp_matches({column}, '^$|^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$')"
        for column in ("title", "ingredients", "category", "cuisine")
    },
    "rating_avg": "rating_avg NOT BETWEEN 0 AND 5",
    "rating_val": "rating_val < 0",
    "total_time": "total_time < 0",
}
_MISSING_FIELD_COUNT = " + ".join(
    f"({column} IS NULL)::INT" for column in _SUSPECT_PREDICATES
)

RECIPE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS n_missing,
        count(*) FILTER ({column} IS NULL AND {_MISSING_FIELD_COUNT} = 1) AS n_only_missing,
        count(DISTINCT {column}) AS n_distinct, count(*) FILTER ({predicate}) AS n_suspect
    FROM (SELECT * REPLACE (if(isfinite(rating_avg), rating_avg, NULL) AS rating_avg) FROM recipes)"""
    for column, predicate in _SUSPECT_PREDICATES.items()
)

RECIPE_CSV_EXPORT = """
SELECT id, nullif(title, '') AS title, nullif(ingredients, '') AS ingredients,
    nullif(category, '') AS category, nullif(cuisine, '') AS cuisine,
    if(isnan(rating_avg), NULL, rating_avg) AS rating_avg, rating_val, total_time
FROM recipes
"""

RECIPE_REVISIONS_MERGE = f"SELECT * FROM {REVISED_RECIPES}"
