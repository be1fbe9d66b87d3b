"""Reference SQL for the baseline classifier's evaluation metrics."""

from tastemill.plans.inputs_sql import COMPLETE_RECIPES

TASTY_BASELINE_ACCURACY = f"""
WITH outcomes AS (
    SELECT rating_avg > 4.2 AS tasty, coalesce(avg((rating_avg > 4.2)::INT) OVER peers >= 0.5, true) AS predicted
    FROM {COMPLETE_RECIPES} WHERE rating_val >= 5
    WINDOW peers AS (
        PARTITION BY category, cuisine ORDER BY id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT count(*) AS n,
    count(*) FILTER (tasty AND predicted) AS true_pos, count(*) FILTER (NOT tasty AND predicted) AS false_pos,
    count(*) FILTER (NOT tasty AND NOT predicted) AS true_neg,
    count(*) FILTER (tasty AND NOT predicted) AS false_neg,
    avg((tasty = predicted)::INT) AS accuracy,
    (avg(predicted::INT) FILTER (tasty) + avg((NOT predicted)::INT) FILTER (NOT tasty)) / 2 AS balanced_accuracy,
    greatest(avg(tasty::INT), 1 - avg(tasty::INT)) AS majority_share
FROM outcomes
"""
