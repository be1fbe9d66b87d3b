"""SQL equivalents of the rating jobs."""

from tastemill.plans.inputs_sql import ORDER_BY_RATING, COMPLETE_RECIPES, RATED_RECIPES

RATING_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
        quantile_cont(v, 0.025) AS p025, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.975) AS p975, max(v) AS maximum
    FROM (SELECT {name}::DOUBLE AS v FROM {COMPLETE_RECIPES})"""
    for name in ("rating_avg", "rating_val", "total_time")
)

TITLE_RATING_TOTALS = f"""
SELECT title, avg(rating_avg) AS rating_avg, sum(rating_val)::BIGINT AS rating_val, count(*) AS n_recipes
FROM {COMPLETE_RECIPES} WHERE rating_val >= 5 GROUP BY title
"""

TOP_RATED = f"""
SELECT (row_number() OVER ({ORDER_BY_RATING}))::INT AS rank, title, rating_avg, rating_val
FROM ({TITLE_RATING_TOTALS}) QUALIFY rank <= 10
"""

TOP_RATED_BY_GROUP = f"""
WITH totals AS (
    SELECT dimension, if(dimension = 'category', category, cuisine) AS group_value, title,
        avg(rating_avg) AS rating_avg, sum(rating_val)::BIGINT AS rating_val
    FROM {COMPLETE_RECIPES}, (VALUES ('category'), ('cuisine')) AS dimensions(dimension)
    WHERE rating_val >= 5 GROUP BY ALL)
SELECT dimension, group_value, (row_number() OVER (PARTITION BY dimension, group_value {ORDER_BY_RATING}))::INT AS rank,
    title, rating_avg, rating_val
FROM totals QUALIFY rank <= 10
"""

TOP_RATED_BY_VOTES = f"""
WITH totals AS (
    SELECT title, sum(rating_avg * rating_val) AS stars, sum(rating_val)::BIGINT AS votes
    FROM {COMPLETE_RECIPES} WHERE rating_val > 0 AND rating_avg BETWEEN 0 AND 5 GROUP BY title),
scored AS (SELECT *, (stars + 25 * sum(stars) OVER () / sum(votes) OVER ()) / (votes + 25) AS score FROM totals)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, title))::INT AS rank, title, score,
    stars / votes AS rating_avg, votes AS rating_val
FROM scored QUALIFY rank <= 10
"""

MOST_POPULAR_TITLE = " UNION ALL ".join(
    f"""(
    SELECT '{measure}' AS measure, title, {total_expr}::BIGINT AS total
    FROM {COMPLETE_RECIPES} GROUP BY title ORDER BY total DESC, title LIMIT 1)"""
    for measure, total_expr in {"rows": "count(*)", "votes": "sum(rating_val)"}.items()
)

TITLE_RATING_SCATTER = f"""
SELECT title, avg(rating_avg) AS rating_avg, count(*) AS num_ratings, count(*) >= 5 AS significant
FROM {COMPLETE_RECIPES} AS recipe GROUP BY title HAVING round(avg(recipe.rating_avg), 9) <= 5
"""

_LOG_COUNTS = f"(SELECT ln(1.0::DOUBLE + rating_val) AS v FROM {COMPLETE_RECIPES} WHERE rating_val >= 0)"

LOG_RATING_HISTOGRAM = f"""
WITH span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low, if(min(v) = max(v), 1, max(v) - min(v)) / 30 AS width
    FROM {_LOG_COUNTS} HAVING count(*) > 0),
bins AS (
    SELECT i::INT AS bin_no, low + (i - 1) * width AS lower_edge, low + i * width AS upper_edge
    FROM span, range(1, 31) AS numbers(i))
SELECT bin_no, lower_edge, upper_edge, count(v) AS n
FROM bins LEFT JOIN {_LOG_COUNTS} ON v >= lower_edge - 1e-12 AND (v < upper_edge - 1e-12 OR bin_no = 30)
GROUP BY ALL
"""

LOG_RATING_DENSITY = f"""
WITH fit AS (
    SELECT count(*) AS n, min(v) AS low, max(v) - min(v) AS span, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM {_LOG_COUNTS} HAVING max(v) > min(v)),
curve AS (
    SELECT i::INT AS point_no, low + (i - 1) / 199 * span AS x, n * span / 30 AS scale,
        avg(exp(-pow((low + (i - 1) / 199 * span - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM fit, range(1, 201) AS numbers(i), {_LOG_COUNTS} GROUP BY ALL)
SELECT point_no, x, if(height < 1e-12, 0, height) AS density, density * scale AS scaled_count FROM curve
"""

_BANDED = f"""(
    SELECT id, rating_val, rating_avg,
        CASE WHEN rating_val > 100 THEN 6 WHEN rating_val > 50 THEN 5 WHEN rating_val > 20 THEN 4
            WHEN rating_val > 10 THEN 3 WHEN rating_val > 5 THEN 2 WHEN rating_val > 0 THEN 1 END AS bin_no,
        ['1-5', '6-10', '11-20', '21-50', '51-100', '100+'][bin_no] AS rating_bin
    FROM {RATED_RECIPES})"""

RATING_COUNT_BINS = f"SELECT id, rating_val, bin_no, rating_bin FROM {_BANDED}"

RATING_SCATTER_POINTS = f"""
SELECT rating_val, rating_avg, count(*) AS n, rating_val >= 5 AS significant FROM {RATED_RECIPES} GROUP BY ALL
"""

_FENCED = f"""(
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        CASE WHEN low_fence - rating_avg > 1e-9 THEN 'low' WHEN rating_avg - high_fence > 1e-9 THEN 'high' END AS side
    FROM {_BANDED} JOIN (
        SELECT bin_no, quantile_cont(rating_avg, 0.25) AS q1, quantile_cont(rating_avg, 0.5) AS median,
            quantile_cont(rating_avg, 0.75) AS q3
        FROM {_BANDED} GROUP BY bin_no) USING (bin_no))"""

RATING_BOX_OUTLIERS = f"""
SELECT id, rating_bin, rating_avg, side, low_fence, high_fence FROM {_FENCED} WHERE side IS NOT NULL
"""

RATING_BOX_STATS = f"""
SELECT bin_no, band.rating_bin, count(id) AS n, q1, median, q3,
    least(q1, min(rating_avg) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(rating_avg) FILTER (side IS NULL)) AS whisker_high, count(side) AS n_outliers
FROM (VALUES (1, '1-5'), (2, '6-10'), (3, '11-20'), (4, '21-50'), (5, '51-100'), (6, '100+'))
    AS band(bin_no, rating_bin)
LEFT JOIN {_FENCED} USING (bin_no)
GROUP BY bin_no, band.rating_bin, q1, median, q3
"""

RATING_COUNT_CORRELATION = f"""
WITH points AS (
    SELECT ln(1.0::DOUBLE + rating_val) AS x, rating_avg AS y, abs(rating_avg - avg(rating_avg) OVER ()) AS spread,
        rank() OVER (ORDER BY rating_val) + (count(*) OVER (PARTITION BY rating_val) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY rating_avg) + (count(*) OVER (PARTITION BY rating_avg) - 1) / 2 AS y_rank
    FROM {RATED_RECIPES} WHERE rating_val >= 1)
SELECT count(*) AS n, nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(x_rank, y_rank), 'NaN') AS spearman,
    nullif(corr(x, spread), 'NaN') AS spread_pearson
FROM points
"""

RATING_THRESHOLD_SWEEP = f"""
SELECT threshold, count(*) FILTER (rating_val >= threshold) AS n_kept,
    count(DISTINCT title) FILTER (rating_val >= threshold) AS n_titles,
    avg(rating_avg) FILTER (rating_val >= threshold) AS mean_kept,
    stddev_samp(rating_avg) FILTER (rating_val >= threshold) AS std_kept,
    stddev_samp(rating_avg) FILTER (rating_val < threshold) AS std_dropped
FROM (SELECT unnest([1, 5, 10, 25, 50, 100, 200, 500, 800]) AS threshold) LEFT JOIN {COMPLETE_RECIPES} ON true
GROUP BY threshold
"""
