"""Rating analysis jobs: summary statistics, rankings, confidence intervals and chart data."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import bootstrap, distributions, quantiles, rankings
from tastemill.operators.cleaning import MIN_RATINGS
from tastemill.plans.inputs import complete_recipes, rated_recipes
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import NUMERIC_FIELDS


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact percentiles of rating, rating count and time."""
    return quantiles.describe(complete_recipes(spark, data_dir), NUMERIC_FIELDS)


def approx_recipe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and central 95% range of each numeric field per category in a single pass."""
    permilles = (25, 250, 500, 750, 975)
    return quantiles.sketch_quantiles(
        complete_recipes(spark, data_dir), "category", NUMERIC_FIELDS, permilles
    )


def title_rating_totals(
    spark: SparkSession, data_dir: str, threshold_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute each title's mean rating and total rating count over recipes with at least `threshold_ratings` ratings."""
    return rankings.title_totals(
        complete_recipes(spark, data_dir), min_ratings=threshold_ratings
    )


def top_rated(
    spark: SparkSession, data_dir: str, threshold_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the ten highest-rated titles, using only recipes with at least `threshold_ratings` ratings."""
    return rankings.top_rated_titles(
        complete_recipes(spark, data_dir), min_ratings=threshold_ratings
    )


def top_rated_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles per category and per cuisine."""
    unpivoted = complete_recipes(spark, data_dir).unpivot(
        ["title", "rating_avg", "rating_val"],
        ["category", "cuisine"],
        "dimension",
        "group_value",
    )
    return rankings.top_rated_titles(unpivoted, within=["dimension", "group_value"])


def top_rated_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by vote-weighted Bayesian average, shrinking those with few votes towards the mean."""
    return rankings.top_titles_by_bayesian_average(complete_recipes(spark, data_dir))


def most_popular_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title with the most recipes and the title with the most ratings."""
    return rankings.most_popular(complete_recipes(spark, data_dir))


def title_rating_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean rating and recipe count, excluding means above five stars."""
    return rankings.title_points(complete_recipes(spark, data_dir))


def bootstrap_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and sampled ids for each of 1000 bootstrap resamples of 100 recipes."""
    return bootstrap.Resamples(complete_recipes(spark, data_dir), "rating_avg").means()


def bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% bootstrap confidence interval for the mean rating of 100 recipes."""
    return bootstrap.Resamples(
        complete_recipes(spark, data_dir), "rating_avg"
    ).interval()


def bootstrap_ci_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% bootstrap confidence interval for the mean rating of up to 100 recipes per cuisine."""
    return bootstrap.Resamples(
        complete_recipes(spark, data_dir), "rating_avg", within=["cuisine"]
    ).interval()


def bootstrap_ci_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% Poisson bootstrap confidence interval for the mean rating of the whole catalogue."""
    return bootstrap.poisson_bootstrap_interval(
        complete_recipes(spark, data_dir), "rating_avg"
    )


def log_rating_histogram(
    spark: SparkSession, data_dir: str, bins: int = distributions.HISTOGRAM_BINS
) -> DataFrame:
    """Count recipes in equal-width bins of ln(1 + rating count); rating counts are too skewed for a linear scale."""
    return distributions.LogCounts(
        complete_recipes(spark, data_dir), bins=bins
    ).histogram()


def log_rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve that overlays the log histogram, evaluated at 200 points."""
    return distributions.LogCounts(complete_recipes(spark, data_dir)).density()


def rating_count_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rated recipe to a bin by its rating count."""
    return distributions.with_band(
        rated_recipes(spark, data_dir).select("id", "rating_val")
    )


def rating_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of mean rating and rating count, weighted by recipe count."""
    return distributions.scatter_points(rated_recipes(spark, data_dir))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of mean rating per rating count bin: quartiles, whiskers and outlier count."""
    return distributions.box_statistics(
        checkpoint(rating_scatter_points(spark, data_dir))
    )


def rating_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes whose rating is an outlier within their rating count bin."""
    return distributions.box_outliers(rated_recipes(spark, data_dir))


def rating_count_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rating count correlates with mean rating and with its variability."""
    return distributions.rating_count_correlations(rated_recipes(spark, data_dir))


def rating_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data retention and rating stability for nine candidate minimum rating counts."""
    return distributions.threshold_sweep(complete_recipes(spark, data_dir))
