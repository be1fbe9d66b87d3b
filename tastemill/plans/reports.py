"""End-to-end pipelines that read raw input and write multiple output tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.text import display_title
from tastemill.operators import classifier, distributions, quantiles, rankings
from tastemill.operators.bootstrap import Resamples
from tastemill.operators.cleaning import (
    MIN_RATINGS,
    RATING_FIELDS,
    TEXT_FIELDS,
    drop_missing,
    has_min_ratings,
    count_rows_by_rule,
)
from tastemill.operators.features import HybridFeatureModel
from tastemill.operators.recommenders import LIST_LENGTH, Recommender
from tastemill.operators.splits import with_split
from tastemill.plans.catalogue_run import CatalogueRun
from tastemill.plans.crawl import scraped_to_recipes
from tastemill.plans.inputs import ALL_USERS, TEST_PANEL, hybrid_recommender, stop_words
from tastemill.plans.learning import tasty_predictor_leak_free
from tastemill.plans.ratings import log_rating_histogram, top_rated
from tastemill.session import run_concurrently, repartition_if_small
from tastemill.sources import deliveries
from tastemill.sources.storage import resolve_output_dir, overwrite_table
from tastemill.sources.tables import literal_table, read_table

_SUMMARY_COLUMNS = {
    "n_recipes": "bigint",
    "n_significant": "bigint",
    **dict.fromkeys(
        (
            "mean",
            "std",
            "minimum",
            "q1",
            "median",
            "q3",
            "maximum",
            "ci_lower",
            "ci_upper",
        ),
        "double",
    ),
    "top_title": "string",
    "most_popular": "string",
}


def _read_delivered_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.assign_recipe_ids(
        deliveries.parse_ordered_records(read_table(spark, data_dir, "recipe_files"))
    )


def _collect_row_as_dict(df: DataFrame) -> dict:
    """Collect a DataFrame with at most one row into a dict, which is empty if there are no rows."""
    return next((row.asDict() for row in df.collect()), {})


def rating_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single-row rating summary of the CSV deliveries, along with the ranking and chart tables."""
    output_dir = resolve_output_dir(spark, output_dir)
    recipes = drop_missing(_read_delivered_recipes(spark, data_dir))

    def write_chart_tables() -> dict:
        log_counts = distributions.LogCounts(recipes)
        overwrite_table(log_counts.histogram(), output_dir, "log_rating_histogram")
        overwrite_table(log_counts.density(), output_dir, "log_rating_density")
        return {}

    def write_ranking_tables() -> dict:
        overwrite_table(
            rankings.title_points(recipes), output_dir, "title_rating_scatter"
        )
        top_title = overwrite_table(
            rankings.top_rated_titles(recipes), output_dir, "top_rated"
        ).filter(F.col("rank") == 1)
        return _collect_row_as_dict(top_title.selectExpr("title AS top_title"))

    recipe_counts = recipes.agg(
        F.count("*").alias("n_recipes"),
        F.count_if(has_min_ratings()).alias("n_significant"),
    )
    results = run_concurrently(
        spark,
        write_chart_tables,
        write_ranking_tables,
        lambda: _collect_row_as_dict(recipe_counts),
        lambda: _collect_row_as_dict(
            quantiles.describe(recipes, ["rating_avg"], quantiles.QUARTILES)
        ),
        lambda: _collect_row_as_dict(
            Resamples(recipes, "rating_avg").interval().select("ci_lower", "ci_upper")
        ),
        lambda: _collect_row_as_dict(
            rankings.most_popular(recipes, ["rows"]).selectExpr("title AS most_popular")
        ),
    )
    stats = {name: value for result in results for name, value in result.items()}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SUMMARY_COLUMNS.items())
    summary = literal_table(
        spark, schema, [[stats.get(name) for name in _SUMMARY_COLUMNS]]
    )
    return overwrite_table(summary, output_dir, "rating_summary")


def rating_spread_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the CSV deliveries and write box plot statistics of the mean rating per rating-count bin.

    Also writes the scatter plot points and the row counts before and after cleaning.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    recipes = _read_delivered_recipes(spark, data_dir)
    points, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            distributions.scatter_points(drop_missing(recipes, RATING_FIELDS)),
            output_dir,
            "scatter_points",
        ),
        lambda: overwrite_table(
            count_rows_by_rule(recipes, ["ratings"]), output_dir, "row_counts"
        ),
    )
    return overwrite_table(
        distributions.box_statistics(points), output_dir, "box_statistics"
    )


def similar_recipes_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test users' bag-of-words recommendations from the CSV deliveries. Rank 0 marks an unmatched title."""
    output_dir = resolve_output_dir(spark, output_dir)
    users = read_table(spark, data_dir, TEST_PANEL)
    recipes = drop_missing(_read_delivered_recipes(spark, data_dir), TEXT_FIELDS)
    recommender = Recommender.word_counts(users, recipes, stop_words(spark, data_dir))
    overwrite_table(
        users.join(recommender.unmatched(), "user_id"), output_dir, "titles_not_found"
    )
    title = display_title(F.col("title")).alias("display_title")
    similarity = F.col("score").alias("similarity")
    recs = recommender.lists(["title"], keep_unanswered=True).select(
        "user_id", "rank", "id", title, similarity
    )
    return overwrite_table(recs, output_dir, "similar_recipes")


def hybrid_recommender_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test users' cosine and KNN recommendations from the CSV deliveries, with evaluation metrics."""
    output_dir = resolve_output_dir(spark, output_dir)
    users = read_table(spark, data_dir, TEST_PANEL)
    recipes = drop_missing(_read_delivered_recipes(spark, data_dir))
    recommender = Recommender.hybrid(users, recipes, stop_words(spark, data_dir))
    overwrite_table(
        users.join(recommender.unmatched(), "user_id"), output_dir, "unmatched_users"
    )
    recs = overwrite_table(recommender.by_method(), output_dir, "recommendations")
    return overwrite_table(
        recommender.evaluate(recs), output_dir, "recommender_metrics"
    )


def scraped_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's ten most similar recipes from the crawled pages, with their URLs."""
    output_dir = resolve_output_dir(spark, output_dir)
    recipes = repartition_if_small(
        drop_missing(scraped_to_recipes(spark, data_dir, output_dir)), "id"
    )
    recommender = Recommender.hybrid(
        read_table(spark, data_dir, ALL_USERS), recipes, stop_words(spark, data_dir)
    )
    recs = recommender.lists(["title", "url"]).withColumnRenamed("score", "similarity")
    return overwrite_table(
        recs.select("user_id", "rank", "id", "title", "url", "similarity"),
        output_dir,
        "similar_pages",
    )


def tasty_predictor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tasty classifier on all hybrid features from the CSV deliveries and evaluate its test accuracy.

    Data leakage inflates the accuracy: the features are fitted before the train/test split and include the
    rating from which the label is derived. Use `tasty_predictor_leak_free` for an unbiased estimate.
    """
    dataset = with_split(
        classifier.labelled(drop_missing(_read_delivered_recipes(spark, data_dir)))
    )
    feature_model = HybridFeatureModel.fit(dataset, stop_words(spark, data_dir))
    model = classifier.TastyModel.fit(
        dataset.filter(F.col("split") == "train"), feature_model
    )
    return classifier.store_evaluation(
        model, dataset, resolve_output_dir(spark, output_dir)
    ).drop("probability")


def catalogue_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned table, ranking, features and cosine and KNN recommendations, or resume an interrupted build."""
    build = CatalogueRun(spark, data_dir, resolve_output_dir(spark, output_dir))
    build.run()
    return build.status()


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = LIST_LENGTH,
    threshold_ratings: int = MIN_RATINGS,
    bins: int = distributions.HISTOGRAM_BINS,
) -> DataFrame:
    """Write the histogram, ranking, cosine and KNN recommendations and classifier using custom settings.

    `top_n` is the number of recommendations per user, `threshold_ratings` is the minimum rating count for a recipe
    to be used by the ranking and classifier, and `bins` is the number of histogram bins. Returns a summary of
    the bin counts, the rating count per ranked title, the recommended recipe IDs and the train/test set sizes.
    """
    if min(top_n, bins) < 1:
        raise ValueError("top_n and bins must be at least 1")
    output_dir = resolve_output_dir(spark, output_dir)

    def write_and_summarize(
        name: str, df: DataFrame, item_expr: str, position_expr: str, value_expr: str
    ) -> DataFrame:
        summary_exprs = (
            f"{item_expr} AS item",
            f"int({position_expr}) AS position",
            f"bigint({value_expr}) AS value",
        )
        return overwrite_table(df, output_dir, name).selectExpr(
            f"'{name}' AS result", *summary_exprs
        )

    def write_rating_stats() -> DataFrame:
        histogram = write_and_summarize(
            "log_rating_histogram",
            log_rating_histogram(spark, data_dir, bins),
            "''",
            "bin_no",
            "n",
        )
        return histogram.union(
            write_and_summarize(
                "top_rated",
                top_rated(spark, data_dir, threshold_ratings),
                "title",
                "rank",
                "rating_val",
            )
        )

    def write_recs() -> DataFrame:
        recommender = hybrid_recommender(spark, data_dir, TEST_PANEL)
        cosine_summary = write_and_summarize(
            "recommend_cosine", recommender.by_cosine(top_n), "user_id", "rank", "id"
        )
        return cosine_summary.union(
            write_and_summarize(
                "recommend_knn", recommender.by_distance(top_n), "user_id", "rank", "id"
            )
        )

    def run_classifier() -> DataFrame:
        predictions = tasty_predictor_leak_free(
            spark, data_dir, output_dir, threshold_ratings
        )
        split_sizes = predictions.agg(
            *(
                F.count_if(F.col("split") == name).alias(name)
                for name in ("train", "test")
            )
        )
        return split_sizes.unpivot([], None, "item", "value").select(
            F.lit("tasty_predictor_leak_free"), "item", F.lit(0), "value"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, write_rating_stats, write_recs, run_classifier),
    )


def configured_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `analysis_run` with 5 recommendations per user, a minimum of 25 ratings and 12 histogram bins."""
    return analysis_run(
        spark, data_dir, output_dir, top_n=5, threshold_ratings=25, bins=12
    )
