"""Evaluation jobs for this project's recommenders and for the logged output of older ones."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import list_metrics
from tastemill.operators.joins import measure_size
from tastemill.operators.reach import compute_hop_distances
from tastemill.operators.recommenders import KNN, VECTOR_SPACE, build_neighbour_table
from tastemill.operators.vectors import BLOCKS
from tastemill.plans.inputs import (
    ALL_USERS,
    TEST_PANEL,
    complete_recipes,
    hybrid_recommender,
    shown_titles,
    word_count_recommender,
)
from tastemill.session import run_concurrently
from tastemill.sources.storage import checkpoint, overwrite_table
from tastemill.sources.tables import read_table


def evaluate_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and personalization of both hybrid recommenders over all users with a matched title."""
    recommender = hybrid_recommender(spark, data_dir, ALL_USERS)
    return recommender.evaluate(recommender.by_method())


def recommended_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles recommended by each hybrid recommender, with their distinct user count and best rank."""
    recommendations = hybrid_recommender(spark, data_dir, ALL_USERS).by_method()
    return recommendations.groupBy("method", "title").agg(
        F.count_distinct("user_id").alias("n_users"), F.min("rank").alias("best_rank")
    )


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the similarity of test users' recommendations by ingredient, category, cuisine and numeric features."""
    return hybrid_recommender(spark, data_dir, TEST_PANEL).explained()


def user_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise similarity of test users' recommendation lists for both hybrid recommenders."""
    return list_metrics.panel_similarity(
        hybrid_recommender(spark, data_dir, TEST_PANEL).by_method(), "method"
    )


def recommender_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each test user's bag-of-words, nearest-neighbour and cosine recommendations."""
    hybrid_recommendations, bow_recommendations = run_concurrently(
        spark,
        lambda: hybrid_recommender(spark, data_dir, TEST_PANEL).by_method(),
        lambda: word_count_recommender(spark, data_dir, TEST_PANEL).lists(),
    )
    recommendations = hybrid_recommendations.select("user_id", "method", "id").union(
        bow_recommendations.select("user_id", F.lit("bow"), "id")
    )
    return list_metrics.method_overlap(
        read_table(spark, data_dir, TEST_PANEL),
        recommendations,
        ["bow", KNN, VECTOR_SPACE],
    )


def feature_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping each feature block affects the test users' cosine recommendations.

    `n_kept` counts the recommendations shared with the baseline that uses all blocks.
    """
    recommender = hybrid_recommender(spark, data_dir, TEST_PANEL)
    variants = {
        "none": recommender,
        **{block: recommender.without(block) for block in BLOCKS},
    }

    def recommend_without(block: str) -> DataFrame:
        return (
            variants[block]
            .lists(["title"])
            .select(F.lit(block).alias("dropped_block"), "user_id", "id", "title")
        )

    recommendations = checkpoint(
        reduce(
            DataFrame.union,
            run_concurrently(spark, *(partial(recommend_without, b) for b in variants)),
        )
    )
    unchanged = recommendations.join(
        recommendations.filter(F.col("dropped_block") == "none"),
        ["user_id", "id"],
        "left_semi",
    )
    return (
        list_metrics.evaluate(
            recommendations,
            "dropped_block",
            list(variants),
            recommender.vectors.count(),
        )
        .join(unchanged.groupBy("dropped_block").count(), "dropped_block", "left")
        .select(
            "dropped_block",
            F.zeroifnull("count").alias("n_kept"),
            "coverage",
            "personalization",
        )
    )


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipe's hop distance from the test users' seeds in the neighbour graph; null if unreachable."""
    recommender = hybrid_recommender(spark, data_dir, TEST_PANEL)
    hop_distances = compute_hop_distances(
        recommender.distinct_seeds().rows,
        build_neighbour_table(measure_size(recommender.vectors)),
    )
    return recommender.vectors.select("id").join(hop_distances, "id", "left")


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged recommender's cumulative catalogue coverage by day."""
    return list_metrics.coverage_by_day(
        shown_titles(spark, data_dir), complete_recipes(spark, data_dir).count()
    )


def approx_list_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct titles, users and coverage per logged recommender."""
    sketches = overwrite_table(
        list_metrics.daily_sketches(shown_titles(spark, data_dir)),
        output_dir,
        "daily_sketches",
    )
    return list_metrics.coverage_from_sketches(
        sketches, complete_recipes(spark, data_dir).count()
    )


def list_personalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged recommender's personalization and each user's mean list similarity to its other users."""
    return list_metrics.user_similarity(shown_titles(spark, data_dir), "recommender")


def title_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per title, including recipes never shown and retired titles still being shown."""
    return list_metrics.compute_exposure(
        shown_titles(spark, data_dir), complete_recipes(spark, data_dir)
    )


def list_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, hit rate and MRR per logged recommender. A hit is a shown title the user later requested."""
    return list_metrics.compute_relevance_metrics(
        shown_titles(spark, data_dir), read_table(spark, data_dir, "title_requests")
    )
