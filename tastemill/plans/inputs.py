"""Shared job inputs: cleaned views of the input tables and the models fitted on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.times import utc_date
from tastemill.operators.classifier import UNRATED_NUMERICS, TastyModel, labelled
from tastemill.operators.cleaning import RATING_FIELDS, TEXT_FIELDS, drop_missing
from tastemill.operators.features import HybridFeatureModel
from tastemill.operators.fetches import is_successful_fetch
from tastemill.operators.recommenders import Recommender
from tastemill.session import repartition_if_small
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import read_table

ALL_USERS, TEST_PANEL = "user_likes", "test_users"


def complete_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes with no missing values."""
    return drop_missing(read_table(spark, data_dir, "recipes"))


def rated_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes with a mean rating and a rating count. Other fields may be missing."""
    return drop_missing(read_table(spark, data_dir, "recipes"), RATING_FIELDS)


def _repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition and checkpoint a small scan so later steps do not repeat the shuffle. Leave large scans unchanged."""
    repartitioned = repartition_if_small(df, "id")
    return df if repartitioned is df else checkpoint(repartitioned)


def hybrid_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete recipes, partitioned for text processing."""
    return _repartition_small_scan(complete_recipes(spark, data_dir))


def text_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes with a title and ingredients, partitioned for text processing."""
    return _repartition_small_scan(
        drop_missing(read_table(spark, data_dir, "recipes"), TEXT_FIELDS)
    )


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words to exclude from vocabularies."""
    return read_table(spark, data_dir, "stop_words")


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful fetches from the crawl log."""
    return repartition_if_small(
        read_table(spark, data_dir, "recipe_pages").filter(is_successful_fetch()),
        "page_id",
    )


def shown_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged impressions with a non-null title, adding their UTC date as `shown_day`."""
    impressions = read_table(spark, data_dir, "shown_lists").dropna(subset="title")
    return impressions.withColumn("shown_day", utc_date(F.col("shown_at")))


def hybrid_recommender(
    spark: SparkSession, data_dir: str, users_table: str
) -> Recommender:
    """Build the hybrid recommender for the users in `users_table`."""
    recipes = hybrid_catalogue(spark, data_dir)
    return Recommender.hybrid(
        read_table(spark, data_dir, users_table), recipes, stop_words(spark, data_dir)
    )


def word_count_recommender(
    spark: SparkSession, data_dir: str, users_table: str
) -> Recommender:
    """Build the bag-of-words recommender for the users in `users_table`."""
    recipes = text_catalogue(spark, data_dir)
    return Recommender.word_counts(
        read_table(spark, data_dir, users_table), recipes, stop_words(spark, data_dir)
    )


def train_content_model(spark: SparkSession, data_dir: str) -> TastyModel:
    """Train a TastyModel on all reliably rated recipes. It uses no rating features, so it can score unrated ones."""
    training_data = labelled(hybrid_catalogue(spark, data_dir))
    return TastyModel.fit(
        training_data,
        HybridFeatureModel.fit(
            training_data, stop_words(spark, data_dir), UNRATED_NUMERICS
        ),
    )
