"""Feature engineering jobs for the recommenders and the classifier."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.text import combined_text
from tastemill.operators.cleaning import TEXT_FIELDS, drop_missing
from tastemill.operators.features import HybridFeatureModel, WordCounts, fit_scalers
from tastemill.operators.levels import one_hot
from tastemill.operators.revisions import by_revision
from tastemill.operators.vocabulary import ingredient_statistics
from tastemill.plans.inputs import (
    complete_recipes,
    hybrid_catalogue,
    stop_words,
    text_catalogue,
)
from tastemill.session import run_concurrently, repartition_if_small
from tastemill.sources.storage import resolve_output_dir, overwrite_table
from tastemill.sources.tables import read_table
from tastemill.streaming.catalogue import Vocabulary


def combined_feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix and concatenate each recipe's seven fields into the input text for the bag-of-words recommender."""
    recipes = drop_missing(read_table(spark, data_dir, "recipes"), TEXT_FIELDS)
    return recipes.select("id", combined_text().alias("combined_text"))


def bow_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term occurrences in each recipe's combined text, for terms that appear in at least two recipes."""
    return WordCounts(
        text_catalogue(spark, data_dir), stop_words(spark, data_dir)
    ).counts()


def ingredient_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ingredient terms with their frequencies and inverse document frequencies."""
    vocabulary = ingredient_statistics(
        hybrid_catalogue(spark, data_dir), stop_words(spark, data_dir)
    )
    return overwrite_table(vocabulary, output_dir, "ingredient_vocabulary")


def ingredient_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each ingredient term in each recipe, L2-normalized per recipe."""
    recipes = hybrid_catalogue(spark, data_dir)
    return HybridFeatureModel.fit(
        recipes, stop_words(spark, data_dir), numerics=()
    ).term_weights(recipes)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of each recipe's category and cuisine."""
    return one_hot(complete_recipes(spark, data_dir), ["category", "cuisine"])


def standardized_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize rating, rating count and time to z-scores, so that no feature's scale dominates distances."""
    recipes = complete_recipes(spark, data_dir)
    _, scalers = fit_scalers(recipes)
    return recipes.select(
        "id", *(scaler.z_score().alias(f"z_{scaler.column}") for scaler in scalers)
    )


def hybrid_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each recipe's ingredient, category, cuisine and numeric features, and save the fitted model."""
    output_dir = resolve_output_dir(spark, output_dir)
    recipes = hybrid_catalogue(spark, data_dir)
    feature_model = HybridFeatureModel.fit(recipes, stop_words(spark, data_dir))
    features, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            feature_model.named_features(recipes), output_dir, "hybrid_features"
        ),
        lambda: feature_model.save(spark, f"{output_dir}/feature_fit"),
    )
    return features


def featurize_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the catalogue's feature model, then map new and updated recipes into the same feature space."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/feature_fit"
    HybridFeatureModel.fit(
        hybrid_catalogue(spark, data_dir), stop_words(spark, data_dir)
    ).save(spark, model_dir)
    revisions = by_revision(read_table(spark, data_dir, "recipe_revisions"))
    return (
        HybridFeatureModel.load(spark, model_dir)
        .named_features(revisions)
        .withColumnRenamed("id", "revision_id")
    )


def vocabulary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored term counts with each batch of revisions, and report which terms entered, left or stayed."""
    recipes = repartition_if_small(read_table(spark, data_dir, "recipes"), "id")
    vocabulary = Vocabulary(spark, recipes, stop_words(spark, data_dir), output_dir)
    vocabulary.backfill(read_table(spark, data_dir, "recipe_revisions"))
    return vocabulary.changes_since(0)
