"""Jobs for title matching and similar-recipe recommendations."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.kernels.nearest import EUCLIDEAN
from tastemill.operators import titles
from tastemill.operators.classifier import labelled
from tastemill.operators.cleaning import drop_missing
from tastemill.operators.diversity import diversify
from tastemill.operators.features import HybridFeatureModel
from tastemill.operators.histories import history_lists
from tastemill.operators.joins import lookup_join, materialize
from tastemill.operators.recommenders import (
    LIST_LENGTH,
    Recommender,
    diff_lists,
    build_neighbour_table,
    find_similar_recipes,
)
from tastemill.operators.revisions import apply_revisions, new_recipes
from tastemill.operators.title_index import METHODS, TitleIndex
from tastemill.plans.inputs import (
    ALL_USERS,
    TEST_PANEL,
    complete_recipes,
    hybrid_catalogue,
    hybrid_recommender,
    stop_words,
    text_catalogue,
    word_count_recommender,
)
from tastemill.session import run_concurrently, repartition_if_small
from tastemill.sources.storage import (
    VersionedTable,
    checkpoint,
    resolve_output_dir,
    overwrite_table,
)
from tastemill.sources.tables import read_table

# Target recall for the approximate nearest-neighbour jobs, leaving a wide margin above 90%.
APPROXIMATE_RECALL = 0.96


def lookup_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the first recipe with the same title, ignoring case. Unmatched requests are kept."""
    requests = (
        read_table(spark, data_dir, "title_requests")
        .select("request_id", "query_title")
        .distinct()
    )
    title_lookup = titles.build_title_lookup(text_catalogue(spark, data_dir))
    return titles.match_exactly(requests, "query_title", title_lookup).select(
        "request_id", "id", "title", "n_matches"
    )


def fuzzy_match_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each user's liked title to the closest recipe title."""
    users = read_table(spark, data_dir, ALL_USERS)
    recipes = complete_recipes(spark, data_dir)
    return titles.match_closest(users, "liked_title", recipes).select(
        "user_id", "matched_title", "ratio", "id"
    )


def approx_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each requested title using a cheaper, approximate search.

    The match ratio is within 0.02 of the best ratio whenever the best is at least 0.8.
    """
    requests = read_table(spark, data_dir, "title_requests").filter(
        F.col("query_title") != ""
    )
    queries = requests.groupBy(F.col("query_title").alias("query")).agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    recipes = complete_recipes(spark, data_dir)
    matches = titles.closest_titles(
        queries.select("query"), recipes, tolerance=0.019, search_from=0.8
    )
    return queries.join(matches, "query", "left").withColumnRenamed(
        "query", "query_title"
    )


def recommend_bow(
    spark: SparkSession, data_dir: str, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's `top_n` recipes by bag-of-words similarity to their liked recipe."""
    recs = word_count_recommender(spark, data_dir, ALL_USERS).lists(["title"], k=top_n)
    return recs.select(
        "user_id", "rank", "seed_id", "id", "title", F.col("score").alias("similarity")
    )


def recommend_cosine(
    spark: SparkSession, data_dir: str, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return each test user's `top_n` recipes by cosine similarity over the hybrid features."""
    return hybrid_recommender(spark, data_dir, TEST_PANEL).by_cosine(top_n)


def recommend_knn(
    spark: SparkSession, data_dir: str, top_n: int = LIST_LENGTH
) -> DataFrame:
    """Return each test user's `top_n` nearest recipes by Euclidean distance over the hybrid features."""
    return hybrid_recommender(spark, data_dir, TEST_PANEL).by_distance(top_n)


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = LIST_LENGTH,
) -> DataFrame:
    """Write cosine and KNN recommendations for all users, plus a table of users with no title match."""
    output_dir = resolve_output_dir(spark, output_dir)
    recommender = hybrid_recommender(spark, data_dir, ALL_USERS)
    overwrite_table(recommender.unmatched(), output_dir, "unmatched_users")
    return overwrite_table(recommender.by_method(top_n), output_dir, "recommendations")


def stored_title_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lengths: Sequence[int] = (LIST_LENGTH, 25),
) -> DataFrame:
    """Write a `title_index` once, then query it with the test users' titles for each method and list length.

    Rank 0 marks an unmatched title. Use `TitleIndex.load` or the `ask` command to query other titles.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/title_index"
    TitleIndex.build(
        repartition_if_small(read_table(spark, data_dir, "recipes"), "id"),
        stop_words(spark, data_dir),
        path,
    )
    index = TitleIndex.load(spark, path)
    queries = read_table(spark, data_dir, TEST_PANEL).select(
        F.col("liked_title").alias("query_title")
    )

    def query_index(method: str, top_n: int) -> DataFrame:
        recs = index.answer(queries, method, top_n)
        return recs.select(
            "query_title",
            F.lit(method).alias("method"),
            F.lit(top_n).alias("top_n"),
            *recs.columns[1:],
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(query_index, *args) for args in product(METHODS, lengths))
        ),
    )


def approx_knn_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest-neighbour recipes per user, with at least 90% recall."""
    recs = hybrid_recommender(spark, data_dir, ALL_USERS).from_graph(
        EUCLIDEAN, APPROXIMATE_RECALL
    )
    return recs.select(
        "user_id", "rank", "seed_id", "id", F.col("score").alias("distance")
    )


def recommend_from_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = LIST_LENGTH,
) -> DataFrame:
    """Write each user's recommendations, ranked by mean similarity to the recipes in their request history.

    Guests have no history and are skipped. Unmatched titles are also written, with their request counts.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    recipes = hybrid_catalogue(spark, data_dir)
    requests = (
        read_table(spark, data_dir, "title_requests")
        .select("request_id", "user_id", "query_title")
        .distinct()
    )
    vectors, matches = run_concurrently(
        spark,
        lambda: checkpoint(
            HybridFeatureModel.fit(recipes, stop_words(spark, data_dir)).vectors(
                recipes
            )
        ),
        lambda: checkpoint(
            titles.match_closest(requests, "query_title", recipes).drop(
                "matched_title", "ratio"
            )
        ),
    )
    unmatched_titles = (
        matches.filter(F.isnull("id"))
        .groupBy("query_title")
        .agg(F.count("*").alias("n_requests"))
    )
    overwrite_table(unmatched_titles, output_dir, "titles_not_found")
    recs = history_lists(
        matches.select("user_id", F.col("id").alias("seed_id")).dropna(), vectors, top_n
    )
    recs_with_titles = lookup_join(
        checkpoint(recs), recipes.select("id", "title"), ["id"]
    )
    return overwrite_table(
        recs_with_titles.select(
            "user_id", "n_requests", "rank", "id", "title", "score"
        ),
        output_dir,
        "history_lists",
    )


def recommend_tasty_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's ten most similar recipes among those with enough ratings and a tasty label."""
    recommender = hybrid_recommender(spark, data_dir, TEST_PANEL)
    display_columns = ["title", "rating_avg", "rating_val"]
    recs = recommender.lists(
        display_columns,
        among=labelled(recommender.recipes).filter(F.col("is_tasty") == 1),
    )
    return recs.select(
        "user_id", "rank", "id", *display_columns, F.col("score").alias("similarity")
    )


def recommend_diversified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly re-rank all users' cosine recommendations to improve title coverage and personalization.

    `original_rank` is a recipe's rank by similarity alone. No recipe displaces one whose similarity is
    higher by more than 0.06.
    """
    return diversify(hybrid_recommender(spark, data_dir, ALL_USERS))


def all_recipe_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exact ten nearest neighbours of every recipe."""
    recipes = hybrid_catalogue(spark, data_dir)
    vectors = materialize(
        HybridFeatureModel.fit(recipes, stop_words(spark, data_dir)).vectors(recipes)
    )
    return overwrite_table(
        build_neighbour_table(vectors), output_dir, "recipe_neighbours"
    )


def approx_recipe_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ten neighbours of every recipe using a cheaper, approximate search with over 90% recall."""
    recipes = hybrid_catalogue(spark, data_dir)
    vectors = materialize(
        HybridFeatureModel.fit(recipes, stop_words(spark, data_dir)).vectors(recipes)
    )
    return overwrite_table(
        build_neighbour_table(vectors, recall=APPROXIMATE_RECALL),
        output_dir,
        "approx_recipe_neighbours",
    )


def recommend_for_new_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar catalogue recipes for each recipe added by a revision, without refitting."""
    recipes = hybrid_catalogue(spark, data_dir)
    added_recipes = new_recipes(
        read_table(spark, data_dir, "recipes"),
        read_table(spark, data_dir, "recipe_revisions"),
    )
    feature_model = HybridFeatureModel.fit(recipes, stop_words(spark, data_dir))
    queries, candidates = run_concurrently(
        spark,
        lambda: materialize(feature_model.vectors(added_recipes)),
        lambda: checkpoint(feature_model.vectors(recipes)),
    )
    neighbours = find_similar_recipes(
        queries, candidates, recipes.select("id", "title")
    )
    return neighbours.select(
        F.col("query_id").alias("new_id"),
        "rank",
        "id",
        "title",
        F.col("score").alias("similarity"),
    )


def recommendations_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the test users' stored cosine recommendations from the revised catalogue and return the diff.

    Revisions shift every z-score and IDF, and may change which recipe a title matches, so this is a full refresh.
    If the table does not exist yet, it is first built from the unrevised catalogue.
    """
    recs_table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/cosine_lists"
    )

    def build_revised_recs() -> DataFrame:
        recipes = read_table(spark, data_dir, "recipes")
        revisions = read_table(spark, data_dir, "recipe_revisions")
        revised_recipes = repartition_if_small(
            checkpoint(drop_missing(apply_revisions(recipes, revisions))), "id"
        )
        users = read_table(spark, data_dir, TEST_PANEL)
        return Recommender.hybrid(
            users, revised_recipes, stop_words(spark, data_dir)
        ).by_cosine()

    old_recs, new_recs = run_concurrently(
        spark,
        lambda: recs_table.read_or_build(lambda: recommend_cosine(spark, data_dir)),
        build_revised_recs,
    )
    return diff_lists(old_recs, recs_table.replace(new_recs))
