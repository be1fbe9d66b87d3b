"""Recommend recipes similar to each user's liked title.

The liked title is resolved to a `seed_id`. Recommendations are computed once per distinct seed and then joined
back to the users, so a recipe liked by a third of all users costs no more than any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import strip
from tastemill.kernels.nearest import COSINE, EUCLIDEAN
from tastemill.operators import list_metrics
from tastemill.operators.features import HybridFeatureModel, WordCounts
from tastemill.operators.joins import (
    Sized,
    lookup_join,
    materialize,
    measure_size,
    bloom_prefilter,
)
from tastemill.operators.neighbour_graph import build_neighbour_graph
from tastemill.operators.neighbours import nearest
from tastemill.operators.titles import build_title_lookup, match_closest, match_exactly
from tastemill.operators.vectors import block_dot_products, l2_norm, without_block
from tastemill.session import run_concurrently
from tastemill.sources.storage import checkpoint

LIST_LENGTH = 10

# The two hybrid methods, which rank by cosine similarity and by Euclidean distance respectively.
VECTOR_SPACE, KNN = "vector_space", "knn"

_BYTES_PER_HIT = 64


def find_similar_recipes(
    queries: Sized,
    candidates: DataFrame,
    attributes: DataFrame | None = None,
    k: int = LIST_LENGTH,
    metrics: Sequence[str] = (COSINE,),
    recall: float = 1.0,
) -> DataFrame:
    """Return the hits from `nearest`, joined to `attributes` on `id` if provided."""
    hits = nearest(queries, candidates, k, metrics, recall)
    if attributes is None:
        return hits
    max_hits = queries.count * k * len(metrics)
    sized_hits = Sized(hits, max_hits, max_hits * _BYTES_PER_HIT)
    if not sized_hits.is_small:
        # Most recipes are never recommended, so prefilter to avoid shuffling their attributes.
        sized_hits = sized_hits.narrowed(checkpoint(hits))
        attributes = bloom_prefilter(attributes, sized_hits, "id")
    return attributes.join(sized_hits.for_join(), "id")


def build_neighbour_table(
    vectors: Sized, k: int = LIST_LENGTH, recall: float = 1.0
) -> DataFrame:
    """Return each recipe's `k` most similar other recipes as `id`, `rank`, `neighbour_id` and `similarity`.

    A `recall` below 1 uses an approximate neighbour graph, whose cost per recipe barely grows with catalogue size.
    """
    hits = (
        nearest(vectors, vectors.rows, k)
        if recall == 1
        else build_neighbour_graph(vectors, k, recall=recall).lists
    )
    return hits.select("query_id", "rank", "id", "score").toDF(
        "id", "rank", "neighbour_id", "similarity"
    )


def exact_seeds(askers: DataFrame, key: str, column: str, titles: DataFrame) -> Sized:
    """Return each `key` in `askers` with the `seed_id` whose title equals the text in `column`, ignoring case."""
    return materialize(
        match_exactly(askers, column, titles).select(key, F.col("id").alias("seed_id"))
    )


def fuzzy_match_seeds(users: DataFrame, recipes: DataFrame) -> Sized:
    """Return each `user_id` with the `seed_id` whose title best matches their `liked_title`."""
    return materialize(
        match_closest(users, "liked_title", recipes).select(
            "user_id", F.col("id").alias("seed_id")
        )
    )


@dataclass(frozen=True)
class Recommender:
    """Content-based recommender over a recipe catalogue and its vector table.

    `seeds` has one row per requester, with a null `seed_id` if no title matched.
    """

    recipes: DataFrame
    vectors: DataFrame
    seeds: Sized

    @classmethod
    def hybrid(
        cls, users: DataFrame, recipes: DataFrame, stop_words: DataFrame
    ) -> Self:
        """Build a hybrid-vector recommender with fuzzy title matching. Recipes must have no missing fields."""
        vectors, seeds = run_concurrently(
            recipes.sparkSession,
            lambda: checkpoint(
                HybridFeatureModel.fit(recipes, stop_words).vectors(recipes)
            ),
            lambda: fuzzy_match_seeds(users, recipes),
        )
        return cls(recipes, vectors, seeds)

    @classmethod
    def word_counts(
        cls, users: DataFrame, recipes: DataFrame, stop_words: DataFrame
    ) -> Self:
        """Build a bag-of-words recommender with case-insensitive exact title matching.

        Recipes must have a title and ingredients.
        """
        vectors, seeds = run_concurrently(
            recipes.sparkSession,
            lambda: checkpoint(WordCounts(recipes, stop_words).vectors()),
            lambda: exact_seeds(
                users, "user_id", "liked_title", build_title_lookup(recipes)
            ),
        )
        return cls(recipes, vectors, seeds)

    def without(self, block: str) -> Self:
        """Return a copy of this recommender with the same seeds and one feature block removed."""
        return replace(self, vectors=without_block(self.vectors, block))

    def unmatched(self) -> DataFrame:
        """Return the requesters whose title had no match and who therefore get no recommendations."""
        return self.seeds.rows.filter(F.isnull("seed_id")).drop("seed_id")

    def distinct_seeds(self) -> Sized:
        """Return the `id` of each distinct seed recipe."""
        return self.seeds.narrowed(
            self.seeds.rows.select(F.col("seed_id").alias("id")).dropna().distinct()
        )

    def seed_vectors(self) -> Sized:
        """Return the vectors of the distinct seeds."""
        return materialize(
            self.vectors.join(self.distinct_seeds().for_join(), "id", "left_semi")
        )

    def per_seed(
        self,
        attributes: Sequence[str] = (),
        k: int = LIST_LENGTH,
        metrics: Sequence[str] = (COSINE,),
        among: DataFrame | None = None,
        recall: float = 1.0,
    ) -> DataFrame:
        """Return the top `k` recipes per distinct seed and metric, optionally restricted to the ids in `among`."""
        candidates = (
            self.vectors
            if among is None
            else self.vectors.join(among.select("id"), "id", "left_semi")
        )
        recipe_attributes = (
            self.recipes.select("id", *attributes) if attributes else None
        )
        hits = find_similar_recipes(
            self.seed_vectors(), candidates, recipe_attributes, k, metrics, recall
        )
        return hits.withColumnRenamed("query_id", "seed_id")

    def lists(
        self, attributes: Sequence[str] = (), keep_unanswered: bool = False, **options
    ) -> DataFrame:
        """Join the `per_seed` recommendations to the requesters on `seed_id`.

        With `keep_unanswered`, requesters with no seed or no recommendations get one row with rank 0 and nulls.
        """
        how = "left" if keep_unanswered else "inner"
        return lookup_join(
            self.seeds.rows, self.per_seed(attributes, **options), ["seed_id"], how
        ).fillna({"rank": 0})

    def from_graph(self, metric: str, recall: float, k: int = LIST_LENGTH) -> DataFrame:
        """Return recommendations from a neighbour graph of the catalogue, refined to reach `recall` on the seeds."""
        graph = build_neighbour_graph(
            measure_size(self.vectors),
            k,
            metric,
            recall,
            self.seed_vectors(),
            only_judged=True,
        )
        return lookup_join(
            self.seeds.rows,
            graph.lists.withColumnRenamed("query_id", "seed_id"),
            ["seed_id"],
        )

    def by_method(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return recommendations for both hybrid methods from a single search. KNN results have stripped titles."""
        is_knn = F.col("metric") == EUCLIDEAN
        return self.lists(["title"], k=k, metrics=(COSINE, EUCLIDEAN)).select(
            "user_id",
            F.when(is_knn, KNN).otherwise(VECTOR_SPACE).alias("method"),
            "rank",
            "seed_id",
            "id",
            F.when(is_knn, strip(F.col("title")))
            .otherwise(F.col("title"))
            .alias("title"),
            "score",
        )

    def evaluate(self, recommendations: DataFrame) -> DataFrame:
        """Compute coverage and personalization for the output of `by_method`.

        Users without recommendations are only counted in `n_skipped`.
        """
        metrics = list_metrics.evaluate(
            recommendations, "method", [VECTOR_SPACE, KNN], self.vectors.count()
        )
        n_skipped = (self.seeds.count - F.col("n_users")).alias("n_skipped")
        return metrics.select(
            "method", "n_users", n_skipped, "n_titles", "coverage", "personalization"
        )

    def by_cosine(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top `k` recipes by cosine similarity, with title, category, cuisine and rating."""
        columns = ["title", "category", "cuisine", "rating_avg"]
        return self.lists(columns, k=k).select(
            "user_id", "rank", "id", *columns, F.col("score").alias("similarity")
        )

    def explained(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top `k` recipes, with each block's contribution to the similarity as `from_<block>`."""
        vector = F.struct(
            "terms", "weights", "tags", "numerics", l2_norm().alias("length")
        )
        queries = self.seed_vectors()
        hits = find_similar_recipes(
            queries, self.vectors, self.vectors.select("id", vector.alias("hit")), k
        )
        seeds = queries.narrowed(
            queries.rows.select(F.col("id").alias("query_id"), vector.alias("seed"))
        )
        contributions = {
            f"from_{block}": product / (F.col("seed.length") * F.col("hit.length"))
            for block, product in block_dot_products(
                F.col("seed"), F.col("hit")
            ).items()
        }
        seed_hits = (
            hits.join(seeds.for_join(), "query_id")
            .withColumns(contributions)
            .drop("seed", "hit")
        )
        user_hits = lookup_join(
            self.seeds.rows,
            seed_hits.withColumnRenamed("query_id", "seed_id"),
            ["seed_id"],
        )
        return user_hits.select(
            "user_id",
            "rank",
            "seed_id",
            "id",
            F.col("score").alias("similarity"),
            *contributions,
        )

    def by_distance(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's `k` nearest recipes by Euclidean distance, with stripped titles."""
        return self.lists(["title"], k=k, metrics=(EUCLIDEAN,)).select(
            "user_id",
            "rank",
            "id",
            strip(F.col("title")).alias("title"),
            F.col("score").alias("distance"),
        )


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of the users' recommendations, labelling each entry added, dropped, same or moved."""
    old_ranks = old.select("user_id", "id", F.col("rank").alias("old_rank"))
    new_ranks = new.select("user_id", "id", F.col("rank").alias("new_rank"))
    change = (
        F.when(F.isnull("old_rank"), "added")
        .when(F.isnull("new_rank"), "dropped")
        .when(F.col("old_rank") == F.col("new_rank"), "same")
        .otherwise("moved")
    )
    return old_ranks.join(new_ranks, ["user_id", "id"], "full").withColumn(
        "change", change
    )
