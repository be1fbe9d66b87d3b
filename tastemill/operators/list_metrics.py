"""Coverage and personalization metrics for recommendation lists.

Both metrics use each user's set of distinct titles within a `group`, such as a recommender.
Personalization is 1 minus the mean pairwise cosine similarity of those sets. It is computed without a
self-join: if each user's titles are weighted by 1 / sqrt(set size), the sum of the squared per-title
totals equals the sum of the similarities of all ordered user pairs, including self-pairs.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import clamp
from tastemill.operators.joins import lookup_join, materialize
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table

_USERS_PER_TILE = 1000


def catalogue_coverage(n_titles: Column | str, n_recipes: int) -> Column:
    """Return the ratio of distinct titles to catalogue rows, or null if the catalogue is empty."""
    return F.try_divide(n_titles, F.lit(n_recipes)).alias("coverage")


def title_sets(lists: DataFrame, group: str) -> DataFrame:
    """Return the distinct (group, user, title) rows, dropping null titles."""
    return lists.dropna(subset="title").select(group, "user_id", "title").distinct()


def _with_user_weights(user_titles: DataFrame, *group: str) -> DataFrame:
    user_titles = checkpoint(user_titles)
    set_sizes = user_titles.groupBy(*group, "user_id").agg(F.count("*").alias("size"))
    return lookup_join(user_titles, set_sizes, [*group, "user_id"]).withColumn(
        "own_weight", 1 / F.sqrt("size")
    )


def _aggregate_by_title(weighted: DataFrame, *group: str) -> DataFrame:
    return weighted.groupBy(*group, "title").agg(
        F.count("*").alias("holders"),
        F.sum("own_weight").alias("weight"),
        F.sum(1 / F.col("size")).alias("user_share"),
    )


def title_weights(user_titles: DataFrame, *group: str) -> DataFrame:
    """Compute the per-title metric inputs `holders`, `weight` and `user_share`, each summed over users."""
    return _aggregate_by_title(_with_user_weights(user_titles, *group), *group)


def summarize_weights(weights: DataFrame, group: str) -> DataFrame:
    """Compute `n_users`, `n_titles` and `personalization` per group from the output of `title_weights`."""
    n_users = F.round(F.sum("user_share"))
    mean_similarity = (F.sum(F.pow("weight", 2)) - n_users) / (n_users * (n_users - 1))
    personalization = (
        F.when(n_users < 2, 1.0)
        .when(F.min("holders") == n_users, 0.0)
        .when(F.max("holders") == 1, 1.0)
        .otherwise(clamp(1 - mean_similarity, F.lit(0.0), F.lit(1.0)))
    )
    return weights.groupBy(group).agg(
        n_users.cast("bigint").alias("n_users"),
        F.count("*").alias("n_titles"),
        personalization.alias("personalization"),
    )


def evaluate(
    lists: DataFrame, group: str, groups: Sequence[str], n_recipes: int
) -> DataFrame:
    """Compute user and title counts, coverage and personalization for all `groups`, including those with no lists.

    Each user has one list per group, so collecting their titles gives the set size without a join.
    """
    sets = (
        lists.dropna(subset=["user_id", "title"])
        .groupBy(group, "user_id")
        .agg(F.collect_set("title").alias("set"))
    )
    titles = sets.withColumn("size", F.size("set")).select(
        group, "size", F.explode("set").alias("title")
    )
    metrics = summarize_weights(
        _aggregate_by_title(titles.withColumn("own_weight", 1 / F.sqrt("size")), group),
        group,
    )
    return (
        literal_table(
            lists.sparkSession, f"{group} string", [(name,) for name in groups]
        )
        .join(metrics, group, "left")
        .fillna({"n_users": 0, "n_titles": 0, "personalization": 1.0})
        .select(
            group,
            "n_users",
            "n_titles",
            catalogue_coverage("n_titles", n_recipes),
            "personalization",
        )
    )


def user_similarity(lists: DataFrame, group: str) -> DataFrame:
    """Return each user's mean similarity to the other users in the group, along with the group's personalization."""
    weighted = _with_user_weights(title_sets(lists, group), group)
    weights = materialize(_aggregate_by_title(weighted, group))
    similarity_sum = F.sum(
        F.col("own_weight") * (F.col("weight") - F.col("own_weight"))
    )
    per_user = (
        lookup_join(weighted, weights, [group, "title"])
        .groupBy(group, "user_id")
        .agg(F.count("*").alias("n_titles"), similarity_sum.alias("shared"))
    )
    mean_similarity = F.when(
        F.col("n_users") > 1,
        F.least(F.col("shared") / (F.col("n_users") - 1), F.lit(1.0)),
    )
    return lookup_join(
        per_user, summarize_weights(weights.rows, group).drop("n_titles"), [group]
    ).select(
        group,
        "user_id",
        "n_titles",
        mean_similarity.alias("mean_similarity"),
        "personalization",
    )


def panel_similarity(lists: DataFrame, group: str) -> DataFrame:
    """Compute the pairwise cosine similarity of the top-k lists of users in an evaluation panel.

    The output has one row per ordered pair, so it only suits panels; `user_similarity` scales to any
    number of users. Large panels are partitioned into tiles so that no task compares more than one tile's users.
    """
    sets = materialize(
        lists.groupBy(group, "user_id").agg(F.collect_set("title").alias("titles"))
    )
    n_buckets = max(1, math.ceil(sets.count / _USERS_PER_TILE))
    join_keys = [group, "part_a", "part_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return (
            sets.rows.toDF(group, f"user_{suffix}", f"titles_{suffix}")
            .withColumn(
                f"part_{suffix}", F.pmod(F.hash(f"user_{suffix}"), F.lit(n_buckets))
            )
            .withColumn(
                f"part_{other_suffix}",
                F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))),
            )
            .repartition(n_buckets * n_buckets, *join_keys)
        )

    n_shared = F.size(F.array_intersect("titles_a", "titles_b"))
    similarity = n_shared / F.sqrt(F.size("titles_a") * F.size("titles_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .filter(F.col("user_a") != F.col("user_b"))
        .select(
            group,
            "user_a",
            "user_b",
            n_shared.alias("n_shared"),
            similarity.alias("similarity"),
        )
    )


def method_overlap(
    users: DataFrame, lists: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Compute the overlap in top-k recipe ids for each user and pair of methods."""

    def build_overlap_struct(a: str, b: str) -> Column:
        n_shared = F.size(F.array_intersect(a, b))
        return F.struct(
            F.lit(a).alias("method_a"),
            F.lit(b).alias("method_b"),
            F.size(a).alias("n_a"),
            F.size(b).alias("n_b"),
            n_shared.alias("n_shared"),
            F.try_divide(n_shared, F.size(a) + F.size(b) - n_shared).alias("jaccard"),
        )

    ids = [
        F.collect_list(F.when(F.col("method") == method, F.col("id"))).alias(method)
        for method in methods
    ]
    per_user = (
        users.select("user_id")
        .unionByName(lists, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*ids)
    )
    return per_user.select(
        "user_id",
        F.inline(
            F.array(*(build_overlap_struct(*pair) for pair in combinations(methods, 2)))
        ),
    )


def coverage_by_day(impressions: DataFrame, n_recipes: int) -> DataFrame:
    """Compute daily and cumulative distinct title counts and cumulative coverage per `recommender` and `shown_day`."""
    # The collected sets and the window partitions below are both bounded by the number of calendar days.
    days_shown = impressions.groupBy("recommender", "title").agg(
        F.sort_array(F.collect_set("shown_day")).alias("days")
    )
    cumulative_titles = F.sum("n_first_shown").over(
        Window.partitionBy("recommender").orderBy("shown_day")
    )
    return (
        days_shown.select(
            "recommender", F.posexplode("days").alias("day_no", "shown_day")
        )
        .groupBy("recommender", "shown_day")
        .agg(
            F.count("*").alias("n_titles"),
            F.count_if(F.col("day_no") == 0).alias("n_first_shown"),
        )
        .select(
            "recommender",
            "shown_day",
            "n_titles",
            cumulative_titles.alias("n_titles_so_far"),
        )
        .select("*", catalogue_coverage("n_titles_so_far", n_recipes))
    )


def daily_sketches(impressions: DataFrame, log_size: int = 14) -> DataFrame:
    """Build theta sketches of titles and users per `recommender` and `shown_day`, with a standard error under 1%.

    Theta sketches are insensitive to input order and duplicates. Values are hashed first because the
    sketch would otherwise ignore empty strings.
    """
    return impressions.groupBy("recommender", "shown_day").agg(
        F.theta_sketch_agg(F.xxhash64("title"), log_size).alias("titles"),
        F.theta_sketch_agg(F.xxhash64("user_id"), log_size).alias("users"),
    )


def coverage_from_sketches(
    sketches: DataFrame, n_recipes: int, log_size: int = 14
) -> DataFrame:
    """Estimate distinct titles, users and coverage per recommender, for each day and merged across days ('all')."""
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, log_size)).alias(f"est_{name}")
        for name in ("titles", "users")
    )
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(F.col("shown_day").cast("string"), F.lit("all"))),
        )
        .groupBy("recommender", "period")
        .agg(F.lit(n_recipes).cast("bigint").alias("n_recipes"), *estimates)
        .select("*", catalogue_coverage("est_titles", n_recipes))
    )


def compute_exposure(impressions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the recipe, impression and user counts and the best rank of each title in the log or catalogue."""
    impression_stats = (
        impressions.select("title", "user_id", "list_id", "list_rank")
        .distinct()
        .groupBy("title")
        .agg(
            F.count("*").alias("n_shown"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("list_rank").alias("best_rank"),
        )
    )
    recipe_counts = recipes.groupBy("title").agg(F.count("*").alias("n_recipes"))
    return recipe_counts.join(impression_stats, "title", "full").fillna(
        0, ["n_recipes", "n_shown", "n_users"]
    )


def compute_relevance_metrics(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute precision, hit rate and mean reciprocal rank per recommender.

    An entry is a hit if the user requested its title (case-insensitive) at any time after it was shown. Only the
    latest request per user and title matters, so requests are deduplicated before the join.
    """
    join_keys = ["user_id", "title"]
    latest_requests = requests.groupBy(
        "user_id", F.lower("query_title").alias("title")
    ).agg(F.max("requested_at").alias("asked_at"))
    impressions = entries.select(
        "recommender",
        "list_id",
        "list_rank",
        "shown_at",
        "user_id",
        F.lower("title").alias("title"),
    )
    hit_rank = F.when(F.col("asked_at") > F.col("shown_at"), F.col("list_rank"))
    by_list = lookup_join(
        impressions, latest_requests.dropna(subset=join_keys), join_keys, "left"
    ).groupBy("recommender", "list_id")
    lists = by_list.agg(
        F.sort_array(F.collect_set("list_rank")).alias("ranks"),
        F.collect_set(hit_rank).alias("hits"),
    )
    n_entries = F.sum(F.size("ranks"))
    n_hits = F.sum(F.size("hits"))
    return lists.groupBy("recommender").agg(
        F.count("*").alias("n_lists"),
        n_entries.alias("n_entries"),
        n_hits.alias("n_hits"),
        (n_hits / n_entries).alias("precision"),
        F.avg(F.signum(F.size("hits"))).alias("hit_rate"),
        F.avg(F.zeroifnull(1 / F.array_position("ranks", F.array_min("hits")))).alias(
            "mean_reciprocal_rank"
        ),
    )
