"""Re-rank recommendations across all users to increase catalogue coverage with bounded relevance loss."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_fraction, random_index
from tastemill.operators.joins import lookup_join, materialize, measure_size
from tastemill.operators.neighbours import nearest
from tastemill.operators.ordering import top_per_group
from tastemill.operators.recommenders import LIST_LENGTH, Recommender
from tastemill.session import compute_task_count
from tastemill.sources.storage import checkpoint

_CANDIDATES_PER_TASK = 2_000_000
_POOL_GROWTH = 4


def _build_candidate_pools(
    recommender: Recommender, k: int, pool_size: int, max_loss: float
) -> DataFrame:
    """Return each seed's candidate recipes, scoring at most `max_loss` below its kth nearest neighbour.

    Pools start with up to `pool_size` recipes and grow until they hold `k` per user or run out of candidates.
    The first search sets the similarity threshold, which later searches push down so that tasks can prune early.
    """
    user_counts = recommender.seeds.rows.groupBy(F.col("seed_id").alias("id")).agg(
        F.count("*").alias("n_users")
    )
    active_seeds = recommender.seed_vectors()
    pools = []
    previous_size = 0
    kth_score = F.min(F.when(F.col("rank") <= k, F.col("score"))).over(
        Window.partitionBy("query_id")
    )
    while active_seeds.count or not pools:
        hits = nearest(active_seeds, recommender.vectors, pool_size).withColumn(
            "least", kth_score - max_loss
        )
        pools.append(
            checkpoint(
                hits.filter(
                    (F.col("rank") > previous_size) & (F.col("score") >= F.col("least"))
                )
            )
        )
        full_pools = (
            pools[-1]
            .filter(F.col("rank") == pool_size)
            .selectExpr("query_id AS id", "-least AS worst_cost")
        )
        seeds_to_expand = full_pools.join(
            user_counts.filter(F.col("n_users") * k > pool_size), "id", "left_semi"
        )
        active_seeds = materialize(
            active_seeds.rows.drop("worst_cost").join(seeds_to_expand, "id")
        )
        previous_size = pool_size
        pool_size = pool_size * _POOL_GROWTH
    candidates = measure_size(
        reduce(DataFrame.union, pools).selectExpr(
            "query_id AS seed_id", "rank", "id", "score"
        )
    )
    return recommender.recipes.select("id", "title").join(candidates.for_join(), "id")


def diversify(
    recommender: Recommender,
    k: int = LIST_LENGTH,
    n_candidates: int = 50,
    max_loss: float = 0.06,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select `k` recipes per user from `n_candidates` similar ones, favouring titles with low exposure.

    A user's candidates are their seed recipe's top `k` plus a random slice of the rest of its pool, which grows
    with the seed's user count. This fixes the work per user while spreading a seed's users over many recipes.

    Each candidate title is assigned to one well-matched user, for whom it gets a score bonus. For other
    users it gets a penalty that grows with the number of baseline top-k lists containing it. The penalty
    is partly randomized per user, so users with the same seed get different lists. Bonus and penalty
    together span `max_loss`, so no recipe displaces one whose similarity is more than `max_loss` higher.
    """
    seed_window = Window.partitionBy("seed_id")
    pools = materialize(
        _build_candidate_pools(recommender, k, n_candidates, max_loss)
        .withColumnsRenamed({"rank": "original_rank", "score": "similarity"})
        .withColumn(
            "shortfall", F.max("similarity").over(seed_window) - F.col("similarity")
        )
        .withColumn(
            "is_repeat",
            F.rank().over(
                Window.partitionBy("seed_id", "title").orderBy("original_rank")
            )
            > 1,
        )
    )
    jitter = random_fraction(seed, "diversify", "user_id", "id")
    n_tasks = compute_task_count(
        pools.rows.sparkSession,
        recommender.seeds.count * n_candidates,
        _CANDIDATES_PER_TASK,
    )
    pool_sizes = pools.narrowed(
        pools.rows.groupBy("seed_id").agg(F.max("original_rank").alias("pool_size"))
    )
    position = F.col("place")
    tail_size = F.col("pool_size") - k
    rank = F.when(position <= k, position).otherwise(
        k
        + 1
        + (position + random_index(tail_size, seed, "stretch", "user_id")) % tail_size
    )
    user_ranks = (
        lookup_join(
            recommender.seeds.rows.repartition(n_tasks, "user_id"),
            pool_sizes,
            ["seed_id"],
        )
        .withColumn(
            "place",
            F.explode(F.sequence(F.lit(1), F.least("pool_size", F.lit(n_candidates)))),
        )
        .select("user_id", "seed_id", rank.cast("int").alias("original_rank"))
    )
    candidates = checkpoint(
        lookup_join(user_ranks, pools, ["seed_id", "original_rank"]).withColumn(
            "luck", jitter
        )
    )
    assignment_order = F.struct(
        "is_repeat", F.col("shortfall") + F.col("luck") * max_loss, "user_id"
    )
    title_stats = candidates.groupBy("title").agg(
        F.count_if(F.col("original_rank") <= k).alias("crowd"),
        F.min_by("user_id", assignment_order).alias("sponsor"),
    )
    adjustment = (
        F.when(F.col("is_repeat"), -1.0)
        .when(F.col("user_id") == F.col("sponsor"), 1.0)
        .otherwise(-F.pow("luck", 1 / (1 + F.log1p("crowd"))))
    )
    adjusted_score = F.col("similarity") + adjustment * (max_loss / 2)
    selected = top_per_group(
        lookup_join(candidates, title_stats, ["title"]),
        ["user_id"],
        [adjusted_score.desc(), "original_rank"],
        k,
    )
    return top_per_group(selected, ["user_id"], ["original_rank"], k).select(
        "user_id", "rank", "seed_id", "id", "title", "similarity", "original_rank"
    )
