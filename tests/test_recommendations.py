import math
from collections import defaultdict
from itertools import combinations, permutations
from itertools import product
from statistics import fmean

import pytest

from tastemill.plans import evaluation, recommendations
from tests import brute_force
from tests.awkward import SAMPLE_RECIPES
from tests.brute_force import (
    Catalogue,
    hybrid_catalogue,
    list_metrics,
    select_columns,
    sets_by_user,
    stop_words,
)
from tests.support import assert_same_rows, parametrize_jobs, write_tables


def test_recommendations_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, recipes=SAMPLE_RECIPES, user_likes=[("u", "Lentil stew")]
    ).folder
    bow_df = recommendations.recommend_bow(spark, data_dir).select(
        "rank", "id", "similarity"
    )
    assert_same_rows(
        bow_df,
        [(1, 2, 0.790569), (2, 3, 0.721688), (3, 4, 0.530330), (4, 5, 0.0)],
        1e-6,
    )
    hybrid_df = recommendations.recommend_for_users(spark, data_dir).select(
        "rank", "id", "score"
    )
    expected_cosine = [
        (1, 2, 0.505787),
        (2, 3, 0.366265),
        (3, 5, 0.121198),
        (4, 4, -0.075797),
    ]
    expected_euclidean = [
        (1, 2, 1.884911),
        (2, 3, 2.776242),
        (3, 5, 2.829445),
        (4, 4, 3.655892),
    ]
    assert_same_rows(hybrid_df, expected_cosine + expected_euclidean, 1e-6)


@parametrize_jobs(recommendations.recommend_cosine)
def test_cosine_recommendations(tables, outcome):
    hits = hybrid_catalogue(tables).lists(tables.rows("test_users"))
    expected = select_columns(
        hits,
        "user_id",
        "rank",
        "id",
        "title",
        "category",
        "cuisine",
        "rating_avg",
        "score",
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(recommendations.recommend_knn)
def test_knn_recommendations(tables, outcome):
    hits = hybrid_catalogue(tables).lists_by_method(tables.rows("test_users"))["knn"]
    expected = select_columns(hits, "user_id", "rank", "id", "title", "score")
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(recommendations.recommend_tasty_only)
def test_tasty_only_recommendations_are_filtered_before_ranking(tables, outcome):
    def is_tasty(recipe):
        return recipe["rating_val"] >= 5 and recipe["rating_avg"] > 4.2

    hits = hybrid_catalogue(tables).lists(tables.rows("test_users"), among=is_tasty)
    expected = select_columns(
        hits, "user_id", "rank", "id", "title", "rating_avg", "rating_val", "score"
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(recommendations.recommend_for_users)
def test_recommends_for_matched_users_and_stores_unmatched_users(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    users = tables.rows("user_likes")
    hits = [
        hit | {"method": method}
        for method, hits in catalogue.lists_by_method(users).items()
        for hit in hits
    ]
    assert_same_rows(outcome.rows, select_columns(hits, *outcome.columns))
    unmatched_users = [
        user for user in users if catalogue.seed(user["liked_title"]) is None
    ]
    assert_same_rows(
        outcome.stored("unmatched_users"), select_columns(unmatched_users, "user_id")
    )


@parametrize_jobs(recommendations.approx_knn_for_users)
def test_approximate_knn_has_exact_distances_and_high_recall(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    exact = catalogue.lists(tables.rows("user_likes"), metric="euclidean")
    actual = outcome.rows
    assert_same_rows(
        select_columns(actual, "user_id", "rank", "seed_id"),
        select_columns(exact, "user_id", "rank", "seed_id"),
    )
    max_distance = {hit["seed_id"]: hit["score"] for hit in exact}
    distances = {seed: catalogue.scores(seed, "euclidean") for seed in max_distance}
    pairs = set(select_columns(actual, "seed_id", "id", "distance"))
    assert all(
        distance == pytest.approx(distances[seed][catalogue.row_of[hit]])
        for seed, hit, distance in pairs
    )
    assert sum(
        distance <= max_distance[seed] + 1e-6 for seed, _, distance in pairs
    ) >= 0.9 * len(pairs)


@parametrize_jobs(recommendations.approx_recipe_neighbours)
def test_approximate_neighbour_table_has_high_recall(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    exact = [hit for recipe_id in catalogue.row_of for hit in catalogue.best(recipe_id)]
    actual = outcome.rows
    assert_same_rows(
        select_columns(actual, "id", "rank"), select_columns(exact, "seed_id", "rank")
    )
    min_similarity = {hit["seed_id"]: hit["score"] for hit in exact}
    assert sum(
        row["similarity"] >= min_similarity[row["id"]] - 1e-9 for row in actual
    ) >= 0.9 * len(actual)


@parametrize_jobs(recommendations.recommend_diversified)
def test_diversification_increases_coverage_with_bounded_similarity_loss(
    tables, outcome
):
    catalogue = hybrid_catalogue(tables)
    baseline = catalogue.lists(tables.rows("user_likes"))
    diversified = outcome.rows
    assert_same_rows(
        select_columns(diversified, "user_id", "rank", "seed_id"),
        select_columns(baseline, "user_id", "rank", "seed_id"),
    )
    assert len(set(select_columns(diversified, "user_id", "id"))) == len(diversified)
    baseline_scores = {(hit["user_id"], hit["rank"]): hit["score"] for hit in baseline}
    losses = [
        baseline_scores[row["user_id"], row["rank"]] - row["similarity"]
        for row in diversified
    ]
    assert all(-1e-9 <= loss <= 0.06 + 1e-9 for loss in losses)
    if len(catalogue.recipes) >= 1000:
        before, after = (
            list_metrics(hits, len(catalogue.recipes))
            for hits in (baseline, diversified)
        )
        assert after[2] > 1.1 * before[2] and after[3] > before[3]
        assert fmean(losses) < 0.02


def test_candidate_pool_grows_with_users_per_seed(spark, tmp_path):
    recipes = [
        (n, f"Pie {n}", "leek" if n < 300 else "kale", "Main", "Thai", 4.0, 5, 10)
        for n in range(400)
    ]
    input_tables = write_tables(
        tmp_path,
        recipes=recipes,
        user_likes=[(f"user {n}", "Pie 0") for n in range(200)],
    )
    recommended_ids = {
        row.id
        for row in recommendations.recommend_diversified(
            spark, input_tables.folder
        ).collect()
    }
    assert len(recommended_ids) > 250 and max(recommended_ids) < 300


@parametrize_jobs(recommendations.stored_title_recommendations)
def test_stored_index_recommendations_match_fresh_fit(tables, outcome):
    bow = Catalogue.word_counts(tables.rows("recipes"), stop_words(tables))
    hybrid = hybrid_catalogue(tables)
    methods = (
        ("bow", bow, "cosine"),
        ("vector_space", hybrid, "cosine"),
        ("knn", hybrid, "euclidean"),
    )
    titles = {user["liked_title"] for user in tables.rows("test_users")} - {None}
    expected = []
    for title, (method, catalogue, metric), top_n in product(titles, methods, (10, 25)):
        hits = catalogue.lists(
            [{"user_id": title, "liked_title": title}], metric=metric, k=top_n
        )
        formatted_hits = [
            hit | {"title": hit["title"].strip()} if method == "knn" else hit
            for hit in hits
        ]
        rows = select_columns(
            formatted_hits, "rank", "seed_id", "id", "title", "score"
        ) or [(0, None, None, None, None)]
        expected += [(title, method, top_n, *row) for row in rows]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(recommendations.recommendations_refresh)
def test_refresh_reports_changes_and_overwrites_stored_recommendations(tables, outcome):
    revised = Catalogue.hybrid(brute_force.apply_revisions(tables), stop_words(tables))
    old_ranks, new_ranks = (
        {
            (hit["user_id"], hit["id"]): hit["rank"]
            for hit in catalogue.lists(tables.rows("test_users"))
        }
        for catalogue in (hybrid_catalogue(tables), revised)
    )

    def classify_change(key):
        if key in old_ranks and key in new_ranks:
            return "same" if old_ranks[key] == new_ranks[key] else "moved"
        return "dropped" if key in old_ranks else "added"

    expected = [
        (*key, old_ranks.get(key), new_ranks.get(key), classify_change(key))
        for key in old_ranks | new_ranks
    ]
    assert_same_rows(outcome.rows, expected)
    assert_same_rows(
        outcome.stored("cosine_lists").select("user_id", "id"), list(new_ranks)
    )


@parametrize_jobs(evaluation.evaluate_recommenders)
def test_metrics_match_brute_force_pairwise_comparison(tables, outcome):
    expected = brute_force.evaluation(
        hybrid_catalogue(tables), tables.rows("user_likes")
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(evaluation.recommended_titles)
def test_recommended_titles(tables, outcome):
    entries = defaultdict(list)
    for method, hits in (
        hybrid_catalogue(tables).lists_by_method(tables.rows("user_likes")).items()
    ):
        for hit in hits:
            entries[method, hit["title"]].append(hit)
    expected = [
        (*key, len(sets_by_user(hits)), min(hit["rank"] for hit in hits))
        for key, hits in entries.items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(evaluation.recommendation_explanations)
def test_similarity_is_decomposed_by_feature_block(tables, outcome):
    catalogue, expected = hybrid_catalogue(tables), []
    for hit in select_columns(
        catalogue.lists(tables.rows("test_users")),
        "user_id",
        "rank",
        "seed_id",
        "id",
        "score",
    ):
        a, b = (catalogue.row_of[recipe_id] for recipe_id in hit[2:4])
        norm_product = math.hypot(*catalogue.matrix[a]) * math.hypot(
            *catalogue.matrix[b]
        )
        expected.append(
            (
                *hit,
                *(
                    block[a] @ block[b] / norm_product
                    for block in catalogue.blocks.values()
                ),
            )
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(evaluation.user_pair_similarity)
def test_user_pair_similarity(tables, outcome):
    expected = [
        (method, user_a, user_b, len(a & b), len(a & b) / math.sqrt(len(a) * len(b)))
        for method, hits in hybrid_catalogue(tables)
        .lists_by_method(tables.rows("test_users"))
        .items()
        for (user_a, a), (user_b, b) in permutations(sets_by_user(hits).items(), 2)
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(evaluation.recommender_agreement)
def test_agreement_between_recommenders(tables, outcome):
    users = tables.rows("test_users")
    bow_hits = Catalogue.word_counts(tables.rows("recipes"), stop_words(tables)).lists(
        users
    )
    hits_by_method = {"bow": bow_hits} | hybrid_catalogue(tables).lists_by_method(users)
    expected = []
    for methods in combinations(sorted(hits_by_method), 2):
        for (user,) in select_columns(users, "user_id"):
            a, b = (
                sets_by_user(hits_by_method[method], "id").get(user, set())
                for method in methods
            )
            expected.append(
                (
                    user,
                    *methods,
                    len(a),
                    len(b),
                    len(a & b),
                    len(a & b) / len(a | b) if a | b else None,
                )
            )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(evaluation.feature_block_ablation)
def test_feature_block_ablation(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    users = tables.rows("test_users")
    baseline_pairs = set(select_columns(catalogue.lists(users), "user_id", "id"))
    expected = []
    for block in ("none", "ingr", "cat", "cuisine", "num"):
        hits = catalogue.without(block).lists(users)
        n_retained = len(baseline_pairs & set(select_columns(hits, "user_id", "id")))
        expected.append(
            (block, n_retained, *list_metrics(hits, len(catalogue.recipes))[2:])
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(evaluation.recommendation_reach)
def test_reachability_matches_breadth_first_search(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    seeds = {
        catalogue.seed(user["liked_title"]) for user in tables.rows("test_users")
    } - {None}
    visited = {seed: (0, seed) for seed in seeds}
    queue = sorted(seeds)
    for recipe_id in queue:
        for hit in catalogue.best(recipe_id):
            if hit["id"] not in visited:
                visited[hit["id"]] = visited[recipe_id][0] + 1, visited[recipe_id][1]
                queue.append(hit["id"])
    expected = [
        (recipe_id, *visited.get(recipe_id, (None, None)))
        for recipe_id in catalogue.row_of
    ]
    assert_same_rows(outcome.rows, expected)
