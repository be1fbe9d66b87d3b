import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tastemill.operators import list_metrics
from tastemill.operators.bootstrap import Resamples, poisson_bootstrap_interval
from tastemill.operators.distributions import (
    LogCounts,
    box_statistics,
    rating_count_correlations,
    scatter_points,
)
from tastemill.operators.quantiles import describe
from tastemill.operators.rankings import title_points
from tastemill.plans import catalogue, evaluation, ratings
from tastemill.plans.inputs import complete_recipes
from tastemill.sources.storage import load
from tastemill.sources.tables import literal_table
from tests.awkward import SAMPLE_RECIPES
from tests.brute_force import filter_complete_recipes
from tests.support import assert_same_rows, collect_rows, parametrize_jobs, write_tables


def _ratings_table(spark, pairs):
    rows = [(recipe_id, *pair) for recipe_id, pair in enumerate(pairs)]
    return literal_table(spark, "id bigint, rating_val bigint, rating_avg double", rows)


def assert_plausible_interval(row, values, sample_size):
    """Assert that the confidence bounds are near the 2.5th and 97.5th percentiles of a much larger bootstrap."""
    distinct, counts = np.unique(values, return_counts=True)
    means = (
        np.random.default_rng(0).multinomial(sample_size, counts / len(values), 10_000)
        @ distinct
        / sample_size
    )
    limits = np.percentile(means, [0.5, 6, 94, 99.5])
    assert limits[0] - 1e-9 <= row["ci_lower"] <= limits[1] + 1e-9
    assert limits[2] - 1e-9 <= row["ci_upper"] <= limits[3] + 1e-9
    assert row["mean"] == pytest.approx(np.mean(values))


def test_statistics_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", recipes=SAMPLE_RECIPES).folder
    expected_top_rated = [
        (1, "Lentil soup ", 4.2, 5),
        (2, "Tomato pasta", 4.0, 101),
        (3, "Lentil stew", 4.0, 16),
    ]
    assert_same_rows(ratings.top_rated(spark, data_dir), expected_top_rated)
    expected_most_popular = [("rows", "Lentil stew", 2), ("votes", "Tomato pasta", 101)]
    assert_same_rows(ratings.most_popular_title(spark, data_dir), expected_most_popular)
    points_df = title_points(
        complete_recipes(spark, data_dir), measure="votes", max_mean=4.1
    )
    assert_same_rows(
        points_df, [("Lentil stew", 4.0, 16, True), ("Tomato pasta", 4.0, 101, True)]
    )
    catalogue.clean_recipes(spark, data_dir, str(tmp_path))
    assert_same_rows(load(spark, str(tmp_path), "cleaning_report"), [(6, 5, 1)])


@pytest.mark.parametrize(
    "values",
    [[1, 2, 3, 10], [0.1] * 3, [random.Random(n).gauss(0, 1) for n in range(5000)]],
)
def test_summary_matches_numpy(spark, values):
    percentiles = np.percentile(values, [0, 2.5, 25, 50, 75, 97.5, 100])
    expected = (
        "rating_avg",
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *percentiles,
    )
    assert_same_rows(
        describe(
            _ratings_table(spark, [(1, value) for value in values]), ["rating_avg"]
        ),
        [expected],
    )


def test_box_plot_fences_are_inclusive_and_whiskers_never_end_inside_box(spark):
    on_fence = [(100, rating) for rating in (1, 4, 4.2, 4.4, 5)]
    skewed = [(5, rating) for rating in (1, 5, 5, 5)]
    box_stats = box_statistics(
        scatter_points(_ratings_table(spark, on_fence + skewed))
    ).filter("n > 0")
    assert_same_rows(
        box_stats,
        [
            (5, "51-100", 5, 4.0, 4.2, 4.4, 4.0, 5.0, 1),
            (1, "1-5", 4, 4.0, 5.0, 5.0, 4.0, 5.0, 1),
        ],
    )


def test_equal_counts_fill_one_bin_and_have_no_density(spark):
    counts = LogCounts(_ratings_table(spark, [(7, 4.0)] * 3))
    assert_same_rows(
        counts.histogram().filter("n > 0").select("bin_no", "n"), [(16, 3)]
    )
    assert counts.density().count() == 0


def test_correlation_is_null_for_constant_column(spark):
    assert_same_rows(
        rating_count_correlations(_ratings_table(spark, [(1, 4.1), (9, 4.7)])),
        [(2, 1.0, 1.0, None)],
    )
    assert_same_rows(
        rating_count_correlations(_ratings_table(spark, [(n, 0.1) for n in (1, 2, 3)])),
        [(3, None, None, None)],
    )


@parametrize_jobs(ratings.approx_recipe_quantiles)
def test_approximate_quantiles_have_bounded_rank_error(tables, outcome):
    recipes = filter_complete_recipes(tables.rows("recipes"))
    rows = outcome.rows
    assert len(rows) == 15 * len({recipe["category"] for recipe in recipes})
    for row in rows:
        values = sorted(
            recipe[row["column_name"]]
            for recipe in recipes
            if recipe["category"] == row["category"]
        )
        min_rank = bisect_left(values, row["estimate"]) + 1
        max_rank = bisect_right(values, row["estimate"])
        tolerance = 0.001 * len(values) + 1
        assert row["n"] == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row["permille"] / 1000
            <= max_rank + tolerance
        )


@parametrize_jobs(ratings.bootstrap_means)
def test_resamples_have_expected_size_mean_and_standard_error(tables, outcome):
    rating_by_id = {
        recipe["id"]: recipe["rating_avg"]
        for recipe in filter_complete_recipes(tables.rows("recipes"))
    }
    rows = outcome.rows
    size = min(100, len(rating_by_id))
    assert sorted(row["replicate"] for row in rows) == list(range(1, 1001))
    for row in rows:
        assert row["sample_size"] == len(row["sample_ids"]) == size and row[
            "sample_ids"
        ] == sorted(row["sample_ids"])
        assert row["sample_mean"] == pytest.approx(
            np.mean([rating_by_id[recipe_id] for recipe_id in row["sample_ids"]])
        )
    means = [row["sample_mean"] for row in rows]
    std_error = np.std(list(rating_by_id.values())) / np.sqrt(size)
    assert np.mean(means) == pytest.approx(
        np.mean(list(rating_by_id.values())), abs=0.16 * std_error
    )
    assert np.std(means) == pytest.approx(std_error, rel=0.15)


def test_bootstrap_confidence_intervals(spark, tables):
    recipes = filter_complete_recipes(tables.rows("recipes"))
    values = [recipe["rating_avg"] for recipe in recipes]
    assert_plausible_interval(
        ratings.bootstrap_ci(spark, tables.folder).first(),
        values,
        min(100, len(values)),
    )
    assert_plausible_interval(
        ratings.bootstrap_ci_whole_table(spark, tables.folder).first(),
        values,
        len(values),
    )
    cuisine_intervals = collect_rows(
        ratings.bootstrap_ci_by_cuisine(spark, tables.folder)
    )
    assert sum(row["n"] for row in cuisine_intervals) == len(values)
    for row in cuisine_intervals:
        cuisine_ratings = [
            recipe["rating_avg"]
            for recipe in recipes
            if recipe["cuisine"] == row["cuisine"]
        ]
        assert_plausible_interval(row, cuisine_ratings, min(100, len(cuisine_ratings)))


def test_small_groups_get_plausible_intervals_from_independent_resamples(spark):
    values = (1.0, 2.0, 3.5, 5.0)
    ratings_df = _ratings_table(
        spark, [(group, rating) for group in range(100) for rating in values]
    )
    rows = collect_rows(
        Resamples(ratings_df, "rating_avg", within=["rating_val"]).interval()
    )
    for row in rows:
        assert_plausible_interval(row, values, len(values))
    assert (
        len(rows) == 100
        and len({(row["ci_lower"], row["ci_upper"]) for row in rows}) > 1
    )


def test_resampling_is_independent_of_partitioning_and_constant_values_give_exact_bounds(
    spark,
):
    ratings_df = _ratings_table(spark, [(1, n / 7) for n in range(900)])
    repartitioned_df = ratings_df.repartition(7)
    assert_same_rows(
        *(
            Resamples(df, "rating_avg", replicates=20).means()
            for df in (ratings_df, repartitioned_df)
        )
    )
    assert_same_rows(
        *(
            poisson_bootstrap_interval(df, "rating_avg")
            for df in (ratings_df, repartitioned_df)
        )
    )
    constant_interval = Resamples(
        _ratings_table(spark, [(1, 0.1)] * 7), "rating_avg"
    ).interval()
    assert_same_rows(constant_interval, [(7, 7, 0.1, 0.1, 0.1)], tolerance=0)


@parametrize_jobs(evaluation.approx_list_coverage)
def test_approximate_coverage_is_within_tolerance(tables, outcome):
    seen = defaultdict(lambda: (set(), set()))
    for entry in tables.rows("shown_lists"):
        for period in (
            (str(entry["shown_at"].date()), "all") if entry["title"] is not None else ()
        ):
            titles, users = seen[entry["recommender"], period]
            titles.add(entry["title"])
            users.add(entry["user_id"])
    rows = outcome.rows
    assert len(rows) == len(seen)
    for row in rows:
        exact_counts = tuple(map(len, seen[row["recommender"], row["period"]]))
        assert (row["est_titles"], row["est_users"]) == pytest.approx(
            exact_counts, rel=0.05
        )
        assert row["coverage"] == pytest.approx(row["est_titles"] / row["n_recipes"])


def test_personalization_is_exact_at_boundary_values(spark):
    lists = {
        "mixed": ["ab", "bc", "de"],
        "alike": ["abc"] * 7,
        "apart": ["abc", "def"],
        "single": ["ab"],
    }
    rows = [
        (m, str(user), title)
        for m, sets in lists.items()
        for user, titles in enumerate(sets)
        for title in titles
    ]
    lists_df = literal_table(spark, "method string, user_id string, title string", rows)
    metrics = {
        row.method: row
        for row in list_metrics.evaluate(
            lists_df, "method", [*lists, "unused"], 10
        ).collect()
    }
    assert metrics["mixed"][1:] == pytest.approx((3, 5, 0.5, 5 / 6))
    assert [
        metrics[name].personalization for name in ("alike", "apart", "single", "unused")
    ] == [0, 1, 1, 1]


def test_panel_similarity_emits_each_ordered_pair_once_across_tiles(spark):
    panel = spark.range(1200).selectExpr(
        "'knn' AS method", "string(id) AS user_id", "string(id % 2) AS title"
    )
    pairs = list_metrics.panel_similarity(panel, "method").groupBy("n_shared").count()
    assert_same_rows(pairs, [(0, 1200 * 600), (1, 1200 * 599)])
