"""Test jobs on small datasets against hand-calculated results."""

import math
from datetime import date
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tastemill.operators.features import fit_scalers
from tastemill.plans import evaluation, features, ratings
from tests.awkward import timestamp_at
from tests.support import assert_same_rows, write_tables

_RECIPES = [
    (1, "Pie", "leek", "Main", "Thai", 5.0, 5, 30),
    (2, "Pie", "leek", "Main", "Thai", 5.0, 5, 30),
    (3, "Soup ", "kale", "Main", "Thai", 3.0, 45, 30),
    (4, "Tart", "", "cake", "", 3.0, 45, 30),
    (5, "Pie", None, "Main", "Thai", 6.0, -1, 30),
    (6, None, "leek", "Main", "Thai", math.nan, 5, 30),
]
_IMPRESSIONS = [
    (1, "ada", "x", 1, None, timestamp_at(1), timestamp_at(1)),
    (1, "ada", "x", 2, "Gone", timestamp_at(1), timestamp_at(1)),
    (1, "ada", "x", 3, "Pie", timestamp_at(1), timestamp_at(1)),
    (1, "ada", "x", 3, "Pie", timestamp_at(1), timestamp_at(1)),
    (2, "bo", "x", 1, "Tart", timestamp_at(24), timestamp_at(90)),
    (2, "bo", "x", 2, "Pie", timestamp_at(24), timestamp_at(90)),
    (3, "bo", "y", 4, "Gone", timestamp_at(2), timestamp_at(2)),
]
_REQUESTS = [
    (1, "ada", "PIE", timestamp_at(2), timestamp_at(2)),
    (2, "bo", "Tart", timestamp_at(24), timestamp_at(25)),
    (3, None, "Gone", timestamp_at(9), timestamp_at(9)),
]
_URLS = [(1, "ok"), (3, "down"), (2, "down"), (4, "new"), (5, None)]
_FETCHES = [
    (1, "ok", timestamp_at(1), timestamp_at(1), 200, None, ""),
    (2, "ok", timestamp_at(2), timestamp_at(2), 500, None, ""),
    (3, "down", timestamp_at(3), timestamp_at(3), 404, None, ""),
    (4, "down", timestamp_at(3), timestamp_at(3), None, "timeout", None),
    (5, "unlisted", timestamp_at(3), timestamp_at(3), 404, None, ""),
]

_MAIN_CATEGORY_TITLES = [(1, "Pie", 5.0, 10), (2, "Soup ", 3.0, 45)]
_TERMS = {
    **dict.fromkeys(
        (1, 2), "title_pie rating_5 reviews_5 time_30 cat_main cuisine_thai ingr_leek"
    ),
    3: "rating_3 reviews_45 time_30 cat_main cuisine_thai",
    4: "rating_3 reviews_45 time_30",
}


def _density_point(grid_index):
    """Return the expected KDE row for two recipes each at ln(6) and ln(46), where stddev = distance / sqrt(3)."""
    distance = math.log(46 / 6)
    offset = distance * (grid_index - 1) / 199
    kernel = NormalDist(0, distance / math.sqrt(3) / 4**0.2)
    density = (kernel.pdf(offset) + kernel.pdf(distance - offset)) / 2
    return grid_index, math.log(6) + offset, density, density * 4 * distance / 30


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    logs = {
        "shown_lists": _IMPRESSIONS,
        "title_requests": _REQUESTS,
        "crawl_urls": _URLS,
        "recipe_pages": _FETCHES,
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"), recipes=_RECIPES, **logs
    ).folder


def test_tfidf_weights_and_outliers_match_hand_calculated_values(spark, tmp_path):
    recipes = zip(
        ["Leek, leek, kale", "leek kale", "leek rice", "", ""],
        [1.0, 4.0, 4.2, 4.4, 5.0],
    )
    rows = [
        (n, "Pie", ingredients, "Main", "Thai", rating, 7, 30)
        for n, (ingredients, rating) in enumerate(recipes)
    ]
    input_dir = write_tables(tmp_path, recipes=rows).folder
    leek_idf = math.log(6 / 4) + 1
    kale_idf = math.log(6 / 3) + 1
    weights = [
        (0, "leek", 2 * leek_idf),
        (0, "kale", kale_idf),
        (1, "leek", leek_idf),
        (1, "kale", kale_idf),
        (2, "leek", leek_idf),
    ]
    norms = math.hypot(2 * leek_idf, kale_idf), math.hypot(leek_idf, kale_idf), leek_idf
    assert_same_rows(
        features.ingredient_tfidf(spark, input_dir),
        [(n, term, weight / norms[n]) for n, term, weight in weights],
    )
    # Q1 is 4 and Q3 is 4.4, so a rating of 5 is exactly on the upper IQR fence.
    assert_same_rows(
        ratings.rating_box_outliers(spark, input_dir),
        [(0, "6-10", 1.0, "low", 3.4, 5.0)],
    )


def test_constant_columns_have_zero_z_scores_regardless_of_partitioning(spark):
    constants = {f"c{tenths}": F.lit(tenths / 10) for tenths in range(10, 51)}
    df = spark.range(2718).repartition(4, "id").withColumns(constants)
    _, scalers = fit_scalers(df, list(constants))
    assert set(df.select(*(scaler.z_score() for scaler in scalers)).first()) == {0.0}


def test_constant_rating_feature_is_scaled_to_zero(spark, tmp_path):
    revision = (
        1,
        9000,
        timestamp_at(0),
        timestamp_at(0),
        False,
        "New",
        "leek",
        "Main",
        "Thai",
        4.9,
        7,
        10,
    )
    input_tables = write_tables(
        tmp_path / "plain",
        recipes=[(n, "Pie", "leek", "Main", "Thai", 3.4, n, n) for n in range(2718)],
        recipe_revisions=[revision],
    )
    for job in features.hybrid_features, features.featurize_revisions:
        assert_same_rows(
            job(spark, input_tables.folder)
            .filter("feature = 'num:rating_avg'")
            .select("value")
            .distinct(),
            [(0.0,)],
        )
