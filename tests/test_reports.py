import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemill.plans import ratings_sql, reports
from tastemill.plans.catalogue_run import STAGES, CatalogueRun, RunStoppedError
from tastemill.plans.registry import JOBS
from tastemill.sources.storage import load
from tests.brute_force import (
    Catalogue,
    delivered_recipes,
    evaluation,
    filter_complete_recipes,
    hybrid_catalogue,
    select_columns,
    stop_words,
)
from tests.support import assert_same_rows, collect_rows, parametrize_jobs, write_tables
from tests.test_statistics import assert_plausible_interval


def _tables_from_deliveries(tables, base_dir):
    """Write input tables containing the delivered recipes for the SQL queries to run against."""
    return write_tables(
        base_dir / "delivered",
        recipes=[recipe.values() for recipe in delivered_recipes(tables)],
    )


@parametrize_jobs(reports.rating_report)
def test_rating_report(tables, outcome, tmp_path):
    (row,) = outcome.rows
    recipes = filter_complete_recipes(delivered_recipes(tables))
    delivered = _tables_from_deliveries(tables, tmp_path)
    values = [recipe["rating_avg"] for recipe in recipes]
    title_counts = Counter(recipe["title"] for recipe in recipes)
    assert (row["n_recipes"], row["n_significant"]) == (
        len(recipes),
        sum(r["rating_val"] >= 5 for r in recipes),
    )
    summary_stats = [
        row[name] for name in ("std", "minimum", "q1", "median", "q3", "maximum")
    ]
    assert summary_stats == pytest.approx(
        [np.std(values, ddof=1), *np.percentile(values, [0, 25, 50, 75, 100])]
    )
    assert_plausible_interval(row, values, min(100, len(values)))
    assert row["most_popular"] == min(
        title_counts, key=lambda title: (-title_counts[title], title)
    )
    assert (1, row["top_title"]) in select_columns(
        delivered.sql(ratings_sql.TOP_RATED), "rank", "title"
    )
    for name in (
        "top_rated",
        "log_rating_histogram",
        "log_rating_density",
        "title_rating_scatter",
    ):
        assert_same_rows(
            outcome.stored(name), delivered.sql(getattr(ratings_sql, name.upper()))
        )


@parametrize_jobs(reports.rating_spread_report)
def test_rating_spread_report(tables, outcome, tmp_path):
    delivered = _tables_from_deliveries(tables, tmp_path)
    assert_same_rows(outcome.rows, delivered.sql(ratings_sql.RATING_BOX_STATS))
    assert_same_rows(
        outcome.stored("scatter_points"),
        delivered.sql(ratings_sql.RATING_SCATTER_POINTS),
    )
    rated_recipes = filter_complete_recipes(
        delivered_recipes(tables), ("rating_avg", "rating_val")
    )
    assert outcome.stored("row_counts").first()[1:3] == (
        len(delivered_recipes(tables)),
        len(rated_recipes),
    )


@parametrize_jobs(reports.similar_recipes_report)
def test_similar_recipes_report(tables, outcome):
    catalogue = Catalogue.word_counts(delivered_recipes(tables), stop_words(tables))
    users = tables.rows("test_users")
    hits = [
        hit | {"title": hit["title"][:40] + "..." * (len(hit["title"]) > 40)}
        for hit in catalogue.lists(users)
    ]
    unmatched_users = [
        user for user in users if catalogue.seed(user["liked_title"]) is None
    ]
    expected = select_columns(hits, "user_id", "rank", "id", "title", "score")
    expected += [(user["user_id"], 0, None, None, None) for user in unmatched_users]
    assert_same_rows(outcome.rows, expected)
    assert_same_rows(outcome.stored("titles_not_found"), unmatched_users)


@parametrize_jobs(reports.hybrid_recommender_report)
def test_hybrid_recommender_report(tables, outcome):
    expected = evaluation(
        Catalogue.hybrid(delivered_recipes(tables), stop_words(tables)),
        tables.rows("test_users"),
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(reports.tasty_predictor)
def test_predictor_with_rating_feature(tables, outcome):
    rows = outcome.rows
    eligible = [
        recipe
        for recipe in filter_complete_recipes(delivered_recipes(tables))
        if recipe["rating_val"] >= 5
    ]
    assert_same_rows(
        select_columns(rows, "id", "is_tasty"),
        [(r["id"], int(r["rating_avg"] > 4.2)) for r in eligible],
    )
    correct = [
        row["predicted"] == row["is_tasty"] for row in rows if row["split"] == "test"
    ]
    assert len(correct) == math.ceil(len(rows) / 5)
    assert outcome.stored("test_accuracy").first().accuracy == pytest.approx(
        np.mean(correct)
    )
    assert len(rows) < 1000 or np.mean(correct) >= 0.82


def test_resumed_build_matches_standalone_job_outputs(spark, table_sets, tmp_path):
    data_dir = table_sets("awkward").folder
    output_dir = str(tmp_path)
    with pytest.raises(RunStoppedError):
        CatalogueRun(spark, data_dir, output_dir).run(
            should_stop=lambda stage: stage == "recommend_cosine"
        )
    status = collect_rows(
        reports.catalogue_build(spark, data_dir, output_dir).orderBy("stage_no")
    )
    assert select_columns(status, "stage", "finished_in_run") == list(
        zip(STAGES, (1, 1, 1, 2, 2))
    )
    for stage, n_rows in select_columns(status, "stage", "n_rows"):
        expected = collect_rows(JOBS[stage](spark, data_dir))
        assert_same_rows(load(spark, output_dir, stage), expected)
        assert n_rows == len(expected) and len(list((tmp_path / stage).iterdir())) == 1

    files = set(tmp_path.rglob("*"))
    assert (
        CatalogueRun(spark, data_dir, output_dir).run() == []
        and set(tmp_path.rglob("*")) == files
    )


def test_build_validates_input_schema_before_writing(spark, tmp_path):
    input_tables = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    pq.write_table(
        pa.table({"id": ["1"], "title": ["Pie"]}),
        f"{input_tables.folder}/recipes.parquet",
    )
    expected_error = (
        "id should be bigint but is string; ingredients should be string but is absent"
    )
    with pytest.raises(ValueError, match=expected_error):
        reports.catalogue_build(spark, input_tables.folder, str(output_dir))
    assert not output_dir.exists()
