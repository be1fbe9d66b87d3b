"""Test physical plan properties that determine performance on large tables."""

import pytest

from tastemill.operators.extraction import extract
from tastemill.operators.features import HybridFeatureModel
from tastemill.operators.fetches import pages_to_recipes
from tastemill.operators.neighbours import nearest
from tastemill.plans import ratings
from tastemill.plans.inputs import complete_recipes, stop_words
from tastemill.session import repartition_if_small
from tastemill.sources.deliveries import accepted_recipes, parse_records
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import read_table


@pytest.fixture
def data(table_sets):
    return table_sets("awkward").folder


@pytest.fixture
def steps(capsys):
    """Return a function that lists the explain output of a DataFrame's plan nodes matching a name prefix."""

    def find_plan_nodes(df, prefix):
        df.explain("formatted")
        return [
            node
            for node in capsys.readouterr().out.split("\n\n")
            if node.partition(") ")[2].startswith(prefix)
        ]

    return find_plan_nodes


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data, steps):
    (scan,) = steps(ratings.top_rated(spark, data), "Scan")
    assert "GreaterThanOrEqual(rating_val,5)" in scan
    (scan,) = steps(ratings.rating_scatter_points(spark, data), "Scan")
    assert "ReadSchema: struct<rating_avg:double,rating_val:bigint>" in scan


def test_rankings_apply_limit_before_shuffle(spark, data, steps):
    assert any(
        "Partial" in node
        for node in steps(ratings.top_rated_by_group(spark, data), "WindowGroupLimit")
    )
    assert steps(ratings.top_rated(spark, data), "TakeOrderedAndProject")


def test_pages_are_parsed_once_and_html_is_not_shuffled(spark, data, steps):
    pages = read_table(spark, data, "recipe_pages")
    assert not steps(extract(pages), "Exchange")
    assert len(steps(pages_to_recipes(pages), "MapInArrow")) == 1
    (shuffle,) = steps(pages_to_recipes(pages), "Exchange")
    assert "html" not in shuffle


def test_csv_parsing_avoids_shuffles_and_reparsing_in_filters(spark, data, steps):
    recipes = accepted_recipes(parse_records(read_table(spark, data, "recipe_files")))
    assert not steps(recipes, "Exchange")
    assert not any("regexp_extract_all" in node for node in steps(recipes, "Filter"))


def test_encoding_and_search_with_few_queries_do_not_shuffle_catalogue(
    spark, data, steps
):
    recipes = complete_recipes(spark, data)
    vectors = HybridFeatureModel.fit(recipes, stop_words(spark, data)).vectors(recipes)
    assert not steps(vectors, "Exchange")
    (shuffle,) = steps(nearest(vectors.limit(3), checkpoint(vectors)), "Exchange")
    assert "query_id" in shuffle and "values" not in shuffle


def test_only_small_scans_are_repartitioned(spark, steps):
    assert steps(
        repartition_if_small(spark.range(9, numPartitions=1), "id"), "Exchange"
    )
    assert not steps(
        repartition_if_small(spark.range(9, numPartitions=100), "id"), "Exchange"
    )
