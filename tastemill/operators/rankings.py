"""Rating aggregates and rankings by title. Titles are not unique, so recipes that share one are grouped together."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.cleaning import MAX_STARS, MIN_RATINGS, has_min_ratings
from tastemill.operators.ordering import SCORE_DECIMALS, top_k_rows, top_per_group

POPULARITY_MEASURES = ("rows", "votes")


def _popularity(measure: str) -> Column:
    return {"rows": F.count("*"), "votes": F.sum("rating_val")}[measure]


def rating_sort_order() -> list[Column]:
    """Return the sort keys for rating rankings: mean rating descending, rating count descending, then title."""
    return [
        F.round("rating_avg", SCORE_DECIMALS).desc(),
        F.desc("rating_val"),
        F.asc("title"),
    ]


def title_totals(
    recipes: DataFrame, within: Sequence[str] = (), min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute each title's unweighted mean rating, rating count and recipe count over recipes meeting `min_ratings`."""
    return (
        recipes.filter(has_min_ratings(min_ratings=min_ratings))
        .groupBy(*within, "title")
        .agg(
            F.avg("rating_avg").alias("rating_avg"),
            F.sum("rating_val").alias("rating_val"),
            F.count("*").alias("n_recipes"),
        )
    )


def top_rated_titles(
    recipes: DataFrame,
    within: Sequence[str] = (),
    k: int = 10,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return the `k` highest-rated titles, overall or within each group."""
    totals = title_totals(recipes, within, min_ratings)
    ranked = (
        top_per_group(totals, within, rating_sort_order(), k)
        if within
        else top_k_rows(totals, rating_sort_order(), k)
    )
    return ranked.select(*within, "rank", "title", "rating_avg", "rating_val")


def top_titles_by_bayesian_average(
    recipes: DataFrame, k: int = 10, prior_votes: int = 25
) -> DataFrame:
    """Return the top `k` titles by Bayesian average (`score`), adding `prior_votes` votes at the global mean.

    No minimum vote count is needed: titles with few votes shrink towards the global mean, however high their ratings.
    """
    rated_recipes = recipes.filter(
        (F.col("rating_val") > 0) & F.col("rating_avg").between(0, MAX_STARS)
    )
    total_stars = F.sum(F.col("rating_avg") * F.col("rating_val"))
    total_votes = F.sum("rating_val")
    global_mean = rated_recipes.agg(
        total_stars / F.sum(F.col("rating_val").cast("double"))
    ).scalar()
    totals = rated_recipes.groupBy("title").agg(
        total_stars.alias("stars"), total_votes.alias("rating_val")
    )
    scored = totals.select(
        "title",
        (
            (F.col("stars") + global_mean * prior_votes)
            / (F.col("rating_val") + prior_votes)
        ).alias("score"),
        (F.col("stars") / F.col("rating_val")).alias("rating_avg"),
        "rating_val",
    )
    return top_k_rows(
        scored, [F.round("score", SCORE_DECIMALS).desc(), "title"], k
    ).select("rank", *scored.columns)


def most_popular(
    recipes: DataFrame, measures: Sequence[str] = POPULARITY_MEASURES
) -> DataFrame:
    """Return the top title by recipe count ('rows') and by rating count ('votes'), breaking ties by ascending title."""
    totals = recipes.groupBy("title").agg(
        *(_popularity(measure).alias(measure) for measure in measures)
    )
    unpivoted = totals.unpivot("title", list(measures), "measure", "total")
    return top_per_group(unpivoted, ["measure"], [F.desc("total"), "title"], 1).select(
        "measure", "title", "total"
    )


def title_points(
    recipes: DataFrame, measure: str = "rows", max_mean: float = MAX_STARS
) -> DataFrame:
    """Return each title's mean rating and popularity, dropping titles whose mean exceeds `max_mean` as invalid."""
    return (
        recipes.groupBy("title")
        .agg(
            F.avg("rating_avg").alias("rating_avg"),
            _popularity(measure).alias("num_ratings"),
        )
        .filter(F.round("rating_avg", SCORE_DECIMALS) <= max_mean)
        .withColumn("significant", has_min_ratings("num_ratings"))
    )
