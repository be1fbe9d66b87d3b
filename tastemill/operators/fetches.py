"""Transformations on the crawl log, which has one row per fetch attempt.

The log is skewed because some URLs are fetched very often, so per-URL results use partial aggregation before
the shuffle. Fields are extracted first so that page bodies are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import url_host
from tastemill.functions.times import duration_minutes, utc_date, utc_hour
from tastemill.operators.extraction import RECORD_FIELDS, extract
from tastemill.operators.ordering import with_lag
from tastemill.sources.storage import checkpoint

_FIRST_ERROR_STATUS = 400


def is_successful_fetch() -> Column:
    """Return whether a fetch has a non-error status and a body, which may be empty. Never evaluates to null."""
    return (
        F.isnotnull("http_status")
        & (F.col("http_status") < _FIRST_ERROR_STATUS)
        & F.isnotnull("html")
    )


def latest_per_url(fetches: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row for each URL, preserving nulls, plus the named aggregates over all of its rows."""
    order_by = ["fetched_at", "page_id"]
    payload = [
        name for name in fetches.columns if name not in ("url", *order_by, *aggregates)
    ]
    return (
        fetches.groupBy("url")
        .agg(
            F.max(F.struct(*order_by, *payload)).alias("latest"),
            *(a.alias(name) for name, a in aggregates.items()),
        )
        .select("url", "latest.*", *aggregates)
    )


def pending_urls(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the URLs in `urls` that have never been fetched successfully, each with its latest attempt."""
    distinct_urls = (
        urls.dropna(subset="url").groupBy("url").agg(F.min("url_id").alias("url_id"))
    )
    attempts = fetches.withColumn("succeeded", is_successful_fetch()).select(
        "url", "fetched_at", "page_id", "http_status", "fetch_error", "succeeded"
    )
    history = latest_per_url(
        attempts, attempts=F.count("*"), succeeded=F.bool_or("succeeded")
    )
    return (
        distinct_urls.join(history, "url", "left")
        .filter(~F.col("succeeded").eqNullSafe(True))
        .select(
            "url",
            "url_id",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("fetched_at").alias("last_fetched_at"),
            F.col("http_status").alias("last_status"),
            F.col("fetch_error").alias("last_error"),
        )
    )


def hourly_outcomes(fetches: DataFrame) -> DataFrame:
    """Count successful and failed fetches per UTC hour. Supports batch and streaming DataFrames."""
    is_error = F.col("http_status") >= _FIRST_ERROR_STATUS
    return fetches.groupBy(utc_hour(F.col("fetched_at")).alias("hour_start")).agg(
        F.count("*").alias("n_fetches"),
        F.count_if(is_successful_fetch()).alias("n_good"),
        F.count_if(is_error).alias("n_http_error"),
        F.count_if(F.isnull("http_status")).alias("n_no_answer"),
        F.count_if(~is_error & F.isnull("html")).alias("n_no_body"),
    )


def field_coverage(pages: DataFrame) -> DataFrame:
    """Count the pages containing each field, per host and day. A sudden drop indicates a layout change."""
    fields = [name for name, dtype in RECORD_FIELDS.items() if dtype != "boolean"]
    return (
        extract(pages, fields, keep=["url", "fetched_at"])
        .groupBy(
            url_host(F.col("url")).alias("host"),
            utc_date(F.col("fetched_at")).alias("fetch_day"),
        )
        .agg(
            F.count("*").alias("n_pages"),
            *(
                F.count_if(F.col(name).cast("string") != "").alias(f"n_{name}")
                for name in fields
            ),
        )
    )


def rating_changes(pages: DataFrame) -> DataFrame:
    """Return each URL's first rated fetch and every later fetch where its stars or rating count changed."""
    key_columns = ["page_id", "url", "fetched_at"]
    rating_columns = ["stars", "rating_count"]
    ratings = checkpoint(
        extract(pages, rating_columns, keep=key_columns).dropna(subset=rating_columns)
    )
    return (
        with_lag(ratings, "url", ["fetched_at", "page_id"], rating_columns)
        .withColumn(
            "new_ratings", F.col("rating_count") - F.col("previous_rating_count")
        )
        .filter(
            ~F.col("stars").eqNullSafe(F.col("previous_stars"))
            | (F.col("new_ratings") != 0)
        )
        .select(*key_columns, *rating_columns, "previous_stars", "new_ratings")
    )


def extract_latest_values(
    pages: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the requested recipe columns from the latest page of each URL."""
    return latest_per_url(
        extract(pages, columns, keep=["page_id", "url", "fetched_at"]), **aggregates
    )


def pages_to_recipes(pages: DataFrame) -> DataFrame:
    """Convert each URL's latest page to the recipe table schema, using the URL's lowest `page_id` as a stable id."""
    fields = ["title", "ingredients", "category", "cuisine"]
    return extract_latest_values(
        pages, [*fields, "stars", "rating_count", "total_time"], id=F.min("page_id")
    ).select(
        "id",
        "url",
        *fields,
        F.col("stars").alias("rating_avg"),
        F.col("rating_count").alias("rating_val"),
        duration_minutes(F.col("total_time")).alias("total_time"),
    )
