"""Crawl jobs: recipe extraction from the crawl log, and crawl monitoring reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.kernels.markup import Field, Selector
from tastemill.operators import fetches
from tastemill.operators.extraction import (
    RECORD_FIELDS,
    format_for_export,
    extract,
    join_texts,
    select_fields,
)
from tastemill.operators.joins import lookup_join
from tastemill.operators.rankings import top_rated_titles
from tastemill.plans.inputs import fetched_pages
from tastemill.session import repartition_if_small
from tastemill.sources.csv_files import export_csv
from tastemill.sources.storage import resolve_output_dir, overwrite_table
from tastemill.sources.tables import read_table

GENERAL_PAGE_FIELDS = (
    Field("heading", Selector("h1")),
    Field("advert", Selector("div", "ad")),
    Field("nav_items", Selector("li", inside=Selector("nav")), every=True),
    Field("first_link", Selector("a", inside=Selector("nav")), attribute="href"),
)


def extract_recipes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed recipe record per successful fetch. Fields missing from a page are null."""
    records = extract(fetched_pages(spark, data_dir), keep=["page_id", "url"])
    return overwrite_table(
        records.select("page_id", *RECORD_FIELDS, "url"),
        output_dir,
        "extracted_recipes",
    )


def page_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, time, cuisine and image URL, using the first matching element for each."""
    return extract(
        fetched_pages(spark, data_dir), ["title", "total_time", "cuisine", "image"]
    )


def page_ingredient_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per ingredient line of each page, numbered from 1 in document order."""
    items = extract(fetched_pages(spark, data_dir), ["items"]).select(
        "page_id", F.posexplode("items")
    )
    return items.select(
        "page_id", (F.col("pos") + 1).alias("item_no"), F.col("col").alias("item")
    )


def page_jsonld_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's category from its JSON-LD metadata, with a status explaining any missing value."""
    return extract(fetched_pages(spark, data_dir), ["category", "category_status"])


def page_diet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's diet tags, with flags for 'Vegan' and 'Vegetarian'."""
    return extract(
        fetched_pages(spark, data_dir), ["n_tags", "diet", "vegan", "vegetarian"]
    )


def page_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's star rating (exact and rounded) and rating count from free text."""
    return extract(
        fetched_pages(spark, data_dir), ["stars", "rating_val", "rating_count"]
    )


def select_from_pages(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = GENERAL_PAGE_FIELDS
) -> DataFrame:
    """Extract `fields` from general web pages. Fields with `every=True` yield concatenated text and a match count."""
    columns = []
    for field in fields:
        text_and_count = [
            join_texts(field.name).alias(field.name),
            F.size(field.name).alias(f"n_{field.name}"),
        ]
        columns += text_and_count if field.every else [field.name]
    pages = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    return select_fields(pages, fields).select("page_id", *columns)


def crawl_pending_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the URLs for the next crawl: those with no successful fetch, each with its latest failure, if any."""
    urls = read_table(spark, data_dir, "crawl_urls")
    crawl_log = read_table(spark, data_dir, "recipe_pages")
    return overwrite_table(
        fetches.pending_urls(urls, crawl_log), output_dir, "pending_urls"
    )


def extraction_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's extraction coverage per site and day, to detect layout changes that break a selector."""
    return fetches.field_coverage(fetched_pages(spark, data_dir))


def page_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each URL's star rating and rating count, one row per change."""
    return fetches.rating_changes(fetched_pages(spark, data_dir))


def scraped_to_recipes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each URL's latest page in the recipe table schema, for use by the statistics and recommender jobs."""
    return overwrite_table(
        fetches.pages_to_recipes(fetched_pages(spark, data_dir)),
        output_dir,
        "scraped_recipes",
    )


def top_rated_by_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles per diet tag, based on each URL's latest page."""
    latest_records = fetches.extract_latest_values(
        fetched_pages(spark, data_dir), ["title", "stars", "rating_count", "tags"]
    )
    ratings_by_tag = latest_records.filter(
        (F.col("title") != "") & F.isnotnull("stars")
    ).select(
        F.explode(F.array_distinct(F.array_remove("tags", ""))).alias("diet_tag"),
        "title",
        F.col("stars").alias("rating_avg"),
        F.col("rating_count").alias("rating_val"),
    )
    return top_rated_titles(ratings_by_tag, within=["diet_tag"]).withColumnRenamed(
        "rating_val", "rating_count"
    )


def scrape_recipes_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the twelve-column recipe CSV, one row per successfully fetched entry in `crawl_urls`."""
    records = fetches.extract_latest_values(
        fetched_pages(spark, data_dir), [*RECORD_FIELDS, "category_status"]
    )
    matched_records = lookup_join(
        read_table(spark, data_dir, "crawl_urls"), format_for_export(records), ["url"]
    )
    exported = export_csv(
        matched_records.select(*RECORD_FIELDS, "url"),
        f"{resolve_output_dir(spark, output_dir)}/scraped_csv",
    )
    # Missing values are exported as placeholders, so any null read back must have been an empty string.
    return exported.fillna("")
