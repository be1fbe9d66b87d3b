"""Schemas and readers for the input tables, each a `<table>.parquet` file or directory in the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# rating_avg is the mean star rating, rating_val is the number of ratings, and total_time is in minutes.
RECIPE_FIELDS = {
    "title": "string",
    "ingredients": "string",
    "category": "string",
    "cuisine": "string",
    "rating_avg": "double",
    "rating_val": "bigint",
    "total_time": "bigint",
}
NUMERIC_FIELDS = ("rating_avg", "rating_val", "total_time")

_FIELD_DDL = ", ".join(f"{name} {dtype}" for name, dtype in RECIPE_FIELDS.items())

SCHEMAS = {
    "recipes": f"id bigint, {_FIELD_DDL}",
    "recipe_revisions": (
        "revision_id bigint, id bigint, revised_at timestamp, arrived_at timestamp, is_deleted boolean, "
        + _FIELD_DDL
    ),
    "recipe_files": "file_id bigint, file_name string, landed_at timestamp, csv_text string",
    "crawl_urls": "url_id bigint, url string",
    "recipe_pages": (
        "page_id bigint, url string, fetched_at timestamp, stored_at timestamp, "
        "http_status int, fetch_error string, html string"
    ),
    "user_likes": "user_id string, liked_title string",
    "test_users": "user_id string, liked_title string",
    "title_requests": (
        "request_id bigint, user_id string, query_title string, requested_at timestamp, received_at timestamp"
    ),
    "shown_lists": (
        "list_id bigint, user_id string, recommender string, list_rank int, title string, "
        "shown_at timestamp, logged_at timestamp"
    ),
    "stop_words": "word string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Deduplication keys for the log tables: rows with the same key are redeliveries of the same record.
LOG_KEYS = {
    "recipe_revisions": ("revision_id",),
    "recipe_files": ("file_id",),
    "recipe_pages": ("page_id",),
    "title_requests": ("request_id",),
    "shown_lists": ("list_id", "list_rank"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def check_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError unless the stored table has every declared column with the declared type."""
    actual_types = dict(spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
        for column, expected_type in read_table(spark, data_dir, name).dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(f"Table {name}: {'; '.join(mismatches)}")


def literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame of literal rows as a local relation that the optimizer can inspect."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
