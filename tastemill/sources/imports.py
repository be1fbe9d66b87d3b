"""Ingest raw files into input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.ordering import with_row_index
from tastemill.session import run_concurrently
from tastemill.sources.deliveries import (
    assign_recipe_ids,
    parse_ordered_records,
    rejected_records,
)
from tastemill.sources.large_csv import read_csv_chunks
from tastemill.sources.storage import checkpoint, overwrite_table


def _read_files_with_ids(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read the matching files under `path`, numbered in path order. Invalid UTF-8 bytes become U+FFFD."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    text = F.make_valid_utf8(F.col("content").cast("string")).alias("text")
    indexed_paths = with_row_index(files.select("path").orderBy("path"))
    return files.select("path", "modificationTime", text).join(
        indexed_paths.for_join(), "path"
    )


def read_recipe_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a recipe CSV file, or a directory of them, as the `recipe_files` table."""
    return _read_files_with_ids(spark, path, "*.csv").select(
        F.col("row_no").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("text").alias("csv_text"),
    )


def store_deliveries(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted records from `read_csv_chunks` to `recipes` with sequential IDs, and rejects to `quarantine`."""
    records = checkpoint(parse_ordered_records(chunks))
    position = F.struct("file_id.split", "file_id.number", "record_no").alias("place")
    rejected = rejected_records(records).select(
        F.col("file_id.file").alias("file_id"), position, "record", "reason"
    )
    recipes, _ = run_concurrently(
        chunks.sparkSession,
        lambda: overwrite_table(assign_recipe_ids(records), output_dir, "recipes"),
        lambda: overwrite_table(rejected, output_dir, "quarantine"),
    )
    return recipes


def import_recipes(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Run `store_deliveries` on one recipe CSV file of any size, or on the `*.csv` files under a directory."""
    basename = path.rstrip("/").rpartition("/")[2]
    return store_deliveries(
        read_csv_chunks(spark, path, f"{{*.csv,{basename}}}"), output_dir
    )


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of saved web pages as `recipe_pages`, treating each as a successful fetch of its path."""
    return _read_files_with_ids(spark, path, "*.{html,htm}").select(
        F.col("row_no").alias("page_id"),
        F.col("path").alias("url"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("modificationTime").alias("stored_at"),
        F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("fetch_error"),
        F.col("text").alias("html"),
    )
