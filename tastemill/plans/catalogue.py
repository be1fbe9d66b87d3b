"""Recipe catalogue jobs: ingestion, cleaning, profiling, revision merges and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import cleaning
from tastemill.plans.inputs import complete_recipes
from tastemill.session import repartition_if_small
from tastemill.sources import deliveries
from tastemill.sources.csv_files import export_csv
from tastemill.sources.imports import store_deliveries
from tastemill.sources.large_csv import read_csv_chunks
from tastemill.sources.storage import (
    VersionedTable,
    resolve_output_dir,
    overwrite_table,
)
from tastemill.sources.tables import read_table
from tastemill.streaming.catalogue import RevisedCatalogue


def clean_recipes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the recipes with no missing values, plus a `cleaning_report` counting rows read, kept and dropped."""
    output_dir = resolve_output_dir(spark, output_dir)
    cleaned = overwrite_table(
        complete_recipes(spark, data_dir), output_dir, "clean_recipes"
    )
    n_read = F.lit(read_table(spark, data_dir, "recipes").count()).cast("bigint")
    report = cleaned.agg(n_read, F.count("*"), n_read - F.count("*")).toDF(
        "n_read", "n_kept", "n_dropped"
    )
    overwrite_table(report, output_dir, "cleaning_report")
    return cleaned


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes that pass each of the three cleaning rules, and how many of those have enough ratings."""
    return cleaning.count_rows_by_rule(read_table(spark, data_dir, "recipes"))


def recipe_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, distinct and suspect values of each recipe field."""
    return cleaning.profile_columns(
        repartition_if_small(read_table(spark, data_dir, "recipes"), "id")
    )


def recipe_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the recipe table as CSV and return the rows as read back from the export."""
    return export_csv(
        read_table(spark, data_dir, "recipes"),
        f"{resolve_output_dir(spark, output_dir)}/recipes_csv",
    )


def recipe_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the delivered CSV files and load them into one typed table with consecutive, deterministic ids.

    Records that do not match their file's header are written to the `quarantine` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    with VersionedTable(spark, f"{output_dir}/landing").new_version() as landing_dir:
        deliveries.write_landing_files(
            repartition_if_small(
                read_table(spark, data_dir, "recipe_files"), "file_id"
            ),
            landing_dir,
        )
    return store_deliveries(
        read_csv_chunks(spark, landing_dir, file=deliveries.file_id_from_path()),
        output_dir,
    )


def recipe_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header errors, rejected records, unparsable numbers and usable recipes per delivered CSV file."""
    return deliveries.audit_files(
        repartition_if_small(read_table(spark, data_dir, "recipe_files"), "file_id")
    )


def recipe_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each delivered CSV file, to detect schema drift across senders."""
    return deliveries.infer_schemas(
        repartition_if_small(read_table(spark, data_dir, "recipe_files"), "file_id")
    )


def recipe_revisions_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the revision log, batch by batch, into a stored copy of the recipe table.

    A rerun on the same `output_dir` resumes after the last committed batch and picks up any newer revisions.
    """
    catalogue = RevisedCatalogue(
        spark, read_table(spark, data_dir, "recipes"), output_dir
    )
    catalogue.backfill(read_table(spark, data_dir, "recipe_revisions"))
    return catalogue.result()
