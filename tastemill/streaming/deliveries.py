"""Streaming rating statistics over incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tastemill.operators.cleaning import drop_missing, has_min_ratings
from tastemill.session import run_concurrently, repartition_if_small
from tastemill.sources import deliveries, large_csv
from tastemill.sources.storage import checkpoint
from tastemill.streaming.append_table import AppendTable
from tastemill.streaming.jobs import FolderJob
from tastemill.streaming.merged_table import MergedTable

_MOMENT_SCHEMA = "category string, n bigint, n_significant bigint, mean double, squares double, minimum double, maximum double"


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Combine the per-batch moments of each category; `squares` is the sum of squared deviations."""
    category_window = Window.partitionBy("category")
    overall_mean = F.sum(F.col("n") * F.col("mean")).over(category_window) / F.sum(
        "n"
    ).over(category_window)
    return (
        moments.withColumn("overall_mean", overall_mean)
        .groupBy("category")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_significant").alias("n_significant"),
            F.max("overall_mean").alias("mean"),
            F.sum(
                F.col("squares")
                + F.col("n") * F.pow(F.col("mean") - F.col("overall_mean"), 2)
            ).alias("squares"),
            F.min("minimum").alias("minimum"),
            F.max("maximum").alias("maximum"),
        )
    )


class CategoryRatings(FolderJob):
    """Maintains per-category rating statistics for a directory of CSV files of any size, and quarantines rejects."""

    input_table = "recipe_files"
    arrival_column = "landed_at"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.moments = MergedTable(
            spark,
            f"{self.output_dir}/moments",
            _MOMENT_SCHEMA,
            ["category"],
            _merge_moments,
        )
        self.quarantine = AppendTable(
            spark, f"{self.output_dir}/quarantine", deliveries.REJECTED_SCHEMA
        )

    def source(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return large_csv.select_lines(
            reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
        )

    def deliver(self, df: DataFrame, landing_dir: str) -> None:
        deliveries.write_landing_files(repartition_if_small(df, "file_id"), landing_dir)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records = checkpoint(deliveries.parse_records(large_csv.chunk_lines(batch)))
        file_id = deliveries.file_id_from_path("file").alias("file_id")
        rejected = large_csv.rejected_by_file(records).select(
            file_id, "record_no", "record", "reason"
        )
        moments = (
            drop_missing(deliveries.accepted_recipes(records))
            .groupBy("category")
            .agg(
                F.count("*").alias("n"),
                F.count_if(has_min_ratings()).alias("n_significant"),
                F.avg("rating_avg").alias("mean"),
                (F.var_pop("rating_avg") * F.count("*")).alias("squares"),
                F.min("rating_avg").alias("minimum"),
                F.max("rating_avg").alias("maximum"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.moments.apply(batch_id, moments),
            lambda: self.quarantine.append(batch_id, rejected),
        )

    def result(self) -> DataFrame:
        std = F.sqrt(F.try_divide("squares", F.col("n") - 1)).alias("std")
        return self.moments.read().select(
            "category", "n", "n_significant", "mean", std, "minimum", "maximum"
        )
