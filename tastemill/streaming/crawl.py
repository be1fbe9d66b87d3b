"""Streaming jobs over the crawl log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.times import utc_date
from tastemill.operators.extraction import RECORD_FIELDS, extract
from tastemill.operators.fetches import (
    hourly_outcomes,
    is_successful_fetch,
    latest_per_url,
)
from tastemill.session import run_concurrently, repartition_if_small
from tastemill.streaming.append_table import AppendTable
from tastemill.streaming.jobs import FolderJob
from tastemill.streaming.merged_table import MergedTable

_RECORD_DDL = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_FIELDS.items())


class _CrawlJob(FolderJob):
    input_table = "recipe_pages"
    arrival_column = "stored_at"


def _extract_good_pages(fetches: DataFrame) -> DataFrame:
    return extract(
        repartition_if_small(fetches.filter(is_successful_fetch()), "page_id"),
        keep=["page_id", "url", "fetched_at"],
    )


class RecordExtraction(_CrawlJob):
    """Appends a typed record for each successful fetch to `records`, and failed fetches to `failures`."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = f"page_id bigint, fetch_day date, {_RECORD_DDL}, url string"
        self.records = AppendTable(spark, f"{self.output_dir}/records", schema)
        schema = "page_id bigint, url string, fetched_at timestamp, http_status int, fetch_error string"
        self.failures = AppendTable(spark, f"{self.output_dir}/failures", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        fetch_day = utc_date(F.col("fetched_at")).alias("fetch_day")
        records = _extract_good_pages(batch).select(
            "page_id", fetch_day, *RECORD_FIELDS, "url"
        )
        failures = batch.filter(~is_successful_fetch()).select(
            "page_id", "url", "fetched_at", "http_status", "fetch_error"
        )
        run_concurrently(
            self.spark,
            lambda: self.records.append(batch_id, records),
            lambda: self.failures.append(batch_id, failures),
        )

    def result(self) -> DataFrame:
        return self.records.read()


class FetchOutcomes(_CrawlJob):
    """Maintains hourly counts of successful and failed fetches.

    There is no watermark, because fetches must be counted however late they arrive. The state is one row per hour.
    """

    keeps_state = True

    _COUNTS = ("n_fetches", "n_good", "n_http_error", "n_no_answer", "n_no_body")

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = "hour_start timestamp, " + ", ".join(
            f"{name} bigint" for name in self._COUNTS
        )
        self.hours = MergedTable(
            spark,
            f"{self.output_dir}/hours",
            schema,
            ["hour_start"],
            self._latest_counts,
        )

    @classmethod
    def _latest_counts(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.max(name).alias(name) for name in cls._COUNTS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return hourly_outcomes(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.apply(batch_id, batch)

    def result(self) -> DataFrame:
        return self.hours.read()


class ScrapedCatalogue(_CrawlJob):
    """Upserts the record from each URL's latest successful fetch. Failed or stale fetches never overwrite it."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = f"url string, page_id bigint, fetched_at timestamp, first_fetched_at timestamp, {_RECORD_DDL}"
        self.records = MergedTable(
            spark, f"{self.output_dir}/scraped_catalogue", schema, ["url"], self._latest
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return latest_per_url(df, first_fetched_at=F.min("first_fetched_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.records.apply(
            batch_id,
            _extract_good_pages(batch).withColumn(
                "first_fetched_at", F.col("fetched_at")
            ),
        )

    def result(self) -> DataFrame:
        return self.records.read()
