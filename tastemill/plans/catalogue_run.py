"""The nightly catalogue build: a resumable pipeline of five materialized stages."""

import logging
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.features import HybridFeatureModel
from tastemill.operators.rankings import top_rated_titles
from tastemill.operators.recommenders import Recommender, fuzzy_match_seeds
from tastemill.plans.inputs import TEST_PANEL, hybrid_catalogue, stop_words
from tastemill.session import run_concurrently
from tastemill.sources.storage import VersionedTable
from tastemill.sources.tables import check_table, read_table

STAGES = (
    "clean_recipes",
    "top_rated",
    "hybrid_features",
    "recommend_cosine",
    "recommend_knn",
)

_log = logging.getLogger(__name__)


class RunStoppedError(Exception):
    """Raised when a run is stopped on request. Completed stages are kept, and the next run resumes after them."""


class CatalogueRun:
    """A single run of the catalogue build against an output directory.

    Runs are numbered from 1, and each stage uses the run number as its table version. Committing
    the table therefore also marks the stage as complete, in a single step.
    """

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._runs = VersionedTable(spark, f"{output_dir}/runs")
        self._tables = {
            stage: VersionedTable(spark, f"{output_dir}/{stage}") for stage in STAGES
        }

    def run(
        self, should_stop: Callable[[str], bool] = lambda stage: False
    ) -> list[str]:
        """Build the pending stages in order and return their names. Nothing is written if none are pending.

        `should_stop` is called before each stage is committed, for instance to honour a cancellation. If it
        returns True, that stage's files are discarded and RunStoppedError is raised.
        """
        for table in ("recipes", TEST_PANEL, "stop_words"):
            check_table(self._spark, self._data_dir, table)
        pending_stages = [
            stage for stage in STAGES if not self._tables[stage].versions()
        ]
        if pending_stages:
            run_no = max(self._runs.versions(), default=0) + 1
            with self._runs.new_version(run_no):
                _log.info("Run %d builds %s", run_no, ", ".join(pending_stages))
        for stage in pending_stages:
            for uncommitted_dir in self._tables[stage].unfinished():
                _log.warning(
                    "%s was left half written by a killed run. It is not used and can be deleted.",
                    uncommitted_dir,
                )
            with self._tables[stage].new_version(run_no) as path:
                self._writers()[stage](path)
                if should_stop(stage):
                    raise RunStoppedError(f"Stopped in stage {stage}")
        return pending_stages

    def status(self) -> DataFrame:
        """Return each stage's row count and the run that completed it. Both are null for pending stages."""

        def get_stage_status(stage_no: int, stage: str) -> DataFrame:
            run_no = max(self._tables[stage].versions(), default=None)
            stage_output = (
                self._tables[stage].read() if run_no else self._spark.range(0)
            )
            finished_in_run = F.lit(run_no).cast("int")
            return stage_output.agg(
                F.lit(stage_no),
                F.lit(stage),
                F.when(finished_in_run.isNotNull(), F.count("*")),
                finished_in_run,
            )

        statuses = reduce(
            DataFrame.union,
            (
                get_stage_status(stage_no, stage)
                for stage_no, stage in enumerate(STAGES, 1)
            ),
        )
        return statuses.toDF("stage_no", "stage", "n_rows", "finished_in_run")

    def _writers(self) -> dict[str, Callable[[str], None]]:
        return {
            "clean_recipes": lambda path: hybrid_catalogue(
                self._spark, self._data_dir
            ).write.parquet(path),
            "top_rated": lambda path: top_rated_titles(self._recipes).write.parquet(
                path
            ),
            "hybrid_features": self._write_features,
            "recommend_cosine": lambda path: self._recommender.by_cosine().write.parquet(
                path
            ),
            "recommend_knn": lambda path: self._recommender.by_distance().write.parquet(
                path
            ),
        }

    def _write_features(self, path: str) -> None:
        """Write the feature rows, plus the fitted model and vectors under `_fit`, which table readers ignore."""
        feature_model = HybridFeatureModel.fit(
            self._recipes, stop_words(self._spark, self._data_dir)
        )
        run_concurrently(
            self._spark,
            lambda: feature_model.named_features(self._recipes)
            .write.mode("append")
            .parquet(path),
            lambda: feature_model.vectors(self._recipes).write.parquet(
                f"{path}/_fit/vectors"
            ),
            lambda: feature_model.write(self._spark, f"{path}/_fit"),
        )

    @cached_property
    def _recipes(self) -> DataFrame:
        return self._tables["clean_recipes"].read()

    @cached_property
    def _recommender(self) -> Recommender:
        vectors = self._spark.read.parquet(
            f"{self._tables['hybrid_features'].current_folder()}/_fit/vectors"
        )
        users = read_table(self._spark, self._data_dir, TEST_PANEL)
        return Recommender(
            self._recipes, vectors, fuzzy_match_seeds(users, self._recipes)
        )
