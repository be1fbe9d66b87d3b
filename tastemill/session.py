"""SparkSession defaults and parallelism helpers."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STATE_SETTING = "spark.tastemill.statePartitions"

# These settings only improve performance; jobs give the same results without them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _local_settings(cores: int) -> dict[str, str | int]:
    """Return local-mode overrides for Spark's cluster defaults. Fewer tasks and no checksum files reduce overhead."""
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    }


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the configured cluster, or in local mode if `local_cores` is given."""
    builder = SparkSession.builder.appName("tastemill").config(map=RECOMMENDED_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map=_local_settings(local_cores)
        )
    return builder.config(map=settings or {}).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str | int]) -> SparkSession:
    """Create a session with the same configuration, overridden by `settings`. The original is not modified."""
    session = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - session.conf.getAll.items()) | settings
    ).items():
        # A repeated getOrCreate() can leave static configs in the session, which Spark refuses to set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a `clone_session` session so that downstream plans use the configuration of `spark`."""
    return spark.range(0).limit(0).select().unionByName(df, allowMissingColumns=True)


def compute_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return the number of tasks needed to use every core without exceeding `work_per_task`."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a streaming job. It is fixed when the job first starts."""
    return int(
        spark.conf.get(STATE_SETTING, str(spark.sparkContext.defaultParallelism))
    )


def scan_task_count(scan_df: DataFrame) -> int:
    """Return the task count for a file scan: one per input partition, and at least one per core."""
    return compute_task_count(scan_df.sparkSession, scan_df.rdd.getNumPartitions(), 1)


def repartition_if_small(scan_df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small file scan so expensive downstream work uses every core. Large scans are not shuffled."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_task_count(scan_df) > cores
        else scan_df.repartition(cores, partition_key)
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent chains of Spark jobs in a thread pool and return the results in submission order.

    `at_once` limits concurrency. By default, all steps run concurrently.
    """
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
