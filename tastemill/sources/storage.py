"""Durable checkpoints and output tables on storage shared by all executors."""

import re
import tempfile
import threading
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.session import run_concurrently, clone_session

_COMMIT_MARKER = "_COMMITTED"
# Longer IN lists are pushed down to Parquet only as a min/max range.
_MAX_PUSHDOWN_VALUES = 10
_setup_lock = threading.Lock()
# Checkpoints created in the innermost `scratch` block.
_scratch_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tastemill-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it can be reused even after executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    if (tracked := _scratch_checkpoints.get()) is not None:
        tracked.append(checkpointed)
        df.rdd.cleanShuffleDependencies()
    return checkpointed


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Free disk space during a long computation without waiting for the driver's garbage collector.

    Inside the block, `checkpoint` deletes the upstream shuffle files once the data is written. On exit, the block's
    checkpoints are deleted too, except those passed to the yielded function.
    """
    tracked = []
    outer_tracked = _scratch_checkpoints.get()

    def retain(checkpointed: DataFrame) -> DataFrame:
        tracked.remove(checkpointed)
        if outer_tracked is not None:
            outer_tracked.append(checkpointed)
        return checkpointed

    token = _scratch_checkpoints.set(tracked)
    try:
        yield retain
    finally:
        _scratch_checkpoints.reset(token)
        for checkpointed in tracked:
            _remove_checkpoint(checkpointed)


def release_checkpoint(checkpointed: DataFrame) -> None:
    """Delete a checkpoint early. Raise ValueError unless it belongs to the innermost `scratch` block."""
    (_scratch_checkpoints.get() or []).remove(checkpointed)
    _remove_checkpoint(checkpointed)


def _remove_checkpoint(df: DataFrame) -> None:
    _FileSystem(
        df.sparkSession, df.sparkSession.sparkContext.getCheckpointDir()
    ).remove_checkpoint(df)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/tastemill-{uuid.uuid4().hex}"


class _FileSystem:
    """Directory operations on the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: list[str] = []

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def folders_holding(self, pattern: str) -> list[str]:
        """Return the parent directory name of each file that matches a glob pattern."""
        return [path.split("/")[-2] for path in self.matching(pattern)]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.createNewFile(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique directory path, and delete anything written there if the block fails."""
        path = f"{prefix}-{uuid.uuid4().hex[:12]}"
        try:
            yield path
        except BaseException:
            self._system.delete(self._path(path), True)
            raise
        self._made.append(path)

    def remove_checkpoint(self, df: DataFrame) -> None:
        """Delete the directory backing a DataFrame returned by `checkpoint`."""
        self._system.delete(
            self._path(df._jdf.logicalPlan().rdd().getCheckpointFile().get()), True
        )

    def keep_latest(self, count: int) -> None:
        """Delete all but the latest `count` directories created by `new_folder`."""
        self.remove_own(self._made[: max(len(self._made) - count, 0)])

    def remove_own(self, paths: Iterable[str]) -> None:
        """Delete the given directories, skipping any not created by this instance's `new_folder`."""
        for path in set(self._made).intersection(paths):
            self._system.delete(self._path(path), True)
            self._made.remove(path)


@contextmanager
def bucketed(df: DataFrame, keys: Sequence[str], buckets: int) -> Iterator[DataFrame]:
    """Bucket and sort `df` by `keys` once, on shared storage, for repeated joins and aggregations on those keys.

    The yielded DataFrame's session uses one shuffle partition per bucket, so plans built from it shuffle only the
    other side of a join. The data is deleted on exit: checkpoint any result that must outlive the block.
    """
    spark = df.sparkSession
    table_name = f"tastemill_{uuid.uuid4().hex}"
    base_dir = get_checkpoint_dir(df.sparkSession)
    conf = {
        "spark.sql.shuffle.partitions": buckets,
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    }
    fs = _FileSystem(spark, base_dir)
    with fs.new_folder(f"{fs.qualified(base_dir)}/buckets") as table_dir:
        writer = (
            df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        )
        writer.saveAsTable(table_name, format="parquet", path=table_dir)
        try:
            yield clone_session(spark, conf).table(
                f"`{spark.catalog.currentDatabase()}`.{table_name}"
            )
        finally:
            spark.sql(f"DROP TABLE {table_name}")
    fs.remove_own([table_dir])


def isin_with_pushdown(column: str, values: Sequence[int]) -> Column:
    """Build an integer `isin` filter that lets scans of sorted Parquet files skip the pages between `values`."""
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        return F.col(column).isin(*values)
    mid = len(values) // 2
    return isin_with_pushdown(column, values[:mid]) | isin_with_pushdown(
        column, values[mid:]
    )


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist, and return `path`."""
    _FileSystem(spark, path).make_folder(path)
    return path


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate children of a directory, or an empty list if it does not exist."""
    return _FileSystem(spark, path).matching(f"{path}/*")


def create_dir_if_absent(
    spark: SparkSession, parent: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """Return `parent/name`. If it is missing, `write_fn` populates a hidden staging directory that is renamed to it."""
    fs = _FileSystem(spark, parent)
    target_dir = f"{parent}/{name}"
    if not fs.exists(target_dir):
        with fs.new_folder(f"{parent}/_{name}") as staging_dir:
            write_fn(staging_dir)
            fs.rename(staging_dir, target_dir)
    return target_dir


def publish(
    spark: SparkSession, path: str, write_fn: Callable[[str], bool]
) -> str | None:
    """Stage the output of `write_fn` in a hidden sibling of `path`; promote it to `path/current` if it returns True.

    The previous version is archived under `path/_earlier`, which readers of `path` ignore.
    """
    fs, (parent, sep, name) = _FileSystem(spark, path), path.rstrip("/").rpartition("/")
    with fs.new_folder(f"{parent}{sep}_{name}") as staging_dir:
        should_publish = write_fn(staging_dir)
    if not should_publish:
        fs.remove_own([staging_dir])
        return None
    current_dir = f"{path}/current"
    archive_dir = f"{path}/_earlier"
    fs.make_folder(path)
    if fs.exists(current_dir):
        fs.make_folder(archive_dir)
        fs.rename(current_dir, f"{archive_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
    fs.rename(staging_dir, current_dir)
    return current_dir


class VersionedTable:
    """A table stored as numbered versions, one directory per version.

    A version is visible only once its commit marker exists, so a partial write leaves the previous
    version current, and a rerun replaces the table without overwriting any files. Earlier versions
    stay readable; if `keep` is set, this instance retains only that many of the versions it wrote.
    Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keep: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._keep = keep
        self._files = _FileSystem(spark, path)

    def versions(self) -> dict[int, str]:
        """Return the directories of committed versions, keyed by version number in ascending order."""
        dir_names = sorted(
            self._files.folders_holding(f"{self.path}/v[0-9]*-*/{_COMMIT_MARKER}")
        )
        return {
            int(name[1:].partition("-")[0]): f"{self.path}/{name}" for name in dir_names
        }

    def unfinished(self) -> list[str]:
        """Return the uncommitted directories left by killed writers. These are never read."""
        all_dirs = {
            f"{self.path}/{path.rpartition('/')[2]}"
            for path in self._files.matching(f"{self.path}/v[0-9]*-*")
        }
        return sorted(all_dirs.difference(self.versions().values()))

    def current_folder(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished version of {self.path}")
        return versions[max(versions)]

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory, committing it on success and deleting it on failure."""
        version = max(self.versions(), default=0) + 1 if version is None else version
        with self._files.new_folder(f"{self.path}/v{version:08d}") as version_dir:
            yield version_dir
            self._files.touch(f"{version_dir}/{_COMMIT_MARKER}")
        if self._keep:
            self._files.keep_latest(self._keep)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as the current version and read it back."""
        with self.new_version() as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_once(
        self, version: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write `df` as `version`, unless that version is already committed."""
        if not self._files.folders_holding(
            f"{self.path}/v{version:08d}-*/{_COMMIT_MARKER}"
        ):
            with self.new_version(version) as version_dir:
                df.write.parquet(version_dir, partitionBy=partition_by)

    def partitions(self) -> dict[int, list[str]]:
        """Return the `column=value` partition directories of each committed version."""
        by_version = defaultdict(list)
        for path in self._files.matching(f"{self.path}/v[0-9]*-*/*=*"):
            version_name, name = path.split("/")[-2:]
            by_version[f"{self.path}/{version_name}"].append(name)
        return {
            version: [f"{version_dir}/{name}" for name in by_version[version_dir]]
            for version, version_dir in self.versions().items()
        }

    def discard(self, versions: Container[int]) -> None:
        """Delete the given versions, skipping any not written by this instance."""
        self._files.remove_own(
            version_dir
            for version, version_dir in self.versions().items()
            if version in versions
        )

    def read(self) -> DataFrame:
        """Read the latest committed version. If there is none, a table with a declared schema reads as empty."""
        return self.read_folders(
            [] if self.schema and not self.versions() else [self.current_folder()]
        )

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the current version, building and writing it first if none is committed."""
        return self.read() if self.versions() else self.replace(build_fn())

    def read_all(self) -> DataFrame:
        """Read all committed versions, for tables that append one version per batch."""
        return self.read_folders(self.versions().values())

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given version directories. Requires a declared schema if `paths` is empty."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)


def overwrite_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Replace the output table `name` with `df` and read it back."""
    spark = df.sparkSession
    return VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{name}"
    ).replace(df)


def load(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current version of the output table `name`."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()


class VersionedModelState(ABC):
    """Fitted model state whose tables are committed as a single version to keep them consistent."""

    @abstractmethod
    def as_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the state as DataFrames keyed by table name."""

    @classmethod
    @abstractmethod
    def from_folder(cls, spark: SparkSession, version_dir: str) -> Self:
        """Load the state from `version_dir`, which has a subdirectory named after each table."""

    def write(self, spark: SparkSession, version_dir: str) -> None:
        """Write the tables to `version_dir`. The caller is responsible for committing it."""
        tables = self.as_tables(spark).items()
        run_concurrently(
            spark,
            *(
                partial(table.write.parquet, f"{version_dir}/{name}")
                for name, table in tables
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the state to `path`, superseding any previous version."""
        with VersionedTable(spark, path).new_version() as version_dir:
            self.write(spark, version_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest state saved to `path`."""
        return cls.from_folder(spark, VersionedTable(spark, path).current_folder())
