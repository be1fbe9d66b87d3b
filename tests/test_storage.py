from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from tastemill.sources.storage import (
    VersionedTable,
    create_dir_if_absent,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows


def _mock_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_cluster_session({}))


def test_failed_write_preserves_previous_version_and_removes_partial_output(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(9, numPartitions=1).selectExpr(
                "if(id < 8, id, raise_error('disk full')) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert len(list(tmp_path.iterdir())) == 1


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    spark.range(5).write.parquet(f"{tmp_path}/v00000002-0123456789ab")
    assert table.read().count() == 1 and table.unfinished() == [
        f"{tmp_path}/v00000002-0123456789ab"
    ]
    assert table.replace(spark.range(3)).count() == table.read().count() == 3


def test_table_prunes_only_versions_it_wrote(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=1)
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert list(table.versions()) == [1, 4]


def test_create_dir_if_absent_does_not_overwrite(spark, tmp_path):
    for size in (2, 3):
        path = create_dir_if_absent(
            spark, str(tmp_path), "numbers", spark.range(size).write.parquet
        )
    assert spark.read.parquet(path).count() == 2
