import pytest
from pyspark.sql import SparkSession

from tastemill.operators.joins import broadcast_limit
from tastemill.session import run_concurrently, clone_session


def test_cloned_session_inherits_config_without_modifying_parent(spark, at_scale):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    cloned = clone_session(spark, {"spark.sql.shuffle.partitions": 77})
    assert (
        cloned.conf.get("spark.sql.shuffle.partitions")
        == "77"
        != spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert broadcast_limit(cloned) == broadcast_limit(spark)


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
