"""One-hot encoding indices for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import with_row_index


def one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per `id` and column (`block`) with the value's one-hot index `level_no` out of `n_levels`.

    Levels are indexed from 0 in code point order. All levels are kept, regardless of frequency.
    """
    unpivoted = df.unpivot("id", list(columns), "block", "level")
    indexed_levels = with_row_index(
        unpivoted.select("block", "level").distinct().orderBy("block", "level")
    ).rows
    block_stats = indexed_levels.groupBy("block").agg(
        F.min("row_no").alias("first"), F.count("*").alias("size")
    )
    levels = indexed_levels.join(F.broadcast(block_stats), "block").select(
        "block",
        "level",
        (F.col("row_no") - F.col("first")).cast("int").alias("level_no"),
        F.col("size").cast("int").alias("n_levels"),
    )
    return lookup_join(unpivoted, levels, ["block", "level"]).select(
        "id", "block", "level", "level_no", "n_levels"
    )
