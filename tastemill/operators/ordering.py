"""Row numbers, running totals and rankings that avoid shuffling a whole table or group to a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import Sized, total_bytes
from tastemill.sources.storage import checkpoint

# Scores are compared at this precision so that floating-point error cannot break ties.
SCORE_DECIMALS = 9

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def position_in_partition() -> Column:
    """Return the zero-based position of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def _partition_offset(totals: dict[int, int]) -> Column:
    """Return the sum of `totals` over all partitions before the row's own, whose id is in `_slice`."""
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_slice")
    ]


def with_row_index(sorted_df: DataFrame, output_col: str = "row_no") -> Sized:
    """Add a consecutive zero-based row index to a totally ordered DataFrame without another shuffle."""
    checkpointed = checkpoint(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), output_col: position_in_partition()}
        )
    )
    partition_stats = (
        checkpointed.groupBy("_slice")
        .agg(F.count("*"), total_bytes(checkpointed))
        .collect()
    )
    counts = {partition_id: count for partition_id, count, _ in partition_stats}
    indexed = checkpointed.withColumn(
        output_col, F.col(output_col) + _partition_offset(counts)
    ).drop("_slice")
    return Sized(
        indexed, sum(counts.values()), sum(n_bytes for _, _, n_bytes in partition_stats)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer `weight_col` over all preceding rows. `order_by` must be a unique sort key."""
    checkpointed = checkpoint(
        df.orderBy(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    totals = dict(checkpointed.groupBy("_slice").sum(weight_col).collect())
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        _partition_offset(totals)
        + F.sum(weight_col).over(running_window)
        - F.col(weight_col)
    )
    return checkpointed.withColumn(output_col, prefix_sum).drop("_slice")


def with_lag(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` from the preceding row with the same key, like `lag`.

    Uses a self-join on consecutive row numbers, because a window would sort all rows of a key in one task.
    """
    indexed = with_row_index(df.orderBy(key, *order_by)).rows
    shifted = indexed.select(
        key,
        (F.col("row_no") + 1).alias("row_no"),
        *(F.col(c).alias(f"previous_{c}") for c in columns),
    )
    return indexed.join(shifted, [key, "row_no"], "left").drop("row_no")


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows of each group with a one-based `rank`.

    Spark also applies the limit before the shuffle, so a group receives at most `k` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the global top `k` rows with a one-based `rank`. The limit is applied before ranking."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )
