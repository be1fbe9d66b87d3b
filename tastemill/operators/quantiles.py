"""Percentiles and ranks of numeric columns.

Spark's exact `percentile` holds every distinct value of a group in one task. This module counts values
first and accumulates the counts across range partitions, so it scales to groups of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import clamp
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import with_exclusive_prefix_sum
from tastemill.sources.tables import literal_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_PERCENTILES = {"p025": 0.025, **QUARTILES, "p975": 0.975}


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` into (`column_name`, `value`) rows, casting the values to double."""
    numeric_df = df.select(*keep, *(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value")


def rank_values(counts: DataFrame, key: str) -> DataFrame:
    """Rank each row of a frequency table (`key`, `value`, `n`) within its group.

    Adds `below`, the number of smaller values, and the group's `total` count and `mean`.
    """
    cumulative = with_exclusive_prefix_sum(counts, [key, "value"], "n", "below")
    mean = F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")
    stats = cumulative.groupBy(key).agg(
        F.min("below").alias("start"),
        F.sum("n").alias("total"),
        clamp(mean, F.min("value"), F.max("value")).alias("mean"),
    )
    return (
        lookup_join(cumulative, stats, [key])
        .withColumn("below", F.col("below") - F.col("start"))
        .drop("start")
    )


def _percentile(fraction: float) -> Column:
    """Aggregate ranked values to the percentile at position fraction * (total - 1), using linear interpolation."""
    position = (F.col("total") - 1) * fraction
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def summarize_counts(
    counts: DataFrame, key: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles per group of a frequency table."""
    sum_of_squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2))
    return (
        rank_values(counts, key)
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum("n") - 1)).alias("std"),
            F.min("value").alias("minimum"),
            *(
                _percentile(fraction).alias(name)
                for name, fraction in percentiles.items()
            ),
            F.max("value").alias("maximum"),
        )
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Mapping[str, float] = SUMMARY_PERCENTILES,
) -> DataFrame:
    """Return one row of exact summary statistics per numeric column, even if the table is empty."""
    values = stack_columns(df, columns).dropna()
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    column_names = literal_table(
        df.sparkSession, "column_name string", [(name,) for name in columns]
    )
    summary = summarize_counts(counts, "column_name", percentiles)
    return column_names.join(summary, "column_name", "left").fillna({"n": 0})


def sketch_quantiles(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    permilles: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate quantiles per group and column from mergeable sketches, with a rank error of at most n / `accuracy`."""
    estimates = F.percentile_approx(
        "value", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        stack_columns(df, columns, keep=[key])
        .groupBy(key, "column_name")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            key,
            "column_name",
            "n",
            F.posexplode("estimates").alias("position", "estimate"),
        )
        .select(
            key,
            "column_name",
            F.lit(list(permilles))[F.col("position")].alias("permille"),
            "n",
            "estimate",
        )
    )
