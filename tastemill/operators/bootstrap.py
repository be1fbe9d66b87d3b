"""Bootstrap distributions and percentile confidence intervals of a mean."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_index
from tastemill.functions.numbers import clamp
from tastemill.operators.joins import materialize
from tastemill.operators.ordering import with_row_index
from tastemill.session import compute_task_count
from tastemill.sources.storage import checkpoint

REPLICATES = 1000
SAMPLE_SIZE = 100
CONFIDENCE = 0.95

_DRAWS_PER_TASK = 5_000_000
_VALUES_PER_BLOCK = 500


def _mean(column: str) -> Column:
    """Return the mean, clamped to [min, max] so that a constant column yields its exact value."""
    return clamp(F.avg(column), F.min(column), F.max(column))


def _confidence_bounds(confidence: float) -> list[Column]:
    """Return aggregates for the lower and upper percentile bounds of a group's sample means (one per replicate)."""
    tail = (1 - confidence) / 2
    return [
        F.percentile("sample_mean", tail).alias("ci_lower"),
        F.percentile("sample_mean", 1 - tail).alias("ci_upper"),
    ]


class Resamples:
    """Resamples of exactly min(`sample_size`, n) rows, drawn with replacement within each group.

    Rows are indexed by group and `id`. Each draw derives a row index from a hash and fetches the row with an
    equi-join, so groups of any size can be sampled without collecting them on a single node.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        within: Sequence[str] = (),
        replicates: int = REPLICATES,
        sample_size: int = SAMPLE_SIZE,
        seed: int = DEFAULT_SEED,
    ):
        self._column, self._within = column, list(within)
        population = with_row_index(
            df.select(*within, "id", column).orderBy(*within, "id")
        )
        self._groups = checkpoint(
            population.rows.groupBy(*within)
            .agg(
                F.min("row_no").alias("first_row"),
                F.count("*").alias("n"),
                _mean(column).alias("mean"),
            )
            .withColumn("sample_size", F.least("n", F.lit(sample_size)).cast("int"))
        )
        n_draws = replicates * (
            self._groups.agg(F.sum("sample_size")).collect()[0][0] or 0
        )
        sampled_index = F.col("first_row") + random_index(
            F.col("n"), seed, "resample", "first_row", "replicate", "draw"
        )
        self._drawn = (
            self._groups.filter(F.col("n") > 0)
            .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
            .repartition(
                compute_task_count(df.sparkSession, n_draws, _DRAWS_PER_TASK),
                "first_row",
                "replicate",
            )
            .withColumn("draw", F.explode(F.sequence(F.lit(1), "sample_size")))
            .select("first_row", "replicate", sampled_index.alias("row_no"))
            .join(population.for_join().select("row_no", "id", column), "row_no")
        )

    def means(self) -> DataFrame:
        """Return one row per resample, with the sampled ids and the sample mean."""
        samples = self._drawn.groupBy("first_row", "replicate").agg(
            F.sort_array(F.collect_list("id")).alias("sample_ids"),
            _mean(self._column).alias("sample_mean"),
        )
        return samples.join(self._groups, "first_row").select(
            *self._within, "replicate", "sample_size", "sample_ids", "sample_mean"
        )

    def interval(self, confidence: float = CONFIDENCE) -> DataFrame:
        """Return each group's confidence interval for the mean of `sample_size` rows, not of the whole group."""
        samples = self._drawn.groupBy("first_row", "replicate").agg(
            _mean(self._column).alias("sample_mean")
        )
        bounds = samples.groupBy("first_row").agg(*_confidence_bounds(confidence))
        return self._groups.join(bounds, "first_row", "left").select(
            *self._within, "n", "sample_size", "mean", "ci_lower", "ci_upper"
        )


def poisson_bootstrap_interval(
    df: DataFrame,
    column: str,
    replicates: int = REPLICATES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a Poisson bootstrap confidence interval for the mean of all rows.

    Each row gets a Poisson(1) weight per resample, so a value shared by n rows gets a Poisson(n) weight. After
    one counting pass, the cost depends only on the number of distinct values.
    """
    counts = materialize(
        df.groupBy(F.col(column).cast("double").alias("value")).agg(
            F.count("*").alias("n")
        )
    )

    def resample(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("value")
        rng = np.random.default_rng([seed, key[0].as_py()])
        weights = rng.poisson(block["n"].to_numpy(), (replicates, len(block)))
        total = weights @ block["value"].to_numpy()
        return pa.table(
            {
                "replicate": np.arange(replicates),
                "size": weights.sum(axis=1),
                "total": total,
            }
        )

    n_blocks = max(1, math.ceil(counts.count / _VALUES_PER_BLOCK))
    n_rows, mean = counts.rows.agg(
        F.sum("n"), F.sum(F.col("value") * F.col("n")) / F.sum("n")
    ).collect()[0]
    return (
        counts.rows.withColumn("block", F.pmod(F.xxhash64("value"), F.lit(n_blocks)))
        .repartition(
            compute_task_count(
                df.sparkSession, counts.count * replicates, _DRAWS_PER_TASK
            ),
            "block",
        )
        .groupBy("block")
        .applyInArrow(resample, "replicate bigint, size bigint, total double")
        .groupBy("replicate")
        .agg(F.try_divide(F.sum("total"), F.sum("size")).alias("sample_mean"))
        .agg(
            F.lit(n_rows or 0).cast("bigint").alias("n"),
            F.lit(mean).cast("double").alias("mean"),
            *_confidence_bounds(confidence),
        )
    )
