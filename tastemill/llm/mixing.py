"""Resample sources to target mixture weights using capped water-filling."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_bits
from tastemill.llm.rows import left_join_lookup, null_safe_key, split_words
from tastemill.operators.joins import Sized, lookup_join, materialize
from tastemill.operators.ordering import with_row_index, with_exclusive_prefix_sum
from tastemill.sources.storage import checkpoint


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count), checkpointed so that planning does not rescan the text."""
    return checkpoint(
        docs.select(
            "doc_id",
            "source",
            F.size(split_words(F.col("text"))).cast("bigint").alias("size"),
        )
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    indexed = with_row_index(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    ).rows
    return indexed.select(
        "source", F.lit(list(weights))[F.col("row_no") % len(weights)].alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, epochs: float, max_epochs: float
) -> float:
    """Solve for the words per unit of weight that exhaust the budget, capping each source at `max_epochs`."""
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = weight * words_per_weight < max_epochs * size
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum(size),
            F.sum(F.when(is_uncapped, 0).otherwise(size)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (epochs * total_size - max_epochs * capped_size) / uncapped_weight,
        )
        prev_num_uncapped = num_uncapped


def _sampling_key(seed: int) -> Column:
    return random_bits(seed, "mix", "doc_id")


@dataclass(frozen=True)
class MixturePlan:
    """A per-source sampling plan.

    Each document is repeated `whole_epochs` times, plus once more if its sampling key is at most `last_draw`.
    """

    sources: Sized
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        epochs: float,
        max_epochs: float,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Allocate `epochs` times the total word count of `document_sizes` according to (`source`, `weight`) rows.

        Each source is capped at `max_epochs` times its size, and the excess is redistributed by weight among any
        sources still below their cap. A fractional epoch is sampled as whole documents in seeded random order, to
        within half a document of the target. Null is treated as a regular source. A source with no words or no
        positive weight has target 0, and multiple weights for a source are summed. Rows that share an ID are sampled
        together.
        """
        sizes_by_key = checkpoint(
            sizes.groupBy(
                null_safe_key("source"), _sampling_key(seed).alias("draw")
            ).agg(F.sum("size").alias("size"))
        )
        # Use one range-partitioned prefix sum across all sources, so that a large source spans many tasks.
        prefix_sums = checkpoint(
            with_exclusive_prefix_sum(
                sizes_by_key.fillna({"size": 0}), ["key", "draw"], "size", "before"
            )
        )
        positive_weight = F.when(
            (F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight").cast("double")
        )
        sources = checkpoint(
            prefix_sums.groupBy("key")
            .agg(F.sum("size").alias("source_size"), F.min("before").alias("start"))
            .join(
                weights.groupBy(null_safe_key("source")).agg(
                    F.sum(positive_weight).alias("weight")
                ),
                "key",
                "left",
            )
            .fillna({"weight": 0.0})
        )
        size = F.col("source_size")
        target = F.least(
            F.col("weight") * _solve_words_per_weight(sources, epochs, max_epochs),
            float(max_epochs) * size,
        )
        whole_epochs = F.floor(target / F.greatest(size, F.lit(1)))
        targets = materialize(
            sources.withColumns({"target": target, "whole_epochs": whole_epochs})
        )
        in_budget = (
            F.col("before") - F.col("start") + F.col("size") / 2
            < F.col("target") - F.col("whole_epochs") * size
        )
        by_source = lookup_join(prefix_sums, targets, ["key"]).groupBy(
            "key", "source_size", "target", "whole_epochs"
        )
        return cls(
            materialize(
                by_source.agg(
                    F.max(F.when(in_budget, F.col("draw"))).alias("last_draw")
                )
            ),
            seed,
        )

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add or replace `source_size`, `target` and `copies`. Sources missing from the plan get zero copies."""
        plan = self.sources.rows.select(
            "key",
            "source_size",
            "target",
            F.struct("whole_epochs", "last_draw").alias("copies"),
        )
        extra_copy = F.when(
            _sampling_key(self.seed) <= F.col("copies.last_draw"), 1
        ).otherwise(0)
        joined = left_join_lookup(
            docs, null_safe_key("source"), self.sources.narrowed(plan), hot_keys=True
        )
        return joined.withColumn(
            "copies", F.coalesce("copies.whole_epochs", F.lit(0)) + extra_copy
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row by its planned copy count, leaving columns unchanged. Empty input returns no rows."""
        with_counts = self.with_copies(
            docs.select("doc_id", "source", F.struct("*").alias("document"))
        )
        repeated = with_counts.select(
            "document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
        return repeated.select("document.*")
