"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each step aggregates all labelled rows in Spark. The driver collects only histograms of a few hundred bins per feature.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_index
from tastemill.sources.storage import checkpoint

_BINS_PER_DOUBLING = 8
_RESOLUTION = 1e-4
# Across a few thousand candidate thresholds, the probability of reaching this log-likelihood ratio by chance is below 1%.
_SIGNIFICANCE_THRESHOLD = 12.0


@dataclass(frozen=True)
class Condition:
    """A `feature > threshold` or `feature <= threshold` predicate. Both are false for null and NaN."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.nanvl(F.col(self.feature).cast("double"), F.lit(None))
        return F.coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule) -> Column:
    return reduce(lambda acc, condition: acc & condition.holds(), rule, F.lit(True))


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _count_rows_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("_copies"))))


def _histograms(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect rejected, total and distinct rejected row counts, and the min and max, per feature and log-scale bin."""
    value = F.col("value")
    exploded = df.select(
        "_reject", "_copies", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    bin_index = F.signum(value) * F.ceil(
        _BINS_PER_DOUBLING * F.log2(1 + F.abs(value) / _RESOLUTION)
    )
    bins = exploded.filter(F.abs(value) < math.inf).groupBy(
        "feature", bin_index.alias("bin")
    )
    is_positive = F.col("_reject")
    counts = (
        _count_rows_where(is_positive).alias("bad"),
        F.sum("_copies").alias("rows"),
        F.count_if(is_positive).alias("support"),
    )
    return sorted(
        bins.agg(
            *counts, F.min(value).alias("low"), F.max(value).alias("high")
        ).collect()
    )


def _log_likelihood_ratio(n_pos: int, n_rows: int, base_rate: float) -> float:
    """Return the binomial log-likelihood ratio of the observed positive (reject) rate against `base_rate`."""
    outcomes = (n_pos, base_rate), (n_rows - n_pos, 1 - base_rate)
    return sum(
        count * math.log(count / (n_rows * rate)) for count, rate in outcomes if count
    )


def _candidate_splits(
    feature: str, bins: Sequence[Row], min_support: int, min_llr: float
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (FOIL gain, gap around the threshold in bins, condition) for each eligible split on a feature."""
    total_pos = sum(row.bad for row in bins)
    total_rows = sum(row.rows for row in bins)
    total_support = sum(row.support for row in bins)
    left_counts = 0, 0, 0
    for lower, upper in pairwise(bins):
        left_counts = (
            left_counts[0] + lower.bad,
            left_counts[1] + lower.rows,
            left_counts[2] + lower.support,
        )
        right_counts = (
            total_pos - left_counts[0],
            total_rows - left_counts[1],
            total_support - left_counts[2],
        )
        for above, (n_pos, n_rows, support) in (False, left_counts), (
            True,
            right_counts,
        ):
            has_gain = n_pos * total_rows > total_pos * n_rows
            if (
                has_gain
                and support >= min_support
                and _log_likelihood_ratio(n_pos, n_rows, total_pos / total_rows)
                >= min_llr
            ):
                gain = n_pos * math.log2(n_pos * total_rows / (total_pos * n_rows))
                yield gain, upper.bin - lower.bin, Condition(
                    feature, above, _round_between(lower.high, upper.low)
                )


def _grow_rule(
    df: DataFrame,
    features: Sequence[str],
    max_conditions: int,
    min_support: int,
    min_llr: float,
) -> Rule:
    """Greedily add the highest-gain condition until no eligible split remains or `max_conditions` is reached."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        by_feature = groupby(
            _histograms(df.filter(_covers(rule)), features), key=lambda row: row.feature
        )
        splits = [
            split
            for i, bins in by_feature
            for split in _candidate_splits(
                features[i], list(bins), min_support, min_llr
            )
        ]
        if not splits:
            break
        rule += (max(splits, key=lambda split: split[:2])[2],)
    return rule


def _prune_rule(rule: Rule, df: DataFrame, min_precision: float) -> Rule:
    """Return the rule prefix that scores best on the pruning set, or an empty rule if none meets `min_precision`."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    is_positive = F.col("_reject")
    is_holdout = F.col("_prune")
    masks = is_positive, F.lit(True), is_holdout & is_positive, is_holdout
    counts = df.agg(
        *(
            F.array(*(_count_rows_where(_covers(prefix) & mask) for mask in masks))
            for prefix in prefixes
        )
    ).first()
    candidates = [
        (
            2 * holdout_pos - holdout_rows,
            total_pos / total_rows if not holdout_rows else 0,
            prefix,
        )
        for prefix, (total_pos, total_rows, holdout_pos, holdout_rows) in zip(
            prefixes, counts, strict=True
        )
        if total_pos >= min_precision * total_rows > 0
        and holdout_pos >= min_precision * holdout_rows
    ]
    return max(candidates, key=lambda candidate: candidate[:2])[2] if candidates else ()


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. A row is rejected by the first rule that covers it."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        features: Sequence[str],
        reject: Column,
        max_conditions: int = 4,
        min_precision: float = 0.8,
        min_support: int = 2,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Learn rules that cover the positive rows, where `reject` is true. Rows where it is null are ignored.

        Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third. Growing requires
        at least `min_support` distinct positive rows, regardless of dataset size. After a rule fails `min_precision`,
        only statistically significant conditions are tried, and rows covered by any later failed rule are excluded
        from the growing set. Training stops when no rule can be grown, so the number of rules is unbounded.
        The list is empty if there are no positive rows. Ties in gain are broken by the widest gap around the threshold.
        """
        feature_cols = [
            F.col(feature).cast("double").alias(feature) for feature in features
        ]
        examples = labelled.select(*feature_cols, reject.alias("_reject")).filter(
            F.col("_reject").isNotNull()
        )
        deduplicated = examples.groupBy(*features, "_reject").agg(
            F.count("*").alias("_copies")
        )
        # Split on feature values so that duplicates cannot leak between the growing and pruning sets.
        uncovered = checkpoint(
            deduplicated.withColumn(
                "_prune", random_index(3, seed, "prune", *features) == 0
            )
        )
        rules = []
        in_growing_set = ~F.col("_prune")
        min_llr = -math.inf
        while candidate := _grow_rule(
            uncovered.filter(in_growing_set),
            features,
            max_conditions,
            min_support,
            min_llr,
        ):
            if rule := _prune_rule(candidate, uncovered, min_precision):
                rules.append(rule)
                uncovered = uncovered.filter(~_covers(rule))
            elif min_llr < _SIGNIFICANCE_THRESHOLD:
                min_llr = _SIGNIFICANCE_THRESHOLD
            else:
                in_growing_set &= ~_covers(candidate)
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as valid SQL text, or null if none matches."""
        cases = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            cases = cases.when(_covers(rule), " AND ".join(map(str, rule)))
        return cases
