"""Aggregations for rating charts: histogram, density curve, scatter points, bands and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.cleaning import has_min_ratings
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import with_exclusive_prefix_sum
from tastemill.operators.quantiles import QUARTILES, summarize_counts
from tastemill.session import run_concurrently
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table

# Rating count bands as (label, exclusive lower bound).
RATING_BANDS = (
    ("1-5", 0),
    ("6-10", 5),
    ("11-20", 10),
    ("21-50", 20),
    ("51-100", 50),
    ("100+", 100),
)

# Candidate values for the minimum rating count needed for a reliable mean.
CANDIDATE_THRESHOLDS = (1, 5, 10, 25, 50, 100, 200, 500, 800)

HISTOGRAM_BINS = 30

_EDGE_TOLERANCE = 1e-12
_FENCE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("n")) / F.sum("n")


class LogCounts:
    """The distribution of ln(1 + count). The input is scanned once to build a frequency table for all charts."""

    def __init__(
        self, df: DataFrame, column: str = "rating_val", bins: int = HISTOGRAM_BINS
    ):
        counts = (
            df.filter(F.col(column) >= 0).groupBy(column).agg(F.count("*").alias("n"))
        )
        self._counts = checkpoint(counts.select(F.log1p(column).alias("value"), "n"))
        self._bins = bins
        self._size, self._low, self._high, self._mean = (
            self._counts.agg(
                F.sum("n"),
                F.min("value"),
                F.max("value"),
                _weighted_mean(F.col("value")),
            )
            .fillna(0)
            .collect()[0]
        )

    def histogram(self) -> DataFrame:
        """Return counts for equal-width bins, including empty ones. Only the last bin includes its upper edge."""
        padding = 0.5 if self._low == self._high else 0.0
        low = self._low - padding
        width = (self._high + padding - low) / self._bins
        bin_no = F.least(
            F.floor((F.col("value") - low + _EDGE_TOLERANCE) / width) + 1,
            F.lit(self._bins),
        )
        bin_counts = self._counts.groupBy(bin_no.cast("int").alias("bin_no")).agg(
            F.sum("n").alias("n")
        )
        edges = [
            (i + 1, low + i * width, low + (i + 1) * width)
            for i in range(self._bins if self._size else 0)
        ]
        bins = literal_table(
            bin_counts.sparkSession,
            "bin_no int, lower_edge double, upper_edge double",
            edges,
        )
        return bins.join(bin_counts, "bin_no", "left").fillna({"n": 0})

    def density(self, n_points: int = 200) -> DataFrame:
        """Return a Gaussian kernel density estimate with Scott's bandwidth, both raw and scaled to the histogram."""
        span = self._high - self._low
        if not span:
            schema = "point_no int, x double, density double, scaled_count double"
            return literal_table(self._counts.sparkSession, schema)
        sum_of_squares = self._counts.agg(
            F.sum(F.col("n") * F.pow(F.col("value") - self._mean, 2))
        ).collect()[0][0]
        bandwidth = math.sqrt(sum_of_squares / (self._size - 1)) * self._size**-0.2
        x = (F.col("point_no") - 1) / (n_points - 1) * span + self._low
        kernel = F.exp(-F.pow((x - F.col("value")) / bandwidth, 2) / 2) / (
            bandwidth * math.sqrt(math.tau)
        )
        density = F.when(F.col("height") >= _MIN_DENSITY, F.col("height")).otherwise(
            0.0
        )
        return (
            self._counts.withColumn(
                "point_no", F.explode(F.sequence(F.lit(1), F.lit(n_points)))
            )
            .groupBy("point_no")
            .agg(_weighted_mean(kernel).alias("height"))
            .select("point_no", x.alias("x"), density.alias("density"))
            .withColumn(
                "scaled_count", F.col("density") * (self._size * span / self._bins)
            )
        )


def scatter_points(rated_recipes: DataFrame) -> DataFrame:
    """Return the distinct (rating count, mean rating) points, each with its recipe count `n`."""
    points = rated_recipes.groupBy("rating_val", "rating_avg").agg(
        F.count("*").alias("n")
    )
    return points.withColumn("significant", has_min_ratings())


def with_band(
    df: DataFrame, bands: Sequence[tuple[str, int]] = RATING_BANDS
) -> DataFrame:
    """Add `bin_no` and `rating_bin`. Bands are closed on the right; a count below all of them gets nulls."""
    n_bounds_exceeded = sum(
        (F.col("rating_val") > lower_bound).cast("int") for _, lower_bound in bands
    )
    labels = F.lit([label for label, _ in bands])
    banded = df.withColumn("bin_no", F.nullif(n_bounds_exceeded, F.lit(0)))
    return banded.withColumn("rating_bin", F.get(labels, F.col("bin_no") - 1))


def _with_fences(banded: DataFrame, whisker: float) -> DataFrame:
    """Add the band's quartiles and Tukey fences to each row, plus the outlier `side` (null within the fences)."""
    counts = banded.groupBy("bin_no", F.col("rating_avg").alias("value")).agg(
        F.sum("n").alias("n")
    )
    margin = (F.col("q3") - F.col("q1")) * whisker
    band_stats = summarize_counts(counts, "bin_no", QUARTILES).select(
        "bin_no",
        *QUARTILES,
        (F.col("q1") - margin).alias("low_fence"),
        (F.col("q3") + margin).alias("high_fence"),
    )
    side = F.when(
        F.col("low_fence") - F.col("rating_avg") > _FENCE_TOLERANCE, "low"
    ).when(F.col("rating_avg") - F.col("high_fence") > _FENCE_TOLERANCE, "high")
    return banded.join(F.broadcast(band_stats), "bin_no").withColumn("side", side)


def box_outliers(rated_recipes: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Return recipes rated more than `whisker` interquartile ranges below Q1 or above Q3 of their band."""
    banded = (
        with_band(rated_recipes).filter(F.isnotnull("bin_no")).withColumn("n", F.lit(1))
    )
    outliers = _with_fences(banded, whisker).filter(F.isnotnull("side"))
    return outliers.select(
        "id", "rating_bin", "rating_avg", "side", "low_fence", "high_fence"
    )


def box_statistics(points: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count of the mean rating per band, from `scatter_points`."""
    inlier_rating = F.when(F.isnull("side"), F.col("rating_avg"))
    box_stats = (
        _with_fences(with_band(points).filter(F.isnotnull("bin_no")), whisker)
        .groupBy("bin_no")
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.least(F.max("q1"), F.min(inlier_rating)).alias("whisker_low"),
            F.greatest(F.max("q3"), F.max(inlier_rating)).alias("whisker_high"),
            F.sum(F.when(F.isnotnull("side"), F.col("n"))).alias("n_outliers"),
        )
    )
    labels = [(bin_no, label) for bin_no, (label, _) in enumerate(RATING_BANDS, 1)]
    bands = literal_table(points.sparkSession, "bin_no int, rating_bin string", labels)
    return bands.join(box_stats, "bin_no", "left").fillna({"n": 0, "n_outliers": 0})


def _correlation(x: Column, y: Column) -> Column:
    """Return the weighted Pearson correlation of roughly centred inputs, or null if either is constant."""

    def covariance(a: Column, b: Column) -> Column:
        return _weighted_mean(a * b) - _weighted_mean(a) * _weighted_mean(b)

    has_variance = (F.max(x) - F.min(x) > _EDGE_TOLERANCE) & (
        F.max(y) - F.min(y) > _EDGE_TOLERANCE
    )
    return F.when(
        has_variance,
        F.try_divide(covariance(x, y), F.sqrt(covariance(x, x) * covariance(y, y))),
    )


def rating_count_correlations(rated_recipes: DataFrame) -> DataFrame:
    """Correlate the log rating count with the mean rating (Pearson, Spearman) and its absolute deviation (Pearson)."""
    points = checkpoint(scatter_points(rated_recipes.filter(F.col("rating_val") >= 1)))
    n_recipes, mean_log, mean_rating = (
        points.agg(
            F.sum("n"),
            _weighted_mean(F.log1p("rating_val")),
            _weighted_mean(F.col("rating_avg")),
        )
        .fillna(0)
        .collect()[0]
    )

    def compute_centred_ranks(column: str) -> DataFrame:
        counts = points.groupBy(column).agg(F.sum("n").alias("tied"))
        rank = F.col("below") + (F.col("tied") - n_recipes) / 2
        return with_exclusive_prefix_sum(counts, [column], "tied", "below").select(
            column, rank.alias(f"{column}_rank")
        )

    count_ranks, rating_ranks = run_concurrently(
        rated_recipes.sparkSession,
        lambda: compute_centred_ranks("rating_val"),
        lambda: compute_centred_ranks("rating_avg"),
    )
    log_count = F.log1p("rating_val") - mean_log
    rating = F.col("rating_avg") - mean_rating
    return lookup_join(
        lookup_join(points, count_ranks, ["rating_val"]), rating_ranks, ["rating_avg"]
    ).agg(
        F.lit(n_recipes).cast("bigint").alias("n"),
        _correlation(log_count, rating).alias("pearson"),
        _correlation(F.col("rating_val_rank"), F.col("rating_avg_rank")).alias(
            "spearman"
        ),
        _correlation(log_count, F.abs(rating)).alias("spread_pearson"),
    )


def threshold_sweep(
    recipes: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """For each minimum rating count, count the kept recipes and titles and summarize kept and dropped ratings."""

    def build_rating_stats(threshold: int) -> Column:
        meets_threshold = has_min_ratings(min_ratings=threshold)
        rating = F.col("rating_avg")
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(meets_threshold).alias("n_kept"),
            F.avg(F.when(meets_threshold, rating)).alias("mean_kept"),
            F.stddev_samp(F.when(meets_threshold, rating)).alias("std_kept"),
            F.stddev_samp(F.when(~meets_threshold, rating)).alias("std_dropped"),
        )

    def build_title_count(threshold: int) -> Column:
        meets_threshold = has_min_ratings(min_ratings=threshold)
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(meets_threshold).alias("n_titles"),
        )

    max_count_per_title = recipes.groupBy("title").agg(
        F.max("rating_val").alias("rating_val")
    )
    rating_stats = recipes.agg(
        F.array(*map(build_rating_stats, thresholds)).alias("rows")
    ).select(F.inline("rows"))
    title_counts = max_count_per_title.agg(
        F.array(*map(build_title_count, thresholds)).alias("rows")
    ).select(F.inline("rows"))
    return rating_stats.join(title_counts, "threshold").select(
        "threshold", "n_kept", "n_titles", "mean_kept", "std_kept", "std_dropped"
    )
