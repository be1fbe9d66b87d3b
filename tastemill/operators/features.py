"""Vectorize recipes as word counts or as hybrid ingredient, category, cuisine and numeric features."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.text import combined_text, terms
from tastemill.operators.joins import Sized, lookup_join, measure_size
from tastemill.operators.ordering import with_row_index
from tastemill.operators.vectors import (
    NO_TAG,
    NUMERIC_BLOCK,
    TAG_BLOCKS,
    TEXT_BLOCK,
    l2_normalize,
)
from tastemill.operators.vocabulary import (
    MIN_DOC_FREQ,
    fit_vocabulary,
    idf,
    vectorize_words,
)
from tastemill.session import run_concurrently
from tastemill.sources.storage import VersionedModelState
from tastemill.sources.tables import NUMERIC_FIELDS, literal_table

_TERMS = "ingredient_terms"


def tokenize_ingredients(recipes: DataFrame) -> DataFrame:
    """Replace `ingredients` with its tokens, for callers that build hybrid vectors repeatedly."""
    return recipes.withColumn(_TERMS, ingredient_terms(recipes)).drop("ingredients")


def ingredient_terms(recipes: DataFrame) -> Column:
    """Return the ingredient tokens, reusing the output of `tokenize_ingredients` if present."""
    return F.col(_TERMS) if _TERMS in recipes.columns else terms(F.col("ingredients"))


def tag_entries(recipes: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the tag columns to one row per recipe and one-hot `block`, with the tag value as `term`."""
    tags = [F.col(column).alias(block) for block, column in TAG_BLOCKS.items()]
    return recipes.unpivot(list(id_columns), tags, "block", "term")


def index_features(entries: DataFrame) -> Sized:
    """Assign a `feature_no` to each (`block`, `term`) pair in descending `doc_freq` order."""
    return with_row_index(
        entries.orderBy(F.desc("doc_freq"), "block", "term"), "feature_no"
    )


class WordCounts:
    """Term counts across all recipe fields, limited to terms that appear in at least `min_df` recipes."""

    def __init__(
        self, recipes: DataFrame, stop_words: DataFrame, min_df: int = MIN_DOC_FREQ
    ):
        self._words = recipes.withColumn("words", terms(combined_text()))
        vocabulary = fit_vocabulary(
            recipes, combined_text(), stop_words, min_df
        ).withColumn("weight", F.lit(1.0))
        self._vocabulary = with_row_index(
            vocabulary.orderBy(F.desc("doc_freq"), "term"), "feature_no"
        )

    def counts(self) -> DataFrame:
        """Return one (`id`, `term`, `occurrences`) row per vocabulary term in each recipe."""
        entries = F.inline(
            F.arrays_zip("terms", F.col("weights").cast("array<bigint>"))
        )
        vectorized = vectorize_words(
            self._words.select("id", "words"), self._vocabulary, "term"
        )
        return vectorized.select("id", entries.alias("term", "occurrences"))

    def vectors(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the counts as a vector table. Recipes with no vocabulary terms get the zero vector."""
        empty_features = {
            "tags": F.array().cast("array<bigint>"),
            "numerics": F.array().cast("array<double>"),
        }
        return vectorize_words(
            self._words.select("id", *carry, "words"), self._vocabulary, "feature_no"
        ).withColumns(empty_features)


@dataclass(frozen=True)
class ColumnScaler:
    """The mean and population standard deviation of a numeric column."""

    column: str
    mean: float
    std: float

    def z_score(self) -> Column:
        """Return the standardized column, or 0 if it was constant in the training data."""
        return (F.col(self.column) - self.mean) / self.std if self.std else F.lit(0.0)


def fit_scalers(
    recipes: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> tuple[int, tuple[ColumnScaler, ...]]:
    """Compute the recipe count and a scaler for each column in a single pass.

    Constant columns are detected by comparing min and max, since rounding can give them a nonzero standard deviation.
    """
    moments = (
        F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in columns
    )
    n_recipes, *stats = recipes.agg(F.count("*"), *moments).collect()[0]
    return n_recipes, tuple(
        ColumnScaler(name, mean or 0.0, std or 0.0)
        for name, (mean, std) in zip(columns, stats)
    )


@dataclass(frozen=True)
class HybridFeatureModel(VersionedModelState):
    """A fitted model combining ingredient TF-IDF, one-hot tags and standardized numeric features.

    `dictionary` holds the `block`, `term`, `doc_freq` and `feature_no` of every ingredient term,
    category and cuisine. It stays distributed because it grows with the catalogue.
    """

    dictionary: Sized
    scales: tuple[ColumnScaler, ...]
    n_recipes: int

    @classmethod
    def fit(
        cls,
        recipes: DataFrame,
        stop_words: DataFrame,
        numerics: Sequence[str] = NUMERIC_FIELDS,
        min_df: int = MIN_DOC_FREQ,
    ) -> Self:
        """Fit on recipes that have ingredients, tags and the `numerics` columns."""
        vocabulary = fit_vocabulary(recipes, F.col("ingredients"), stop_words, min_df)
        entries = (
            tag_entries(recipes)
            .groupBy("block", "term")
            .agg(F.count("*").alias("doc_freq"))
            .unionByName(vocabulary.withColumn("block", F.lit(TEXT_BLOCK)))
        )
        dictionary, (n_recipes, scalers) = run_concurrently(
            recipes.sparkSession,
            lambda: index_features(entries),
            lambda: fit_scalers(recipes, numerics),
        )
        return cls(dictionary, scalers, n_recipes)

    def as_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        schema = "n_recipes bigint, scales array<struct<column: string, mean: double, std: double>>"
        scalers = literal_table(
            spark,
            schema,
            [(self.n_recipes, [astuple(scaler) for scaler in self.scales])],
        )
        return {"dictionary": self.dictionary.rows, "scales": scalers}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        n_recipes, scaler_rows = spark.read.parquet(f"{folder}/scales").collect()[0]
        dictionary = measure_size(spark.read.parquet(f"{folder}/dictionary"))
        return cls(
            dictionary, tuple(ColumnScaler(*row) for row in scaler_rows), n_recipes
        )

    def _block(self, block: str, *columns: Column | str) -> Sized:
        entries = self.dictionary.rows.filter(F.col("block") == block).select(*columns)
        return (
            self.dictionary.narrowed(entries)
            if self.dictionary.is_small
            else measure_size(entries)
        )

    def _with_text(
        self, recipes: DataFrame, keep: Sequence[Column | str], term_column: str
    ) -> DataFrame:
        weight = idf(F.col("doc_freq"), self.n_recipes).alias("weight")
        tokenized = recipes.select(
            "id", *keep, ingredient_terms(recipes).alias("words")
        )
        vectorized = vectorize_words(
            tokenized,
            self._block(TEXT_BLOCK, "term", "feature_no", weight),
            term_column,
        )
        return vectorized.withColumn("weights", l2_normalize("weights"))

    def vectors(
        self, recipes: DataFrame, carry: Sequence[str] = (), spell_terms: bool = False
    ) -> DataFrame:
        """Transform recipes into a vector table. Terms and tags not seen during fitting are ignored.

        If `spell_terms` is set, `terms` contains term strings instead of feature indices.
        """
        numerics = (
            F.array(*(scaler.z_score() for scaler in self.scales))
            .cast("array<double>")
            .alias("numerics")
        )
        keep = [*dict.fromkeys([*carry, *TAG_BLOCKS.values()]), numerics]
        encoded = self._with_text(
            recipes, keep, "term" if spell_terms else "feature_no"
        )
        for block, column in TAG_BLOCKS.items():
            levels = self._block(
                block,
                F.col("term").alias(column),
                F.col("feature_no").alias(f"{block}_no"),
            )
            encoded = lookup_join(encoded, levels, [column], "left")
        tags = F.array(
            *(F.coalesce(f"{block}_no", F.lit(NO_TAG)) for block in TAG_BLOCKS)
        )
        return encoded.select(
            "id", *carry, "terms", "weights", tags.alias("tags"), "numerics"
        )

    def term_weights(self, recipes: DataFrame) -> DataFrame:
        """Return only the TF-IDF features, as one (`id`, `term`, `weight`) row per term in each recipe."""
        entries = F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
        return self._with_text(recipes, [], "term").select("id", entries)

    def named_features(self, recipes: DataFrame) -> DataFrame:
        """Return the vectors in long format: one row of `id`, `feature` ('block:name') and `value` per entry."""
        tag_names = (
            F.when(F.col("tags")[index] != NO_TAG, F.concat(F.lit(f"{block}:"), column))
            for index, (block, column) in enumerate(TAG_BLOCKS.items())
        )
        names = F.concat(
            F.transform("terms", lambda term: F.concat(F.lit(f"{TEXT_BLOCK}:"), term)),
            F.array(*tag_names),
            F.lit([f"{NUMERIC_BLOCK}:{scaler.column}" for scaler in self.scales]),
        )
        values = F.concat("weights", F.lit([1.0] * len(TAG_BLOCKS)), "numerics")
        entries = F.inline(F.arrays_zip(names, values)).alias("feature", "value")
        vectors = self.vectors(
            recipes, carry=list(TAG_BLOCKS.values()), spell_terms=True
        )
        return vectors.select("id", entries).dropna(subset="feature")
