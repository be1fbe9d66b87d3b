"""Compute term statistics and vectorize recipe text against a vocabulary of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tastemill.functions.text import terms
from tastemill.kernels.sparse import lists_by_row
from tastemill.operators.joins import Sized, broadcast_limit, lookup_join
from tastemill.sources.storage import checkpoint

MIN_DOC_FREQ = 2

_MAX_HEAD_TERM_LENGTH = 64
_BYTES_PER_HEAD_TERM = 2 * _MAX_HEAD_TERM_LENGTH + 32


def idf(doc_freq: Column, n_recipes: int) -> Column:
    """Return the smoothed inverse document frequency. Unlike MLlib's, it is 1, not 0, for a term in every recipe."""
    return F.log((1.0 + n_recipes) / (1 + doc_freq)) + 1


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose `term` is a stop word. Intended for input already aggregated to one row per term."""
    return df.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")


def document_frequencies(
    recipes: DataFrame, text: Column, weight: Column | None = None
) -> DataFrame:
    """Compute `doc_freq` per `term`: the number of recipes containing it, or the sum of their `weight` if given."""
    by_term = recipes.withColumn(
        "term", F.explode(F.array_distinct(terms(text)))
    ).groupBy("term")
    return by_term.agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("doc_freq")
    )


def fit_vocabulary(
    recipes: DataFrame, text: Column, stop_words: DataFrame, min_df: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return the `term` and `doc_freq` of all terms that occur in at least `min_df` recipes, excluding stop words."""
    return remove_stop_words(
        document_frequencies(recipes, text).filter(F.col("doc_freq") >= min_df),
        stop_words,
    )


def ingredient_statistics(
    recipes: DataFrame, stop_words: DataFrame, min_df: int = MIN_DOC_FREQ
) -> DataFrame:
    """Compute `doc_freq`, `total_count` and `idf` for each ingredient vocabulary term in a single aggregation."""
    words = recipes.select(terms(F.col("ingredients")).alias("words"))
    stacked = words.select(
        F.posexplode(F.array(F.array_distinct("words"), "words")).alias(
            "with_repeats", "words"
        )
    )
    statistics = (
        stacked.withColumn("term", F.explode("words"))
        .groupBy("term")
        .agg(
            F.sum(1 - F.col("with_repeats")).alias("doc_freq"),
            F.sum("with_repeats").alias("total_count"),
        )
    )
    vocabulary = remove_stop_words(
        statistics.filter(F.col("doc_freq") >= min_df), stop_words
    )
    return vocabulary.withColumn("idf", idf(F.col("doc_freq"), recipes.count()))


def _count_terms_map_side(
    df: DataFrame, vocabulary: DataFrame, keep_unknown: bool
) -> DataFrame:
    """Count `words` against a small vocabulary without a shuffle, adding `terms` and `weights`.

    The output `words` holds the out-of-vocabulary words if `keep_unknown` is set, and is empty otherwise.
    """
    lookup = vocabulary.toArrow().sort_by("code")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = lookup["code"].combine_chunks()
        weights = lookup["weight"].to_numpy()
        for batch in batches:
            words = batch["words"].flatten()
            parent_rows = pc.list_parent_indices(batch["words"]).to_numpy()
            positions = pc.index_in(words, lookup["term"]).fill_null(-1).to_numpy()
            pair_keys, counts = np.unique(
                (parent_rows * len(lookup) + positions)[positions >= 0],
                return_counts=True,
            )
            rows, term_indices = np.divmod(pair_keys, len(lookup))
            is_unknown = (positions < 0) & keep_unknown
            yield (
                batch.drop_columns(["words"])
                .append_column(
                    "words",
                    lists_by_row(
                        parent_rows[is_unknown], words.filter(is_unknown), len(batch)
                    ),
                )
                .append_column(
                    "terms", lists_by_row(rows, codes.take(term_indices), len(batch))
                )
                .append_column(
                    "weights",
                    lists_by_row(rows, counts * weights[term_indices], len(batch)),
                )
            )

    element_types = {
        "words": StringType(),
        "terms": vocabulary.schema["code"].dataType,
        "weights": DoubleType(),
    }
    fields = [
        StructField(name, ArrayType(element_type))
        for name, element_type in element_types.items()
    ]
    return df.mapInArrow(count_terms, StructType([*df.drop("words").schema, *fields]))


def vectorize_words(df: DataFrame, vocabulary: Sized, code_column: str) -> DataFrame:
    """Replace the `words` array of each `id` with its distinct in-vocabulary `terms` and their `weights`.

    The vocabulary has `term`, `weight` and `feature_no`, numbered by descending frequency. Terms are encoded
    using its `code_column`, and each output weight is the term's count times its vocabulary weight.

    The head of the vocabulary, as much as fits the broadcast limit, is looked up map-side and covers every
    hot key. Only the few remaining words are joined to the long tail, if there is one.
    """
    columns = ["term", F.col(code_column).alias("code"), "weight"]
    if vocabulary.is_small:
        return _count_terms_map_side(
            df, vocabulary.rows.select(columns), keep_unknown=False
        ).drop("words")

    head_size = broadcast_limit(df.sparkSession) // _BYTES_PER_HEAD_TERM
    in_head = (F.col("feature_no") < head_size) & (
        F.octet_length("term") <= _MAX_HEAD_TERM_LENGTH
    )
    head_vectors = checkpoint(
        _count_terms_map_side(
            df, vocabulary.rows.filter(in_head).select(columns), keep_unknown=True
        )
    )
    tail = vocabulary.narrowed(vocabulary.rows.filter(~in_head).select(columns))
    tail_vectors = (
        lookup_join(
            head_vectors.select("id", F.explode("words").alias("term")), tail, ["term"]
        )
        .repartition("id")
        .groupBy("id", "code")
        .agg((F.count("*") * F.max("weight")).alias("weight"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("code", "weight"))).alias("rare"))
    )
    merged_columns = {
        name: F.concat(name, F.coalesce(f"rare.{field}", F.array()))
        for name, field in (("terms", "code"), ("weights", "weight"))
    }
    return (
        head_vectors.join(tail_vectors, "id", "left")
        .withColumns(merged_columns)
        .drop("words", "rare")
    )
