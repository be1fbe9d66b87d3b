"""Toxic span tagging with a conditional random field (CRF), using token labels derived from document labels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_bits, random_fraction
from tastemill.llm import batches
from tastemill.llm.crf import LinearChainCRF
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.rows import left_join_lookup, let
from tastemill.llm.sampling import sample_passages
from tastemill.operators.joins import lookup_join
from tastemill.sources.storage import checkpoint

THRESHOLD = 0.5
_SEQUENCE_TOKENS = 24
_MIN_DOCUMENTS = 3
# No realistic vocabulary is large enough for a word to reach this surprisal by chance.
_MAX_SURPRISAL = 32.0
_SURPRISAL_STEP = 1 / 16

# Before calibration, a single span makes a document toxic regardless of its length.
_PRIOR_WEIGHTS = (4.0, 0.0, 0.0)
_PRIOR_STRENGTH = 0.5


def extract_tokens(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _split_into_sequences(items: Column) -> Column:
    """Split an array into consecutive chunks of at most `_SEQUENCE_TOKENS` elements."""

    def split(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_SEQUENCE_TOKENS)
        )
        return F.transform(
            starts, lambda start: F.slice(array, start, _SEQUENCE_TOKENS)
        )

    return let(items, split)


def _words_in_context(tokens: Column) -> Column:
    """Map each token to a struct of the token (`word`) and a hash of its two neighbours (`context`)."""

    def add_context(word: Column, index: Column) -> Column:
        context = F.xxhash64(F.get(tokens, index - 1), F.get(tokens, index + 1))
        return F.struct(word.alias("word"), context.alias("context"))

    return F.transform(tokens, add_context)


def _with_duplicate_groups(labelled_docs: DataFrame) -> DataFrame:
    """Drop unlabelled rows and add a `group` id shared by exact and near duplicates.

    `is_copy` flags all but the lowest id in each group. Rows with a null id are grouped by their exact text.
    """
    docs = labelled_docs.select("doc_id", "text", "toxic").dropna(subset="toxic")
    duplicates = JaccardJoin.of(docs).components().filter("component_id != doc_id")
    docs = left_join_lookup(
        docs,
        F.col("doc_id"),
        duplicates.select(F.col("doc_id").alias("key"), "component_id"),
    )
    group = F.coalesce("component_id", "doc_id", F.xxhash64("text")).alias("group")
    return docs.select(
        "doc_id", "text", "toxic", group, F.isnotnull("component_id").alias("is_copy")
    )


def find_toxic_words(labelled_docs: DataFrame, **settings) -> DataFrame:
    """Return each `word` that explains the `toxic` labels. `settings` are passed to `_select_significant_words`."""
    return _select_significant_words(_with_duplicate_groups(labelled_docs), **settings)


def _word_counts(grouped_docs: DataFrame) -> DataFrame:
    """Count the toxic and total groups containing each `word`. Only words in duplicates are shuffled per group."""
    duplicate_groups = (
        grouped_docs.groupBy("group")
        .count()
        .filter("count > 1")
        .select("group", F.col("group").alias("shared"))
    )
    word = F.explode(F.array_distinct(extract_tokens(F.col("text")))).alias("word")
    occurrences = (
        lookup_join(grouped_docs, duplicate_groups, ["group"], "left")
        .select("shared", "toxic", word)
        .groupBy("shared", "toxic", "word")
    )
    n_groups = F.when(F.isnull("shared"), F.col("count")).otherwise(1)
    in_toxic = F.sum(n_groups * F.col("toxic").cast("int")).alias("in_toxic")
    return (
        occurrences.count()
        .groupBy("word")
        .agg(in_toxic, F.sum(n_groups).alias("in_all"))
    )


def _chernoff_surprisal(*outcomes: tuple[Column, float]) -> Column:
    """Return the negative log of the Chernoff bound on the observed counts, given (count, probability) pairs."""
    n_trials = sum(count for count, _ in outcomes)
    return sum(
        F.zeroifnull(count * F.ln(count / (n_trials * probability)))
        for count, probability in outcomes
    )


def _fdr_surprisal_threshold(
    candidates: DataFrame, counts: DataFrame, min_base_rate: float, max_fdr: float
) -> float:
    """Return the lowest `surprise` threshold with a false discovery rate of at most `max_fdr`.

    Applies the Benjamini-Hochberg procedure (1995) to all words that are frequent enough to reach the threshold
    (Tarone, 1990). Only two histograms are collected to the driver.
    """

    def collect_histogram(df: DataFrame, surprisal: Column) -> list[Row]:
        bucket = F.floor(F.least(surprisal, F.lit(_MAX_SURPRISAL)) / _SURPRISAL_STEP)
        return df.groupBy(bucket * _SURPRISAL_STEP).count().collect()

    def count_at_least(level: float, histogram: list[Row]) -> int:
        return sum(count for bucket_level, count in histogram if bucket_level >= level)

    observed = collect_histogram(candidates, F.col("surprise"))
    attainable = collect_histogram(counts, -math.log(min_base_rate) * F.col("in_all"))
    false_positives = {
        level: count_at_least(level, attainable) * math.exp(-level)
        for level, _ in observed
    }
    valid_levels = (
        level
        for level, expected in false_positives.items()
        if expected <= max_fdr * count_at_least(level, observed)
    )
    return min(valid_levels, default=math.inf)


def _select_significant_words(
    grouped_docs: DataFrame,
    min_precision: float = 0.7,
    max_chance: float = 0.001,
    false_share: float = 0.1,
) -> DataFrame:
    """Return each `word` that is significantly associated with toxic documents.

    A word is a candidate if at least `min_precision` of its documents are toxic. Each toxic document is attributed to
    the candidate in it that occurs in the most toxic documents. A word's support is the number of documents attributed
    to it plus the number of distinct contexts (neighbouring tokens) in its other toxic documents, which filters out
    rare words in frequently quoted passages. The support must be at least a quarter of the word's toxic documents, and
    the probability that all supporting documents are toxic by chance must not exceed `max_chance`.
    Taking the word's clean documents into account, the support must also be significant across the whole vocabulary,
    at a false discovery rate of at most `false_share`.
    Throughout, exact and near duplicates with the same label count as one document with the union of their words.
    """
    n_toxic, n_labelled = (
        grouped_docs.select("group", "toxic")
        .distinct()
        .agg(F.count_if("toxic"), F.count("*"))
        .first()
    )
    counts = checkpoint(
        _word_counts(grouped_docs).filter(F.col("in_all") >= _MIN_DOCUMENTS)
    )
    candidates = counts.filter(
        F.col("in_toxic")
        >= F.greatest(min_precision * F.col("in_all"), F.lit(_MIN_DOCUMENTS))
    )
    occurrences = grouped_docs.filter("toxic").select(
        "group", F.inline(let(extract_tokens(F.col("text")), _words_in_context))
    )
    top_candidate = F.max(F.struct("in_toxic", "word")).over(
        Window.partitionBy("group")
    )["word"]
    word_stats = (
        lookup_join(occurrences, candidates, ["word"])
        .groupBy("group", "word", "in_toxic", "in_all")
        .agg(F.min("context").alias("context"))
        .withColumn("is_cause", F.col("word") == top_candidate)
        .groupBy("word", (F.col("in_all") - F.col("in_toxic")).alias("clean"))
        .agg(
            F.count("*").alias("total"),
            F.count_if("is_cause").alias("explained"),
            F.count_distinct(F.when(~F.col("is_cause"), F.col("context"))).alias(
                "contexts"
            ),
        )
    )
    explained = F.col("explained")
    contexts = F.col("contexts")
    toxic_rate = (n_toxic + 1) / (n_labelled + 2)
    support = explained + contexts
    clean_outcome = (F.col("clean"), 1 - toxic_rate)
    # Documents attributed to this word count twice.
    is_significant = F.pow(toxic_rate, support + explained) <= max_chance
    word_stats = word_stats.filter((4 * support >= F.col("total")) & is_significant)
    word_stats = checkpoint(
        word_stats.withColumn(
            "surprise", _chernoff_surprisal((support, toxic_rate), clean_outcome)
        )
    )
    # Excluding documents explained by high-confidence words lowers the base rate, making chance matches less likely.
    n_explained = (
        word_stats.filter(F.col("surprise") >= _MAX_SURPRISAL)
        .agg(F.zeroifnull(F.sum(explained)))
        .first()[0]
    )
    unexplained_rate = (n_toxic - n_explained + 1) / (n_labelled + 2)
    adjusted_surprisal = _chernoff_surprisal(
        (explained, unexplained_rate), (contexts, toxic_rate), clean_outcome
    )
    word_stats = word_stats.withColumn(
        "surprise", F.greatest("surprise", adjusted_surprisal)
    )
    threshold = _fdr_surprisal_threshold(
        word_stats, counts, unexplained_rate, false_share
    )
    return word_stats.filter(F.col("surprise") >= threshold).select("word")


def label_tokens(
    labelled_docs: DataFrame,
    examples_per_word: int = 40,
    clean_passages: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build training sequences of `tokens` and boolean `tags` from document-level `toxic` labels.

    Words selected as in `find_toxic_words` are tagged in toxic documents; nothing is tagged in clean ones. Rows with
    a null label are ignored. About `examples_per_word` distinct sequences are sampled per word, or all of them if it
    has fewer. About `clean_passages` passages are sampled from the clean documents.
    """
    grouped_docs = _with_duplicate_groups(labelled_docs)
    sequences = grouped_docs.filter("toxic").select(
        F.explode(_split_into_sequences(extract_tokens(F.col("text")))).alias("tokens")
    )
    words = sequences.distinct().withColumn(
        "word", F.explode(F.array_distinct("tokens"))
    )
    occurrences = checkpoint(
        lookup_join(words, _select_significant_words(grouped_docs), ["word"])
    )
    is_sampled = (
        random_fraction(seed, "example", "tokens", "word") * F.col("count")
        < examples_per_word
    )
    toxic = (
        lookup_join(occurrences, occurrences.groupBy("word").count(), ["word"])
        .groupBy("tokens")
        .agg(
            F.collect_set("word").alias("offending"),
            F.bool_or(is_sampled).alias("is_drawn"),
        )
        .filter("is_drawn")
        .select(
            "tokens",
            F.transform(
                "tokens", lambda token: F.array_contains("offending", token)
            ).alias("tags"),
        )
    )
    clean_docs = grouped_docs.filter("NOT toxic AND NOT is_copy").select(
        "doc_id", "text", F.col("toxic").alias("label")
    )
    clean = sample_passages(clean_docs, clean_passages, 160, seed).select(
        extract_tokens(F.col("text")).alias("tokens")
    )
    return checkpoint(
        toxic.union(
            clean.withColumn("tags", F.array_repeat(F.lit(False), F.size("tokens")))
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's row index, start and end offsets (in code points within the row), and hash."""
    code_points, row_offsets = batches.lower_code_points(batches.pad_with_spaces(texts))
    starts, ends, hashes = batches.hash_words(
        code_points, batches.char_class_mask(code_points, np.strings.isalnum)
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, row_offsets))
    )
    text_starts = row_offsets[rows] + 1
    return rows, starts - text_starts, ends - text_starts, hashes


def _build_lexicon(sequences: DataFrame) -> np.ndarray:
    """Return the sorted 8-byte hashes of all words tagged toxic in at least half of their occurrences."""

    def hash_batch(words: pa.Array) -> list[pa.Array]:
        rows, _, _, hashes = _tokenize(words)
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(words) + 1)), hashes.view(np.int64)
            )
        ]

    by_word = sequences.select(F.inline("sequence")).groupBy(
        F.col("tokens").alias("text")
    )
    words = by_word.agg(
        (2 * F.count_if("tags") >= F.count("*")).alias("is_toxic")
    ).filter("is_toxic")
    hashes = batches.map_last_column(
        batches.select_valid_text(words), hash_batch, "hashes array<bigint>"
    )
    return np.unique(
        hashes.select(F.explode("hashes")).toArrow()[0].to_numpy().view(np.uint64)
    )


def _document_features(expected_tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the calibration features: intercept, log expected toxic token count and log document length."""
    return np.column_stack(
        [
            np.ones(len(n_tokens)),
            np.log(expected_tokens + 0.1),
            np.log((n_tokens + 1) / 200),
        ]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityTagger:
    """Detects toxic spans by treating each document as one sequence and tagging each token as clean or toxic."""

    field: LinearChainCRF
    weighing: tuple[float, ...] = _PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls, sequences: DataFrame, max_sequences: int = 20_000, seed: int = DEFAULT_SEED
    ) -> Self:
        """Train on rows of `tokens` and boolean `tags`, from annotators or from `label_tokens`.

        Rows are split into sequences of up to 24 tokens, and the weights are fitted on a seeded sample of at most
        `max_sequences`. The toxic word lexicon is built from all rows, so words outside the sample are still detected.
        Null tags count as clean. If the training data has no toxic tokens, the tagger detects nothing.
        """
        chunks = sequences.select(
            F.explode(_split_into_sequences(F.arrays_zip("tokens", "tags"))).alias(
                "sequence"
            )
        )
        sample = (
            chunks.orderBy(random_bits(seed, "sequence", "sequence"))
            .limit(max_sequences)
            .toArrow()["sequence"]
            .combine_chunks()
        )
        words, tags = sample.flatten().flatten()
        word_indices, _, _, hashes = _tokenize(words)
        is_first = (
            np.diff(sample.value_parent_indices().to_numpy()[word_indices], prepend=-1)
            > 0
        )
        tags = tags.fill_null(False).cast(pa.int64()).to_numpy()[word_indices]
        return cls(LinearChainCRF.fit(hashes, is_first, tags, _build_lexicon(chunks)))

    def calibrated(self, labelled_docs: DataFrame) -> Self:
        """Return a tagger calibrated for toxic token count and text length on all documents with a `toxic` label.

        This stops an isolated word from flagging a long document. Calibration fits a logistic regression on the
        documents that have a span, which Spark first aggregates into log-scale buckets.
        """
        tagged = self.tag(labelled_docs.dropna(subset="toxic"), keep=["toxic"]).filter(
            F.size("spans") > 0
        )
        bucket_cols = [
            F.pow(2, F.round(4 * F.log2(name)) / 4).alias(name)
            for name in ("expected_tokens", "n_tokens")
        ]
        buckets = sorted(
            tagged.groupBy(*bucket_cols)
            .agg(F.count_if("toxic"), F.count("*"))
            .collect()
        )
        expected_tokens, n_tokens, n_toxic, n_docs = (
            np.array(buckets, float).reshape(-1, 4).T
        )
        features = _document_features(expected_tokens, n_tokens)
        weights = np.array(_PRIOR_WEIGHTS)
        # This upper bound on the Hessian guarantees that steps never overshoot (Böhning and Lindsay, 1988).
        inverse_bound = np.linalg.inv(
            features.T * n_docs @ features / 4 + _PRIOR_STRENGTH * np.eye(3)
        )
        for _ in range(2000):
            errors = n_docs * _logistic(features @ weights) - n_toxic
            weights -= inverse_bound @ (
                errors @ features + _PRIOR_STRENGTH * (weights - _PRIOR_WEIGHTS)
            )
        return replace(self, weighing=tuple(weights))

    def _tag(self, texts: pa.Array) -> list[pa.Array]:
        rows, starts, ends, hashes = _tokenize(texts)
        is_first = np.diff(rows, prepend=-1) > 0
        marginals = self.field.marginals(hashes, is_first)
        scores = np.zeros(len(texts))
        scores[rows[is_first]] = np.maximum.reduceat(
            marginals, np.flatnonzero(is_first)
        )
        is_toxic = marginals >= THRESHOLD
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_first
        span_starts = np.flatnonzero(is_toxic & ~continues_span)
        span_ends = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        spans = pa.StructArray.from_arrays(
            [
                starts[span_starts],
                ends[span_ends],
                np.maximum.reduceat(marginals, span_starts),
            ],
            ["start", "end", "probability"],
        )
        span_offsets = np.searchsorted(rows[span_starts], np.arange(len(texts) + 1))
        token_counts = np.bincount(rows, marginals, len(texts)).astype(
            float
        ), np.bincount(rows, minlength=len(texts))
        scores *= _logistic(_document_features(*token_counts) @ self.weighing)
        return [
            pa.array(scores),
            *map(pa.array, token_counts),
            pa.ListArray.from_arrays(span_offsets, spans),
        ]

    def tag(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns, `score`, `expected_tokens`, `n_tokens` and `spans` for each input row.

        `expected_tokens` is the sum of the marginal toxicity probabilities of all tokens in the text. `score` is their
        maximum, scaled by a calibration factor based on that sum and the text length. A span is a run of tokens with
        probability at least 0.5, with `start` and exclusive `end` in code points. Text that is null or has no tokens
        scores 0. Ids may be null or duplicated.
        """
        spans_type = "array<struct<start:bigint,end:bigint,probability:double>>"
        schema = (
            f"score double, expected_tokens double, n_tokens bigint, spans {spans_type}"
        )
        return batches.map_last_column(
            batches.select_valid_text(docs, *keep), self._tag, schema
        )
