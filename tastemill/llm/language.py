"""Language identification by sparse logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED
from tastemill.llm import batches
from tastemill.llm.sampling import sample_passages
from tastemill.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3

# An n-gram's hash bucket and its row index within the chunk are packed into one 32-bit key.
_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_PASSAGE_LENGTH = 120
_CALIBRATION_SHARE = 0.15


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Return hashed counts of the lower-cased character n-grams in a chunk of texts.

    Each text is prefixed with a space and every run of non-letters collapses to one space, so a text without
    letters has a single entry.
    """
    code_points, offsets = batches.lower_code_points(batches.pad_with_spaces(texts))
    is_letter = batches.char_class_mask(code_points, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )[keep_mask]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] ^ code_points[shift:]) * 0x9E3779B1
        keys.append(
            (rows[shift:] | hashes >> (32 - _BUCKET_BITS))[
                rows[shift:] == rows[: len(hashes)]
            ]
        )
    keys = np.concatenate(keys)
    keys.sort()
    starts = batches.run_starts(keys)
    unique_keys = keys[starts].astype(np.intp)
    return SparseRows(
        len(texts),
        unique_keys >> _BUCKET_BITS,
        unique_keys & (_BUCKETS - 1),
        np.diff(starts, append=len(keys)),
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Weight counts by `idf` and L2-normalise each row. Sublinear TF would let a foreign quotation dominate."""
    values = counts.values * idf.take(counts.columns)
    return replace(
        counts,
        values=values / np.sqrt(np.bincount(counts.rows, values**2)).take(counts.rows),
    )


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every hash bucket over the full text of all documents."""

    def count_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_BUCKETS, np.int64)
        for chunk in batches.iter_chunks(partition):
            totals += np.bincount(
                ngram_counts(chunk.column(0)).columns, minlength=_BUCKETS
            )
        used_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": used_buckets, "documents": totals[used_buckets]}
        )

    partial_counts = batches.select_valid_text(docs).mapInArrow(
        count_partition, "bucket bigint, documents bigint"
    )
    buckets, doc_counts = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    frequencies = np.zeros(_BUCKETS)
    frequencies[buckets.to_numpy()] = doc_counts.to_numpy()
    # Every document contains the leading space, so the maximum frequency equals the document count.
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _vectors(passages: pa.Table, idf: np.ndarray) -> SparseRows:
    parts = [
        tf_idf(ngram_counts(chunk.column(0)), idf)
        for chunk in batches.iter_chunks(passages.to_batches())
    ]
    offsets = batches.lengths_to_offsets([part.count for part in parts])
    entries = [
        (part.rows + offset, part.columns, part.values)
        for part, offset in zip(parts, offsets, strict=False)
    ]
    return SparseRows(len(passages), *map(np.concatenate, zip(*entries, strict=True)))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    `weights` has one row for each of the `buckets` retained by L1 regularisation, and one column per language.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float

    def _predict(self, texts: pa.Array) -> list[pa.Array]:
        vectors = tf_idf(ngram_counts(texts), self.idf)
        weight_idx = np.full(_BUCKETS, -1)
        weight_idx[self.buckets] = np.arange(len(self.buckets))
        weight_idx = weight_idx.take(vectors.columns)
        known = weight_idx >= 0
        logits = SparseRows(
            len(texts), vectors.rows[known], weight_idx[known], vectors.values[known]
        ).times(self.weights)
        can_predict = (np.bincount(vectors.rows) > 1) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(can_predict, logits.argmax(axis=1), len(self.languages))
        )
        return [
            labels,
            pa.array(
                can_predict * np.exp(log_softmax(logits / self.temperature).max(axis=1))
            ),
        ]

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns, `lang_pred` and its calibrated probability `score` for each input row.

        Predictions depend only on the full text, so ids may be null or duplicated. Ties go to the first language in
        code point order. A text that is null or has no letters gets `und` with score 0, as do all texts if the model
        had no training data.
        """
        return batches.map_last_column(
            batches.select_valid_text(docs, *keep),
            self._predict,
            "lang_pred string, score double",
        )


def train_language_identifier(
    docs: DataFrame,
    max_passages: int = 16_000,
    trainer: Ftrl = Ftrl(),
    seed: int = DEFAULT_SEED,
) -> LanguageIdentifier:
    """Train on the documents that have a non-null `lang` and at least one letter in their `text`.

    Document frequencies are computed over all of them. The classifier is fitted on a seeded sample of at most
    `max_passages` passages of 120 characters, of which 15% are held out to calibrate the temperature.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label"))
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = inverse_document_frequencies(labelled)
    passages = sample_passages(labelled, max_passages, _PASSAGE_LENGTH, seed)
    sample = passages.orderBy("draw", "label", "text").limit(max_passages).toArrow()
    if not len(sample):
        return LanguageIdentifier((), idf, np.zeros(0, np.intp), np.zeros((0, 1)), 1.0)
    sample = sample.take(np.random.default_rng(seed).permutation(len(sample)))
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    vectors = _vectors(sample.select(["text"]), idf)
    is_used = np.bincount(vectors.columns, minlength=_BUCKETS) > 0
    vectors = replace(vectors, columns=(np.cumsum(is_used) - 1)[vectors.columns])
    n_holdout = int(_CALIBRATION_SHARE * len(sample))
    weights = trainer.fit(
        vectors.between(n_holdout, len(sample)),
        labels[n_holdout:],
        is_used.sum(),
        len(languages),
    )
    temperature = fit_temperature(
        vectors.between(0, n_holdout).times(weights), labels[:n_holdout]
    )
    nonzero = weights.any(axis=1)
    return LanguageIdentifier(
        tuple(languages),
        idf,
        np.flatnonzero(is_used)[nonzero],
        weights[nonzero],
        temperature,
    )
