import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import queries
from tastemill.llm.language import (
    LanguageIdentifier,
    inverse_document_frequencies,
    train_language_identifier,
    ngram_counts,
)
from tastemill.llm.sampling import sample_passages
from tastemill.llm.softmax import Ftrl, SparseRows, fit_temperature, log_softmax
from tastemill.sources.tables import literal_table
from tests.llm.support import by_id, random_text, runs_on_corpus, texts_table
from tests.support import assert_same_rows, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def test_ngram_counts_match_reference_regardless_of_batching():
    normalised = {
        "Abab, AB!": " abab ab ",
        None: " ",
        "É1ß": " é ß ",
        "": " ",
        "语言": " 语言 ",
    }
    counts = ngram_counts(pa.array(list(normalised)))
    for row, (text, normalised_text) in enumerate(normalised.items()):
        expected = Counter(
            normalised_text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(normalised_text) - n + 1)
        )
        assert sorted(counts.values[counts.rows == row]) == sorted(expected.values())
        assert list(counts.columns[counts.rows == row]) == list(
            ngram_counts(pa.array([text], pa.string())).columns
        )


def test_document_frequencies_cover_all_partitions(spark):
    idf = inverse_document_frequencies(
        texts_table(spark, ["aaa", "a", "b"]).repartition(3)
    )
    assert np.unique(idf) == pytest.approx(
        [1 + np.log(4 / (1 + doc_freq)) for doc_freq in (3, 2, 1, 0)]
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=3000)
    columns = np.stack([labels, rng.integers(3, 500, size=3000)], axis=1).ravel()
    examples = SparseRows(3000, np.repeat(np.arange(3000), 2), columns, np.ones(6000))
    sparse, dense = (Ftrl(l1=l1).fit(examples, labels, 500, 3) for l1 in (3.0, 0.0))
    assert (examples.times(sparse).argmax(axis=1) == labels).all()
    assert not sparse[3:].any() and dense[3:].any()


def test_ftrl_matches_per_coordinate_reference():
    rng = np.random.default_rng(0)
    optimiser = Ftrl(epochs=1, batch_rows=1)
    matrix = rng.random((40, 5)) * (rng.random((40, 5)) < 0.7) + np.eye(5)[0]
    labels = rng.integers(3, size=40)
    z, n = np.zeros((2, 5, 3))

    def weight(i, c):
        thresholded = (
            0
            if abs(z[i, c]) <= optimiser.l1
            else np.sign(z[i, c]) * optimiser.l1 - z[i, c]
        )
        return thresholded / (
            (optimiser.smoothing + n[i, c] ** 0.5) / optimiser.rate + optimiser.l2
        )

    for row, label in zip(matrix, labels):
        exp_logits = [
            np.exp(sum(row[i] * weight(i, c) for i in range(5))) for c in range(3)
        ]
        for i, c in np.ndindex(5, 3):
            gradient = (exp_logits[c] / sum(exp_logits) - (c == label)) * row[i]
            z[i, c] += gradient - (
                (n[i, c] + gradient**2) ** 0.5 - n[i, c] ** 0.5
            ) / optimiser.rate * weight(i, c)
            n[i, c] += gradient**2
    fitted = optimiser.fit(
        SparseRows(40, *np.nonzero(matrix), matrix[matrix != 0]), labels, 5, 3
    )
    assert fitted.ravel() == pytest.approx([weight(i, c) for i, c in np.ndindex(5, 3)])


def test_predictions_match_dense_softmax_with_duplicates_and_ties(spark):
    texts = ["some words", "other letters", "some words"]
    idf = inverse_document_frequencies(texts_table(spark, texts))
    counts = ngram_counts(pa.array(texts))
    buckets, columns = np.unique(counts.columns, return_inverse=True)
    dense = np.zeros((3, len(buckets)))
    dense[counts.rows, columns] = counts.values * idf[counts.columns]
    # Give languages a/b and c/d identical weights to force ties.
    weights = np.random.default_rng(0).normal(size=(len(buckets), 2)).repeat(2, axis=1)
    exp_logits = np.exp(
        dense / np.linalg.norm(dense, axis=1, keepdims=True) @ weights / 0.5
    )
    expected = [
        (1, "abcd"[row.round(9).argmax()], row.max() / row.sum()) for row in exp_logits
    ]
    model = LanguageIdentifier(tuple("abcd"), idf, buckets, weights, 0.5)
    assert_same_rows(
        model.predict(texts_table(spark, [(1, text) for text in texts])),
        expected,
        tolerance=1e-5,
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5000, 3))
    labels = (rng.random((5000, 1)) > np.exp(log_softmax(logits)).cumsum(axis=1)).sum(
        axis=1
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_passage_sample_is_bounded_balanced_and_spans_full_text(spark):
    rows = [
        (1, "a" * 50_000 + "z" * 50_000, "large"),
        (2, "b" * 5000, "small"),
        (3, None, "none"),
    ]
    sample = collect_rows(
        sample_passages(
            literal_table(spark, "doc_id bigint, text string, label string", rows),
            200,
            10,
            1,
        )
    )
    letter_counts = Counter(row["text"][0] for row in sample)
    assert (
        len(sample) <= 200
        and min(letter_counts["a"], letter_counts["z"], letter_counts["b"] / 2) > 30
    )


@runs_on_corpus(queries.language_predictions)
def test_held_out_predictions_are_accurate_and_calibrated(outcome, documents):
    predicted = by_id(outcome.rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in predicted.items()
    )
    test_set = [
        (predicted[row["doc_id"]], row["lang"])
        for row in documents
        if predicted[row["doc_id"]]["held_out"]
    ]
    accuracy = np.mean([row["lang_pred"] == lang for row, lang in test_set])
    assert accuracy >= 0.98 and np.mean(
        [row["score"] for row, _ in test_set]
    ) == pytest.approx(accuracy, abs=0.05)


def test_predicts_dominant_language_despite_foreign_quotation(spark):
    rows = [(n, random_text(100, n), "la") for n in range(30)] + [
        (n, random_text(100, n, "αβγδεζηθικλμ"), "el") for n in range(6)
    ]
    docs = texts_table(
        spark, [f"{random_text(4000, 77)} {random_text(600, 78, 'αβγδεζηθικλμ')}"]
    )
    assert (
        train_language_identifier(literal_table(spark, LABELLED_SCHEMA, rows))
        .predict(docs)
        .first()
        .lang_pred
        == "la"
    )


def test_prediction_handles_edge_case_rows(spark):
    rows = [
        (1, random_text(900), "la"),
        (1, random_text(900, letters="αβγδε"), "el"),
        (None, "123", "digits"),
        (2, "x", None),
    ]
    texts = [
        None,
        "",
        "12 ?! 😀",
        "ΑΒΓ",
        random_text(50) + random_text(80_000, letters="αβγδε"),
        "tones",
    ]
    docs = texts_table(spark, texts, clashing=("score", "lang_pred", "lang"))
    predicted = by_id(
        train_language_identifier(literal_table(spark, LABELLED_SCHEMA, rows)).predict(
            docs
        )
    )
    assert [predicted[n]["lang_pred"] for n in range(6)] == [
        "und",
        "und",
        "und",
        "el",
        "el",
        "la",
    ]
    assert [predicted[n]["score"] > 0.5 for n in range(6)] == [False] * 3 + [True] * 3
    untrained = train_language_identifier(literal_table(spark, LABELLED_SCHEMA))
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_rows(untrained.predict(docs))
    } == {("und", 0.0)}
    assert untrained.predict(docs.limit(0)).count() == 0
