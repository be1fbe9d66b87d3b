"""Tests for toxicity tagging. All insults in this file are synthetic."""

import itertools
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.crf import LinearChainCRF
from tastemill.llm.toxicity import (
    ToxicityTagger,
    _tokenize,
    label_tokens,
    find_toxic_words,
)
from tastemill.sources.tables import literal_table
from tests.llm.support import by_id, random_text, runs_on_corpus, texts_table
from tests.support import collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, toxic boolean"


def collect_offending_words(spark, rows):
    return sorted(
        row["word"]
        for row in collect_rows(
            find_toxic_words(literal_table(spark, LABELLED_SCHEMA, rows))
        )
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 4]])
def test_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(0)
    num_tokens = sum(lengths)
    scores = 2 * rng.normal(size=num_tokens)
    transitions = rng.normal(size=(2, 2))
    expected = []
    for seq_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product([0, 1], repeat=len(seq_scores))))
        weights = np.exp(
            paths @ seq_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ paths / weights.sum())
    crf = LinearChainCRF(
        np.arange(num_tokens),
        np.vstack([np.append(scores, 0), np.zeros((2, num_tokens + 1))]),
        0.0,
        transitions,
    )
    is_first = np.isin(np.arange(num_tokens), np.cumsum([0, *lengths]))
    assert crf.marginals(np.arange(num_tokens), is_first) == pytest.approx(expected)


def enumerate_tag_sequences(crf, tokens):
    """Return all tag sequences and their probabilities. The tokens must be in the CRF's vocabulary."""
    indices = [-1, *np.searchsorted(crf.vocabulary, tokens), -1]
    scores = [
        crf.bias
        + crf.lexicon_weight * (token in crf.lexicon)
        + crf.weights[[1, 0, 2], indices[n : n + 3]].sum()
        for n, token in enumerate(tokens)
    ]
    paths = np.array(list(itertools.product([0, 1], repeat=len(tokens))))
    weights = np.exp(
        paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


def test_fit_converges_to_stationary_point_of_regularized_likelihood():
    rng = np.random.default_rng(0)
    tokens = rng.integers(4, size=(12, 5)).astype(np.uint64)
    tags = (rng.random(tokens.shape) < 0.15 + 0.2 * tokens).astype(np.int64)
    crf = LinearChainCRF.fit(
        tokens.ravel(),
        np.arange(60) % 5 == 0,
        tags.ravel(),
        np.array([3], np.uint64),
        3000,
    )

    def objective(model):
        distributions = (
            enumerate_tag_sequences(model, sequence) for sequence in tokens
        )
        log_likelihood = sum(
            np.log(probs[(paths == gold).all(axis=1)][0])
            for (paths, probs), gold in zip(distributions, tags)
        )
        l2_penalty = (model.weights**2).sum(axis=1) @ [
            0.02,
            3,
            3,
        ] + 0.02 * model.lexicon_weight**2
        return log_likelihood - (l2_penalty + (model.transitions**2).sum()) / 2

    for name in ("bias", "lexicon_weight", "transitions", "weights") * 3:
        value = getattr(crf, name)
        step = (
            1e-5
            * rng.normal(size=np.shape(value))
            * (np.arange(5) < 4 if name == "weights" else 1)
        )
        f_plus, f_minus = (
            objective(replace(crf, **{name: value + sign * step})) for sign in (1, -1)
        )
        assert abs(f_plus - f_minus) / 2e-5 < 1e-3


def test_document_scores_match_brute_force_enumeration(spark):
    rng = np.random.default_rng(1)
    texts = ["blorp", "a fine day", "a blorp zib day a day"]
    tokens = [_tokenize(pa.array([text], pa.large_string()))[3] for text in texts]
    crf = LinearChainCRF(
        np.unique(np.concatenate(tokens)),
        rng.normal(size=(3, 6)),
        -0.5,
        rng.normal(size=(2, 2)),
    )
    tagged = by_id(ToxicityTagger(crf, (0.3, 1.5, -0.5)).tag(texts_table(spark, texts)))
    for n, sequence in enumerate(tokens):
        paths, probs = enumerate_tag_sequences(crf, sequence)
        marginals = probs @ paths
        odds = (
            np.exp(0.3)
            * (marginals.sum() + 0.1) ** 1.5
            * ((len(sequence) + 1) / 200) ** -0.5
        )
        assert tagged[n]["score"] == pytest.approx(marginals.max() * odds / (1 + odds))


def test_spans_use_code_point_offsets_at_any_position(spark):
    sequences = [
        (
            random_text(6, n).split() + ["utter", "blorp"] * (n % 2),
            [False] * 6 + [True] * 2 * (n % 2),
        )
        for n in range(80)
    ]
    sequences += [(None, None), ([None, "fine"], [True, None]), ([], [])]
    tagger = ToxicityTagger.fit(
        literal_table(spark, "tokens array<string>, tags array<boolean>", sequences)
    )
    texts = [
        "İ😀 you Utter, BLORP!",
        random_text(60_000) + " utter blorp",
        random_text(60_000),
        "utter blorp",
        "",
        None,
        "?!",
    ]
    tagged = by_id(
        tagger.tag(
            texts_table(spark, texts, clashing=("score", "spans")),
            keep=("doc_id", "score"),
        )
    )
    span_texts = [
        [text[span["start"] : span["end"]] for span in tagged[n]["spans"]]
        for n, text in enumerate(texts)
    ]
    assert span_texts == [
        ["Utter, BLORP"],
        ["utter blorp"],
        [],
        ["utter blorp"],
        [],
        [],
        [],
    ]
    assert [round(tagged[n]["score"]) for n in range(len(texts))] == [
        1,
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert tagged[3]["expected_tokens"] == pytest.approx(2, abs=0.1)


def test_benign_words_in_duplicated_toxic_document_are_not_flagged(spark):
    rng = random.Random(0)
    insults = ["blorp", "snargle", "zib"]
    rows = [
        (n, f"{random_text(30, n)} {rng.choice(insults) * (n % 4 == 0)}", n % 4 == 0)
        for n in range(200)
    ]
    rows += [(n, f"{random_text(30, -1, 'xyz')} blorp", True) for n in range(200, 300)]
    rows += [(None, None, True), (301, "zib", None)]
    assert collect_offending_words(spark, rows) == insults


def test_detects_insults_when_a_third_of_rows_duplicate_one_document(spark):
    insults = ["blorp", "snargle", "zib"]
    rows = [
        (n, f"{random_text(30, n)} {insults[n % 3] * (n % 4 == 0)}", n % 4 == 0)
        for n in range(200)
    ]
    toxic_text = f"{random_text(60, -1, 'xyz')} blorp snargle zib xx"
    clean_text = f"{random_text(60, -2, 'jkq')} zib"
    # Alternate between exact duplicates and near-duplicates.
    rows += [(n, toxic_text + f" reply{n}" * (n % 2), True) for n in range(200, 400)]
    rows += [(n, clean_text + f" reply{n}" * (n % 2), False) for n in range(400, 600)]
    assert collect_offending_words(spark, rows) == insults


def test_detects_rare_insult_alongside_common_one_without_false_positives(spark):
    rows = [
        (
            n,
            f"blorp {random_text(20, n)} {'zib' * (n < 12)} {random_text(20, -n)}",
            True,
        )
        for n in range(100)
    ]
    rows += [(n, random_text(40, n), False) for n in range(100, 200)]
    rows += [
        (n, f"blorp {random_text(5, n)} umbrella {random_text(5, -n)}", True)
        for n in range(200, 206)
    ]
    assert collect_offending_words(spark, rows) == ["blorp", "zib"]


def test_tags_long_tail_insults_outside_training_sample(spark):
    insults = [f"blorp{n}" for n in range(2100)]
    rows = [
        (
            n,
            f"{random_text(4, n)} {insults[n % 2100]} {random_text(4, f'end {n}')}",
            True,
        )
        for n in range(4 * 2100)
    ]
    # All other words also occur in clean documents, so each insult is the only candidate toxic word in its documents.
    rows += [
        (10_000 + n, f"{random_text(4, n)} {random_text(4, f'end {n}')}", False)
        for n in range(15_000)
    ]
    tagger = ToxicityTagger.fit(
        label_tokens(literal_table(spark, LABELLED_SCHEMA, rows)), max_sequences=1000
    )
    texts = [f"what a {insult} you are" for insult in insults]
    tagged = by_id(tagger.tag(texts_table(spark, texts)))
    span_texts = [
        text[span["start"] : span["end"]]
        for n, text in enumerate(texts)
        for span in tagged[n]["spans"]
    ]
    assert span_texts == insults


def test_calibration_tolerates_single_toxic_word_in_long_text(spark):
    rows = [
        (n, f"{random_text(40, n)} blorp {random_text(5, n)} blorp or blorp", True)
        for n in range(150)
    ]
    rows += [
        (n, random_text(400, n) + " blorp" * (n % 5 == 0), False)
        for n in range(150, 350)
    ]
    labelled_df = literal_table(spark, LABELLED_SCHEMA, rows)
    tagged = by_id(
        ToxicityTagger.fit(label_tokens(labelled_df))
        .calibrated(labelled_df)
        .tag(labelled_df)
    )
    assert all((tagged[n]["score"] >= 0.5) == is_toxic for n, _, is_toxic in rows)


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs_df = texts_table(spark, [(None, "some words"), (None, "some words")])
    for labelled_df in literal_table(spark, LABELLED_SCHEMA), docs_df.withColumn(
        "toxic", F.lit(False)
    ):
        tagger = ToxicityTagger.fit(label_tokens(labelled_df)).calibrated(labelled_df)
        assert [
            row["score"] for row in collect_rows(tagger.tag(docs_df))
        ] == pytest.approx([0, 0], abs=1e-9)
    assert tagger.tag(docs_df.limit(0)).count() == 0


@runs_on_corpus(queries.toxicity_scores, "sf0.1")
def test_held_out_recall_and_false_positive_rate(tables, outcome):
    scored = by_id(outcome.rows)
    held_out = [
        label | scored[label["doc_id"]]
        for label in tables.rows("labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) >= 0.93
    assert (
        np.mean(
            [row["predicted"] for row in held_out if row["toxic"] and row["quality"]]
        )
        >= 0.93
    )
    assert np.mean([row["predicted"] for row in held_out if not row["toxic"]]) <= 0.01


def test_false_positive_rate_stays_low_with_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(1, 30_001)
    texts = [
        " ".join(f"w{n}" for n in row)
        for row in rng.choice(30_000, (15_000, 60), p=weights / weights.sum())
    ]
    # Half of the labelled documents are toxic, and a fifth of those have no insult.
    rows = [
        (n, text + f" blorp{n // 10 % 20}" * (n % 10 < 4), n % 10 < 5)
        for n, text in enumerate(texts[:12_000])
    ]
    flagged_words = set(collect_offending_words(spark, rows))
    assert flagged_words >= {f"blorp{n}" for n in range(20)}
    assert (
        np.mean([not flagged_words.isdisjoint(text.split()) for text in texts[12_000:]])
        <= 0.02
    )
