import random
import string
from itertools import combinations

import pytest

from tastemill.llm import queries
from tastemill.llm.components import connected_components
from tastemill.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tastemill.sources.tables import literal_table
from tests.brute_force import select_columns
from tests.llm.support import (
    by_id,
    random_text,
    runs_on_corpus,
    texts_table,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(texts, width=5):
    tokens = {
        n: split_words((text or "").translate(LOWER)) for n, text in texts.items()
    }
    return {
        n: {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for n, words in tokens.items()
    }


def reference_similar_pairs(shingles, percent=80):
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n and 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    }


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def check_components(result, shingles, percent=80):
    expected = reference_components(
        shingles, reference_similar_pairs(shingles, percent)
    )
    actual = select_columns(
        result if isinstance(result, list) else collect_rows(result),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(actual, [(n, len(shingles[n]), expected[n]) for n in shingles])


def apply_random_edits(text, num_edits, rng):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(1000)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


@runs_on_corpus(queries.near_duplicate_groups)
def test_corpus_components_match_brute_force(outcome, documents):
    shingles = reference_shingles({row["doc_id"]: row["text"] for row in documents})
    check_components(outcome.rows, shingles)


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 55)])
def test_pairs_and_components_match_brute_force_near_threshold(
    spark, width, percent, request
):
    if width == 1:
        request.getfixturevalue("at_scale")
    rng = random.Random(width)
    passage = random_text(30, 99)
    texts = [
        apply_random_edits(
            f"{random_text(20 * (n % 5) + 5, n % 5)} {passage}", rng.randrange(7), rng
        )
        for n in range(400)
    ]
    texts += [
        " ".join(random_text(200, 7).split()[start : start + 60])
        for start in range(0, 140, 5)
    ]
    rng.shuffle(texts)
    shingles = reference_shingles(dict(enumerate(texts)), width)
    join = JaccardJoin.of(
        texts_table(spark, texts).repartition(3), width, percent, tile_rows=20
    )
    check_components(join.components(), shingles, percent)
    representatives = {row["class_id"] for row in collect_rows(join.members)}
    expected_pairs = reference_similar_pairs(
        {n: shingles[n] for n in representatives}, percent
    )
    assert_same_rows(
        join.pairs().drop("jaccard"),
        [(*pair, overlap) for pair, overlap in expected_pairs.items()],
    )


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    count_overlaps = JaccardJoin._count_overlaps

    def count_overlaps_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return count_overlaps(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_count_overlaps", count_overlaps_spy)
    rng = random.Random(0)
    texts = [
        f"{apply_random_edits(random_text(150), 1, rng)} end{n}" for n in range(2000)
    ]
    excerpt = random_text(80)
    concatenated = f"{random_text(150)} {random_text(150, 1)}"
    components = JaccardJoin.of(
        texts_table(spark, [*texts, excerpt, concatenated, random_text(150, 1)])
    ).components()
    assert {row["component_id"] for row in collect_rows(components)} == {
        0,
        2000,
        2001,
        2002,
    }
    assert sum(candidate_counts) < 2 * len(texts)


def test_templated_documents_generate_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    count_overlaps = JaccardJoin._count_overlaps
    monkeypatch.setattr(
        JaccardJoin,
        "_count_overlaps",
        lambda join, pairs: candidate_counts.append(pairs.count())
        or count_overlaps(join, pairs),
    )
    rng = random.Random(0)
    segments = [random_text(24, n) for n in range(24)]
    texts = [
        " ".join(f"{segment} choice{rng.randrange(4)}" for segment in segments)
        for _ in range(300)
    ]
    shingles = reference_shingles(dict(enumerate(texts)))
    join = JaccardJoin.of(texts_table(spark, texts), tile_rows=100)
    expected_pairs = reference_similar_pairs(shingles)
    assert_same_rows(
        join.pairs().drop("jaccard"),
        [(*pair, overlap) for pair, overlap in expected_pairs.items()],
    )
    assert_same_rows(
        join.components().select("doc_id", "component_id"),
        list(reference_components(shingles, expected_pairs).items()),
    )
    assert len(expected_pairs) > 20 and sum(candidate_counts) < 3 * len(texts)


def test_deduplication_handles_edge_case_rows(spark):
    long_text = random_text(60_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    texts += ["x " * 5, "x " * 50, "x " * 4, long_text, long_text + " more"]
    rows = [
        *enumerate(texts),
        (3, "One two"),
        (5, "a lesser text"),
        (None, "One two"),
        (-(2**63), "two ONE"),
    ]
    docs = texts_table(
        spark, rows, clashing=("id", "key", "surplus", "component_id", "document")
    )
    join = JaccardJoin.of(docs)
    shingles = reference_shingles(dict(enumerate(texts)) | {-(2**63): "two ONE"})
    check_components(join.components(), shingles)
    endpoints = [node for pair in reference_similar_pairs(shingles) for node in pair]
    assert_same_rows(
        join.link_counts().select("doc_id", "n_links"),
        [(n, endpoints.count(n)) for n in shingles],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        [(n,) for n in (None, -(2**63), 0, 1, 2, 3, 6, 7, 8, 10, 12, 13)],
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 150)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], other) for other in nodes[50:]),
        (nodes[1], nodes[0]),
    ]
    actual = by_id(
        connected_components(literal_table(spark, "left bigint, right bigint", edges)),
        "node",
    )
    expected = {
        node: component_id
        for node, component_id in reference_components(nodes, edges).items()
        if node != component_id
    }
    assert {node: row["component"] for node, row in actual.items()} == expected
