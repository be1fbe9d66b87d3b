import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tastemill.llm import queries, queries_sql
from tastemill.llm.divergence import SourceAudit, term_counts
from tastemill.sources.tables import literal_table
from tests.llm.support import random_text, runs_on_corpus
from tests.support import assert_same_rows

_SCHEMA = "lang string, source string, text string"


def _tokenize(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def _rank_terms(group, values):
    ordered = sorted(values.items(), key=lambda item: (-item[1], item[0]))
    return [(*group, *item, rank) for rank, item in enumerate(ordered, start=1)]


def _dense_audit(rows, min_documents, top_k):
    """Compute reference distances and overused terms from each group's dense term distribution."""
    group_counts = defaultdict(Counter)
    lang_counts = defaultdict(Counter)
    doc_freq = defaultdict(Counter)
    for lang, source, text in rows:
        group_counts[lang or "", source or ""].update(_tokenize(text))
        lang_counts[lang or ""].update(_tokenize(text))
        doc_freq[lang or ""].update(set(_tokenize(text)))

    def compute_distribution(lang, counts):
        vocabulary = [term for term, n in doc_freq[lang].items() if n >= min_documents]
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    distributions = {
        group: compute_distribution(group[0], group_counts[group])
        for group in group_counts
    }
    distances = []
    overused = []
    for group, p in distributions.items():
        peers = {
            other[1]: q
            for other, q in distributions.items()
            if other[0] == group[0] and other != group
        }
        distances += _rank_terms(
            group,
            {
                peer: sum(abs(p[term] - q[term]) for term in p)
                for peer, q in peers.items()
            },
        )
        q = compute_distribution(group[0], lang_counts[group[0]])
        overused += _rank_terms(
            group, {t: p[t] - q[t] for t in p if group_counts[group][t] and p[t] > q[t]}
        )[:top_k]
    return distances, overused


def _assert_equals_dense_audit(docs, rows, min_documents, **options):
    audit, (distances, overused) = SourceAudit.of(docs, min_documents), _dense_audit(
        rows, min_documents, 3
    )
    assert_same_rows(audit.distances(**options), distances)
    assert_same_rows(audit.overused_terms(3), overused)


@runs_on_corpus(queries.source_divergences)
def test_divergences_match_reference_sql(tables, outcome):
    assert outcome.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert_same_rows(outcome.rows, tables.sql(queries_sql.SOURCE_DIVERGENCES))


def test_audit_matches_hand_computed_values(spark):
    # Smoothed probabilities of ("x", "y"): source a (15/20, 5/20), source b (5/25, 20/25), language (15/35, 20/35).
    audit = SourceAudit.of(
        literal_table(spark, _SCHEMA, [("en", "a", "X " * 10), ("en", "b", "y," * 15)]),
        1,
    )
    assert_same_rows(
        audit.distances(),
        [("en", "a", "b", 1_100_000_000, 1), ("en", "b", "a", 1_100_000_000, 1)],
    )
    assert_same_rows(
        audit.overused_terms(),
        [("en", "a", "x", 321_428_572, 1), ("en", "b", "y", 228_571_429, 1)],
    )


def test_terms_split_only_on_ascii_non_letters(spark):
    docs = literal_table(
        spark,
        _SCHEMA,
        [("", "", "Ab1ab_É\0é“Q”\xa0z ab"), ("", "", "ab"), ("", "", "b" * 300_000)],
    )
    expected = [("ab", 4, 2), ("É", 1, 1), ("é“q”\xa0z", 1, 1), ("b" * 300_000, 1, 1)]
    assert_same_rows(term_counts(docs).select("term", "count", "documents"), expected)


def test_handles_nulls_ties_duplicates_long_texts_and_groups_without_terms(spark):
    rows = [
        *[
            ("en", "a", "red green"),
            ("en", "twin", "green red"),
            ("en", "🍲", "blue"),
            ("en", "￮", "blue"),
        ]
        * 2,
        *[
            ("en", None, "red"),
            ("en", "", "blue " * 1_000_000),
            ("en", "mute", None),
            ("en", "rare", "once"),
        ],
        *[
            (None, "a", "red"),
            ("", "b", "red red"),
            ("xx", "a", "12"),
            ("xx", "b", ""),
            ("alone", "a", "so so"),
        ],
    ]
    conflicting_columns = {
        name: F.lit("x")
        for name in ("term", "count", "documents", "p", "rank", "total")
    }
    _assert_equals_dense_audit(
        literal_table(spark, _SCHEMA, rows).withColumns(conflicting_columns), rows, 2
    )


def test_distances_match_reference_across_blocks_and_shards_with_skewed_source(
    spark, at_scale
):
    rng = random.Random(0)
    vocabulary = random_text(6000).split()
    sizes = [6000] * 8 + [rng.choice([0, 3, 200, 4000]) for _ in range(16)]
    rows = [
        ("en", f"s{max(n, 7)}", " ".join(rng.choices(vocabulary, k=size)))
        for n, size in enumerate(sizes)
    ]
    _assert_equals_dense_audit(
        literal_table(spark, _SCHEMA, rows), rows, 2, groups_per_block=6
    )


def test_empty_table_returns_empty_audit(spark):
    _assert_equals_dense_audit(literal_table(spark, _SCHEMA), [], 1)
