import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.kernels.covering import MAX_EDITS, LetterSets, get_covering_set_ids
from tastemill.kernels.matching import best_matches, best_of_pairs, similarity_ratio
from tastemill.operators.joins import BROADCAST_SETTING
from tastemill.operators.titles import (
    SpellingIndex,
    banded_candidates,
    closest_titles,
    covering_candidates,
    collect_title_matches,
    segment_candidates,
)
from tastemill.plans import recommendations
from tastemill.session import clone_session
from tastemill.sources.tables import literal_table
from tests.brute_force import closest_title, hybrid_catalogue
from tests.support import assert_same_rows, collect_rows, parametrize_jobs
from tests.traffic import traffic

_TEXTS = st.lists(
    st.text("ab c🍲", max_size=8) | st.text("abc", min_size=60, max_size=80),
    unique=True,
    max_size=8,
)


def _best(queries, titles):
    query_table = pa.table(
        {"query": pa.array(queries, pa.string()), "floor": [0.6] * len(queries)}
    )
    title_batch = pa.record_batch(
        {"title": pa.array(titles, pa.string()), "id": range(len(titles))}
    )
    matches = [
        row
        for batch in best_matches(query_table, [title_batch])
        for row in batch.to_pylist()
    ]
    return {row["query"]: (row["ratio"], row["title"]) for row in matches}


def test_tie_breaking_threshold_and_case_sensitivity():
    matches = _best(
        ["soup x", "abcde", "LENTIL STEW"], ["soup a", "soup b", "abcxy", "Lentil stew"]
    )
    assert matches == {"soup x": (5 / 6, "soup b"), "abcde": (0.6, "abcxy")}


@settings(max_examples=300, deadline=None)
@given(_TEXTS, _TEXTS)
def test_pruning_never_drops_best_match(queries, titles):
    queries = [query for query in queries if query]
    assert _best(queries, titles) == {
        q: best for q in queries if (best := closest_title(q, titles))
    }


@settings(max_examples=100, deadline=None)
@given(_TEXTS, _TEXTS)
def test_scoring_candidate_pairs_finds_best_match(queries, titles):
    queries = [query for query in queries if query]
    pairs = [
        {"query": query, "floor": 0.6, "title": title, "id": 0}
        for query in queries
        for title in titles
    ]
    matches = [
        row
        for batch in best_of_pairs([pa.RecordBatch.from_pylist(pairs)])
        for row in batch.to_pylist()
    ]
    expected = {
        query: best for query in queries if (best := closest_title(query, titles))
    }
    assert {row["query"]: (row["ratio"], row["title"]) for row in matches} == expected


@parametrize_jobs(recommendations.fuzzy_match_title)
def test_returns_best_title_match_per_user(tables, outcome):
    catalogue, expected = hybrid_catalogue(tables), []
    for user in tables.rows("user_likes"):
        ratio, title = catalogue.closest(user["liked_title"]) or (None, None)
        expected.append(
            (user["user_id"], title, ratio, catalogue.seed(user["liked_title"]))
        )
    assert_same_rows(outcome.rows, expected)


def test_matching_stays_exact_when_queries_exceed_single_scan_limit(spark, at_scale):
    rng = random.Random(5)
    queries, titles = (
        sorted(
            {"".join(rng.choices("abc ", k=rng.randint(1, 12))) for _ in range(300)}
            | {"ab" * 140 + suffix}
        )
        for suffix in ("x", "yz")
    )
    queries_df = literal_table(spark, "query string", [(query,) for query in queries])
    recipes_df = literal_table(
        spark, "id bigint, title string", list(enumerate(titles))
    )
    best_by_query = {query: closest_title(query, titles) for query in queries}
    expected = [
        (query, match[1], match[0], titles.index(match[1]))
        for query, match in best_by_query.items()
        if match
    ]
    assert_same_rows(closest_titles(queries_df, recipes_df), expected)


@pytest.mark.on_tables("sf0.01")
def test_minhash_lsh_matches_misspelled_and_held_out_titles_with_few_candidates(
    spark, tables, at_scale
):
    rng, titles = random.Random(7), sorted(hybrid_catalogue(tables).first_id)
    rng.shuffle(titles)
    held_out, titles = titles[:150], titles[150:]

    def add_typos(title):
        # These typos are synthetic.
        chars = list(title)
        for pos in rng.sample(range(len(chars)), min(3, len(chars))):
            chars[pos] = rng.choice(["", "e", chars[pos] + "🍲"])
        return "".join(chars)

    queries = sorted({*held_out, *map(add_typos, titles[:150])} - {""})
    queries_df = literal_table(
        spark, "query string, floor double", [(query, 0.8) for query in queries]
    )
    recipes_df = literal_table(
        spark, "id bigint, title string", list(enumerate(titles))
    )
    matches = collect_rows(
        closest_titles(
            queries_df.select("query"), recipes_df, tolerance=0.019, search_from=0.8
        )
    )
    ratios = {row["query"]: row["ratio"] for row in matches}
    hits = [
        ratios.get(query, 0) >= best - 0.02
        for query, (best, _) in _best(queries, titles).items()
        if best >= 0.8
    ]
    assert len(hits) > 100 and sum(hits) >= 0.98 * len(hits)
    assert banded_candidates(queries_df, recipes_df).count() < 0.1 * len(queries) * len(
        titles
    )


@parametrize_jobs(recommendations.approx_fuzzy_match)
def test_approximate_matches_are_within_tolerance(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    request_ids_by_query = {}
    for request in tables.rows("title_requests"):
        request_ids_by_query.setdefault(request["query_title"], set()).add(
            request["request_id"]
        )
    rows = outcome.rows
    expected_counts = sorted(
        (query, len(ids)) for query, ids in request_ids_by_query.items() if query
    )
    assert (
        sorted((row["query_title"], row["n_requests"]) for row in rows)
        == expected_counts
    )
    for row in rows:
        best_ratio, _ = catalogue.closest(row["query_title"]) or (0, None)
        if best_ratio >= 0.8:
            assert row["ratio"] >= (best_ratio - 0.02 if best_ratio < 1 else 1)
        if row["matched_title"] is not None:
            assert row["ratio"] == pytest.approx(
                similarity_ratio(row["matched_title"], row["query_title"])
            )
            assert (
                row["ratio"] >= 0.6
                and row["id"] == catalogue.first_id[row["matched_title"]]
            )


def test_segment_candidates_include_all_titles_meeting_threshold(spark):
    rng = random.Random(3)

    def apply_edits(text, num_edits):
        for _ in range(num_edits):
            pos = rng.randrange(len(text))
            text = (
                text[:pos] + rng.choice(["", "🍲", text[pos] + "x"]) + text[pos + 1 :]
            )
        return text

    texts = ["".join(rng.choices("abcdefg ", k=rng.randint(12, 40))) for _ in range(60)]
    queries = [(text, rng.choice([0.9, 0.95, 1])) for text in texts]
    titles = sorted(
        {apply_edits(query, n % 4) for query, _ in queries for n in range(12)}
    )
    pairs_df = segment_candidates(
        literal_table(spark, "query string, floor double", queries),
        literal_table(spark, "id bigint, title string", list(enumerate(titles))),
    )
    actual = {tuple(pair) for pair in pairs_df.select("query", "title").collect()}
    assert actual >= {
        (q, title)
        for q, cutoff in queries
        for title in titles
        if similarity_ratio(title, q) >= cutoff
    }
    assert len(actual) < 0.1 * len(queries) * len(titles)


def test_lsh_candidate_count_is_stable_as_catalogue_grows_tenfold(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("aeioubcdklmnrst", k=6)) for _ in range(100)]
    titles = [(n, " ".join(rng.sample(words, 4))) for n in range(10_100)]
    queries_df = literal_table(
        spark,
        "query string, floor double",
        [(title, 0.8) for _, title in titles[-100:]],
    )
    small_count, large_count = (
        banded_candidates(
            queries_df, literal_table(spark, "id bigint, title string", titles[:size])
        ).count()
        for size in (1000, 10_000)
    )
    assert large_count < 1.5 * small_count


def _generate_titles(count):
    """Generate distinct four-word titles from a 100-word vocabulary, so that every word is frequent."""
    rng = random.Random(0)
    words = ["".join(rng.choices("aaeeiioubcdfghklmnprstvy", k=6)) for _ in range(100)]
    return list(dict.fromkeys(" ".join(rng.sample(words, 4)) for _ in range(count)))


def _apply_random_edits(text, num_edits, rng):
    """Simulate typos by applying `num_edits` random insertions or deletions to the text."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(
            [text[pos + 1 :], rng.choice("aez 🍲") + text[pos:]]
        )
    return text


@settings(max_examples=300, deadline=None)
@given(
    st.text(max_size=40),
    st.text("abcde 🍲", max_size=20),
    st.integers(0, MAX_EDITS),
    st.randoms(),
)
def test_edited_text_shares_covering_key_for_any_balancing_sample(
    text, sample, num_edits, rng
):
    original_keys, edited_keys = LetterSets.balanced(Counter(sample)).keys(
        [text, _apply_random_edits(text, num_edits, rng)],
        get_covering_set_ids(num_edits),
    )
    assert (original_keys == edited_keys).any()


def test_covering_candidates_include_all_titles_meeting_threshold(spark):
    rng = random.Random(3)
    queries = [
        (text, rng.choice([0.85, 0.87, 0.9, 0.95, 1])) for text in _generate_titles(40)
    ]
    titles = sorted(
        {
            _apply_random_edits(query, num_edits, rng)
            for query, _ in queries
            for num_edits in range(12)
        }
        | {""}
    )
    pairs_df = covering_candidates(
        literal_table(
            spark, "query string, floor double", [*queries, ("far from all" * 9, 0.6)]
        ),
        literal_table(
            spark, "id bigint, title string", list(enumerate([*titles, None]))
        ),
    )
    actual = {tuple(pair) for pair in pairs_df.select("query", "title").collect()}
    assert actual >= {
        (q, title)
        for q, cutoff in queries
        for title in titles
        if similarity_ratio(title, q) >= cutoff
    }
    assert len(actual) < 0.05 * len(queries) * len(titles)


def test_covering_candidate_count_is_stable_as_catalogue_grows_tenfold(spark):
    rng = random.Random(1)
    titles = list(enumerate(_generate_titles(10_000)))
    queries = [(_apply_random_edits(title, 3, rng), 0.93) for _, title in titles[:100]]
    queries_df = literal_table(spark, "query string, floor double", queries)
    small_count, large_count = (
        covering_candidates(
            queries_df, literal_table(spark, "id bigint, title string", titles[:size])
        ).count()
        for size in (1000, 10_000)
    )
    assert len(queries) <= small_count <= large_count < 1.5 * small_count


def test_spelling_index_finds_closest_title_with_search_fallback_for_distant_queries(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    titles = [*_generate_titles(300), "soup a", "soup b", ""]
    recipes_df = literal_table(
        spark, "id bigint, title string", list(enumerate(titles))
    )
    index = SpellingIndex.write(recipes_df, f"{tmp_path}/full")

    def assert_matches_brute_force(texts):
        actual = {
            text: row.title
            for text, row in collect_title_matches(
                texts, recipes_df, spellings=index
            ).items()
        }
        assert actual == {
            text: best[1]
            for text in texts
            if text and (best := closest_title(text, titles))
        }

    assert_matches_brute_force(
        [
            *(
                _apply_random_edits(title, n % 12, rng)
                for n, title in enumerate(titles[:60])
            ),
            "",
            "?",
            "x" * 5000,
        ]
    )
    monkeypatch.setattr(
        "tastemill.operators.titles.closest_titles",
        lambda *_: pytest.fail("All titles were read"),
    )
    assert_matches_brute_force(
        [*(_apply_random_edits(title, 3, rng) for title in titles[:20]), "soup x"]
    )
    assert (
        SpellingIndex.write(recipes_df.limit(0), f"{tmp_path}/empty").closest(["soup"])
        == {}
        == index.closest([""])
    )


def test_misspelled_title_lookup_scans_small_fraction_of_index(spark, tmp_path):
    titles = _generate_titles(20_000)
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    index = SpellingIndex.write(
        literal_table(session, "title string", [(title,) for title in titles]),
        str(tmp_path),
    )
    pairs_df = index.candidates([titles[0][1:]])
    assert titles[0] in {pair.title for pair in pairs_df.collect()}
    scan = pairs_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        0
        < scan.metrics().apply("numOutputRows").value()
        < 0.15 * session.read.parquet(f"{tmp_path}/keys").count()
    )


@pytest.mark.parametrize(
    "candidates", [banded_candidates, covering_candidates, segment_candidates]
)
def test_join_keys_absent_from_queries_are_not_shuffled(spark, candidates):
    titles = _generate_titles(3000)
    rng = random.Random(0)
    queries = [(_apply_random_edits(title, 2, rng), 0.9) for title in titles[:20]]

    def collect_pairs(session):
        queries_df = literal_table(session, "query string, floor double", queries)
        titles_df = literal_table(
            session, "id bigint, title string", list(enumerate(titles))
        )
        return sorted(candidates(queries_df, titles_df).select("query", "id").collect())

    with traffic(spark) as shuffle_metrics:
        actual = collect_pairs(clone_session(spark, {BROADCAST_SETTING: 10_000}))
    assert (
        actual
        and actual == collect_pairs(spark)
        and 0 < shuffle_metrics.rows < 10 * len(titles)
    )
