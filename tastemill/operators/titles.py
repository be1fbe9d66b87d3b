"""Exact and fuzzy matching of user-entered titles to recipes. Duplicate titles resolve to the lowest id."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastemill.kernels.covering import MAX_EDITS, LetterSets, get_covering_set_ids
from tastemill.kernels.hashing import band_keys
from tastemill.kernels.matching import (
    MATCH_SCHEMA,
    best_matches,
    best_of_pairs,
    similarity_ratio,
)
from tastemill.kernels.sparse import lists_by_row, to_lists
from tastemill.operators.blockwise import (
    can_broadcast_queries,
    search_by_cell,
    search_by_scan,
)
from tastemill.operators.joins import (
    Sized,
    lookup_join,
    materialize,
    bloom_prefilter,
    bloom_lookup_join,
)
from tastemill.session import shuffle_partitions, repartition_if_small
from tastemill.sources.storage import checkpoint, isin_with_pushdown
from tastemill.sources.tables import literal_table

CUTOFF = 0.6

# The typo join's cost is quadratic in text length, so longer texts skip it and fall back to search.
_MAX_TYPO_JOIN_LENGTH = 256
_JOIN_QUERY_THRESHOLD = 64
_TYPO_JOIN_QUERY_THRESHOLD = 1000
_LENGTH_BAND_GROWTH = 1.05
_BANDS = 24
_HASHES_PER_BAND = 5
_TITLES_PER_BUCKET = 24
_SEGMENT_WIDTHS = (3, 5, 8)
_MAX_SEGMENTS = 16
_BALANCED_LETTERS = 256
# Two substitutions or transpositions equal four insertions and deletions, which requires 31 index keys per title.
_MAX_INDEXED_EDITS = 4
_KEYS_PER_PAGE = 2000
_LETTER_SETS_SCHEMA = "letters array<int>, choices array<array<int>>"


def build_title_lookup(recipes: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return one row per `title_key` with the lowest `id`, that recipe's `title`, and the recipe count `n_matches`."""
    key = F.lower("title") if ignore_case else F.col("title")
    return recipes.groupBy(key.alias("title_key")).agg(
        F.min("id").alias("id"),
        F.min_by("title", "id").alias("title"),
        F.count("*").alias("n_matches"),
    )


def match_exactly(
    requests: DataFrame, column: str, titles: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Left join a `build_title_lookup` table on the untrimmed text in `column`. Unmatched rows have 0 `n_matches`."""
    keyed = requests.withColumn(
        "title_key", F.lower(column) if ignore_case else F.col(column)
    )
    # With few keys, Spark pushes this join below the title aggregation, so only matching rows are shuffled.
    matched_titles = titles.join(
        materialize(keyed.select("title_key").distinct()).for_join(),
        "title_key",
        "left_semi",
    )
    return (
        lookup_join(keyed, matched_titles, ["title_key"], "left")
        .drop("title_key")
        .fillna({"n_matches": 0})
    )


def _typo_keys(text: Column) -> Column:
    """Return the hashes of a text and all its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.xxhash64(F.overlay(text, F.lit(""), pos, 1))
        )
    )


def _single_typo_matches(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Score the query-title pairs that are equal after deleting at most one character from each (symmetric delete)."""

    def explode_typo_keys(df: DataFrame, column: str, max_length: int) -> DataFrame:
        return df.filter(F.length(column) <= max_length).withColumn(
            "key", F.explode(_typo_keys(F.col(column)))
        )

    @F.arrow_udf("double")
    def compute_ratio(title: pa.Array, query: pa.Array) -> pa.Array:
        return pa.array(
            map(similarity_ratio, title.to_pylist(), query.to_pylist()), pa.float64()
        )

    probes = explode_typo_keys(queries.select("query"), "query", _MAX_TYPO_JOIN_LENGTH)
    pairs = (
        bloom_lookup_join(
            explode_typo_keys(titles, "title", _MAX_TYPO_JOIN_LENGTH + 1), probes, "key"
        )
        .drop("key")
        .distinct()
    )
    return pairs.select(
        "query", compute_ratio("title", "query").alias("ratio"), "title", "id"
    )


def _filter_unresolved_queries(
    queries: DataFrame, matches: DataFrame, tolerance: float
) -> DataFrame:
    """Return the queries whose `matches` could still be improved, with `floor` raised to the ratio required.

    Assumes the typo join has already run.
    """
    thresholds = matches.groupBy("query").agg(
        (F.max("ratio") + tolerance).alias("to_beat")
    )
    updated = queries.join(thresholds, "query", "left").select(
        "query", F.greatest("floor", "to_beat").alias("floor")
    )
    # The best title the typo join can miss is the query with two extra characters.
    length = F.length("query")
    max_ratio = F.when(
        length <= _MAX_TYPO_JOIN_LENGTH, length / (length + 1)
    ).otherwise(1.0)
    return updated.filter(F.col("floor") <= max_ratio)


def _length_band(length: Column) -> Column:
    return F.floor(F.log(_LENGTH_BAND_GROWTH, length + 1)).cast("int")


def _search(queries: Sized, titles: DataFrame) -> DataFrame:
    """Search all titles that can reach each query's `floor`, returning the best match per query and task."""
    if can_broadcast_queries(queries):
        return search_by_scan(queries, titles, best_matches, MATCH_SCHEMA)
    # The ratio is at most 2 * shorter / (shorter + longer), which bounds the length of candidate titles.
    length_factor = (2 - F.col("floor")) / F.col("floor")
    min_length = F.floor(F.length("query") / length_factor)
    max_length = F.ceil(F.length("query") * length_factor)
    bands = F.explode(F.sequence(_length_band(min_length), _length_band(max_length)))
    return search_by_cell(
        queries.rows.withColumn("id", F.xxhash64("query")).withColumn("cell", bands),
        titles.withColumn("cell", _length_band(F.length("title"))),
        best_matches,
        MATCH_SCHEMA,
    )


def _with_band_keys(df: DataFrame, column: str) -> DataFrame:
    """Explode each text into one row per MinHash `key`. `place` numbers the keys by band, then by key length."""

    @F.arrow_udf("array<bigint>")
    def compute_keys(texts: pa.Array) -> pa.Array:
        return to_lists(
            band_keys(texts.to_pylist(), _BANDS, _HASHES_PER_BAND).reshape(
                len(texts), -1
            )
        )

    return df.select("*", F.posexplode(compute_keys(column)).alias("place", "key"))


def _can_reach_floor() -> Column:
    lengths = F.length("query"), F.length("title")
    return 2 * F.least(*lengths) / sum(lengths) >= F.col("floor")


def banded_candidates(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair each (`query`, `floor`) with every (`title`, `id`) of compatible length that shares a MinHash LSH band.

    In each band a query uses just enough hashes to leave only a few titles in its bucket, so the candidate count is
    roughly independent of catalogue size. A pair is emitted once per shared band.
    """
    keys = _with_band_keys(queries.select("query"), "query")
    probes = materialize(
        keys.select(F.xxhash64("query").alias("asker"), "place", "key")
    )
    postings = _with_band_keys(titles.select("title", "id"), "title").drop("place")
    bucket_sizes = bloom_prefilter(postings, probes, "key").groupBy("key").count()
    is_longest = (F.col("place") + 1) % _HASHES_PER_BAND == 0
    usable = lookup_join(probes.rows, bucket_sizes, ["key"]).filter(
        (F.col("count") <= _TITLES_PER_BUCKET) | is_longest
    )
    by_band = usable.groupBy("asker", F.floor(F.col("place") / _HASHES_PER_BAND))
    shortest_keys = by_band.agg(F.min_by("key", "place").alias("key"))
    selected_probes = queries.join(
        shortest_keys.hint("merge"), F.xxhash64("query") == F.col("asker")
    ).select("query", "floor", "key")
    return (
        bloom_lookup_join(postings, selected_probes, "key", from_python=True)
        .filter(_can_reach_floor())
        .drop("key")
    )


def _max_edits(ratio_column: str = "floor") -> Column:
    """Return the maximum insertions and deletions between `query` and a title that still reaches the given ratio."""
    return F.floor(
        F.try_divide(
            2 * F.length("query") * (1 - F.col(ratio_column)), F.col(ratio_column)
        )
        + 1e-9
    )


def _fit_letter_sets(titles: DataFrame) -> LetterSets:
    """Fit letter sets balanced over the most frequent letters in `titles`."""
    letters = titles.select(F.explode(F.split("title", "")).alias("letter")).filter(
        F.length("letter") == 1
    )
    counts = letters.groupBy("letter").count().orderBy(F.desc("count"), "letter")
    return LetterSets.balanced(dict(counts.take(_BALANCED_LETTERS)))


def _with_covering_keys(
    titles: DataFrame, letter_sets: LetterSets, set_ids: Sequence[int]
) -> DataFrame:
    """Explode each title into one row per letter set in `set_ids`, with the title's covering `key` for that set."""

    @F.arrow_udf("array<bigint>")
    def compute_keys(texts: pa.Array) -> pa.Array:
        return to_lists(letter_sets.keys(texts.to_pylist(), set_ids))

    return titles.filter(F.isnotnull("title")).withColumn(
        "key", F.explode(compute_keys("title"))
    )


def covering_candidates(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair each (`query`, `floor`) with candidate (`title`, `id`) rows, including every title that reaches the floor.

    A title is a candidate if it equals the query after both are reduced to one of the query's `LetterSets`. The key
    depends on every word, so one common word alone does not produce a pair. Queries whose floor allows more than
    `MAX_EDITS` edits get no candidates. A pair is emitted once per shared key.
    """
    eligible = queries.withColumn("edits", _max_edits()).filter(
        F.col("edits").between(0, MAX_EDITS)
    )
    set_ids = sorted(
        {
            n
            for (edits,) in eligible.select("edits").distinct().collect()
            for n in get_covering_set_ids(edits)
        }
    )
    if not set_ids:
        return literal_table(
            titles.sparkSession, "title string, id bigint, query string, floor double"
        )
    letter_sets = _fit_letter_sets(titles)
    is_probed = np.array(
        [
            np.isin(set_ids, get_covering_set_ids(edits))
            for edits in range(MAX_EDITS + 1)
        ]
    )

    @F.arrow_udf("array<bigint>")
    def compute_keys(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows, columns = np.nonzero(is_probed[edits.to_numpy()])
        return lists_by_row(
            rows,
            letter_sets.keys(texts.to_pylist(), set_ids)[rows, columns],
            len(texts),
        )

    probes = eligible.select(
        "query", "floor", F.explode(compute_keys("query", "edits")).alias("key")
    )
    postings = _with_covering_keys(titles.select("title", "id"), letter_sets, set_ids)
    return (
        bloom_lookup_join(postings, probes, "key", from_python=True)
        .filter(_can_reach_floor())
        .drop("key")
    )


def _with_segments(queries: DataFrame) -> DataFrame:
    """Add the number of `segments` to split each query into, and their usable `width`.

    Each edit affects at most one segment, so a title that reaches the `floor` must contain at least one unchanged.
    `width` is null if the segments would be too short or too numerous to filter efficiently.
    """
    edits = _max_edits()
    widths = F.filter(
        F.lit(list(_SEGMENT_WIDTHS)),
        lambda width: width * (edits + 1) <= F.length("query"),
    )
    return queries.withColumns(
        {
            "segments": edits + 1,
            "width": F.when(edits < _MAX_SEGMENTS, F.array_max(widths)),
        }
    )


def segment_candidates(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair each (`query`, `floor`) with candidate (`title`, `id`) rows, including every title that reaches the floor.

    A title is a candidate if it contains one of the query's segments, shifted by no more than the allowed number of
    edits (Li et al., 2011). Queries whose floor is too low for their length get no candidates.
    """

    def hash_segment(column: str, start: Column, position: Column) -> Column:
        return F.xxhash64(
            F.substr(column, start + 1, "width"), position.cast("int")
        ).alias("key")

    def explode_range(first: Column | int, last: Column) -> Column:
        return F.explode(F.sequence(F.lit(first), last))

    edits = F.col("segments") - 1
    start = F.floor(F.col("segment") * F.length("query") / F.col("segments"))
    probes = (
        _with_segments(queries)
        .dropna(subset="width")
        .withColumn("segment", explode_range(0, edits))
        .withColumn("shift", explode_range(-F.least(edits, start), edits))
        .select("query", "floor", hash_segment("query", start, start + F.col("shift")))
    )
    postings = (
        titles.withColumn("width", F.explode(F.lit(list(_SEGMENT_WIDTHS))))
        .filter(F.col("width") <= F.length("title"))
        .withColumn("place", explode_range(0, F.length("title") - F.col("width")))
        .select("title", "id", hash_segment("title", F.col("place"), F.col("place")))
    )
    return (
        bloom_lookup_join(postings, probes, "key")
        .filter(_can_reach_floor())
        .drop("key")
    )


def _score_candidates(pairs: DataFrame) -> DataFrame:
    """Return the best candidates for each query. Pairs are scored in the task that joins them to avoid a shuffle."""
    return pairs.mapInArrow(best_of_pairs, MATCH_SCHEMA)


def _resolve_by_joins(
    queries: Sized, titles: DataFrame, cutoff: float, tolerance: float | None
) -> DataFrame:
    """Return scored matches that include each query's best. Only queries unresolved by joins fall back to search."""
    exact_matches = titles.join(queries.for_join(), F.col("query") == F.col("title"))
    matches = exact_matches.select("query", F.lit(1.0).alias("ratio"), "title", "id")
    unmatched = materialize(
        queries.rows.join(
            queries.narrowed(matches.select("query")).for_join(), "query", "left_anti"
        )
    )
    titles = repartition_if_small(titles, "title")
    is_exact = tolerance is None
    if (
        is_exact
        and unmatched.count < _TYPO_JOIN_QUERY_THRESHOLD
        and can_broadcast_queries(unmatched)
    ):
        return matches.unionByName(_search(unmatched, titles))

    # Checkpoint the titles so that the joins below do not each repeat the repartition.
    titles = checkpoint(titles)
    typo_matches = checkpoint(_single_typo_matches(unmatched.rows, titles)).filter(
        F.col("ratio") >= cutoff
    )
    unresolved = checkpoint(
        _filter_unresolved_queries(unmatched.rows, typo_matches, tolerance or 0.0)
    )
    lsh_matches = checkpoint(_score_candidates(banded_candidates(unresolved, titles)))
    matches = matches.unionByName(typo_matches).unionByName(lsh_matches)
    if not is_exact:
        return matches
    unverified = checkpoint(_filter_unresolved_queries(unresolved, lsh_matches, 0.0))
    uncovered = unverified.filter(F.coalesce(_max_edits() > MAX_EDITS, F.lit(True)))
    fallback_queries = (
        _with_segments(uncovered).filter(F.isnull("width")).select(unverified.columns)
    )
    pairs = covering_candidates(unverified, titles).unionByName(
        segment_candidates(uncovered, titles)
    )
    return matches.unionByName(_score_candidates(pairs)).unionByName(
        _search(materialize(fallback_queries), titles)
    )


def closest_titles(
    queries: DataFrame,
    recipes: DataFrame,
    cutoff: float = CUTOFF,
    tolerance: float | None = None,
    search_from: float = 0.0,
) -> DataFrame:
    """Return the best `matched_title`, its `ratio` and `id` for each distinct `query`, if the ratio reaches `cutoff`.

    Queries are resolved in steps of increasing cost: exact match, an equi-join that finds single typos, then
    `banded_candidates`. The better the match so far, the fewer `covering_candidates` (or `segment_candidates`, for
    long texts with many errors) can still improve on it. Only queries far from every title fall back to an exhaustive
    search of titles of compatible length. Small query batches skip the joins. Ties go to the title that sorts last.

    With a `tolerance` the result is approximate and no step compares a query with all titles: a single-typo match
    within `tolerance` of the best possible ratio is accepted, and the banded candidates are the last step.
    `search_from` lets that step skip matches below the given ratio.
    """
    titles = recipes.groupBy("title").agg(F.min("id").alias("id"))
    valid_queries = materialize(
        queries.filter(F.col("query") != "").withColumn(
            "floor", F.lit(max(cutoff, search_from))
        )
    )
    if (
        tolerance is None
        and not search_from
        and valid_queries.count < _JOIN_QUERY_THRESHOLD
        and can_broadcast_queries(valid_queries)
    ):
        matches = _search(
            valid_queries,
            titles.repartition(shuffle_partitions(titles.sparkSession), "title"),
        )
    else:
        matches = _resolve_by_joins(
            valid_queries, checkpoint(titles), cutoff, tolerance
        )
    return (
        matches.groupBy("query")
        .agg(F.max(F.struct("ratio", "title", "id")).alias("best"))
        .select(
            "query", F.col("best.title").alias("matched_title"), "best.ratio", "best.id"
        )
    )


def match_closest(
    requests: DataFrame, column: str, recipes: DataFrame, cutoff: float = CUTOFF
) -> DataFrame:
    """Fuzzy match the text in `column`, adding `matched_title`, `ratio` and `id`. Matches each distinct text once."""
    keyed = requests.withColumn("query", F.col(column))
    matches = closest_titles(keyed.select("query").distinct(), recipes, cutoff)
    return lookup_join(keyed, matches, ["query"], "left").drop("query")


@dataclass(frozen=True)
class SpellingIndex:
    """An index of titles sorted by covering key, so looking up a misspelled title reads only a few Parquet pages."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(cls, titles: DataFrame, folder: str) -> Self:
        """Index a table of distinct `title` values in `folder`, which must not already exist."""
        spark = titles.sparkSession
        letter_sets = _fit_letter_sets(titles)
        literal_table(spark, _LETTER_SETS_SCHEMA, [astuple(letter_sets)]).write.parquet(
            f"{folder}/letters"
        )
        keyed = _with_covering_keys(
            titles.select("title"),
            letter_sets,
            get_covering_set_ids(_MAX_INDEXED_EDITS),
        )
        keyed.orderBy("key").write.option(
            "parquet.page.row.count.limit", _KEYS_PER_PAGE
        ).parquet(f"{folder}/keys")
        return cls(spark, folder)

    def candidates(self, texts: Sequence[str], cutoff: float = CUTOFF) -> DataFrame:
        """Pair each text in a small batch, as `query`, with every `title` within four edits and a few beyond."""
        letter_sets = LetterSets(
            *self.spark.read.schema(_LETTER_SETS_SCHEMA)
            .parquet(f"{self.folder}/letters")
            .first()
        )
        keys = letter_sets.keys(
            texts, get_covering_set_ids(_MAX_INDEXED_EDITS)
        ).tolist()
        probe_rows = [
            (text, cutoff, key)
            for text, text_keys in zip(texts, keys, strict=True)
            for key in text_keys
        ]
        probes = F.broadcast(
            literal_table(
                self.spark, "query string, floor double, key bigint", probe_rows
            )
        )
        postings = self.spark.read.schema("title string, key bigint").parquet(
            f"{self.folder}/keys"
        )
        pairs = postings.filter(
            isin_with_pushdown("key", [key for _, _, key in probe_rows])
        ).join(probes, "key")
        return pairs.filter(_can_reach_floor()).drop("key")

    def closest(self, texts: Sequence[str], cutoff: float = CUTOFF) -> dict[str, str]:
        """Map a small batch of texts to their `closest_titles` match, omitting any the index cannot prove optimal."""
        scored = _score_candidates(
            self.candidates([text for text in texts if text], cutoff).withColumn(
                "id", F.lit(0)
            )
        )
        verified = scored.filter(_max_edits("ratio") <= _MAX_INDEXED_EDITS)
        return dict(
            verified.groupBy("query")
            .agg(F.max(F.struct("ratio", "title"))["title"])
            .collect()
        )


def collect_title_matches(
    texts: Sequence[str],
    recipes: DataFrame,
    forgiving: bool = True,
    spellings: SpellingIndex | None = None,
) -> dict[str, Row]:
    """Map each text in a small batch to the lowest-`id` row with a matching `title`, omitting unmatched texts.

    Exact matches use a filter that is pushed down to the scan. If `forgiving` is set, the remaining texts are fuzzy
    matched: first against the `spellings` index of these titles, if provided, then against all titles if unresolved.
    """

    def collect_exact_matches(titles: Sequence[str]) -> dict[str, Row]:
        by_title = recipes.filter(F.col("title").isin(*titles)).groupBy("title")
        return (
            dict(by_title.agg(F.min_by(F.struct(*recipes.columns), "id")).collect())
            if titles
            else {}
        )

    matches = collect_exact_matches([text for text in texts if text or not forgiving])
    if forgiving and (unmatched := set(texts) - matches.keys()):
        fuzzy_matches = spellings.closest(sorted(unmatched)) if spellings else {}
        if unresolved := unmatched - fuzzy_matches.keys():
            queries = literal_table(
                recipes.sparkSession, "query string", [(text,) for text in unresolved]
            )
            fuzzy_matches |= dict(
                closest_titles(queries, recipes)
                .select("query", "matched_title")
                .collect()
            )
        rows_by_title = collect_exact_matches(list(fuzzy_matches.values()))
        matches |= {text: rows_by_title[title] for text, title in fuzzy_matches.items()}
    return matches
