"""A persisted index of vectors and titles that serves recommendations for any title without refitting.

Titles are sorted and vectors are partitioned by cell, so a query for a few titles reads only a few Parquet row
groups of titles and a few vector files, regardless of catalogue size. A title with one or two typos is first
looked up in a spelling index.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.text import strip
from tastemill.kernels.nearest import COSINE, EUCLIDEAN
from tastemill.operators.cell_store import CellStore
from tastemill.operators.cleaning import TEXT_FIELDS, drop_missing
from tastemill.operators.features import HybridFeatureModel, WordCounts
from tastemill.operators.recommenders import (
    KNN,
    LIST_LENGTH,
    VECTOR_SPACE,
    Recommender,
    exact_seeds,
    fuzzy_match_seeds,
)
from tastemill.operators.titles import (
    SpellingIndex,
    build_title_lookup,
    collect_title_matches,
)
from tastemill.session import run_concurrently, repartition_if_small
from tastemill.sources.storage import VersionedTable
from tastemill.sources.tables import literal_table

BOW = "bow"
METHODS = (BOW, VECTOR_SPACE, KNN)

# More titles than this would read most cells anyway, so they are batched into one full scan.
FEW_TITLES = 64

_WORD_COUNTS, _HYBRID = "word_counts", "hybrid"
_TITLE_SCHEMA = "title string, id bigint, cell int"


def _write_part(vectors: DataFrame, title_key: Column, folder: str) -> None:
    """Write vectors partitioned by cell, and a sorted lookup from each title to its lowest id and that id's cell."""
    by_title = CellStore.write(vectors, folder).groupBy(title_key.alias("title"))
    titles = by_title.agg(F.min("id").alias("id"), F.min_by("cell", "id").alias("cell"))
    titles.orderBy("title").write.parquet(f"{folder}/titles")


def _read_titles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TITLE_SCHEMA).parquet(f"{folder}/titles")


@dataclass(frozen=True)
class TitleIndex:
    """Persisted bag-of-words and hybrid vectors for a catalogue, each with a title lookup table."""

    word_counts: CellStore
    hybrid: CellStore

    @classmethod
    def build(cls, recipes: DataFrame, stop_words: DataFrame, path: str) -> None:
        """Fit each representation on the recipes that have its required fields, and write both as one version."""
        with_text = drop_missing(recipes, TEXT_FIELDS)
        complete = drop_missing(recipes)
        title = F.col("title")

        def write_word_counts(version: str) -> None:
            vectors = WordCounts(with_text, stop_words).vectors(carry=["title"])
            _write_part(vectors, F.lower(title), f"{version}/{_WORD_COUNTS}")

        def write_hybrid(version: str) -> None:
            vectors = HybridFeatureModel.fit(complete, stop_words).vectors(
                complete, carry=["title"]
            )
            folder = f"{version}/{_HYBRID}"
            _write_part(vectors, title, folder)
            SpellingIndex.write(
                repartition_if_small(
                    _read_titles(recipes.sparkSession, folder), "title"
                ),
                f"{folder}/spellings",
            )

        with VersionedTable(recipes.sparkSession, path).new_version() as version:
            steps = partial(write_word_counts, version), partial(write_hybrid, version)
            run_concurrently(recipes.sparkSession, *steps)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version of the index at `path`."""
        version = VersionedTable(spark, path).current_folder()
        return cls(
            *(
                CellStore.open(spark, f"{version}/{subfolder}")
                for subfolder in (_WORD_COUNTS, _HYBRID)
            )
        )

    def answer(
        self, titles: DataFrame, method: str, top_n: int = LIST_LENGTH
    ) -> DataFrame:
        """Return `top_n` recipes per distinct `query_title`: `rank`, the matched `seed_id`, `id`, `title` and `score`.

        'bow' requires a case-insensitive exact match and ranks by cosine similarity of word counts. 'vector_space' and
        'knn' use fuzzy matching and rank hybrid vectors by cosine similarity and Euclidean distance respectively.
        A title with no match, or no other recipe to recommend, gets one row with rank 0 and nulls.
        """
        if method not in METHODS or top_n < 1:
            raise ValueError(
                f"The method must be one of {', '.join(METHODS)}, and top_n at least 1"
            )
        store = self.word_counts if method == BOW else self.hybrid
        indexed_titles = _read_titles(store.spark, store.folder)
        metric, title = (
            (EUCLIDEAN, strip(F.col("title")))
            if method == KNN
            else (COSINE, F.col("title"))
        )
        title_key = F.lower("query_title") if method == BOW else F.col("query_title")
        requests = (
            titles.select("query_title", title_key)
            .dropna()
            .distinct()
            .toDF("user_id", "liked_title")
        )

        if len(request_rows := requests.take(FEW_TITLES + 1)) <= FEW_TITLES:
            spellings = SpellingIndex(store.spark, f"{self.hybrid.folder}/spellings")
            matches = collect_title_matches(
                [text for _, text in request_rows],
                indexed_titles,
                forgiving=method != BOW,
                spellings=spellings,
            )
            seeds = [
                (user, matches[text].id if text in matches else None)
                for user, text in request_rows
            ]
            hits = store.nearest(
                {seed.id: seed.cell for seed in matches.values()}, metric, top_n
            )
            results = literal_table(
                store.spark, "user_id string, seed_id bigint", seeds
            ).join(hits.withColumnRenamed("query_id", "seed_id"), "seed_id", "left")
        else:
            match_exact = partial(exact_seeds, requests, "user_id", "liked_title")
            seeds = (
                match_exact(build_title_lookup(indexed_titles))
                if method == BOW
                else fuzzy_match_seeds(requests, indexed_titles)
            )
            table = store.read()
            results = Recommender(table, table.drop("title"), seeds).lists(
                ["title"], True, k=top_n, metrics=[metric]
            )
        seed_id = F.when(F.col("rank") > 0, F.col("seed_id")).alias("seed_id")
        output_columns = (
            F.col("user_id").alias("query_title"),
            "rank",
            seed_id,
            "id",
            title.alias("title"),
            "score",
        )
        return results.fillna({"rank": 0}).select(*output_columns)
