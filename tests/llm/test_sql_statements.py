"""Check that corpus jobs with an SQL equivalent return the same rows as that query."""

import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.llm import queries, queries_sql
from tests.llm.support import random_text, runs_on_corpus
from tests.support import InputTables, assert_same_rows


@runs_on_corpus(queries.near_duplicate_groups)
def test_near_duplicate_groups_match_sql(tables, outcome):
    assert_same_rows(outcome.rows, tables.sql(queries_sql.NEAR_DUPLICATE_GROUPS))


@runs_on_corpus(queries.nearest_embeddings)
def test_nearest_embeddings_match_sql(tables, outcome):
    assert_same_rows(outcome.rows, tables.sql(queries_sql.NEAREST_EMBEDDINGS))


def test_near_duplicate_groups_match_sql_for_edge_cases_and_transitive_chain(
    spark, tmp_path
):
    words = random_text(200).split()
    chain = [" ".join(words[start : start + 94]) for start in (0, 10, 20, 31)]
    texts = [*chain, None, "", " \t", "Two words", "two\x0bWORDS", "É", "é"]
    rows = [*enumerate(texts), (None, "two words"), (7, "Two words"), (9, None)]
    ids, texts = zip(*rows, strict=True)
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), tmp_path / "documents.parquet"
    )
    expected = InputTables(str(tmp_path)).sql(
        f"{queries_sql.NEAR_DUPLICATE_GROUPS} ORDER BY doc_id"
    )
    assert [row["component_id"] for row in expected] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, str(tmp_path)), expected)
