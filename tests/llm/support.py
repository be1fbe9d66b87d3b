"""Test data builders and plain-Python reference implementations for the corpus tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tastemill.sources.tables import literal_table
from tests.support import collect_rows, parametrize_jobs


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(n_words, seed=0, letters="aeinorstlu"):
    """Generate `n_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def texts_table(spark, texts, clashing=()):
    """Build a DataFrame from texts (ids from 0) or (id, text) pairs, plus a dummy column per `clashing` name."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    return literal_table(spark, "doc_id bigint, text string", rows).withColumns(
        {name: F.lit("x") for name in clashing}
    )


def by_id(rows, key="doc_id"):
    return {
        row[key]: row
        for row in (rows if isinstance(rows, list) else collect_rows(rows))
    }


def runs_on_corpus(job, tables="sf0.01"):
    """Decorate a test that checks the `outcome` of a job on one folder of TEST_DATA_DIR."""
    return lambda test: pytest.mark.on_tables(tables)(parametrize_jobs(job)(test))
