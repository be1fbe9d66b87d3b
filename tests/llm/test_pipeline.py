from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tastemill.llm.pieces import PieceModel
from tastemill.sources.storage import load
from tastemill.sources.tables import literal_table
from tests.llm.support import by_id, random_text, split_words
from tests.llm.test_jaccard_join import (
    reference_components,
    reference_similar_pairs,
    reference_shingles,
)
from tests.llm.test_secrets import find_high_confidence_spans
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_pipeline(spark, base_dir, rows):
    docs = literal_table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("kept", "quality", "key")}
    )
    docs.write.parquet(f"{base_dir}/documents.parquet")
    literal_table(
        spark, "doc_id bigint, quality int", [(1, 1), (2, None)]
    ).write.parquet(f"{base_dir}/labels.parquet")
    return corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")


def test_each_stage_transforms_previous_stage_output(
    spark, data_dir, documents, labels, tmp_path
):
    encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        load(spark, str(tmp_path), name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_outputs
    )
    filtered, deduplicated, masked = map(by_id, stage_outputs[:3])

    assert all(
        row in documents and len(split_words(row["text"])) >= 20
        for row in filtered.values()
    )
    confusion = Counter(
        (label["quality"], n in filtered) for n, label in labels.items()
    )
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )

    shingles = reference_shingles({n: row["text"] for n, row in filtered.items()})
    assert (
        deduplicated.keys()
        == set(
            reference_components(shingles, reference_similar_pairs(shingles)).values()
        )
        == masked.keys()
    )

    for n, row in masked.items():
        assert not find_high_confidence_spans(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        assert (row != deduplicated[n]) == bool(
            find_high_confidence_spans(deduplicated[n]["text"])
        )

    mixed = collect_rows(stage_outputs[3])
    assert (
        all(row == masked[row["doc_id"]] for row in mixed)
        and max(Counter(row["doc_id"] for row in mixed).values()) == 2
    )
    assert (
        1.45
        < sum(len(split_words(row["text"])) for row in mixed)
        / sum(len(split_words(row["text"])) for row in masked.values())
        < 1.55
    )

    assert_same_rows(
        PieceModel.load().decode(encoded), stage_outputs[3].select("doc_id", "text")
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    # The token is a fake test value.
    text_with_secret = f"{random_text(40, 1)} token=madeup123"
    rows = [(1, text_with_secret, None, None, None)] * 2 + [
        (None, random_text(40), "en", "s", 0),
        (2, None, "en", "s", 0),
        (3, "", "", "", 0),
    ]
    texts = {
        row["text"]
        for row in collect_rows(
            PieceModel.load().decode(run_pipeline(spark, tmp_path, rows))
        )
    }
    assert texts == {
        text_with_secret.replace("madeup123", "[REDACTED]"),
        random_text(40),
    }


def test_pipeline_does_not_truncate_long_text(spark, tmp_path):
    # The password is a fake test value.
    text = (
        f'{random_text(60_000)} password="correct horse battery" {random_text(10, 1)}'
    )
    encoded = run_pipeline(
        spark, tmp_path, [(1, text, "en", "s", 0), (2, f"{text} again", "en", "s", 0)]
    )
    actual = {
        (row["doc_id"], row["text"])
        for row in collect_rows(PieceModel.load().decode(encoded))
    }
    assert actual == {(1, text.replace("correct horse battery", "[REDACTED]"))}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
