from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemill.llm import mixing, queries
from tastemill.sources.tables import literal_table
from tests.llm.support import by_id, runs_on_corpus, split_words
from tests.support import collect_rows


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if weights[source] * level > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: weights[source] * level for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def check_standard_mix(rows, documents):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for document in documents:
        size, source, row = (
            len(split_words(document["text"])),
            document["source"],
            rows[document["doc_id"]],
        )
        assert row["size"] == size and row["taken"] in (0, size, 2 * size)
        sizes[source] += size
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5 * sizes.total(),
        2,
    )
    for row in rows.values():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


@runs_on_corpus(queries.source_mix)
def test_standard_mix_meets_water_filling_targets(outcome, documents):
    check_standard_mix(by_id(outcome.rows), documents)


def test_mix_of_edge_case_sources_is_independent_of_partitioning(
    spark, tmp_path, at_scale
):
    sources = ["hot"] * 6 + [None, "", "Z", "😀", "\uffff", "silent"]
    rows = [
        (n, None if source == "silent" else "w " * (n % 17), source)
        for n, source in enumerate(sources * 20)
    ]
    docs = literal_table(spark, "doc_id bigint, text string, source string", rows)
    mixes = []
    for num_partitions in 1, 5:
        docs.repartition(num_partitions).write.parquet(
            f"{tmp_path}/{num_partitions}/documents.parquet"
        )
        mixes.append(by_id(queries.source_mix(spark, f"{tmp_path}/{num_partitions}")))
    assert mixes[0] == mixes[1]
    check_standard_mix(mixes[0], collect_rows(docs))


def test_applying_mix_replicates_entire_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "d", "unweighted"),
        (3, "e", "negative"),
    ]
    docs = literal_table(spark, "doc_id bigint, text string, source string", rows)
    docs = docs.withColumns(
        {name: F.lit(7) for name in ("copies", "key", "size", "target", "document")}
    )
    weights = literal_table(
        spark,
        "source string, weight double",
        [("x", 1), ("negative", -1), ("absent", 9)],
    )
    mixed = mixing.MixturePlan.plan(
        mixing.document_sizes(docs), weights, epochs=10, max_epochs=3
    ).apply(docs)
    assert mixed.columns == docs.columns
    assert Counter((row["doc_id"], row["copies"]) for row in collect_rows(mixed)) == {
        (1, 7): 6,
        (None, 7): 3,
    }
