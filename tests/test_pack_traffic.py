"""Test that vectors are compressed before being shuffled into packs."""

import pyarrow as pa

from tastemill.operators.blockwise import _deserialize_ipc, pack_vectors
from tastemill.sources.storage import checkpoint
from tests.traffic import traffic


def test_packing_word_counts_is_lossless_and_halves_shuffle_bytes(spark):
    vectors = spark.range(20_000, numPartitions=3).selectExpr(
        "id",
        "array_sort(array_distinct(transform(sequence(1, 30), n -> pmod(xxhash64(id, n), n * n)))) AS columns",
        "int(id % 50) AS cell",
    )
    vectors = checkpoint(
        vectors.selectExpr(
            "*", "transform(columns, n -> if((n + id) % 9 = 0, 2d, 1d)) AS values"
        )
    )
    with traffic(spark) as baseline_metrics:
        checkpoint(vectors.repartition(4, "cell"))
    with traffic(spark) as packed_metrics:
        packs = pack_vectors(vectors, 4).toArrow()
    batches = [_deserialize_ipc(payload) for payload in packs["content"]]
    for batch, first_cell, last_cell in zip(
        batches, packs["first"].to_pylist(), packs["last"].to_pylist()
    ):
        cells = batch["cell"].to_pylist()
        assert cells == sorted(cells) and (cells[0], cells[-1]) == (
            first_cell,
            last_cell,
        )
    assert (
        pa.concat_batches(batches).sort_by("id").to_pylist()
        == vectors.toArrow().sort_by("id").to_pylist()
    )
    assert packed_metrics.bytes < 0.5 * baseline_metrics.bytes
