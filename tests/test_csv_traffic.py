"""Check that chunking a large CSV file does not shuffle individual lines or shuffle its text twice."""

import random

from tastemill.sources.large_csv import read_csv_chunks
from tests.traffic import traffic


def _measure_chunking_io(spark, tmp_path):
    """Chunk a CSV file of 4,000 three-line records and return the data size in bytes and the shuffle metrics."""
    rng = random.Random(0)
    records = "".join(f'{n},"a\nb\n{rng.randbytes(200).hex()}"\n' for n in range(4000))
    (tmp_path / "a.csv").write_text(f"id,text\n{records}")
    with traffic(spark) as shuffle_metrics:
        chunks = sorted(
            read_csv_chunks(spark, f"{tmp_path}/a.csv", lines_per_run=300).collect()
        )
    assert (
        "".join(chunk.csv_text.removeprefix("id,text\n") for chunk in chunks) == records
    )
    assert all(chunk.csv_text.endswith('"\n') for chunk in chunks)
    return len(records), shuffle_metrics


def test_lines_are_concatenated_before_shuffle(spark, tmp_path):
    _, shuffle_metrics = _measure_chunking_io(spark, tmp_path)
    assert shuffle_metrics.rows < 400


def test_only_partial_records_are_shuffled_between_chunks(spark, tmp_path):
    input_bytes, shuffle_metrics = _measure_chunking_io(spark, tmp_path)
    assert shuffle_metrics.bytes < 1.5 * input_bytes
