import pyarrow.parquet as pq
import pytest

from tastemill.llm import queries


@pytest.mark.parametrize(
    "job",
    [
        queries.secret_spans,
        queries.piece_encodings,
        queries.source_mix,
        queries.quality_verdicts,
    ],
)
def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path, job):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert job(spark, str(tmp_path)).collect() == []
