"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
return only the columns of the documents table. An empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import mixing, quality, queries, secrets
from tastemill.llm.jaccard_join import drop_near_duplicates
from tastemill.llm.pieces import PieceModel
from tastemill.session import build_session
from tastemill.sources.storage import checkpoint, resolve_output_dir, overwrite_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the fixed thresholds or learned quality rules. Null and empty texts count as too short."""
    stats_df = checkpoint(quality.with_statistics(docs.select(*DOCUMENT_COLUMNS)))
    rules = quality.learn_rules(
        queries.with_label(stats_df.drop("text"), sf_dir, "quality")
    )
    return (
        quality.with_verdict(stats_df, rules).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Rows with no words or no id are retained."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected credentials and update `n_chars`. No rows are dropped, and rows without secrets are unchanged."""
    scanned_df = secrets.with_secrets(docs.select(*DOCUMENT_COLUMNS))
    masked_df = scanned_df.withColumn(
        "text", secrets.mask_secrets(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop("secrets")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to meet its target. Repeated rows share an id."""
    return queries.standard_mix(mixing.document_sizes(docs)).apply(
        docs.select(*DOCUMENT_COLUMNS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids` and verify the decoding round trip. Null text yields null `token_ids`."""
    return PieceModel.load().encode(
        docs, keep=("doc_id", "lang", "source"), verify=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order. Each output is written as Parquet under the stage name and read by the next stage."""
    base_dir = resolve_output_dir(spark, output_dir)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), base_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    arguments = parser.parse_args()
    encoded_df = run(
        build_session(arguments.local_cores), arguments.data, arguments.output
    )
    encoded_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
