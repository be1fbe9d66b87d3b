"""Predefined jobs that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import mixing, quality, secrets, toxicity, whitening
from tastemill.llm.byte_pairs import BytePairCodec
from tastemill.llm.divergence import SourceAudit
from tastemill.llm.hamming_search import nearest_codes, sign_code
from tastemill.llm.jaccard_join import JaccardJoin
from tastemill.llm.language import train_language_identifier
from tastemill.llm.pieces import PieceModel
from tastemill.llm.url_filter import classify_pages
from tastemill.operators.joins import materialize
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table, read_table

# URL filter rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_EPOCHS = 1.5
MAX_EPOCHS = 2.0
# Embedding quantisation parameters: steps per unit and zero-point offset.
QUANTISATION_STEPS, ZERO_POINT = 64, 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from the data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_label(docs: DataFrame, data_dir: str, label_col: str) -> DataFrame:
    """Inner-join documents to the non-null values of `label_col` in the `labels` table.

    Repeated labels are deduplicated. A document with conflicting labels yields one row per distinct label.
    """
    labels = (
        docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", label_col)
        .dropna()
    )
    return docs.drop(label_col).join(
        materialize(labels.distinct()).for_join(), "doc_id"
    )


def held_out() -> Column:
    """Return a boolean column flagging the 20% of documents held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def standard_mix(sizes: DataFrame) -> mixing.MixturePlan:
    """Plan a 1.5-epoch mixture with round-robin source weights of 5, 2 and 1, capped at 2 epochs per source."""
    return mixing.MixturePlan.plan(
        sizes,
        mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS),
        MIX_EPOCHS,
        MAX_EPOCHS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, with a SHA-256 digest of the `STRONG_KINDS` spans."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secrets.with_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity tagger on the labelled training split and return every document's score and toxic spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labelled = with_label(docs.filter(~held_out()), data_dir, "toxic").withColumn(
        "toxic", F.col("toxic") == 1
    )
    tagged = (
        toxicity.ToxicityTagger.fit(toxicity.label_tokens(labelled))
        .calibrated(labelled)
        .tag(docs)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return tagged.select("doc_id", held_out(), "score", predicted, "spans")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the training split and predict every document's language."""
    docs = read_documents(spark, data_dir)
    return (
        train_language_identifier(docs.filter(~held_out()))
        .predict(docs)
        .select("doc_id", held_out(), "lang_pred", "score")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin.of(read_documents(spark, data_dir)).components()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to host reputation."""
    rules = literal_table(spark, "host string, path string, verdict string", URL_RULES)
    return classify_pages(read_table(spark, data_dir, "pages"), rules)


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return PieceModel.load(model_path).encode(
        read_documents(spark, data_dir), verify=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's size and target."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    sampled_word_count = (F.col("size") * F.col("copies")).alias("taken")
    return (
        standard_mix(sizes)
        .with_copies(sizes)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_word_count,
            "copies",
            "source",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using fixed thresholds and rules learned from the quality labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    statistics = checkpoint(quality.with_statistics(docs).drop("text"))
    rules = quality.learn_rules(with_label(statistics, data_dir, "quality"))
    return quality.with_verdict(statistics, rules).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the k nearest neighbours by sign-code Hamming distance for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    num_bits = embeddings.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    codes = checkpoint(
        embeddings.select(
            F.col("vec_id").alias("id"),
            sign_code(F.col("embedding"), num_bits).alias("code"),
        )
    )
    return nearest_codes(codes.filter(F.col("id") % 100 == 0), codes, num_bits, k)


def _quantise(entry: Column) -> Column:
    """Quantise to an integer-valued double. Values too large for `floor` skip it, as they are already integral."""
    scaled = QUANTISATION_STEPS * entry.cast("double")
    return (
        F.when(F.abs(scaled) < 2.0**62, F.floor(scaled)).otherwise(scaled) + ZERO_POINT
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = whitening.COMPONENTS
) -> DataFrame:
    """Quantise and whiten the valid embeddings, returning one row per vector and leading component."""
    embeddings = read_table(spark, data_dir, "embeddings")
    dimension = whitening.infer_dimension(embeddings)
    # Use explode to quantise only once. With a projection, predicate pushdown would duplicate the whole expression.
    quantised = F.explode(F.array(F.transform("embedding", _quantise))).alias(
        "embedding"
    )
    vectors = whitening.filter_valid_vectors(embeddings, dimension=dimension).select(
        "vec_id", quantised
    )
    model = whitening.Whitening.fit(vectors, components=components, dimension=dimension)
    with_deviation = vectors.withColumn(
        "deviation", whitening.scaled_squared_deviation(vectors, "embedding")
    )
    whitened = model.apply(with_deviation, keep=("vec_id", "deviation"))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by distance and list the top 50 overused terms."""
    audit = SourceAudit.of(read_documents(spark, data_dir))
    output_cols = ("lang", "source", "part", "item", "value", "rank")
    pairs = audit.distances().select(
        "lang", "source", F.lit("pair"), "peer", "distance", "rank"
    )
    terms = audit.overused_terms().select(
        "lang", "source", F.lit("term"), "term", "excess", "rank"
    )
    return pairs.union(terms).toDF(*output_cols)


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and digests of the ids and decoded text."""
    encoded = BytePairCodec.load(tokenizer_path).encode(
        read_documents(spark, data_dir), packed=True, decoded=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)
