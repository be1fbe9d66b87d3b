"""Bounded sampling of labelled text for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import random_fraction
from tastemill.operators.joins import lookup_join, materialize


def sample_passages(
    labelled: DataFrame, sample_size: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample about `sample_size` passages of up to `max_chars` characters from (`doc_id`, `text`, `label`) rows.

    Every passage of every text is eligible. Sampling is stratified: each label gets a roughly equal share,
    provided it has enough text. Returns `label`, `text` and the passage's random `draw`.
    """
    n_passages = F.ceil(F.length("text") / max_chars)
    labelled = labelled.select("doc_id", "label", "text").filter(F.col("text") != "")
    label_totals = materialize(
        labelled.groupBy("label").agg(F.sum(n_passages).alias("total"))
    )
    draw = (
        random_fraction(seed, "passage", "doc_id", "passage")
        * F.col("total")
        * label_totals.count
        / sample_size
    )
    return (
        lookup_join(labelled, label_totals, ["label"])
        .withColumn("passage", F.explode(F.sequence(F.lit(0), n_passages - 1)))
        .filter(draw < 1)
        .select(
            "label",
            F.substr("text", F.col("passage") * max_chars + 1, F.lit(max_chars)).alias(
                "text"
            ),
            draw.alias("draw"),
        )
    )
