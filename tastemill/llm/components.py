"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup_join
from tastemill.sources.storage import checkpoint


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    is_changed = F.col("lower") != F.col("lowest")
    node = F.when(is_changed, F.col("lower")).otherwise(F.col("node"))
    return lookup_join(edges, min_neighbours, ["node"]).select(
        node.alias("node"), F.col("lowest").alias("lower"), is_changed.alias("moved")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("lower")).agg(
        F.min("lower").alias("lowest")
    )
    by_edge = lookup_join(edges, min_neighbours, ["lower"], "left").groupBy(
        "node", F.coalesce("lowest", "lower").alias("lower")
    )
    return by_edge.agg(
        F.bool_or(F.col("moved") | F.col("lowest").isNotNull()).alias("moved")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in a (`left`, `right`) edge list with its `component`, the smallest reachable node id.

    The smallest node of each component is omitted. The number of iterations is logarithmic in component size,
    the edge count never grows, and the neighbours of a high-degree node are never collected in a single task.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("lower")
    edges = checkpoint(links.filter(F.col("left") != F.col("right")).select(*endpoints))
    while True:
        observation = Observation()
        edges = checkpoint(
            _large_star(_small_star(edges)).observe(
                observation, F.count_if("moved").alias("moved")
            )
        )
        if not observation.get["moved"]:
            return edges.select("node", F.col("lower").alias("component"))
