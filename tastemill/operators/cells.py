"""Partition a vector table into cells of similar vectors, each with a summary that bounds its best possible score."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, random_fraction
from tastemill.kernels.cells import (
    QUANTIZATION_LEVELS,
    CellTree,
    ProjectedVectors,
    CellSummaries,
)
from tastemill.kernels.sparse import blocks, to_matrix
from tastemill.kernels.topics import TopicModel
from tastemill.operators.vectors import NO_TAG, squared_length, with_sparse
from tastemill.session import run_concurrently
from tastemill.sources.storage import checkpoint

# The output columns of `with_outline` that a search requires.
SEARCH_COLUMNS = ("id", "columns", "values", "outline", "n_tags", "n_terms")

_MAX_CELLS = 16_384
_ITEMS_PER_CELL = 512
_SAMPLES_PER_CELL = 64
_TOPICS_PER_CELL = 4
_MAX_TOPICS = 256
_SAMPLES_PER_TOPIC = 16
# Terms are hashed into shared slots so that the maximum term weights of all cells fit in this many bytes.
_CEILING_BYTES = 2**24
_MAX_SLOTS = 8192
_BLOCK_ROWS = 2048


def with_outline(vectors: DataFrame) -> DataFrame:
    """Add the sparse representation, the `outline` projection (see `kernels.cells`), and tag and term counts."""
    outline = F.concat(
        F.col("tags").cast("array<double>"),
        F.transform("tags", lambda tag: (tag != NO_TAG).cast("double")),
        F.array(F.sqrt(squared_length("weights"))),
        "numerics",
    )
    return with_sparse(vectors).withColumns(
        {"outline": outline, "n_tags": F.size("tags"), "n_terms": F.size("terms")}
    )


def _with_int_column(
    vectors: DataFrame, name: str, compute: Callable[[ProjectedVectors], np.ndarray]
) -> DataFrame:
    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _BLOCK_ROWS):
            yield batch.append_column(
                name, pa.array(compute(ProjectedVectors(batch)), pa.int32())
            )

    return vectors.mapInArrow(
        add_column, vectors.schema.toNullable().add(name, "integer")
    )


class Cells:
    """A cell index: the items checkpointed with their `cell`, the partitioning tree and the cell summaries.

    The items must be non-empty and come from `with_outline`.
    """

    def __init__(self, items: DataFrame, n_items: int):
        # Larger cells mean fewer probes per query, but more wasted comparisons per probe.
        n_cells = min(
            math.ceil(max(math.sqrt(n_items) / 3, n_items / _ITEMS_PER_CELL)),
            _MAX_CELLS,
        )
        n_topics = min(_TOPICS_PER_CELL * n_cells, _MAX_TOPICS)
        population = items.select(
            *SEARCH_COLUMNS,
            (random_fraction(DEFAULT_SEED, "cells", "id") * n_items).alias("draw"),
        )

        topic_sample = (
            population.filter(F.col("draw") < n_topics * _SAMPLES_PER_TOPIC)
            .toArrow()
            .sort_by("draw")
        )
        self._topics = topic_model = TopicModel.fit(
            ProjectedVectors(topic_sample.combine_chunks().to_batches()[0]).texts,
            n_topics,
        )
        sample_df = population.filter(F.col("draw") < n_cells * _SAMPLES_PER_CELL)
        sample_df = _with_int_column(
            sample_df, "topic", lambda vectors: topic_model.of(vectors.texts)
        )
        sample = (
            sample_df.select("id", "outline", "n_tags", "topic").toArrow().sort_by("id")
        )
        points = np.column_stack([to_matrix(sample["outline"]), sample["topic"]])
        n_tags = sample["n_tags"][0].as_py()
        self.tree = CellTree.fit(points, n_tags, _SAMPLES_PER_CELL, topic_model.gain)
        self.items = self.place(items)
        self.summaries = self._summaries(
            self.tree.cells.stop, n_tags, points.shape[1] - 1
        )

    def place(self, vectors: DataFrame) -> DataFrame:
        """Assign a `cell` to each vector from `with_outline` and checkpoint the result."""
        tree, topic_model = self.tree, self._topics

        def assign_cells(block: ProjectedVectors) -> np.ndarray:
            return tree.cells_of(
                np.column_stack([block.outlines, topic_model.of(block.texts)])
            )

        return checkpoint(_with_int_column(vectors, "cell", assign_cells))

    def _summaries(self, n_cells: int, n_tags: int, n_axes: int) -> CellSummaries:
        axes = [F.col("outline")[axis] for axis in range(n_axes)]
        n_slots = min(_CEILING_BYTES // n_cells, _MAX_SLOTS)
        bounds_df = self.items.groupBy("cell").agg(
            F.array(*map(F.min, axes)), F.array(*map(F.max, axes))
        )
        term_arrays = (
            F.slice(name, -F.col("n_terms"), F.col("n_terms"))
            for name in ("columns", "values")
        )
        entries = self.items.filter("n_terms > 0").select(
            "cell",
            axes[2 * n_tags].alias("length"),
            F.inline(F.arrays_zip(*term_arrays)).alias("column", "weight"),
        )
        quantized_max = F.least(
            F.ceil(F.max(F.col("weight") / F.col("length")) * QUANTIZATION_LEVELS),
            F.lit(QUANTIZATION_LEVELS),
        )
        weights_df = entries.groupBy(
            "cell", (F.col("column") % n_slots).cast("short")
        ).agg(quantized_max.cast("short"))
        bounds, weights = run_concurrently(
            self.items.sparkSession, bounds_df.toArrow, weights_df.toArrow
        )

        low, high, max_weights = *np.zeros((2, n_cells, n_axes)), np.zeros(
            (n_cells, n_slots), np.uint8
        )
        low[bounds[0]], high[bounds[0]] = to_matrix(bounds[1]), to_matrix(bounds[2])
        max_weights[weights[0].to_numpy(), weights[1].to_numpy()] = weights[
            2
        ].to_numpy()
        return CellSummaries(n_tags, low, high, max_weights)
