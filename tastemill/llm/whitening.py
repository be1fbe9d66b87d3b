"""PCA whitening of embeddings: centre them and scale their leading principal components to unit variance.

The covariance matrix is never materialized. The eigensolver only needs its product with a few vectors at a time. Each
product takes one pass over the embeddings and collects only a (dimensions x vectors) array to the driver.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite
from tastemill.kernels.sparse import to_lists, to_matrix
from tastemill.llm import batches
from tastemill.llm.jacobi_davidson import largest_eigenpairs
from tastemill.operators.joins import materialize
from tastemill.session import compute_task_count

COMPONENTS = 32

_BLOCK_ENTRIES = 2**17
_BYTES_PER_TASK = 2**27
# Components below this fraction of the largest variance are indistinguishable from rounding error.
_RANK_TOLERANCE = 1e-12


def _is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and all its elements are finite.

    Unlike `forall`, this supports codegen. A null element makes `array_contains` return null, so the check fails.
    """
    return (
        is_finite(F.array_min(vector))
        & is_finite(F.array_max(vector))
        & ~F.array_contains(vector, math.nan)
    )


def _is_valid_vector(vector: Column, dimension: int) -> Column:
    return (F.array_size(vector) == dimension) & _is_finite_vector(vector)


def infer_dimension(rows: DataFrame, column: str = "embedding") -> int:
    """Return the most common length among finite vectors, breaking ties by the shortest."""
    lengths = rows.filter(_is_finite_vector(F.col(column))).select(
        F.array_size(column).alias("length")
    )
    most_common = (
        lengths.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    return most_common.length if most_common else 1


def filter_valid_vectors(
    rows: DataFrame, column: str = "embedding", dimension: int | None = None
) -> DataFrame:
    """Keep rows whose vector is finite and has length `dimension`, which defaults to the result of `infer_dimension`.

    Null vectors, empty vectors and vectors containing nulls are dropped.
    """
    return rows.filter(
        _is_valid_vector(F.col(column), dimension or infer_dimension(rows, column))
    )


def scaled_squared_deviation(rows: DataFrame, column: str) -> Column:
    """Return the sum of (n * x - S)^2 over all dimensions, for valid integer vectors x with count n and sum S.

    This equals n^2 times the squared distance from the mean. The result is exact, or null on 64-bit overflow.
    """
    elements = rows.select(F.posexplode(column).alias("dimension", "entry"))
    int_value = F.col("entry").try_cast("bigint").cast("decimal(38, 0)")
    sums = sorted(
        elements.groupBy("dimension")
        .agg(F.zeroifnull(F.sum(int_value)), F.count("*"), F.count(int_value))
        .collect()
    )
    if not sums or any(n != n_valid for _, _, n, n_valid in sums):
        return F.lit(None).cast("bigint")
    # With S = n * q + r, the form n * (x - q) - r overflows only if the result does.
    n = sums[0][2]
    quotients, remainders = (
        F.lit(np.array(part)) for part in zip(*(divmod(int(row[1]), n) for row in sums))
    )

    def compute_deviation(element: Column, index: Column) -> Column:
        centred = F.try_subtract(element.cast("bigint"), quotients[index])
        return F.try_subtract(F.try_multiply(centred, F.lit(n)), remainders[index])

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.transform(column, compute_deviation),
        zero,
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


class _CentredBlocks:
    """Valid vectors, materialized once as dense blocks of offsets from `origin` and centred on each read.

    The origin is one of the input vectors, so a constant dimension is exactly 0 regardless of its magnitude.
    """

    def __init__(self, vectors: DataFrame, origin: np.ndarray):
        def pack_blocks(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batches.iter_chunks(batch_iter, _BLOCK_ENTRIES):
                yield pa.record_batch(
                    {"block": [(to_matrix(chunk.columns[0]) - origin).tobytes()]}
                )

        blocks = materialize(vectors.mapInArrow(pack_blocks, "block binary"))
        self._blocks = blocks.rows.coalesce(
            compute_task_count(vectors.sparkSession, blocks.bytes, _BYTES_PER_TASK)
        )
        self.centre = np.zeros_like(origin)
        sums, counts = self.total(
            lambda block: np.stack(
                [block.sum(axis=0), np.full(len(origin), len(block))], 1
            )
        ).T
        self.count = int(counts[0])
        self.centre = sums / counts

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `block_fn` to each centred block and sum the small matrices it returns.

        Each partition computes a partial sum, and these are combined in a shuffle keyed by matrix row.
        """
        centre = self.centre

        def sum_partition(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = (
                block.as_buffer() for batch in batch_iter for block in batch["block"]
            )
            partial_sum = sum(
                block_fn(np.frombuffer(buffer).reshape(-1, len(centre)) - centre)
                for buffer in buffers
            )
            if np.ndim(partial_sum):
                yield pa.record_batch(
                    {"row": np.arange(len(partial_sum)), "sums": to_lists(partial_sum)}
                )

        by_row = self._blocks.mapInArrow(
            sum_partition, "row bigint, sums array<double>"
        ).groupBy("row")
        vector_sum = vector_to_array(
            Summarizer.sum(array_to_vector(F.col("sums")))
        ).alias("sums")
        return to_matrix(by_row.agg(vector_sum).toArrow().sort_by("row")["sums"])

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        return self.total(lambda block: block.T @ (block @ vectors)) / self.count

    def total_variance(self) -> float:
        return float(
            self.total(lambda block: (block * block).sum(axis=0)[:, None]).sum()
            / self.count
        )

    def covariance_after(self, transform: np.ndarray) -> np.ndarray:
        """Compute the empirical covariance matrix directly from the transformed vectors."""

        def compute_moments(block: np.ndarray) -> np.ndarray:
            projected = block @ transform
            return np.vstack([projected.sum(axis=0), projected.T @ projected])

        means, *second_moments = self.total(compute_moments) / self.count
        return np.array(second_moments) - np.outer(means, means)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on `count` vectors.

    `directions` holds the principal components as columns, in descending order of their population `variances`.
    The mean is `origin` + `centre`, stored in two parts so that a large offset does not lose precision. `residuals`
    measures the accuracy of each eigenpair, and `identity_error` is the maximum absolute difference between the
    covariance of the whitened vectors and the identity matrix.
    """

    count: int
    origin: np.ndarray
    centre: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        column: str = "embedding",
        components: int = COMPONENTS,
        dimension: int | None = None,
    ) -> Self:
        """Fit up to `components` principal components on all rows kept by `filter_valid_vectors`, including duplicates.

        Zero-variance components cannot be whitened and are dropped, so empty input or identical vectors yield none.
        Components with equal variance get an arbitrary orthonormal basis. Signs are chosen so that each component's
        largest-magnitude element is positive.
        """
        if components < 1:
            raise ValueError(f"At least one component is needed, not {components}")
        dimension = dimension or infer_dimension(rows, column)
        vectors = filter_valid_vectors(rows, column, dimension).select(
            F.col(column).cast("array<double>")
        )
        first_row = vectors.first()
        origin = np.array(first_row[0]) if first_row else np.zeros(dimension)
        blocks = _CentredBlocks(vectors, origin) if first_row else None
        if not blocks or not (total_var := blocks.total_variance()):
            empty_arrays = np.empty((dimension, 0)), np.empty(0), np.empty(0)
            return cls(
                blocks.count if blocks else 0,
                origin,
                np.zeros(dimension),
                *empty_arrays,
            )

        pairs = largest_eigenpairs(
            lambda block: blocks.covariance_times(block) / total_var,
            dimension,
            components,
        )
        has_variance = pairs.values > _RANK_TOLERANCE * pairs.values[0]
        variances = total_var * pairs.values[has_variance]
        residuals = total_var * pairs.residuals[has_variance]
        directions = pairs.vectors
        directions = (
            directions
            * np.sign(directions.max(axis=0) + directions.min(axis=0) + 1e-300)
        )[:, has_variance]
        error = np.abs(
            blocks.covariance_after(directions / np.sqrt(variances))
            - np.eye(len(variances))
        ).max()
        return cls(
            blocks.count,
            origin,
            blocks.centre,
            directions,
            variances,
            residuals,
            total_var,
            float(error),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(
        self,
        rows: DataFrame,
        column: str = "embedding",
        keep: Sequence[str] = ("vec_id",),
    ) -> DataFrame:
        """Return the `keep` columns and `whitened` vector for each row with a finite vector of the fitted dimension."""
        origin = self.origin
        centre = self.centre
        transform = self.directions / np.sqrt(self.variances)
        valid_rows = rows.filter(_is_valid_vector(F.col(column), len(origin)))
        return batches.map_last_column(
            valid_rows.select(*keep, F.concat(F.col(column).cast("array<double>"))),
            lambda vectors: [
                to_lists((to_matrix(vectors) - origin - centre) @ transform)
            ],
            "whitened array<double>",
            _BLOCK_ENTRIES,
        )
