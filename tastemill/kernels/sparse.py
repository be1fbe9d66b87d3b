"""Blocks of sparse vectors backed by NumPy arrays."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Dense multiplication is faster for columns shared by at least 1 in 250 row pairs.
_DENSE_SPARSITY_THRESHOLD = 250

_COLUMN_BITS = 44
_ROW_BATCH_SIZE = 32


def blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into non-empty slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` found in `sorted_keys`, and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    found = positions < len(sorted_keys)
    found[found] = sorted_keys[positions[found]] == keys[found]
    return found, positions[found]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), len(combined[0]))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_by_row(
    rows: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group `values` into `n_rows` lists by the row indices in `rows`, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorts keys with indices packed into spare bits if they fit (several times faster)."""
    index_bits = len(keys).bit_length()
    if (
        not len(keys)
        or keys.min() < 0
        or int(keys.max()).bit_length() + index_bits > 63
    ):
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


class _ColumnIndex(NamedTuple):
    """Column-major index: `entries` sorted by column, and the distinct `columns` with their offsets and counts."""

    entries: np.ndarray
    columns: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class SparseRows:
    """Sparse matrix with `values[i]` at (`rows[i]`, `columns[i]`). Entries are grouped by row."""

    def __init__(self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.starts = np.cumsum(lengths) - lengths
        self.rows = np.repeat(np.arange(len(lengths)), lengths)

    @classmethod
    def from_arrow(
        cls, batch: pa.RecordBatch, columns: str = "columns", values: str = "values"
    ) -> Self:
        """Build sparse rows from the batch's list columns named by `columns` and `values`."""
        lengths = batch[columns].value_lengths().to_numpy().astype(np.int64)
        return cls(
            lengths,
            batch[columns].flatten().to_numpy(),
            batch[values].flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def squares(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return np.bincount(self.rows, self.values * self.values, len(self)).astype(
            np.float64
        )

    @cached_property
    def _by_column(self) -> _ColumnIndex:
        order = _stable_argsort(self.columns)
        sorted_columns = self.columns[order]
        starts = np.flatnonzero(np.diff(sorted_columns, prepend=sorted_columns[:1] - 1))
        return _ColumnIndex(
            order, sorted_columns[starts], starts, np.diff(starts, append=len(order))
        )

    @property
    def used_columns(self) -> np.ndarray:
        """The columns with at least one entry, in ascending order."""
        return self._by_column.columns

    def _entries_of(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices and per-column entry counts for `used_columns[positions]`."""
        index = self._by_column
        return (
            index.entries[
                concat_ranges(index.starts[positions], index.counts[positions])
            ],
            index.counts[positions],
        )

    def over(self, columns: np.ndarray) -> Self:
        """Select `columns`, which must be sorted ascending, and reindex them from 0."""
        found, positions = find(columns, self.columns)
        return type(self)(
            np.bincount(self.rows[found], minlength=len(self)),
            positions,
            self.values[found],
        )

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        found, positions = find(self.used_columns, columns)
        entries, counts = self._entries_of(positions)
        matrix = np.zeros((len(self), len(columns)), self.values.dtype)
        matrix[self.rows[entries], np.repeat(np.flatnonzero(found), counts)] = (
            self.values[entries]
        )
        return matrix

    def dots(self, other: Self) -> np.ndarray:
        """Compute all pairwise dot products, using BLAS for frequent columns and sparse accumulation for rare ones."""
        shared_columns, left_idx, right_idx = np.intersect1d(
            self.used_columns, other.used_columns, True, True
        )
        pair_counts = (
            self._by_column.counts[left_idx] * other._by_column.counts[right_idx]
        )
        is_dense = pair_counts * _DENSE_SPARSITY_THRESHOLD >= len(self) * len(other)
        products = (
            self.dense(shared_columns[is_dense])
            @ other.dense(shared_columns[is_dense]).T
        )
        left, counts = self._entries_of(left_idx[~is_dense])
        right, repeats = other._entries_of(np.repeat(right_idx[~is_dense], counts))
        flat_idx = np.repeat(self.rows[left] * len(other), repeats) + other.rows[right]
        np.add.at(
            products.reshape(-1),
            flat_idx,
            np.repeat(self.values[left], repeats) * other.values[right],
        )
        return products

    def paired_dots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute dot products of row pairs. `left` must be ascending; its rows are densified in small batches."""
        width = len(self.used_columns)
        dots = np.zeros(len(left))
        col_idx = np.searchsorted(self.used_columns, self.columns)
        buffer = np.zeros(_ROW_BATCH_SIZE * width)
        for start in range(0, len(self), _ROW_BATCH_SIZE):
            batch, pairs = (
                slice(*np.searchsorted(rows, [start, start + _ROW_BATCH_SIZE]))
                for rows in (self.rows, left)
            )
            flat_idx = (self.rows[batch] - start) * width + col_idx[batch]
            lengths = self.lengths[right[pairs]]
            buffer[flat_idx] = self.values[batch]
            entries = concat_ranges(self.starts[right[pairs]], lengths)
            terms = (
                buffer[
                    np.repeat((left[pairs] - start) * width, lengths) + col_idx[entries]
                ]
                * self.values[entries]
            )
            dots[pairs][lengths > 0] = np.add.reduceat(
                terms, (np.cumsum(lengths) - lengths)[lengths > 0]
            )
            buffer[flat_idx] = 0
        return dots

    def last(self, counts: np.ndarray) -> Self:
        """Return the last `counts[i]` entries of each row `i`."""
        entries = concat_ranges(self.starts + self.lengths - counts, counts)
        return type(self)(counts, self.columns[entries], self.values[entries])

    def minus(self, columns: np.ndarray, amounts: np.ndarray) -> Self:
        """Subtract per-column `amounts` from the stored entries only. `columns` must be sorted ascending."""
        found, positions = find(columns, self.columns)
        values = self.values.copy()
        values[found] -= amounts[positions]
        return type(self)(self.lengths, self.columns, values)

    def transposed(self, columns: np.ndarray) -> Self:
        """Return the given columns transposed into rows."""
        found, positions = find(self.used_columns, columns)
        entries, counts = self._entries_of(positions)
        lengths = np.zeros(len(columns), np.int64)
        lengths[found] = counts
        return type(self)(lengths, self.rows[entries], self.values[entries])

    @cached_property
    def _by_cell(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.rows << _COLUMN_BITS | self.columns
        order = np.argsort(keys, kind="stable")
        return keys[order], self.values[order]

    def compare(
        self, rows: np.ndarray, other: Self, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dot products and squared distances of the given row pairs.

        Unlike BLAS, this sums in entry order, so results do not depend on batching and identical vectors
        have a distance of exactly 0.
        """
        entries = concat_ranges(other.starts[other_rows], other.lengths[other_rows])
        pair_idx = np.repeat(np.arange(len(other_rows)), other.lengths[other_rows])
        keys, values = self._by_cell
        found, positions = find(
            keys, rows[pair_idx] << _COLUMN_BITS | other.columns[entries]
        )
        a = values[positions]
        b = other.values[entries[found]]
        dots, squared_diffs, a_shared, b_shared = (
            np.bincount(pair_idx[found], terms, len(other_rows))
            for terms in (a * b, (a - b) ** 2, a * a, b * b)
        )
        unshared = (self.squares[rows] - a_shared) + (
            other.squares[other_rows] - b_shared
        )
        return dots, squared_diffs + np.maximum(unshared, 0)
