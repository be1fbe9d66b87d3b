"""Find similar pairs between two blocks of segmented shingle sets by summing a partial overlap matrix per fragment."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.kernels.sparse import SparseRows
from tastemill.llm.shingles import FRAGMENT_SHIFT

LINK_SCHEMA = "left bigint, right bigint, overlap bigint, jaccard double"


class _ShingleSetBlock:
    """A block of sets with `id`, `size`, `shared` and `segments`. `uncounted` tracks each set's remaining shingle count."""

    def __init__(self, sets: pa.Table):
        self.ids, self.sizes, self.uncounted = (
            sets[name].to_numpy().copy() for name in ("id", "size", "shared")
        )
        segments_by_set = sets["segments"].combine_chunks()
        self._segments = segments_by_set.flatten()
        self._owners = segments_by_set.value_parent_indices().to_numpy()
        self.fragments = pc.list_element(self._segments, 0).to_numpy() >> FRAGMENT_SHIFT

    def take(self, fragment: int, set_mask: np.ndarray) -> SparseRows:
        """Return a fragment's segments for the sets in `set_mask` as sparse binary rows, and decrement `uncounted`."""
        segment_mask = (self.fragments == fragment) & set_mask[self._owners]
        segments = self._segments.filter(segment_mask)
        lengths = np.zeros(len(self.ids), np.int64)
        lengths[self._owners[segment_mask]] = segments.value_lengths()
        self.uncounted -= lengths
        return SparseRows(
            lengths, segments.flatten().to_numpy(), np.ones(lengths.sum(), np.float32)
        )


def find_similar_pairs(
    query_sets: pa.Table, target_sets: pa.Table, threshold_pct: int
) -> pa.Table:
    """Return the pairs with a Jaccard similarity of at least `threshold_pct` percent.

    A target set that is also a query (`asks`) is compared only with queries that have smaller ids. Fragments are
    processed rarest first. A pair is pruned once its overlap upper bound cannot meet the threshold, and a set is
    skipped once it has no candidate pairs left.
    """
    queries = _ShingleSetBlock(query_sets)
    targets = _ShingleSetBlock(target_sets)
    size_sums = queries.sizes[:, None] + targets.sizes
    overlaps = np.zeros_like(size_sums)
    is_candidate = (queries.ids[:, None] < targets.ids) | ~target_sets[
        "asks"
    ].to_numpy()
    for fragment in np.union1d(queries.fragments, targets.fragments):
        segments = queries.take(fragment, is_candidate.any(axis=1)), targets.take(
            fragment, is_candidate.any(axis=0)
        )
        overlaps += SparseRows.dots(*segments).astype(np.int64)
        upper_bound = overlaps + np.minimum(
            queries.uncounted[:, None], targets.uncounted
        )
        is_candidate &= (100 + threshold_pct) * upper_bound >= threshold_pct * size_sums
    rows, columns = np.nonzero(is_candidate)
    (left, right), overlap = (
        np.sort([queries.ids[rows], targets.ids[columns]], axis=0),
        overlaps[is_candidate],
    )
    jaccard = overlap / (size_sums[is_candidate] - overlap)
    return pa.table(
        {"left": left, "right": right, "overlap": overlap, "jaccard": jaccard}
    )
