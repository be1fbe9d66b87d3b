"""Fuzzy-match each query in a block to its closest title using `difflib`'s Ratcliff/Obershelp ratio.

The ratio is expensive to compute, so nearly all titles are first pruned with two vectorised upper bounds:
the number of shared characters and the length of the longest common subsequence (LCS).
"""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.kernels.sparse import SparseRows, blocks, find

MATCH_SCHEMA = "query string, ratio double, title string, id bigint"

_QUERY_BLOCK = 256
_TITLE_BLOCK = 4096
_PAIR_BLOCK = 16384
_SCANNED_PAIR_BLOCK = 131_072
_WORD_BITS = 64
_CODE_POINT_BITS = 21


def similarity_ratio(title: str, query: str) -> float:
    """Return 2 * matched characters / combined length. The result can depend on argument order."""
    return SequenceMatcher(None, title, query, autojunk=False).ratio()


class _EncodedTexts:
    """Texts encoded as code points and as sparse vectors whose dot product counts shared characters."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.codes = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lengths = np.array([len(text) for text in texts], np.int64)
        keys = np.sort(
            np.repeat(np.arange(len(texts)), lengths) << _CODE_POINT_BITS | self.codes
        )
        occurrence = np.arange(len(keys)) - np.searchsorted(keys, keys)
        columns = occurrence << _CODE_POINT_BITS | keys % 2**_CODE_POINT_BITS
        self.bag = SparseRows(lengths, columns, np.ones(len(keys), np.float32))


def _lcs_upper_bound(
    queries: _EncodedTexts,
    query_rows: np.ndarray,
    titles: _EncodedTexts,
    title_rows: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the LCS length of each pair (bit-parallel; Crochemore et al., 2001).

    Pairs must be sorted by ascending title length. Query characters beyond the first `_WORD_BITS` count as matched.
    """
    alphabet, title_chars = np.unique(titles.codes, return_inverse=True)
    in_alphabet, query_chars = find(alphabet, queries.codes)
    rows = queries.bag.rows[in_alphabet]
    positions = (np.flatnonzero(in_alphabet) - queries.bag.starts[rows]).astype(
        np.uint64
    )
    masks = np.zeros(len(queries.texts) * len(alphabet), np.uint64)
    np.bitwise_or.at(
        masks,
        rows * len(alphabet) + query_chars,
        (positions < _WORD_BITS) << positions % _WORD_BITS,
    )

    lengths = titles.bag.lengths[title_rows]
    starts = titles.bag.starts[title_rows]
    mask_offsets = query_rows * len(alphabet)
    unmatched = np.full(len(query_rows), np.iinfo(np.uint64).max)
    for position in range(lengths.max(initial=0)):
        active = slice(np.searchsorted(lengths, position, "right"), None)
        match_bits = (
            unmatched[active]
            & masks[mask_offsets[active] + title_chars[position:][starts[active]]]
        )
        unmatched[active] = (unmatched[active] + match_bits) | (
            unmatched[active] - match_bits
        )
    return np.bitwise_count(~unmatched) + np.maximum(
        queries.bag.lengths[query_rows] - _WORD_BITS, 0
    )


class _BestMatchSearch:
    """Tracks the best-matching title so far for each query in a block."""

    def __init__(self, batch: pa.RecordBatch):
        self._queries = _EncodedTexts(batch["query"].to_pylist())
        self._floors = batch["floor"].to_numpy().copy()
        self._best: dict[int, tuple[float, str, int]] = {}

    def offer(self, titles: _EncodedTexts, ids: np.ndarray) -> None:
        """Score titles that can still reach a query's minimum ratio. Titles must be sorted by ascending length."""
        mean_lengths = (titles.bag.lengths[:, None] + self._queries.bag.lengths) / 2
        bounds = titles.bag.dots(self._queries.bag) / mean_lengths
        candidates = np.flatnonzero(bounds >= self._floors)
        for start in range(0, len(candidates), _SCANNED_PAIR_BLOCK):
            pairs = np.divmod(
                candidates[start : start + _SCANNED_PAIR_BLOCK], len(self._floors)
            )
            self.score(titles, ids, *pairs, bounds[pairs])

    def score(
        self,
        titles: _EncodedTexts,
        ids: np.ndarray,
        title_rows: np.ndarray,
        query_rows: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Score pairs given upper `bounds` on their ratios. Pairs must be sorted by ascending title length."""
        mean_lengths = (
            titles.bag.lengths[title_rows] + self._queries.bag.lengths[query_rows]
        ) / 2
        bounds = np.minimum(
            bounds,
            _lcs_upper_bound(self._queries, query_rows, titles, title_rows)
            / mean_lengths,
        )
        candidates = np.flatnonzero(bounds >= self._floors[query_rows])
        for pair in candidates[np.argsort(-bounds[candidates])].tolist():
            query, row = query_rows[pair], title_rows[pair]
            if bounds[pair] < self._floors[query]:
                continue
            match = (
                similarity_ratio(titles.texts[row], self._queries.texts[query]),
                titles.texts[row],
                ids[row],
            )
            if match[0] >= self._floors[query]:
                self._best[query] = max(match, self._best.get(query, match))
                self._floors[query] = match[0]

    def to_arrow(self) -> pa.RecordBatch:
        schema = pa.schema(
            {
                "query": pa.string(),
                "ratio": pa.float64(),
                "title": pa.string(),
                "id": pa.int64(),
            }
        )
        rows = [
            (self._queries.texts[query], *match) for query, match in self._best.items()
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def best_matches(
    queries: pa.Table, titles: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Return the best `title` per `query` with a ratio of at least `floor`, breaking ties by greatest (title, id)."""
    searches = [
        _BestMatchSearch(batch)
        for batch in blocks(queries.combine_chunks().to_batches(), _QUERY_BLOCK)
    ]
    for batch in blocks(titles, _TITLE_BLOCK):
        texts = batch["title"].to_pylist()
        order = np.argsort([len(text) for text in texts])
        sorted_titles = _EncodedTexts([texts[row] for row in order])
        for search in searches:
            search.offer(sorted_titles, batch["id"].to_numpy()[order])
    return (search.to_arrow() for search in searches)


def _deduplicate_with_inverse(
    batch: pa.RecordBatch, column: str
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Deduplicate a batch on `column`, returning the unique rows and each input row's index into them."""
    _, first_rows, inverse = np.unique(
        batch[column].dictionary_encode().indices,
        return_index=True,
        return_inverse=True,
    )
    return batch.take(first_rows), inverse


def best_of_pairs(pairs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like `best_matches`, but for explicit (query, title) pairs. Yields the best match per query within each block."""
    for block in blocks(pairs, _PAIR_BLOCK):
        sorted_pairs = block.take(pc.sort_indices(pc.utf8_length(block["title"])))
        (queries, query_rows), (titles, title_rows) = _deduplicate_with_inverse(
            sorted_pairs, "query"
        ), _deduplicate_with_inverse(sorted_pairs, "title")
        search = _BestMatchSearch(queries)
        texts = _EncodedTexts(titles["title"].to_pylist())
        search.score(
            texts, titles["id"].to_numpy(), title_rows, query_rows, np.ones(len(block))
        )
        yield search.to_arrow()
