"""Locality-sensitive hashing (LSH): more similar vectors or texts tend to share longer key prefixes."""

import numpy as np
import pyarrow as pa

from tastemill.kernels.nearest import COSINE
from tastemill.kernels.sparse import SparseRows, concat_ranges, to_matrix

# Keys bucket the numeric features on a coarse grid before the tags, and on finer grids after them. A tag mismatch
# adds 2 to the squared distance, which falls between the two scales.
_COARSE_WIDTH = 6.0
_FINE_WIDTHS = (2.0, 1.0, 0.5)
_TYPICAL_NORM = 2.0
_TEXT_HASHES = 2

_CODE_POINT_BITS = 21
_NGRAM_SIZE = 3


def hash_integers(values: np.ndarray, salt: int) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer. Different salts give independent hashes."""
    hashes = values.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * 0xD6E8FEB86659FD93
    return hashes ^ (hashes >> 32)


def _sample_term_hashes(texts: SparseRows, salt: int) -> np.ndarray:
    """Sample one term hash per row in proportion to squared weight, so similar rows often select the same term."""
    term_hashes = hash_integers(texts.columns, salt)
    sampling_keys = -np.log((term_hashes + 1.0) / 2.0**64) / texts.values**2
    min_keys = np.full(len(texts), np.inf)
    sampled_hashes = np.zeros(len(texts), np.uint64)
    np.minimum.at(min_keys, texts.rows, sampling_keys)
    is_sampled = sampling_keys == min_keys[texts.rows]
    sampled_hashes[texts.rows[is_sampled]] = term_hashes[is_sampled]
    return sampled_hashes


def vector_keys(batch: pa.RecordBatch, metric: str, table_id: int) -> pa.Array:
    """Compute each vector's binary LSH key for one hash table, with components ordered from coarse to fine.

    Keys start with the table id. Numerics are hashed with randomly rotated and shifted grids (Datar et al., 2004),
    tags by value and text by weighted MinHash. Table n puts tag n late in the key to find neighbours that differ in it.
    """
    rng = np.random.default_rng(table_id)
    tags = to_matrix(batch["tags"])
    numerics = to_matrix(batch["numerics"])
    texts = SparseRows.from_arrow(batch, "terms", "weights")
    if metric == COSINE:
        norms = np.sqrt(
            texts.squares + (tags >= 0).sum(axis=1) + (numerics**2).sum(axis=1)
        )
        numerics = numerics * (_TYPICAL_NORM / np.where(norms > 0, norms, 1))[:, None]
    rotation = np.linalg.qr(rng.normal(size=2 * numerics.shape[1:])).Q
    rotated = (numerics[:, :, None] * rotation).sum(axis=1)
    shifted = rotated + _FINE_WIDTHS[0] * rng.random(len(rotation))
    is_deferred_tag = np.arange(tags.shape[1]) == table_id

    def quantize(points: np.ndarray, width: float) -> np.ndarray:
        return (np.floor(points / width) + 2**15).clip(0, 2**16 - 1)

    key_components = (
        np.full(len(batch), table_id),
        quantize(rotated + _COARSE_WIDTH / 2, _COARSE_WIDTH),
        hash_integers(tags[:, ~is_deferred_tag], table_id) >> 48,
        *(quantize(shifted, width) for width in _FINE_WIDTHS),
        hash_integers(tags[:, is_deferred_tag], table_id) >> 48,
        *(
            _sample_term_hashes(texts, _TEXT_HASHES * table_id + n) >> 48
            for n in range(_TEXT_HASHES)
        ),
        quantize(shifted % _FINE_WIDTHS[-1], _FINE_WIDTHS[-1] / 2**15),
    )
    keys = np.column_stack(key_components).astype(">u2").tobytes()
    fixed_width_keys = pa.Array.from_buffers(
        pa.binary(len(keys) // len(batch)), len(batch), [None, pa.py_buffer(keys)]
    )
    return fixed_width_keys.cast(pa.binary())


def band_keys(texts: list[str], n_bands: int, depth: int) -> np.ndarray:
    """For each text, band and n below `depth`, hash the band's first n + 1 trigram MinHash values.

    Two texts share that key with probability J^(n + 1), where J is their Jaccard similarity (Broder, 1997).
    """
    lengths = np.array([len(text) + _NGRAM_SIZE for text in texts])
    code_points = np.frombuffer(
        "".join(f"^^{text}$" for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    counts = lengths - _NGRAM_SIZE + 1
    starts = concat_ranges(np.cumsum(lengths) - lengths, counts)
    ngrams, inverse = np.unique(
        sum(
            code_points[starts + n] << n * _CODE_POINT_BITS for n in range(_NGRAM_SIZE)
        ),
        return_inverse=True,
    )
    minhashes = [
        np.minimum.reduceat(
            hash_integers(ngrams, n)[inverse], np.cumsum(counts) - counts
        )
        for n in range(n_bands * depth)
    ]
    return (
        hash_integers(np.transpose(minhashes), 0)
        .reshape(len(texts), n_bands, depth)
        .cumsum(axis=2)
        .view(np.int64)
    )
