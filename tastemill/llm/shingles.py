"""Word shingling and global ranking of shingles by ascending document frequency.

Most shingles occur in a single document and cannot contribute to any overlap. Shingles are counted in hash
partitions, and only the shared ones are shuffled back to their documents.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.llm import batches
from tastemill.session import shuffle_partitions

# A shingle's rank is a packed integer: log2 of its document frequency, followed by 57 bits of its hash.
_HASH_BITS = 57
# A fragment is a range of ranks. Each frequency bucket is split into four fragments.
FRAGMENT_SHIFT = _HASH_BITS - 2
PARITY_WORDS = 4

_SHINGLES_PER_SLICE = 1_000_000
_SAMPLE_EVERY = 64
_MAX_HOT_SHINGLES = 100_000
_PACKED_SCHEMA = "part int, count int, owners binary, values binary"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles. A shorter text is one shingle."""
    data, offsets = batches.utf8_bytes(pc.ascii_lower(batches.pad_with_spaces(texts)))
    starts, _, word_hashes = batches.hash_words(
        data, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    factors = batches.position_factors(width)
    shingles = batches.mix64(
        sum(
            np.roll(word_hashes, -shift) * factor
            for shift, factor in enumerate(factors)
        )
    )

    def build_set(start: int, end: int) -> np.ndarray:
        if 0 < end - start < width:
            return batches.mix64(
                (word_hashes[start:end] * factors[: end - start]).sum(keepdims=True)
            )
        sorted_hashes = np.sort(shingles[start : max(start, end - width + 1)])
        return sorted_hashes[batches.run_starts(sorted_hashes)]

    return [
        build_set(start, end).view(np.int64)
        for start, end in pairwise(np.searchsorted(starts, offsets).tolist())
    ]


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Summarise each document's shingle set: `n_shingles`, a `digest` and, for 1 in 64, the full set as `sample`."""

    def summarise_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(partition):
            sets = shingle_sets(chunk["text"], width)
            is_sampled = batches.mix64(chunk["doc_id"].to_numpy()) % _SAMPLE_EVERY == 0
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "digest": [hashlib.sha256(hashes).digest()[:16] for hashes in sets],
                    "sample": pa.array(
                        [
                            hashes if keep else None
                            for hashes, keep in zip(sets, is_sampled)
                        ],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    return docs.mapInArrow(
        summarise_partition,
        "doc_id bigint, n_shingles bigint, digest binary, sample array<bigint>",
    )


def _pack(
    partition_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack (document id, value) pairs into one row per target partition, using just over eight bytes per pair."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids, doc_ids, values = partition_ids[order], doc_ids[order], values[order]
    starts = batches.run_starts(partition_ids)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    runs = [
        slice(*bounds) for bounds in pairwise([*starts.tolist(), len(partition_ids)])
    ]
    return pa.record_batch(
        {
            "part": partition_ids[starts].astype(np.int32),
            "count": np.diff(starts, append=len(partition_ids)).astype(np.int32),
            "owners": pa.array(
                [pa.compress(deltas[run], "zstd", asbytes=True) for run in runs],
                pa.binary(),
            ),
            "values": pa.array([values[run].tobytes() for run in runs], pa.binary()),
        }
    )


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    counts, doc_ids, values = (
        packed[name].to_pylist() for name in ("count", "owners", "values")
    )
    deltas = (
        pa.decompress(compressed, 8 * count, "zstd")
        for compressed, count in zip(doc_ids, counts, strict=True)
    )
    doc_ids = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(np.frombuffer(buffer, np.int64).cumsum() for buffer in deltas),
        ]
    )
    return doc_ids, np.frombuffer(b"".join(values), np.int64)


@dataclass(frozen=True)
class _ShingleRanker:
    """Stages of shingle ranking. `hot` shingles are salted across all partitions and ranked by `hot_counts`."""

    width: int
    percent: int
    slices: int
    hot: pa.Array
    hot_counts: np.ndarray

    def _home(self, doc_ids: np.ndarray) -> np.ndarray:
        return (batches.mix64(doc_ids) >> 8) % self.slices

    def deal_shingles(
        self, partition: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(partition, 4 * batches.CHUNK_BYTES):
            sets = [
                s
                for subchunk in batches.iter_chunks([chunk])
                for s in shingle_sets(subchunk["text"], self.width)
            ]
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), [len(s) for s in sets])
            hashes = np.concatenate(sets)
            partition_ids = hashes % self.slices
            is_hot = pc.is_in(hashes, self.hot).to_numpy(zero_copy_only=False)
            partition_ids[is_hot] = self._home(doc_ids[is_hot])
            yield _pack(partition_ids, doc_ids, hashes)

    def deal_sizes(
        self, partition: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in partition:
            doc_ids = batch["doc_id"].to_numpy()
            yield _pack(self._home(doc_ids), doc_ids, batch["n_shingles"].to_numpy())

    def rank_slice(self, packed: pa.Table) -> pa.Table:
        doc_ids, hashes = _unpack(packed)
        sorted_hashes = np.sort(hashes)
        starts = batches.run_starts(sorted_hashes)
        counts = np.diff(starts, append=len(sorted_hashes))
        shared_hashes = pa.concat_arrays(
            [self.hot, pa.array(sorted_hashes[starts[counts > 1]])]
        )
        indices = pc.index_in(hashes, shared_hashes).fill_null(-1).to_numpy()
        doc_ids, hashes, indices = (
            array[indices >= 0] for array in (doc_ids, hashes, indices)
        )
        freq_buckets = np.log2(
            np.concatenate([self.hot_counts, counts[counts > 1]])
        ).astype(np.int64)[indices]
        return pa.table(
            _pack(
                self._home(doc_ids),
                doc_ids,
                freq_buckets << _HASH_BITS | hashes & (2**_HASH_BITS - 1),
            )
        )

    def gather(self, packed_ranks: pa.Table, packed_sizes: pa.Table) -> pa.Table:
        rank_doc_ids, ranks = _unpack(packed_ranks)
        order = np.argsort(rank_doc_ids, kind="stable")
        doc_ids, sizes = _unpack(packed_sizes)
        starts, ends = (
            np.searchsorted(rank_doc_ids[order], doc_ids, side)
            for side in ("left", "right")
        )
        is_candidate = (ends > starts) & (100 * (ends - starts) >= self.percent * sizes)
        rank_sets = [
            np.sort(ranks[order[start:end]])
            for start, end in zip(starts[is_candidate], ends[is_candidate], strict=True)
        ]
        segments = [
            np.split(s, batches.run_starts(s >> FRAGMENT_SHIFT)[1:]) for s in rank_sets
        ]
        n_buckets = 64 * PARITY_WORDS
        parities = [
            np.packbits(np.bincount(s % n_buckets, minlength=n_buckets) % 2).view(
                np.int64
            )
            for s in rank_sets
        ]
        return pa.table(
            {
                "id": doc_ids[is_candidate],
                "size": sizes[is_candidate],
                "shared": (ends - starts)[is_candidate],
                "parity": pa.array(parities, pa.list_(pa.int64())),
                "segments": pa.array(segments, pa.list_(pa.list_(pa.int64()))),
            }
        )


def segmented_sets(
    docs: DataFrame, summaries: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return ranked shingle sets for documents that share at least `min_percent` of their shingles with others.

    No other document can reach that similarity threshold. `summaries` must hold the materialized `describe_sets` output
    for exactly these documents. The result has `id`, the set `size`, the number of `shared` shingles, their ranks as
    one array per fragment in `segments`, and `parity`: a bitmap of 256 hash buckets, with a bit set for each bucket
    that holds an odd number of shared shingles.

    Hot shingles are detected by sampling and salted. Their frequency is therefore an estimate, which affects their
    rank but not the overlap counts.
    """
    sample_counts = (
        summaries.select(F.explode("sample").alias("hash"))
        .groupBy("hash")
        .count()
        .filter("count > 2")
    )
    hot_hashes, counts = (
        sample_counts.orderBy(F.desc("count"), "hash")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
        .columns
    )
    total_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    n_partitions = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(total_shingles / _SHINGLES_PER_SLICE),
    )
    ranker = _ShingleRanker(
        width,
        min_percent,
        n_partitions,
        hot_hashes.combine_chunks(),
        counts.to_numpy() * _SAMPLE_EVERY,
    )

    def group_by_partition(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_partitions, "part").groupBy("part")

    ranked = group_by_partition(
        docs.mapInArrow(ranker.deal_shingles, _PACKED_SCHEMA)
    ).applyInArrow(lambda packed: ranker.rank_slice(packed), _PACKED_SCHEMA)
    sizes = summaries.select("doc_id", "n_shingles").mapInArrow(
        ranker.deal_sizes, _PACKED_SCHEMA
    )
    schema = "id bigint, size bigint, shared bigint, parity array<bigint>, segments array<array<bigint>>"
    return (
        group_by_partition(ranked)
        .cogroup(group_by_partition(sizes))
        .applyInArrow(
            lambda packed_ranks, packed_sizes: ranker.gather(
                packed_ranks, packed_sizes
            ),
            schema,
        )
    )
