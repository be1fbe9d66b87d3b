"""Auditing how far the sources of each language differ in their use of words, from each other and from the whole.

A group is one source within one language. Its smoothed distribution over the language's vocabulary is held in
whole parts per billion, so every figure is exact. All terms that a group lacks share one `baseline` probability,
and only the others are stored, as postings.

Distances are computed like a sparse matrix product by Gustavson's algorithm (1978): a group's terms are looked up
in a term-major index of its peers and scattered into one dense accumulator. Pairs of postings never become rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm import batches, parcels
from tastemill.operators.joins import Sized, lookup_join, materialize
from tastemill.operators.ordering import top_per_group
from tastemill.session import shuffle_partitions
from tastemill.sources.storage import checkpoint

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 10**9
TOP_TERMS = 50

_GROUP_COLUMNS = ["lang", "source"]
_CHUNK_BYTES = 4 * batches.CHUNK_BYTES
_COUNTS = pa.schema(
    dict.fromkeys([*_GROUP_COLUMNS, "term"], pa.string())
    | dict.fromkeys(["count", "documents"], pa.int64())
)
_TEXT_BYTES_PER_PARTITION = 2**24
_MAX_BUFFERED_ENTRIES = 2**18
_GROUPS_PER_BLOCK = 256
_MIN_POSTINGS_PER_TILE = 4096


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """The occurrences of each term in each group of a chunk, and the number of its documents there."""
    units, bounds = batches.utf8_bytes(
        pc.ascii_lower(batches.pad_with_spaces(chunk["text"]))
    )
    in_term = (units >= 0x80) | ((units >= ord("a")) & (units <= ord("z")))
    starts, ends = (
        np.flatnonzero(np.diff(in_term, prepend=False, append=False)).reshape(-1, 2).T
    )
    buffers = [
        None,
        pa.py_buffer(batches.lengths_to_offsets(ends - starts)),
        pa.py_buffer(units[in_term]),
    ]
    terms = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    width = max(len(terms.dictionary), 1)

    langs, sources = (
        chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_COLUMNS
    )
    _, first_rows, groups = np.unique(
        langs * len(chunk) + sources, return_index=True, return_inverse=True
    )
    rows = np.repeat(np.arange(len(chunk)), np.diff(np.searchsorted(starts, bounds)))
    occurrences = np.sort(
        (groups[rows] * width + terms.indices.to_numpy()) * len(chunk) + rows
    )
    firsts = batches.run_starts(occurrences // len(chunk))
    group, term = np.divmod(occurrences[firsts] // len(chunk), width)
    borders = np.append(firsts, len(occurrences))
    return (
        chunk.select(_GROUP_COLUMNS)
        .take(first_rows[group])
        .append_column("term", terms.dictionary.take(term).cast(pa.string()))
        .append_column("count", pa.array(np.diff(borders)))
        .append_column(
            "documents",
            pa.array(
                np.diff(np.searchsorted(batches.run_starts(occurrences), borders))
            ),
        )
    )


def _select_group_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in (*_GROUP_COLUMNS, "text")
        )
    )


def _sum_counts(entries: pa.Table, keys: list[str]) -> pa.Table:
    sums = entries.group_by(keys, use_threads=False).aggregate(
        [("count", "sum"), ("documents", "sum")]
    )
    return sums.select([*keys, "count_sum", "documents_sum"]).rename_columns(
        [*keys, "count", "documents"]
    )


def _filter_frequent_terms(part: pa.Table, min_documents: int) -> pa.Table:
    counts = pa.Table.from_batches(
        [parcels.unpack_entries(batch, _COUNTS) for batch in part.to_batches()]
    )
    frequent = _sum_counts(counts, ["lang", "term"]).filter(
        pc.field("documents") >= min_documents
    )
    totals = frequent.drop_columns("documents")
    totals = totals.rename_columns({"count": "in_lang"}).append_column(
        "number", pa.array(np.arange(len(totals)))
    )
    kept = counts.join(
        totals, ["lang", "term"], join_type="inner", use_threads=False
    ).sort_by("number")
    is_first = np.diff(kept["number"].to_numpy(), prepend=-1) > 0
    return kept.select(
        [*_GROUP_COLUMNS, "term", "count", "documents", "in_lang"]
    ).append_column("is_first", pa.array(is_first))


def term_counts(docs: DataFrame, min_documents: int = 1) -> DataFrame:
    """Per `lang`, `source` and `term` in `min_documents` of the language: its `count`, `documents` and count `in_lang`.

    A term is a run of ASCII letters and characters beyond ASCII, with only A to Z lower-cased. One of its rows
    `is_first`. Counts travel as parcels, by group and term and then by term, and only those of kept terms become rows.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_PARTITION),
    )
    keys = [*_GROUP_COLUMNS, "term"]
    schema = parcels.packed_schema(_COUNTS)

    def counted(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.iter_chunks(stream, _CHUNK_BYTES):
            yield parcels.pack_by_partition(_count_chunk_terms(chunk), keys, n_parts)

    def merged(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_distinct = _COUNTS.empty_table(), 0
        for batch in stream:
            held = pa.concat_tables(
                [held, pa.table(parcels.unpack_entries(batch, _COUNTS))]
            )
            if len(held) > 2 * n_distinct + _MAX_BUFFERED_ENTRIES:
                n_distinct = len(held := _sum_counts(held, keys))
        for entries in (
            (held if len(held) == n_distinct else _sum_counts(held, keys))
            .combine_chunks()
            .to_batches()
        ):
            yield parcels.pack_by_partition(entries, ["lang", "term"], n_parts)

    by_term = (
        _select_group_and_text(docs)
        .mapInArrow(counted, schema)
        .groupBy("part")
        .applyInArrow(merged, schema)
        .groupBy("part")
    )
    kept = "lang string, source string, term string, count long, documents long, in_lang long, is_first boolean"
    return by_term.applyInArrow(
        lambda part: _filter_frequent_terms(part, min_documents), kept
    )


class _PostingsBlock:
    """Some groups of one language with their postings for one shard of its terms, in group-major order."""

    def __init__(self, rows: pa.Table):
        groups = rows.filter(pc.is_null(rows["term"]))
        postings = rows.filter(pc.is_valid(rows["term"]))
        self.sources = groups["source"].combine_chunks()
        self.baselines = groups["p"].to_numpy()
        owners = pc.index_in(postings["source"], self.sources).to_numpy()
        order = np.lexsort((postings["p"].to_numpy(), owners))
        self.owners = owners[order]
        self.terms = postings["term"].take(order)
        self.p = postings["p"].to_numpy()[order]
        self.rows = [
            slice(*ends)
            for ends in pairwise(
                np.searchsorted(self.owners, np.arange(len(groups) + 1))
            )
        ]

    def against_baselines(self, others: np.ndarray) -> np.ndarray:
        """What each group's postings add to the gap between its baseline and each other one, if no term is shared."""
        added = np.empty((len(self.rows), len(others)), np.int64)
        for group, row in enumerate(self.rows):
            p = self.p[row]
            sums = batches.lengths_to_offsets(self.p[row])
            below = np.searchsorted(p, others)
            gaps = sums[-1] - 2 * sums[below] + (2 * below - len(p)) * others
            added[group] = gaps - len(p) * np.abs(self.baselines[group] - others)
        return added


def _shared_mass(groups: _PostingsBlock, peers: _PostingsBlock) -> np.ndarray:
    """For each group and peer, the probability that their shared terms have in common above both baselines."""
    vocabulary = peers.terms.unique()
    peer_terms = pc.index_in(peers.terms, vocabulary).to_numpy()
    by_term = np.argsort(peer_terms, kind="stable")
    lengths = np.bincount(peer_terms, minlength=len(vocabulary) + 1)
    starts = batches.lengths_to_offsets(lengths)
    holders = peers.owners[by_term]
    held = peers.p[by_term]
    own_terms = (
        pc.index_in(groups.terms, vocabulary).fill_null(len(vocabulary)).to_numpy()
    )

    shared = np.zeros((len(groups.rows), len(peers.rows)), np.int64)
    for accumulator, row, baseline in zip(shared, groups.rows, groups.baselines):
        terms = own_terms[row]
        entries = batches.concat_ranges(starts[terms], lengths[terms])
        peer = holders[entries]
        common = np.minimum(np.repeat(groups.p[row], lengths[terms]), held[entries])
        np.add.at(
            accumulator,
            peer,
            np.maximum(common - np.maximum(baseline, peers.baselines)[peer], 0),
        )
    return shared


def _tile_distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """One shard's part of the distance between each group of one block and each of another. A pair comes once.

    The first shard counts every term as absent on both sides. Each shard then corrects that for its own postings.
    """
    lang, n_terms, shard, low, high = key
    groups = _PostingsBlock(rows.filter(pc.field("block") == low))
    peers = (
        groups
        if low == high
        else _PostingsBlock(rows.filter(pc.field("block") == high))
    )
    parts = (
        groups.against_baselines(peers.baselines)
        + peers.against_baselines(groups.baselines).T
    )
    parts -= 2 * _shared_mass(groups, peers)
    if shard.as_py() == 0:
        parts += n_terms.as_py() * np.abs(groups.baselines[:, None] - peers.baselines)
    group, peer = (
        np.triu_indices(len(parts), 1)
        if peers is groups
        else np.indices(parts.shape).reshape(2, -1)
    )
    names = {"source": groups.sources.take(group), "peer": peers.sources.take(peer)}
    return pa.table(
        {"lang": pa.repeat(lang, len(group)), **names, "distance": parts[group, peer]}
    )


@dataclass(frozen=True)
class SourceAudit:
    """The distributions of all groups.

    `groups` has each `lang` and `source` with its `baseline`, its `n_postings` and its language's `n_terms`.
    `postings` has the probability `p` of each `term` that a group holds, and its probability `q` in the language.
    """

    groups: Sized
    postings: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        smoothing: int = SMOOTHING,
    ) -> Self:
        """Count the terms of every whole `text`. A language keeps those found in `min_documents` of its documents.

        With V kept terms and N occurrences of these, a term's probability is
        1 + floor(SCALE * (count + smoothing) / (N + smoothing * V)). A null `text`, `lang` or `source` is read as
        empty, and a group without any kept term still takes part. Every row is a document, also a repeated one.
        Other columns are ignored, and an empty table gives empty results.
        """
        if smoothing < 1:
            raise ValueError(f"The smoothing must be at least 1, not {smoothing}")

        def probability(count: Column, total: str) -> Column:
            whole = F.greatest(F.col(total) + smoothing * F.col("n_terms"), F.lit(1))
            return 1 + F.call_function(
                "div", (count + smoothing).cast("decimal(20, 0)") * SCALE, whole
            )

        kept = checkpoint(term_counts(docs, min_documents).drop("documents"))
        sizes = checkpoint(
            kept.select(*_GROUP_COLUMNS, "count", "is_first")
            .unionByName(
                _select_group_and_text(docs).select(_GROUP_COLUMNS),
                allowMissingColumns=True,
            )
            .groupBy(_GROUP_COLUMNS)
            .agg(
                F.count("count").alias("n_postings"),
                F.sum("count").alias("total"),
                F.count_if("is_first").alias("n"),
            )
        )
        langs = sizes.groupBy("lang").agg(
            F.sum("n").alias("n_terms"), F.sum("total").alias("lang_total")
        )
        sizes = lookup_join(sizes.drop("n"), langs, ["lang"]).fillna(0)
        groups = materialize(
            sizes.withColumn("baseline", probability(F.lit(0), "total"))
        )
        p = probability(F.col("count"), "total")
        q = probability(F.col("in_lang"), "lang_total")
        return cls(
            groups,
            lookup_join(kept, groups, _GROUP_COLUMNS).select(
                *_GROUP_COLUMNS, "term", p.alias("p"), q.alias("q")
            ),
        )

    def _grid(self, groups_per_block: int) -> Sized:
        """Into how many `blocks` each language's groups are dealt, and into how many `shards` its terms.

        A tile holds more postings than it emits distances, so partial results never outweigh the input.
        """
        blocks = F.ceil(F.count("*") / groups_per_block)
        per_tile = F.greatest(
            2 * F.pow(F.count("*") / blocks, 2), F.lit(_MIN_POSTINGS_PER_TILE)
        )
        shards = F.floor(F.sum("n_postings") / blocks / per_tile) + 1
        by_lang = self.groups.rows.groupBy("lang", "n_terms")
        return materialize(by_lang.agg(blocks.alias("blocks"), shards.alias("shards")))

    def distances(self, groups_per_block: int = _GROUPS_PER_BLOCK) -> DataFrame:
        """For each `lang`, `source` and other source `peer`: the `distance`, the sum of |p - p'| over all kept terms.

        `rank` counts from a source's most distant peer; ties go to the smaller name. A task sees two blocks of about
        `groups_per_block` groups and one shard of the terms, so neither a large source nor a common term is a burden.
        """
        grid = self._grid(groups_per_block)
        postings = lookup_join(self.postings.drop("q"), grid, ["lang"])
        baselines = lookup_join(
            self.groups.rows.select(*_GROUP_COLUMNS, F.col("baseline").alias("p")),
            grid,
            ["lang"],
        )
        rows = postings.withColumn(
            "shard", F.pmod(F.xxhash64("term"), F.col("shards"))
        ).unionByName(
            baselines.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
            ),
            allowMissingColumns=True,
        )
        tiles = (
            rows.withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .drop("blocks", "shards", "other")
            .groupBy("lang", "n_terms", "shard", "low", "high")
        )
        parts = tiles.applyInArrow(
            _tile_distances, "lang string, source string, peer string, distance long"
        )
        swapped = F.struct(F.col("peer").alias("source"), F.col("source").alias("peer"))
        both_ways = F.array(F.struct("source", "peer"), swapped)
        pairs = parts.select("lang", F.inline(both_ways), "distance").groupBy(
            *_GROUP_COLUMNS, "peer"
        )
        farthest_first = Window.partitionBy(_GROUP_COLUMNS).orderBy(
            F.desc("distance"), "peer"
        )
        return pairs.agg(F.sum("distance").alias("distance")).withColumn(
            "rank", F.row_number().over(farthest_first)
        )

    def overused_terms(self, top: int = TOP_TERMS) -> DataFrame:
        """For each `lang` and `source`, the `top` of its terms by the `excess` of p over q. Ties go to the smaller."""
        overused = self.postings.select(
            *_GROUP_COLUMNS, "term", (F.col("p") - F.col("q")).alias("excess")
        ).filter("excess > 0")
        return top_per_group(overused, _GROUP_COLUMNS, [F.desc("excess"), "term"], top)
