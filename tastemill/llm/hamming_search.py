"""Exact k-nearest-neighbour search over binary codes by incremental multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments with one hash table each. A code that differs from a query by more than r bits in
every segment differs by at least m(r + 1) in total, so the radius r grows until a query's kth verified distance is
below that bound. Each table is partitioned into pages by the segment's leading bits, and the pages are bucketed
once. At each radius only the queries are shuffled, and only to the pages within that radius.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import batches
from tastemill.operators.blockwise import tile_rows
from tastemill.operators.joins import materialize
from tastemill.operators.ordering import top_per_group
from tastemill.session import rebind_to_session, compute_task_count
from tastemill.sources.storage import bucketed, checkpoint
from tastemill.sources.tables import literal_table

_FOUND = "id bigint, neighbour_id bigint, distance int"
# Tiles are sized for full vectors. Codes are much smaller, so a page can hold several tiles of rows.
_TILES_PER_PAGE = 4
_TILES_OF_QUERIES_PER_PAGE = 64
_CODES_PER_BUCKET = 2_000_000
_MOST_PAGE_BITS = 16
_QUERIES_PER_BLOCK = 32


def sign_code(vector: Column, bits: int) -> Column:
    """Binarise a vector into an array of 64-bit words, with one bit per dimension set where the value is positive.

    Null, NaN and missing values map to 0. Returns null for a null or empty vector.
    """

    def to_bit(value: Column, pos: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.when((value > 0) & ~F.isnan(value), 1).otherwise(0).cast("bigint"),
            pos,
        )

    def pack_word(offset: int) -> Column:
        bit_masks = F.transform(
            F.slice(vector, offset + 1, min(64, bits - offset)), to_bit
        )
        return F.aggregate(
            bit_masks, F.lit(0).cast("bigint"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    return F.when(
        F.size(vector) > 0,
        F.array(*(pack_word(offset) for offset in range(0, bits, 64))),
    )


@dataclass(frozen=True)
class _Segment:
    """`width` bits of a word, starting at `shift`. The lowest `slot_bits` index the slot, the rest the page."""

    word: int
    shift: int
    width: int
    slot_bits: int

    def page(self, code: Column) -> Column:
        n_pages = 2 ** (self.width - self.slot_bits)
        return F.shiftrightunsigned(
            code[self.word], self.shift + self.slot_bits
        ).bitwiseAND(n_pages - 1)

    def values(self, codes: np.ndarray) -> np.ndarray:
        return (codes[:, self.word] >> self.shift) & (2**self.width - 1)

    def slots(self, codes: np.ndarray) -> np.ndarray:
        return (self.values(codes) & (2**self.slot_bits - 1)).astype(np.intp)


def _segments(bits: int, n_codes: int, codes_per_page: int) -> list[_Segment]:
    """Split the code bits into segments of about log2(n_codes) bits, so that each slot holds about one code."""
    target_width = min(max(math.log2(max(n_codes, 1)), 8), 32)
    page_bits = min(
        max(math.ceil(math.log2(max(n_codes, 1) / codes_per_page)), 2), _MOST_PAGE_BITS
    )
    segments = []
    for word, offset in enumerate(range(0, bits, 64)):
        word_bits = min(64, bits - offset)
        n_segments = max(round(word_bits / target_width), math.ceil(word_bits / 32))
        for low, high in pairwise(
            word_bits * n // n_segments for n in range(n_segments + 1)
        ):
            segments.append(
                _Segment(
                    word,
                    low,
                    high - low,
                    min(max(high - low - page_bits, 0), 32 - _MOST_PAGE_BITS),
                )
            )
    return segments


def _cells(segments: Sequence[_Segment]) -> Column:
    """Return a code's cell in each hash table: the table index and page number packed into one integer."""
    return F.array(
        *(
            (segment.page(F.col("code")) + (n << _MOST_PAGE_BITS)).cast("int")
            for n, segment in enumerate(segments)
        )
    )


def _to_code_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["code"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(rows), -1)
    )


def _probe_page(
    segments: Sequence[_Segment],
    radius: int,
    k: int,
    queries: pa.Table,
    page: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Probe the slots at exactly `radius` from each query, verify the candidates and yield the top k per query."""
    items = pa.Table.from_batches(page)
    table_idx = queries["cell"][0].as_py() >> _MOST_PAGE_BITS
    segment = segments[table_idx]
    slots = segment.slots(_to_code_matrix(items))
    items = items.take(np.argsort(slots))
    codes = _to_code_matrix(items)
    ids = items["id"].to_numpy()
    offsets = batches.lengths_to_offsets(
        np.bincount(slots, minlength=2**segment.slot_bits)
    )
    for page_distance in np.unique(queries["spent"]):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**segment.slot_bits)) == radius - page_distance
        )
        query_group = queries.filter(queries["spent"].to_numpy() == page_distance)
        for start in range(0, len(query_group), _QUERIES_PER_BLOCK):
            block = query_group.slice(start, _QUERIES_PER_BLOCK)
            probes = (
                segment.slots(_to_code_matrix(block))[:, None] ^ flip_masks
            ).ravel()
            sizes = offsets[probes + 1] - offsets[probes]
            item_idx = batches.concat_ranges(offsets[probes], sizes)
            query_idx = np.repeat(
                np.repeat(np.arange(len(block)), len(flip_masks)), sizes
            )
            diff_bits = _to_code_matrix(block)[query_idx] ^ codes[item_idx]
            seg_dist = np.stack(
                [np.bitwise_count(seg.values(diff_bits)) for seg in segments]
            )
            dist = seg_dist.sum(axis=0, dtype=np.int32)
            # To avoid duplicates, emit each pair only from the first table with its smallest segment distance.
            hits = np.flatnonzero(
                (seg_dist.argmin(axis=0) == table_idx)
                & (dist <= block["bound"].to_numpy()[query_idx])
            )
            hits = hits[np.lexsort((ids[item_idx[hits]], dist[hits], query_idx[hits]))]
            top_k = hits[batches.concat_ranges(0, np.bincount(query_idx[hits])) < k]
            yield pa.record_batch(
                {
                    "id": block["id"].to_numpy()[query_idx[top_k]],
                    "neighbour_id": ids[item_idx[top_k]],
                    "distance": dist[top_k],
                }
            )


def _deduplicate_codes(rows: DataFrame, bits: int) -> DataFrame:
    is_complete = (F.size("code") == math.ceil(bits / 64)) & F.forall(
        "code", lambda word: word.isNotNull()
    )
    valid_rows = rows.filter(F.col("id").isNotNull() & is_complete)
    return valid_rows.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.min("code").alias("code")
    )


def _build_probe_requests(
    pending: DataFrame, segments: Sequence[_Segment], radius: int
) -> DataFrame:
    """Explode each query to every `cell` within `radius` of its own; `spent` is the number of page bits flipped."""
    page_bits = max(segment.width - segment.slot_bits for segment in segments)
    flip_masks = np.flatnonzero(
        np.bitwise_count(np.arange(2**page_bits)) <= radius
    ).astype(np.int32)
    cell = F.col("home").bitwiseXOR(F.col("flip"))
    return (
        pending.withColumn("home", F.explode(_cells(segments)))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            "id",
            "code",
            "bound",
            cell.alias("cell"),
            F.bit_count("flip").alias("spent"),
        )
    )


def _visits(
    pages: DataFrame,
    parts: DataFrame,
    requests: DataFrame,
    probe: Callable[..., Iterator[pa.RecordBatch]],
) -> Iterator[DataFrame]:
    """Probe the bucketed pages and yield the matches. Requests for a hot page are split across several waves.

    `parts` holds each cell's sub-partition count. A table has at most 2^16 cells, which bounds the broadcast size.
    """

    def search_page(page: pa.Table, queries: pa.Table) -> pa.Table:
        matches = (
            list(probe(queries, page.to_batches()))
            if len(page) and len(queries)
            else []
        )
        return pa.Table.from_batches(matches) if matches else pa.table({})

    n_waves = F.ceil(
        F.count("*") / (_TILES_OF_QUERIES_PER_PAGE * tile_rows(pages))
    ).alias("waves")
    cell_stats = checkpoint(
        requests.groupBy("cell").agg(n_waves).join(F.broadcast(parts), "cell")
    )
    for wave in range(cell_stats.agg(F.max("waves")).first()[0] or 0):
        active_cells = cell_stats.filter(F.col("waves") > wave)
        wave_requests = requests.join(F.broadcast(active_cells), "cell").filter(
            F.pmod(F.xxhash64("id"), "waves") == wave
        )
        exploded_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(
            "part"
        )
        grouped_requests = wave_requests.select(
            *requests.columns, exploded_part
        ).groupBy("cell", "part")
        grouped_pages = pages.join(
            F.broadcast(active_cells), "cell", "left_semi"
        ).groupBy("cell", "part")
        yield grouped_pages.cogroup(grouped_requests).applyInArrow(search_page, _FOUND)


def nearest_codes(
    queries: DataFrame, items: DataFrame, bits: int, k: int = 10
) -> DataFrame:
    """Return the k nearest items per query as `query_id`, 1-based `rank`, `neighbour_id` and Hamming `distance`.

    Both inputs need an `id` and a `code` of `bits` bits, packed as by `sign_code`. Ties are broken by lowest id, and
    a query that is also an item matches itself. If there are fewer than k items, all are returned. Rows with a null
    id or an incomplete code are dropped, duplicate ids keep their minimum code, and other columns are ignored. The
    result is empty if either input is empty.
    """
    # Among items with identical codes, only the k lowest ids can appear in a top-k result.
    indexed = materialize(
        top_per_group(_deduplicate_codes(items, bits), ["code"], ["id"], k).drop("rank")
    )
    spark = items.sparkSession
    codes_per_page = _TILES_PER_PAGE * tile_rows(items)
    segments = _segments(bits, indexed.count, codes_per_page)
    k = min(k, indexed.count)
    entries = indexed.rows.withColumn("cell", F.explode(_cells(segments)))
    # Page sizes vary, so only split pages that exceed twice the target size.
    n_parts = F.ceil(F.count("*") / (2 * codes_per_page)).cast("int")
    parts = checkpoint(entries.groupBy("cell").agg(n_parts.alias("parts")))
    salt = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")
    salted_entries = entries.join(F.broadcast(parts), "cell").select(
        "id", "code", "cell", salt
    )
    n_buckets = compute_task_count(
        spark, indexed.count * len(segments), _CODES_PER_BUCKET
    )
    pending = materialize(
        _deduplicate_codes(queries, bits).withColumn("bound", F.lit(bits))
    )
    top_k = literal_table(spark, f"{_FOUND}, rank int")
    radius = 0
    with bucketed(salted_entries, ["cell", "part"], n_buckets) as pages:
        while pending.count and k:
            requests = _build_probe_requests(pending.rows, segments, radius)
            for matches in _visits(
                pages, parts, requests, partial(_probe_page, segments, radius, k)
            ):
                candidates = matches.union(top_k.drop("rank"))
                top_k = checkpoint(
                    top_per_group(candidates, ["id"], ["distance", "neighbour_id"], k)
                )
            radius += 1
            with_kth = pending.rows.join(
                top_k.filter(F.col("rank") == k).hint("merge"), "id", "left"
            )
            with_bound = with_kth.select(
                "id", "code", F.coalesce("distance", "bound").alias("bound")
            )
            pending = materialize(
                with_bound.filter(F.col("bound") >= len(segments) * radius)
            )
    return rebind_to_session(spark, top_k).select(
        F.col("id").alias("query_id"), "rank", "neighbour_id", "distance"
    )
