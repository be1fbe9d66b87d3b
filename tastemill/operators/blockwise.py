"""Run NumPy kernels over distributed rows while bounding the data held by each task."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.operators.joins import Sized
from tastemill.session import compute_task_count
from tastemill.sources.storage import checkpoint
from tastemill.sources.tables import literal_table

# Takes queries and item batches and yields the top few items per query, never all pairs.
SearchKernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Takes a query pack and item packs and returns the top items and the number of pairs scored.
PackKernel = Callable[
    [pa.RecordBatch, Iterable[pa.RecordBatch]], tuple[list[pa.RecordBatch], int]
]

TILE_SETTING = "spark.tastemill.tileRows"
_DEFAULT_TILE_ROWS = 8192
_PAIRS_PER_TASK = 500_000_000
_TILES_PER_PACK = 4
# When sizing packs, a vector with more entries than this counts as multiple rows.
_ENTRIES_PER_ROW = 64

_log = logging.getLogger(__name__)


def tile_rows(df: DataFrame) -> int:
    """Return the maximum number of vectors or texts per side that a search task holds at once."""
    return int(df.sparkSession.conf.get(TILE_SETTING, str(_DEFAULT_TILE_ROWS)))


def can_broadcast_queries(queries: Sized) -> bool:
    """Return whether the queries are within the size and row count limits for broadcasting."""
    return queries.is_small and queries.count <= tile_rows(queries.rows)


def search_by_scan(
    queries: Sized, items: DataFrame, kernel: SearchKernel, schema: str
) -> DataFrame:
    """Broadcast a small set of queries and scan the items without shuffling them."""
    if not can_broadcast_queries(queries):
        raise ValueError(
            f"{queries.count} queries of {queries.bytes} bytes are too many to broadcast"
        )
    query_table = queries.rows.toArrow()
    return items.mapInArrow(lambda batches: kernel(query_table, batches), schema)


def search_by_cell(
    queries: DataFrame, items: DataFrame, kernel: SearchKernel, schema: str
) -> DataFrame:
    """Compare each query with the items in the same `cell`.

    Cells with many queries or items are split into tiles by hashing `id`, which bounds the rows per
    task on both sides regardless of skew. Callers must use a bounded number of cells.
    """
    spark = items.sparkSession
    max_rows = tile_rows(items)
    sides = queries.select("cell", F.lit(True).alias("asks")).union(
        items.select("cell", F.lit(False))
    )
    cell_sizes = (
        sides.groupBy("cell")
        .agg(F.count_if("asks"), F.count_if(~F.col("asks")))
        .collect()
    )
    splits = [
        (cell, math.ceil(q / max_rows), math.ceil(i / max_rows))
        for cell, q, i in cell_sizes
        if q and i
    ]
    splits_df = F.broadcast(
        literal_table(spark, "cell int, query_parts int, item_parts int", splits)
    )
    n_pairs = sum(q * i for _, q, i in cell_sizes)
    _log.info("%d pairs meet in %d cells", n_pairs, len(splits))
    n_tasks = compute_task_count(spark, n_pairs, _PAIRS_PER_TASK)
    tile_keys = ["cell", "query_part", "item_part"]

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        # Both sides may derive from the same table. Alias the columns so that the cogroup can tell them apart.
        return (
            df.join(splits_df, "cell")
            .withColumn(
                f"{side}_part",
                F.pmod(F.xxhash64("id"), F.col(f"{side}_parts")).cast("int"),
            )
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
            )
            .select(
                *(F.col(name).alias(name) for name in (*df.columns, *tile_keys[1:]))
            )
            .repartition(n_tasks, *tile_keys)
            .groupBy(*tile_keys)
        )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        hits = list(kernel(tile_queries, tile_items.to_batches()))
        return pa.Table.from_batches(hits) if hits else pa.table({})

    return (
        group_by_tile(queries, "query", "item")
        .cogroup(group_by_tile(items, "item", "query"))
        .applyInArrow(search_tile, schema)
    )


def _serialize_ipc(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_ipc(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def _serialize_pack_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each run of rows with the same `pack` into one row. Columnar compression shrinks the shuffle."""
    for batch in filter(len, batches):
        starts = np.flatnonzero(np.diff(batch["pack"].to_numpy(), prepend=-1))
        payload = batch.drop_columns(["part", "pack"])
        chunks = [
            _serialize_ipc(payload[start:stop])
            for start, stop in pairwise([*starts, len(batch)])
        ]
        yield batch.select(["part", "pack"]).take(starts).append_column(
            "content", pa.array(chunks, pa.binary())
        )


def _merge_pack_chunks(pieces: pa.Table) -> pa.Table:
    """Merge a pack's serialized chunks, sorted by cell, into one row that records its `first` and `last` cell."""
    content = pa.concat_batches(
        [_deserialize_ipc(chunk) for chunk in pieces["content"]]
    ).sort_by("cell")
    cell_range = {"first": content["cell"][:1], "last": content["cell"][-1:]}
    return pa.table(
        {"pack": pieces["pack"][:1], **cell_range, "content": [_serialize_ipc(content)]}
    )


def pack_vectors(vectors: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Serialize and checkpoint sparse vectors as one row per `pack` of consecutive cells.

    The result has `n_partitions` partitions, or one per pack by default. Pack size is bounded; cells that
    exceed the limit are split by hashing `id`.
    """
    size_expr = F.sum(F.greatest(F.size("columns"), F.lit(_ENTRIES_PER_ROW)))
    cell_sizes = dict(vectors.groupBy("cell").agg(size_expr).collect())
    total_size = sum(cell_sizes.values())
    max_pack_size = _TILES_PER_PACK * tile_rows(vectors) * _ENTRIES_PER_ROW
    max_pack_size = min(max_pack_size, total_size / (n_partitions or 1))
    layout = []
    n_packs = 0
    free_capacity = 0
    offset = 0
    for cell, size in sorted(cell_sizes.items()):
        n_splits = math.ceil(size / max_pack_size)
        if size > free_capacity:
            n_packs = n_packs + n_splits
            free_capacity = max_pack_size
        layout.append((cell, n_packs - n_splits, n_splits, offset, size))
        free_capacity = free_capacity - size
        offset = offset + size
    layout_df = literal_table(
        vectors.sparkSession,
        "cell int, first int, cuts int, before bigint, size bigint",
        layout,
    )
    split_id = F.pmod(F.xxhash64("id"), F.col("cuts"))
    pack_id = F.col("first") + split_id
    relative_offset = (
        F.col("before") + split_id * F.col("size") / F.col("cuts")
    ) / max(total_size, 1)
    key_columns = (relative_offset * n_partitions if n_partitions else pack_id).cast(
        "int"
    ).alias("part"), pack_id.cast("int").alias("pack")
    assigned = vectors.join(F.broadcast(layout_df), "cell").select(
        *vectors.columns, *key_columns
    )
    chunks = assigned.sortWithinPartitions("pack").mapInArrow(
        _serialize_pack_chunks, "part int, pack int, content binary"
    )
    by_pack = chunks.repartitionById(n_partitions or max(n_packs, 1), "part").groupBy(
        "part", "pack"
    )
    return checkpoint(
        by_pack.applyInArrow(
            _merge_pack_chunks, "pack int, first int, last int, content binary"
        )
    )


def search_by_packs(
    query_packs: DataFrame,
    item_packs: DataFrame,
    kernel: PackKernel,
    schema: str,
    same_cells: bool = False,
) -> DataFrame:
    """Search any number of cells without replicating queries per cell. Both inputs come from `pack_vectors`.

    Each task holds one query pack and streams one partition of the stored items, so there is no shuffle and each
    query yields at most one short hit list per partition. With `same_cells`, only packs with overlapping cell
    ranges are compared.
    """
    pairs_scored = item_packs.sparkSession.sparkContext.accumulator(0)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for _, pack_rows in groupby(rows, lambda row: row[1].as_py()):
            first_item_pack, _, query_pack = next(pack_rows)
            hits, n_pairs = kernel(
                _deserialize_ipc(query_pack),
                map(
                    _deserialize_ipc,
                    chain([first_item_pack], (row[0] for row in pack_rows)),
                ),
            )
            pairs_scored.add(n_pairs)
            yield from hits

    items = item_packs.select("first", "last", "content").toDF(
        "lowest", "highest", "items"
    )
    # Spark streams the left side of this join and buffers the right one.
    pack_pairs = items.crossJoin(query_packs.hint("shuffle_replicate_nl"))
    if same_cells:
        pack_pairs = pack_pairs.filter(
            (F.col("first") <= F.col("highest")) & (F.col("lowest") <= F.col("last"))
        )
    hits_df = checkpoint(
        pack_pairs.select("items", "pack", "content").mapInArrow(
            search_partition, schema
        )
    )
    _log.info("%d pairs meet in packs", pairs_scored.value)
    return hits_df
