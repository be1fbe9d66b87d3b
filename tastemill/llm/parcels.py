"""Pack Arrow batches of strings and integers into a few large rows to avoid Spark's per-record shuffle overhead."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tastemill.llm import batches


def packed_schema(schema: pa.Schema) -> str:
    """Return the DDL schema of packed rows: `part`, a binary column per field and a lengths column per string field."""
    length_cols = (
        f"{field.name}_lengths" for field in schema if field.type == pa.string()
    )
    return ", ".join(
        ["part bigint", *(f"{name} binary" for name in (*schema.names, *length_cols))]
    )


def _hash_strings(texts: pa.Array) -> np.ndarray:
    encoded = texts.dictionary_encode()
    data, offsets = batches.utf8_bytes(encoded.dictionary)
    lengths = np.diff(offsets)
    terms = np.append(
        np.uint64(0),
        batches.position_factors(lengths.max(initial=0))[
            batches.concat_ranges(0, lengths)
        ]
        * data,
    )
    return np.diff(terms.cumsum()[offsets])[encoded.indices.to_numpy()]


def _split_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_by_partition(
    batch: pa.RecordBatch, keys: Sequence[str], num_partitions: int
) -> pa.RecordBatch:
    """Hash-partition on the string columns `keys` and pack one row per non-empty partition. Values must not be null."""
    hashes = np.zeros(len(batch), np.uint64)
    for key in keys:
        hashes = batches.mix64(hashes + _hash_strings(batch[key]))
    partition_ids = (hashes % num_partitions).astype(np.min_scalar_type(num_partitions))
    order = np.argsort(partition_ids, kind="stable")
    starts = batches.run_starts(partition_ids[order])
    offsets = np.append(starts, len(batch))
    values = {}
    lengths = {}
    for name, column in zip(batch.schema.names, batch.take(order).columns):
        if column.type == pa.string():
            data, byte_offsets = batches.utf8_bytes(column)
            values[name], lengths[f"{name}_lengths"] = _split_to_binary_array(
                data, byte_offsets[offsets]
            ), _split_to_binary_array(np.int32(np.diff(byte_offsets)), offsets)
        else:
            values[name] = _split_to_binary_array(column.to_numpy(), offsets)
    return pa.record_batch(
        {"part": partition_ids[order][starts].astype(np.int64), **values, **lengths}
    )


def unpack_entries(packed: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Unpack packed rows into a record batch with the given schema."""

    def unpack_column(field: pa.Field) -> pa.Array:
        data, _ = batches.utf8_bytes(packed[field.name])
        if field.type != pa.string():
            return pa.array(data.view(field.type.to_pandas_dtype()))
        lengths, _ = batches.utf8_bytes(packed[f"{field.name}_lengths"])
        return _split_to_binary_array(
            data, batches.lengths_to_offsets(lengths.view(np.int32))
        ).view(pa.string())

    return pa.record_batch(list(map(unpack_column, schema)), schema)
