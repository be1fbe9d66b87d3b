"""Running NumPy code over texts inside tasks, a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 128


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose last column holds about `limit` bytes or list elements."""
    for batch in batches:
        payload = batch.columns[-1]
        lengths = (
            pc.list_value_length(payload)
            if pa.types.is_list(payload.type)
            else pc.binary_length(payload)
        )
        ends = np.cumsum(
            lengths.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        for start, end in pairwise([*run_starts(ends // limit), len(batch)]):
            yield batch.slice(start, end - start)


def map_last_column(
    rows: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the last column by the columns of `schema`, which `compute` gives for a chunk of its values.

    The other columns are passed on, unless a result has the same name.
    """
    results = StructType.fromDDL(schema)
    kept = [
        n
        for n, name in enumerate(rows.columns[:-1])
        if name.lower() not in results.names
    ]
    output = StructType([*(rows.schema[n] for n in kept), *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, limit):
            yield pa.record_batch(
                [*chunk.select(kept).columns, *compute(chunk.columns[-1])],
                names=output.names,
            )

    return rows.mapInArrow(run, output)


def select_valid_text(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns and then the text, in which bytes that are not UTF-8 have been replaced."""
    return docs.select(*columns, F.make_valid_utf8("text"))


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Each text between two spaces, so that no word runs on into the next text. Null counts as empty."""
    space = pa.scalar(" ", texts.type)
    nothing = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts.fill_null(nothing), space, nothing)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds between the texts."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, lower-cased one by one, and the bounds between the texts."""
    lowered = pc.utf8_lower(texts).to_pylist()
    return np.frombuffer(
        "".join(lowered).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in lowered])


def char_class_mask(points: np.ndarray, test: np.ufunc) -> np.ndarray:
    """Which code points pass a character test such as `np.strings.isalpha`."""
    return test(np.arange(points.max(initial=0) + 1, dtype=np.uint32).view("U1")).take(
        points
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers. The constants are those of the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def position_factors(count: int) -> np.ndarray:
    """Fixed odd random numbers by which a hash weighs the first, second, ... element of a sequence."""
    return mix64(np.arange(1, count + 1)) | 1


def hash_words(
    units: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, end and 64-bit hash of each run of bytes or code points for which `in_word` holds."""
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = ends - starts
    terms = position_factors(lengths.max(initial=0)).take(concat_ranges(0, lengths))
    terms *= units[in_word] + np.uint64(1)
    return starts, ends, mix64(np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1]))
