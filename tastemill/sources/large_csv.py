"""Split CSV files of any size into small chunks that each contain the header and complete records.

Spark splits text files at line breaks, but a quoted line break does not end a record, and a split cannot tell
on its own whether it starts inside quotes. Each chunk of lines is therefore scanned under both assumptions. A
window over the results, one row per chunk, then resolves the actual quote state.
"""

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup_join, materialize
from tastemill.operators.ordering import position_in_partition
from tastemill.session import repartition_if_small
from tastemill.sources.deliveries import rejected_records
from tastemill.sources.storage import checkpoint

_LINES_PER_CHUNK = 4096
# A quote still unclosed after this many characters, or at end of file, is treated as a stray quote.
_MAX_RECORD_LENGTH = 2**28

# A quote opens a field only at the field's start. Possessive quantifiers keep stack usage constant.
_REST_OF_QUOTED = r'(?:[^"]++|"")*+"'
_QUOTE = rf'(?<![^,\n])"{_REST_OF_QUOTED}|(?<=[^,\n])"'
_ENDS_OUTSIDE_QUOTES = rf'(?:[^"]++|{_QUOTE})*+\z'
_REST_OF_RECORD = rf'(?:[^"\n]++|{_QUOTE})*+\n'


def _concat_ordered_text(order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"], ""
    ).alias("text")


def select_lines(text_df: DataFrame, file: Column | None = None) -> DataFrame:
    """Select the lines of a batch or streaming text source with their `split` and `file` (the path by default)."""
    file = F.col("_metadata.file_path") if file is None else file
    return text_df.select(
        file.alias("file"), F.col("_metadata.file_block_start").alias("split"), "value"
    )


def _split_batch_by_chunk(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slice a non-empty batch wherever the chunk key `run` changes."""
    changes = [
        np.asarray(pc.not_equal(field[1:], field[:-1]))
        for field in lines["run"].flatten()
    ]
    starts = [0, *np.flatnonzero(np.any(changes, axis=0)) + 1]
    return (lines[start:stop] for start, stop in zip(starts, [*starts[1:], len(lines)]))


def _assemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lazily concatenate the `text` of each chunk, so that a task holds only one chunk in memory at a time."""
    slices = chain.from_iterable(map(_split_batch_by_chunk, filter(len, batches)))
    for _, chunk_slices in groupby(slices, lambda batch: batch["run"][0].as_py()):
        lines = pa.concat_batches(list(chunk_slices))
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines["text"].cast(pa.string())),
            "",
        )
        yield pa.record_batch(
            {"run": lines["run"][:1], "text": text.cast(lines["text"].type)}
        )


def _runs(raw_lines: DataFrame, lines_per_run: int) -> DataFrame:
    """Group consecutive lines into `text` chunks, keyed by a `run` (file, split, number) that sorts in file order."""
    lines = raw_lines.select(
        "file",
        "split",
        position_in_partition().alias("position"),
        F.concat(F.make_valid_utf8("value"), F.lit("\n")).alias("text"),
    )
    chunk_key = F.struct(
        "file", "split", F.floor(F.col("position") / lines_per_run).alias("number")
    )
    lines = lines.select(chunk_key.alias("run"), "text")
    return repartition_if_small(
        lines.mapInArrow(_assemble_chunks, lines.schema.toNullable()), "run"
    )


def _find_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Count each chunk's leading characters (`borrowed`) that continue a record from an earlier chunk (`lender`)."""
    text = F.col("text")
    preceding = (
        Window.partitionBy("run.file")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_states = chunks.select(
        "run",
        F.length(text).alias("length"),
        (~text.rlike(rf"\A{_ENDS_OUTSIDE_QUOTES}")).alias("opens"),
        (~text.rlike(rf"\A{_REST_OF_QUOTED}{_ENDS_OUTSIDE_QUOTES}")).alias(
            "stays_open"
        ),
        F.length(
            F.regexp_substr(text, F.lit(rf"\A{_REST_OF_QUOTED}{_REST_OF_RECORD}"))
        ).alias("to_record_end"),
    )
    # A chunk preserves the quote state, toggles it, or resets it to a fixed value. Toggles count from the last reset.
    num_toggles = F.count_if(F.col("opens") & ~F.col("stays_open")).over(preceding)
    reset_offset = F.when(
        F.col("opens") == F.col("stays_open"),
        F.col("opens").cast("int") + F.col("swaps"),
    )
    starts_in_quotes = (
        F.zeroifnull(F.last(reset_offset, ignorenulls=True).over(preceding))
        + F.col("swaps")
    ) % 2 == 1
    start_chunk = F.last(
        F.when(F.col("borrowed") < F.col("length"), F.col("run")), ignorenulls=True
    ).over(preceding)
    record_window = Window.partitionBy("run.file", "lender")
    is_valid_record = (F.count("to_record_end").over(record_window) > 0) & (
        F.sum("borrowed").over(record_window) <= _MAX_RECORD_LENGTH
    )
    return (
        quote_states.withColumn("swaps", num_toggles)
        .withColumn(
            "borrowed",
            F.when(starts_in_quotes, F.coalesce("to_record_end", "length")).otherwise(
                0
            ),
        )
        .withColumn("lender", start_chunk)
        .select(
            "run",
            F.when(is_valid_record, F.col("borrowed")).otherwise(0).alias("borrowed"),
            "lender",
        )
    )


def chunk_lines(lines: DataFrame, lines_per_run: int = _LINES_PER_CHUNK) -> DataFrame:
    """Group CSV lines from `select_lines`, which must be in scan order, into `csv_text` chunks.

    `file_id` holds the `file` and the chunk's position, and sorts in file order. Invalid UTF-8 bytes become U+FFFD.
    """
    chunks = checkpoint(_runs(lines, lines_per_run))
    with_boundaries = chunks.join(
        materialize(_find_chunk_boundaries(chunks)).for_join(), "run"
    )
    # Only the tails of records that span a chunk boundary are moved, to the chunk where the record starts.
    fragments = with_boundaries.filter("borrowed > 0").withColumn(
        "text", F.left("text", "borrowed")
    )
    tails = materialize(
        fragments.groupBy("lender").agg(_concat_ordered_text("run")).toDF("run", "end")
    )
    text = F.concat_ws("", F.substr("text", F.col("borrowed") + 1), "end").alias("text")
    with_tails = with_boundaries.filter(F.col("borrowed") < F.length("text")).join(
        tails.for_join(), "run", "left"
    )
    aligned = checkpoint(
        with_tails.select(F.col("run").alias("file_id"), text, "run.file")
    )
    first_record = F.regexp_extract(
        "text", rf"\A(?:\r?\n)*+({_REST_OF_RECORD})", 1
    ).alias("header")
    non_empty = aligned.select("file", "file_id", first_record).filter(
        F.col("header") != ""
    )
    headers = non_empty.groupBy("file").agg(
        F.min(F.struct("file_id", "header")).alias("first")
    )
    header = F.when(F.col("file_id") > F.col("first.file_id"), F.col("first.header"))
    return lookup_join(aligned, headers, ["file"]).select(
        "file_id", F.concat_ws("", header, "text").alias("csv_text")
    )


def read_csv_chunks(
    spark: SparkSession,
    path: str | list[str],
    pattern: str = "*",
    file: Column | None = None,
    lines_per_run: int = _LINES_PER_CHUNK,
) -> DataFrame:
    """Read a CSV file, or the files matching `pattern` under a directory, and apply `chunk_lines`."""
    text_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return chunk_lines(select_lines(text_df, file), lines_per_run)


def rejected_by_file(records: DataFrame) -> DataFrame:
    """Return the rejected records of chunked files, with their `file` and a `record_no` relative to the whole file."""
    preceding = (
        Window.partitionBy("file_id.file")
        .orderBy("file_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum(F.count("accepted")).over(preceding)).alias("before")
    rejected = rejected_records(records).join(
        records.groupBy("file_id").agg(offset), "file_id"
    )
    return rejected.select(
        "file_id.file",
        (F.col("before") + F.col("record_no")).alias("record_no"),
        "record",
        "reason",
    )
