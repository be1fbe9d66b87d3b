"""Join helpers that broadcast based on measured size and handle skewed keys."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from tastemill.session import shuffle_partitions
from tastemill.sources.storage import checkpoint

BROADCAST_SETTING = "spark.tastemill.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_SALT_SPLITS_PER_PARTITION = 64
_KEYS_PER_FILTER_WORD = 2
_BYTES_PER_FILTER_WORD = 16
# Default and maximum sizes of Spark's frequent-items sketch.
_LEAST_TRACKED_KEYS = 10_000
_MOST_TRACKED_KEYS = 1_000_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes of row data."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and size in bytes."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def is_small(self) -> bool:
        return self.bytes <= broadcast_limit(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, or a sort-merge hint that overrides Spark's estimate."""
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def narrowed(self, df: DataFrame) -> "Sized":
        """Reuse these bounds for `df`, which must be derived from the measured rows and be no larger."""
        return Sized(df, self.count, self.bytes)


def _value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType | BinaryType):
        return F.coalesce(F.octet_length(value).cast("bigint"), F.lit(0)) + 8
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return F.coalesce(F.array_size(value).cast("bigint"), F.lit(0)) * 8 + 16
    if isinstance(dtype, AtomicType):
        return F.lit(8)
    return _value_bytes(F.to_json(value), StringType())


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the total size of `df` in bytes."""
    sizes = [_value_bytes(df[field.name], field.dataType) for field in df.schema]
    return F.coalesce(F.sum(sum(sizes[1:], sizes[0])), F.lit(0))


def measure_size(df: DataFrame) -> Sized:
    """Measure the row count and byte size of a DataFrame that is cheap to rescan, such as a stored table."""
    n_rows, n_bytes = df.agg(F.count("*"), total_bytes(df)).collect()[0]
    return Sized(df, n_rows, n_bytes)


def materialize(df: DataFrame) -> Sized:
    """Checkpoint a DataFrame that is expensive to compute and measure its size in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, F.count("*").alias("count"), total_bytes(df).alias("bytes")
        )
    )
    return Sized(checkpointed, **observation.get)


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count for each row's join key, so each salted key is a small fraction of a shuffle partition.

    The sketch size scales with the partition count, so it detects any key that could fill a partition. Salt counts
    are powers of two, so each row needs only a few hash set lookups regardless of the number of hot keys.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"
    n_splits = n_partitions * _SALT_SPLITS_PER_PARTITION
    sketch_size = min(max(8 * n_partitions, _LEAST_TRACKED_KEYS), _MOST_TRACKED_KEYS)
    sketch = F.expr(
        f"approx_top_k({key_hash}, {min(n_splits, sketch_size)}, {sketch_size})"
    )
    n_rows, top_keys = df.agg(F.count("*"), sketch).collect()[0]
    hot_keys = defaultdict(list)
    for key, count in top_keys:
        if count * n_splits > n_rows:
            hot_keys[2 ** math.ceil(math.log2(count * n_splits / n_rows))].append(
                f"{key}L"
            )
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n_salts}"
        for n_salts, hashes in hot_keys.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END") if cases else F.lit(1)


def lookup_join(
    df: DataFrame, lookup: DataFrame | Sized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup` table with few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys are detected with a sketch and salted in proportion to their
    frequency, and only the lookup rows for those keys are replicated. The salt is a hash of the row, so `df` should
    include a column that distinguishes its rows. `how` may be an inner join or any left join type.
    """
    lookup = lookup if isinstance(lookup, Sized) else materialize(lookup)
    if lookup.is_small:
        return df.join(lookup.for_join(), list(keys), how)
    # The salt must be deterministic across task retries, so exclude columns that may hold computed floats.
    salt_columns = [
        df[name]
        for name, dtype in df.dtypes
        if not re.search("double|float|map<|variant", dtype)
    ]
    n_salts = _salt_count(df, keys)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.lit("salt"), *salt_columns), n_salts)
    )
    replicated = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(df: DataFrame, lookup: Sized, key: str) -> DataFrame:
    """Drop most rows whose 64-bit `key` is not in `lookup`, without shuffling `df`. Matching rows are always kept.

    Uses a Bloom filter small enough to broadcast regardless of the size of `lookup`. Each key sets three bits
    in a single word.
    """
    max_words = broadcast_limit(df.sparkSession) // _BYTES_PER_FILTER_WORD
    n_words = max(min(lookup.count // _KEYS_PER_FILTER_WORD, max_words), 1)
    key_hash = f"xxhash64(`{key}`)"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, 18) % {n_words}")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter = lookup.rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def bloom_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, from_python: bool = False
) -> DataFrame:
    """Run an inner `lookup_join` on a 64-bit key with a low match rate, dropping most unmatched rows before a shuffle.

    Set `from_python` if `df` comes from a Python UDF to checkpoint the candidate rows first. Otherwise, a task running
    another Python UDF would start a second worker, and executors retain workers along with all the memory they used.
    """
    lookup = materialize(lookup)
    return lookup_join(
        (
            df
            if lookup.is_small and not from_python
            else checkpoint(bloom_prefilter(df, lookup, key))
        ),
        lookup,
        [key],
    )
