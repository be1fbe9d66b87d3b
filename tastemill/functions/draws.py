"""Deterministic pseudorandom values generated by hashing keys.

Unlike `rand()`, each value depends only on the seed, salt and keys. Results are therefore reproducible
across task retries and independent of input order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits. For a single bigint key the hash is one-to-one, so distinct ids never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in [0, `size`)."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(size))


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)
