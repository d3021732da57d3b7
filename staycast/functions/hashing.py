"""Hashes that are independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_hash(*columns: Column | str) -> Column:
    """Aggregate distinct rows into a 64-bit hash. Hashes of disjoint sets can be merged with ``bit_xor``."""
    return F.bit_xor(F.xxhash64(*columns))


def fingerprint(size: Column, hash_value: Column) -> Column:
    """Combine a set's size and :func:`set_hash` into a single string."""
    return F.concat_ws(
        "-", size, F.lpad(F.hex(F.coalesce(hash_value, F.lit(0))), 16, "0")
    )


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and row key to a pseudo-random 64-bit integer that is deterministic across task retries."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns)
