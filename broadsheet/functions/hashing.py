"""Deterministic hash-based random values and checksums, unaffected by partitioning or retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

_MANTISSA_BITS = 52


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform 64-bit hash per key. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform draw per key, strictly between 0 and 1."""
    bits = shiftrightunsigned(seeded_hash(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def seeded_vector(seed: int, salt: str, dim: int, *keys: Column | str) -> Column:
    """Return ``dim`` uniform values per key. A shorter vector is a prefix of a longer one."""
    positions = sequence(lit(1), lit(dim))
    return transform(
        positions, lambda position: seeded_uniform(seed, salt, *keys, position)
    )


def content_digest(*columns: Column | str) -> Column:
    """Aggregate the columns into a checksum that is independent of row order."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    row_hash = xxhash64(*columns, *[isnull(column) for column in columns])
    return F.sum(row_hash.cast("decimal(20, 0)"))
