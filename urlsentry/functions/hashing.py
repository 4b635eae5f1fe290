"""Seeded, partition-independent hashes used for sampling and tie coins.

``seeded_hash(seed, key)`` is the first 32 bits of the MD5 digest of
``'<seed>:<key>'`` as a non-negative integer.  It depends only on the seed and
the key, so results do not change with partitioning or run order, and any SQL
engine with ``md5`` computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, key: Column | str) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_coin(seed, key: Column | str) -> Column:
    """A fair 0/1 coin per key, fixed for the key and seed."""
    return (seeded_hash(seed, key) % 2).cast("int")
