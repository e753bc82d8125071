"""Seeded, partitioning-independent hashing.

``seeded_hash(seed, key)`` is the first 15 hex digits of ``md5(seed || ':' || key)`` read as a
non-negative 60-bit integer. It depends only on the key, never on partitioning or task order, so
every sample, split and permutation built on it is reproducible on any cluster size, and it can be
recomputed outside Spark for checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mcqspark.functions.text import col_of

HASH_BITS = 60


def seeded_hash(seed, key) -> Column:
    x = F.concat(F.lit(str(seed)), F.lit(":"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(x), 1, 15), 16, 10).cast("bigint")


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 60-bit hash: buckets ordered the same way as the hash itself."""
    return F.shiftright(h, HASH_BITS - bits)
