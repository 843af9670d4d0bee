"""The built-in hashing embedder (feature hashing of tokens into a fixed number of buckets).

Token ``t`` adds 1 to bucket ``int(md5(utf8(t))[:8], 16) mod dims``. It measures word overlap,
not meaning, and stands in for a neural sentence model when none is supplied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DIMS = 64


def token_bucket(token: Column, dims: int = DEFAULT_DIMS) -> Column:
    """Bucket of one token: the first 8 hex digits of its MD5, unsigned, modulo ``dims``."""
    head = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(dims)).cast("int")


def hashed_vector(token_array: Column, dims: int = DEFAULT_DIMS) -> Column:
    """Count vector (``array<int>`` of length ``dims``) of an array of tokens."""
    buckets = F.transform(token_array, lambda t: token_bucket(t, dims))
    return F.aggregate(
        buckets, F.array_repeat(F.lit(0), dims),
        lambda acc, b: F.transform(acc, lambda v, i: F.when(i == b, v + 1).otherwise(v)),
    )
