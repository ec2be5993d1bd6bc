"""Partition-independent pseudo-random draws.

``rand(seed)`` depends on how rows are split into partitions, so reruns after a
lost executor or a different partition count would change folds, samples and
bootstrap weights. Every draw here is a hash of ``seed:stream:key`` instead:
the first 8 hex digits of its MD5, read as an unsigned 32-bit integer and
divided by 2**32. The same value is available in DuckDB as
``('0x' || left(md5(text), 8))::BIGINT / 4294967296``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_text(seed: int | Column, stream: str | Column, key: Column) -> Column:
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    stream_c = stream if isinstance(stream, Column) else F.lit(stream)
    return F.concat_ws(":", seed_c.cast("string"), stream_c.cast("string"), key.cast("string"))


def uniform(seed: int | Column, stream: str | Column, key: Column) -> Column:
    """A value in [0, 1) that depends only on seed, stream name and key."""
    digits = F.substring(F.md5(hash_text(seed, stream, key)), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(TWO_POW_32)


def poisson1_weight(u: Column, max_count: int = 12) -> Column:
    """Map a uniform draw to a Poisson(1) count through the inverse CDF.

    A Poisson(1) count per row is the standard large-sample stand-in for drawing
    n of n rows with replacement: it needs no shuffle and no row numbering.
    """
    cdf = 0.0
    expr = None
    for k in range(max_count + 1):
        cdf += math.exp(-1.0) / math.factorial(k)
        branch = (u < F.lit(cdf), F.lit(k))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr.otherwise(F.lit(max_count + 1)).cast("int")
