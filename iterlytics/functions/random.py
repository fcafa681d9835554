"""Repeatable random draws keyed by row identity.

`rand(seed)` depends on how rows are split into partitions, so the same seed can give different
rows when the data is laid out differently. A keyed draw hashes (seed, stream, keys) instead, so a
value depends only on what it describes and any partitioning gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _seed(seed: int | Column) -> Column:
    return seed.cast("int") if isinstance(seed, Column) else F.lit(int(seed)).cast("int")


def keyed_uniform(seed: int | Column, stream: str, *keys: Column) -> Column:
    """Uniform double strictly inside (0, 1), a function of seed, stream name and key columns.

    The seed may be a column, so many seeded draws can share one pass. The 53 high bits of a
    64-bit xxHash become the mantissa; adding one half keeps the value off 0.
    """
    h = F.xxhash64(_seed(seed), F.lit(stream), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def keyed_symmetric_uniform(seed: int | Column, stream: str, *keys: Column) -> Column:
    """Uniform double in (-1, 1)."""
    return keyed_uniform(seed, stream, *keys) * F.lit(2.0) - F.lit(1.0)


def keyed_normal(seed: int | Column, stream: str, *keys: Column) -> Column:
    """Standard normal double by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, stream + ":radius", *keys)
    u2 = keyed_uniform(seed, stream + ":angle", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
