"""Repeatable pseudo-random numbers that depend only on their inputs.

``rand()`` and ``randomSplit`` depend on partitioning, so a rerun after an
executor loss or a repartition could change a split. These helpers hash the
seed, a purpose tag and the row's own key instead: the first 13 hex digits of
``md5("seed:purpose:key...")`` read as an integer, plus one half, over 2^52,
give a uniform number in (0, 1) that any engine with md5 can recompute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(seed, purpose: str, *keys: Column) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    top = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return (top.cast("double") + F.lit(0.5)) / F.lit(float(2**52))


def fast_uniform(seed, purpose: str, *keys: Column) -> Column:
    """A uniform number in (0, 1) from Spark's built-in 64-bit xxHash of
    (seed, purpose, keys): the low 52 bits plus one half, over 2^52. Much
    cheaper than ``hash_uniform`` for the very many draws of per-step
    sampling; it is Spark-specific."""
    h = F.xxhash64(F.lit(str(seed)), F.lit(purpose), *keys)
    return (h.bitwiseAND(F.lit((1 << 52) - 1)).cast("double") + F.lit(0.5)) / F.lit(float(2**52))
