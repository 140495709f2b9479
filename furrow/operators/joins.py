"""Joins that hold up when one key has very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def join_hot(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "left", spread: Column | None = None) -> DataFrame:
    """Join on ``keys`` where ``left`` may hold very many rows of one key and
    ``right`` has one row for each: left rows of a key are dealt over several
    tasks by ``spread``, and right rows are copied to each of them. Spark does
    not expect these copies when it decides on a broadcast, so ``right`` has to
    stay small however large ``left`` grows."""
    salt = "_salt_of_join"
    keys = [keys] if isinstance(keys, str) else list(keys)
    spread = F.xxhash64(*left.columns) if spread is None else spread
    left = left.withColumn(salt, F.pmod(spread, F.lit(SALTS)).cast("int"))
    right = right.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right, [*keys, salt], how).drop(salt)
