"""Helpers for DataFrames that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from furrow.operators.joins import join_hot
from furrow.session import written

__all__ = ["join_hot", "join_large", "materialize", "shuffle_partitions"]

#: Texts go to Python in batches of so many rows at most, so that a task holds few of them at a time.
BATCH_ROWS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back."""
    conf = df.sparkSession.conf
    before = conf.get(_BATCH)
    conf.set(_BATCH, min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS)
    try:
        return written(df, job)
    finally:
        conf.set(_BATCH, before)


def join_large(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where ``left`` may hold very many rows of one key and
    ``right`` has one row for each, but grows with the data as ``left`` does.
    No row is copied. ``right`` is written first, so that Spark broadcasts it
    only if it is small indeed, and can split a key's rows over tasks."""
    return left.join(materialize(right, "join-side"), keys, how)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
