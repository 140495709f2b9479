"""Positions in a total order without funnelling data through one task.

Spark rows have no position. A ``row_number`` over a window without
``partitionBy`` moves all data into one task, and one partitioned by a series
key moves a whole series into one task, which fails when one series holds a
large share of all rows. Both helpers here cut the order into buckets first:
rows are counted per bucket (a small table), the counts become offsets, and
rows are ranked inside their bucket only. Without series keys the bucket
table has one row per bucket, so Spark sends it to every task if it is small
and joins it like any table otherwise, as it does with keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.session import collect_bounded

RANK = "_rank"
COUNT = "_n"


def _ordered(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranked_within_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       bucket: Column) -> DataFrame:
    """Add ``_rank`` (0-based position per key in ``order``) and ``_n`` (rows
    per key). ``bucket`` must be non-decreasing in ``order`` within a key, for
    example the day of a timestamp; it bounds the rows any one task sorts.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bn").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias(COUNT),
    )
    joined = b.join(offsets, [*keys, "_bucket"])
    wr = Window.partitionBy(*keys, "_bucket").orderBy(*_ordered(order))
    return joined.withColumn(RANK, F.col("_off") + F.row_number().over(wr) - 1).drop("_off", "_bucket")


def uniform_buckets(u: Column, n_buckets: int) -> Column:
    """Bucket of a value uniform on (0, 1): equal-width buckets are balanced."""
    return F.least(F.floor(u * n_buckets), F.lit(n_buckets - 1)).cast("int")


def with_quantile_bucket(df: DataFrame, col: str, n_buckets: int, out: str = "_qb") -> DataFrame:
    """Add ``out``, a balanced bucket index of ``col`` from approximate
    quantiles: non-decreasing in ``col``, ties in one bucket. Only the
    ``n_buckets - 1`` boundaries reach the driver; each row finds its bucket
    by binary search (MLlib ``Bucketizer``)."""
    from pyspark.ml.feature import Bucketizer

    bounds = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        row = collect_bounded(df.select(F.percentile_approx(col, probs, max(10_000, 4 * n_buckets)).alias("q")), 1, "quantiles")
        bounds = sorted(set(float(v) for v in (row[0]["q"] or []) if v is not None))
    if not bounds:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf")] + bounds + [float("inf")]
    tmp = f"{out}_value"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(col).cast("double"))).drop(tmp).withColumn(
        out, F.col(out).cast("int"))


def global_rank(df: DataFrame, order: Sequence[str | Column], bucket: Column,
                partition_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``_rank``, the 0-based position in ``order`` (within each
    combination of ``partition_keys``), and ``_n``. ``bucket`` must be
    non-decreasing in ``order``."""
    keys = list(partition_keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wk = Window.partitionBy(*keys).orderBy("_bucket") if keys else None
    if keys:
        offsets = counts.select(
            *keys, "_bucket",
            F.coalesce(F.sum("_bn").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
            F.sum("_bn").over(Window.partitionBy(*keys)).alias(COUNT),
        )
    else:
        # One short row per bucket of many thousand rows.
        wg = Window.orderBy("_bucket")
        offsets = counts.select(
            "_bucket",
            F.coalesce(F.sum("_bn").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
            F.sum("_bn").over(Window.partitionBy(F.lit(0))).alias(COUNT),
        )
    joined = b.join(offsets, [*keys, "_bucket"])
    wr = Window.partitionBy(*keys, "_bucket").orderBy(*_ordered(order))
    return joined.withColumn(RANK, F.col("_off") + F.row_number().over(wr) - 1).drop("_off", "_bucket")


def bucket_count(n_rows_hint: int, rows_per_bucket: int = 200_000) -> int:
    """Buckets for about ``rows_per_bucket`` rows each, however many rows there are."""
    return max(1, -(-n_rows_hint // rows_per_bucket))
