"""Chronological, fold, random and batch assignments of rows and windows.

All assignments are pure functions of a row's key, its position and its
series' size, so they hold under repartitioning and reruns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.hashing import fast_uniform, hash_uniform
from furrow.operators.joins import join_hot
from furrow.session import written
from furrow.operators.ordering import COUNT, RANK, bucket_count, global_rank, uniform_buckets


def chrono_split(pos: Column, m: Column, k: int = 4) -> Column:
    """'train' / 'val' / 'test' for window position ``pos`` of ``m``: the
    last ``m div (k+1)`` test, then the last ``r div (k+1)`` of the rest r
    val, others train."""
    test_n = F.floor(m / (k + 1))
    r = m - test_n
    val_n = F.floor(r / (k + 1))
    return (
        F.when(pos >= r, F.lit("test"))
        .when(pos >= r - val_n, F.lit("val"))
        .otherwise(F.lit("train"))
    )


def without_overlap(windows: DataFrame, keys: list[str], time: str, parts: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Windows (``x_rows``, ``y_rows``, ``split``) without those whose last
    target is not earlier than the first input of a later part of their series,
    so that no part is fitted to what a later one is judged by. Times count, not
    rows, so uneven and equal times are safe."""
    first = {p: F.min(F.when(F.col("split") == p, F.element_at("x_rows", 1)[time])).alias(f"_{p}") for p in parts[1:]}
    starts = windows.groupBy(*keys).agg(*first.values())
    last = F.element_at("y_rows", -1)[time]
    reaches = F.lit(False)
    for i, part in enumerate(parts[:-1]):
        for later in parts[i + 1:]:
            reaches = reaches | ((F.col("split") == part) & F.coalesce(last >= F.col(f"_{later}"), F.lit(False)))
    return join_hot(windows, starts, keys, spread=F.xxhash64("anchor")).where(~reaches).select(*windows.columns)


def recent_train_split(pos: Column, m: Column, k: int = 2) -> Column:
    """The cuts of ``chrono_split`` with roles reversed: the newest
    ``m div (k+1)`` train, the next newest ``r div (k+1)`` val, the oldest
    test."""
    train_n = F.floor(m / (k + 1))
    r = m - train_n
    val_n = F.floor(r / (k + 1))
    return (
        F.when(pos >= r, F.lit("train"))
        .when(pos >= r - val_n, F.lit("val"))
        .otherwise(F.lit("test"))
    )


def expanding_folds(df: DataFrame, pos: str, m: str, k: int = 4) -> DataFrame:
    """Expanding-window folds: with ``t = m div (k+1)``, fold j tests on the
    t positions from ``m - (k-j) t`` and trains on every earlier position.
    Adds ``fold`` and ``role``; rows outside a fold are not emitted."""
    t = F.floor(F.col(m) / (k + 1))
    f = df.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col(m) - (F.lit(k) - F.col("fold")) * t
    role = F.when((F.col(pos) >= start) & (F.col(pos) < start + t), F.lit("test")).when(
        F.col(pos) < start, F.lit("train"))
    return f.withColumn("role", role).where((t > 0) & F.col("role").isNotNull()).withColumn(
        "fold", F.col("fold").cast("int"))


def random_split(df: DataFrame, key: str, seed, test: float = 0.33, val: float = 0.33,
                 n_rows: int | None = None) -> DataFrame:
    """Exact-size repeatable split: rows ranked by a hash of (seed, key);
    the first ceil(test n) are 'test', the next ceil(val (n - test)) 'val',
    the rest 'train'."""
    u = hash_uniform(seed, "split", F.col(key))
    n_rows = df.count() if n_rows is None else n_rows
    b = bucket_count(n_rows)
    r = global_rank(df.withColumn("_u", u), [F.col("_u"), F.col(key)], uniform_buckets(F.col("_u"), b))
    n = F.col(COUNT)
    test_n = F.ceil(n * F.lit(test))
    val_n = F.ceil((n - test_n) * F.lit(val))
    split = (
        F.when(F.col(RANK) < test_n, F.lit("test"))
        .when(F.col(RANK) < test_n + val_n, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return r.withColumn("split", split).drop("_u", RANK, COUNT)


def tail_split(pos: Column, n: Column) -> Column:
    """Positional split of rows in key order: last n div 5 test, last r div 5
    of the rest val, others train (``chrono_split`` over rows)."""
    return chrono_split(pos, n, 4)


# Draws are found by level: level L holds the draws in [2^-(L+1), 2^-L), the
# last one all smaller draws.
LEVELS = 40
# Expected picks in one walk over steps.
_PICKS = 16


def sample_batches(df: DataFrame, key: str, size: int, steps: int, seed) -> DataFrame:
    """For every step, ``min(size, n)`` distinct rows: those with the smallest
    draws of that step. A draw depends on (seed, step, key) alone, so reruns
    and repartitioning give the same batches, and rows added later can only
    take places from rows picked before. Rows sharing a key count once.

    Hashing every (row, step) pair would cost n * steps. Instead each row
    walks the steps at which its draw falls into a level by geometric gaps,
    level by level from the smallest draws up. The row count decides only how
    many levels are read; if a step has too few rows, one more is."""
    keys = df.select(key).distinct()
    n = keys.count()
    k = min(size, n)
    if k == 0:
        return df.sparkSession.createDataFrame([], f"step int, {key} long")
    lowest = min(LEVELS, max(0, math.floor(math.log2(n / (k + 8 * math.sqrt(k) + 8)))))
    while True:
        picked = written(_smallest_draws(keys, key, k, steps, seed, lowest), "sample-batches")
        if lowest == 0 or picked.count() == k * steps:
            return picked
        lowest -= 1


def _smallest_draws(keys: DataFrame, key: str, k: int, steps: int, seed, lowest: int) -> DataFrame:
    walks = []
    for level in range(lowest, LEVELS + 1):
        # The chance of a draw in this level, given that it is in no later one.
        chance = 2.0**-LEVELS if level == LEVELS else 1 / (2.0 ** (level + 1) - 1)
        length = math.ceil(_PICKS / chance)
        hits = min(length, steps) * chance
        gaps = math.ceil(hits + 8 * math.sqrt(hits) + 4)
        log_miss = math.log1p(-chance) if chance < 1 else -math.inf
        walks += [(level, start, min(start + length, steps), gaps, log_miss) for start in range(0, steps, length)]
    plan = keys.sparkSession.createDataFrame(walks, "level int, start int, until int, gaps int, log_miss double")
    # A few rows for each level; their number depends on ``steps`` only.
    # Few keys may still have many walks, so the walks are dealt out anew.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = keys.join(F.broadcast(plan)).repartition(parts, key, "level", "start")
    gaps = F.transform(F.sequence(F.lit(1), F.col("gaps")), lambda i: (
        F.floor(F.log(fast_uniform(seed, "gap", F.col(key), F.col("level"), F.col("start"), i)) / F.col("log_miss")) + 1).cast("long"))
    at = F.aggregate(gaps, F.array((F.col("start") - 1).cast("long")), lambda got, g: F.when(
        F.element_at(got, -1) < F.col("until"), F.concat(got, F.array(F.element_at(got, -1) + g))).otherwise(got))
    found = rows.select(key, "level", F.explode(F.filter(F.slice(at, 2, 1 << 20), lambda s: s < F.col("until"))).alias("step"))
    # One exchange by step serves both the choice of level and the ranking.
    draws = found.repartition("step").groupBy("step", key).agg(F.max("level").alias("level"))
    order = Window.partitionBy("step").orderBy(F.desc("level"), fast_uniform(seed, "batch", F.col("step"), F.col(key)), key)
    return draws.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).select(F.col("step").cast("int"), key)


def epoch_batches(df: DataFrame, key: str, size: int, epochs: int, seed, n_rows: int | None = None) -> DataFrame:
    """Every row once per epoch at a rank set by a hash of (seed, epoch, key);
    batch = rank div size."""
    n_rows = df.count() if n_rows is None else n_rows
    b = bucket_count(n_rows)
    e = df.select(key).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    e = e.withColumn("_u", hash_uniform(seed, "epoch", F.col("epoch"), F.col(key)))
    r = global_rank(e, [F.col("_u"), F.col(key)], uniform_buckets(F.col("_u"), b), partition_keys=["epoch"])
    return r.select(F.col("epoch").cast("int"), key, F.floor(F.col(RANK) / size).cast("int").alias("batch"))
