"""Time between neighbouring readings of keyed series, and gaps in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.operators.joins import join_hot
from furrow.operators.ordering import RANK

BLOCK = 100_000
#: Steps in one bucket differ by less than so many microseconds.
_BUCKET = 1 << 16


def _previous(rows: DataFrame, keys: list[str], column: str, reach: int) -> DataFrame:
    """Add ``_before``, ``column`` of the previous row by rank, if it is at most
    ``reach`` ranks back. A series is cut into blocks; the last rows of each go to
    the next block too."""
    block = F.floor(F.col(RANK) / BLOCK)
    spread = rows.withColumn("_block", F.explode(F.array_compact(F.array(block, F.when(F.col(RANK) % BLOCK >= BLOCK - reach, block + 1)))))
    before = F.lag(column).over(Window.partitionBy(*keys, "_block").orderBy(RANK))
    return spread.withColumn("_before", before).where(F.col("_block") == block).drop("_block")


def steps(ranked: DataFrame, keys: list[str], time: str) -> DataFrame:
    """(keys, _rank, step) for every row but the first of its series in
    ``ranked`` (with ``_rank``): microseconds since the row before."""
    micros = ranked.select(*keys, RANK, F.unix_micros(time).alias("_at"))
    return _previous(micros, keys, "_at", 1).where("_before is not null").select(*keys, RANK, (F.col("_at") - F.col("_before")).alias("step"))


def middle_steps(found: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, twice): twice the exact median step of each series, which is whole.

    Equal steps are counted first. The counts of narrow buckets then tell which
    bucket holds the middle, and only that one is ordered. A series has few
    buckets, as steps of an hour or more can't be many."""
    counts = found.groupBy(*keys, "step").agg(F.count("*").alias("n")).withColumn("_bucket", F.expr(f"step div {_BUCKET}"))

    def so_far(*by):
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("n").alias("n"))
    buckets = buckets.withColumns({"_below": so_far("_bucket"), "_all": F.sum("n").over(Window.partitionBy(*keys))})
    middle = F.array(F.expr("(_all - 1) div 2"), F.expr("_all div 2"))
    held = buckets.withColumn("_places", F.filter(middle, lambda k: (k >= F.col("_below")) & (k < F.col("_below") + F.col("n")))).where("size(_places) > 0")
    inside = counts.join(held.select(*keys, "_bucket", "_below", "_places"), [*keys, "_bucket"]).withColumn("_first", F.col("_below") + so_far("_bucket", "step"))
    hits = F.size(F.filter("_places", lambda k: (k >= F.col("_first")) & (k < F.col("_first") + F.col("n"))))
    return inside.groupBy(*keys).agg(F.sum(F.col("step") * hits).alias("twice"))


def gaps(found: DataFrame, middle: DataFrame, keys: list[str]) -> DataFrame:
    """The steps longer than one and a half times the series' median."""
    return join_hot(found, middle, keys, "inner", F.xxhash64(RANK)).where("4 * step > 3 * twice").select(*found.columns)


def windows_over_gaps(found: DataFrame, keys: list[str], span: int) -> DataFrame:
    """(keys, gap_windows): how many windows hold a gap, of those that start at
    every row and take ``span`` steps. ``found`` has the gaps with ``_windows``,
    the series' number of windows.

    A gap adds the windows that reach it but not the gap before, so windows are
    counted without being built."""
    k = F.col(RANK) - 1  # the step's first row
    lone = _previous(found.withColumn("_gap", k), keys, "_gap", span)
    first = F.greatest(k - (span - 1), F.coalesce(F.col("_before") + 1, F.lit(0)), F.lit(0))
    return lone.groupBy(*keys).agg(F.sum(F.greatest(F.least(k, F.col("_windows") - 1) - first + 1, F.lit(0))).alias("gap_windows"))
