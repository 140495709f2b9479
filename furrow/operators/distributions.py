"""Small summaries of how values are distributed, which can be merged.

A summary holds the number of values, the extremes and a KLL sketch. With
``SKETCH_SIZE`` a share read from a sketch is off by about 0.0015, however
many values it has seen and however often it was merged. NaN counts as larger
than any number; sketches leave it out, so it has a count of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 2000
#: Shares at which two distributions are compared; adds at most 1 / GRID to the error.
GRID = 500


def summaries(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One summary of the non-null ``value`` per combination of ``keys``."""
    v = F.col(value).cast("double")
    number = F.when(~F.isnan(v), v)
    return df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("n"), F.count(number).alias("numbers"), F.min(v).alias("low"), F.max(v).alias("high"),
        F.kll_sketch_agg_double(number, F.lit(SKETCH_SIZE)).alias("sketch"))


def merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries of all values behind ``parts``, per combination of ``keys``."""
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("numbers").alias("numbers"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def largest_difference(a: str, b: str) -> Column:
    """Largest difference, over all values v, between the shares of values not
    above v in two summaries held in struct columns (Kolmogorov-Smirnov)."""
    grid = F.array(*(F.lit(i / GRID) for i in range(1, GRID + 1)))

    def steps(s: str, sign: int) -> Column:
        """Values at which the share grows by one part of the grid."""
        part = F.lit(sign / GRID) * F.col(f"{s}.numbers") / F.col(f"{s}.n")
        values = F.when(F.col(f"{s}.numbers") > 0, F.kll_sketch_get_quantile_double(f"{s}.sketch", grid)).otherwise(F.array().cast("array<double>"))
        return F.transform(values, lambda v: F.struct(v.alias("value"), part.alias("part")))

    def step(so_far: Column, at: Column) -> Column:
        # Equal values count together, so a difference stands once the next value comes.
        stands = F.when(so_far["value"] < at["value"], F.abs(so_far["apart"])).otherwise(0.0)
        return F.struct(at["value"].alias("value"), (so_far["apart"] + at["part"]).alias("apart"), F.greatest(so_far["most"], stands).alias("most"))

    start = F.struct(F.lit(float("-inf")).alias("value"), F.lit(0.0).alias("apart"), F.lit(0.0).alias("most"))
    return F.aggregate(F.array_sort(F.concat(steps(a, 1), steps(b, -1))), start, step, lambda end: F.least(F.lit(1.0), F.greatest(end["most"], F.abs(end["apart"]))))
