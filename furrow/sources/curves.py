"""Observations of regression experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.parsing import is_finite


def clean_points(raw: DataFrame) -> DataFrame:
    """Rows with finite x and y1 (and finite y2 where present), repeats once."""
    ok = is_finite(F.col("x")) & is_finite(F.col("y1")) & (F.col("y2").isNull() | is_finite(F.col("y2")))
    return raw.where(ok).select("obs_id", "experiment", "x", "y1", "y2").distinct()


def experiment_points(clean: DataFrame, experiment: str) -> DataFrame:
    return clean.where(F.col("experiment") == experiment)


def product_target(clean: DataFrame) -> DataFrame:
    """The paired experiment with a derived product target y1 * y2."""
    p = experiment_points(clean, "paired_lines")
    return p.select("obs_id", "x", "y1", "y2", (F.col("y1") * F.col("y2")).alias("y_product"))
