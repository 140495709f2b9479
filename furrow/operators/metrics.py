"""Evaluation aggregates, each a partial-plus-final Spark aggregate.

Every function takes ``by``: grouping columns (split, series, model), and
returns one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.functions.arrays import sum_squared_error
from furrow.operators.ordering import bucket_count, with_quantile_bucket
from furrow.session import collect_bounded, written


def column_summary(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, population standard deviation, max and min over every
    non-NULL element of an array column (or of a scalar column)."""
    is_array = df.schema[col].dataType.typeName() == "array"
    src = df.select(*by, F.explode(col).alias("_v")) if is_array else df.select(*by, F.col(col).alias("_v"))
    src = src.where(F.col("_v").isNotNull())
    return src.groupBy(*by).agg(
        F.count("_v").alias("n"), F.avg("_v").alias("mean"), F.stddev_pop("_v").alias("std_pop"),
        F.max("_v").alias("max"), F.min("_v").alias("min"),
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max]; bin b (1-based) covers
    [lo + (b-1) w, lo + b w), the maximum falls in the last bin, and every
    value is in bin 1 when min equals max. Empty bins are included."""
    vals = df.where(F.col(col).isNotNull())
    lo_hi = collect_bounded(vals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")), 1, "range")[0]
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo_hi["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_lo"),
                           F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    w = (hi - lo) / bins
    if w > 0:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def array_errors(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, elements, sum of squared error, MSE and RMSE over all output
    elements of array columns (row-aligned, never broadcast across rows)."""
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size(y)).alias("elements"),
        F.sum(sum_squared_error(F.col(y), F.col(pred))).alias("sse"),
    )
    return g.withColumn("mse", F.col("sse") / F.col("elements")).withColumn("rmse", F.sqrt("mse"))


def scalar_errors(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, mse, rmse and r2 = 1 - RSS/TSS (NULL when TSS is 0) of scalar
    predictions. TSS is ``var_pop * n`` so one pass suffices."""
    e = F.col(pred) - F.col(y)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(e * e).alias("rss"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("tss"),
    )
    return g.select(
        *by, "rows",
        (F.col("rss") / F.col("rows")).alias("mse"),
        F.sqrt(F.col("rss") / F.col("rows")).alias("rmse"),
        F.when(F.col("tss") != 0, 1 - F.col("rss") / F.col("tss")).alias("r2"),
        "rss", "tss",
    )


def softmax_cross_entropy(logits: Column, label: Column) -> Column:
    """log(sum exp(logits)) - logits[label], shifted by the maximum so that
    large equal logits stay finite."""
    mx = F.array_max(logits)
    lse = mx + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - mx)))
    return lse - F.element_at(logits, label + 1)


def classification_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, accuracy, precision for class 1 (0 with no predicted 1) and the
    four cells of the two-class table."""
    lab, p = F.col(label), F.col(pred)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab == p).alias("correct"),
        F.count_if((p == 1) & (lab == 1)).alias("tp"),
        F.count_if((p == 1) & (lab != 1)).alias("fp"),
        F.count_if((p != 1) & (lab != 1)).alias("tn"),
        F.count_if((p != 1) & (lab == 1)).alias("fn"),
    )
    return g.withColumn("accuracy", F.col("correct") / F.col("rows")).withColumn(
        "precision", F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group: the chance a random positive
    (label 1) scores above a random negative, equal scores counting one half.
    NULL when a group lacks either class."""
    return auc_of_counts(df.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")), by)


def auc_of_counts(per_score: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``roc_auc`` from one row per group and distinct score ``_s``, with its
    numbers of positives ``_pos`` and negatives ``_neg``.

    The running count of negatives below each score is computed in score-range
    buckets plus the negatives of the earlier buckets, never in one task.
    """
    by = list(by)
    per_score = written(per_score, "score-counts")
    n_scores = per_score.count()
    b = with_quantile_bucket(per_score, "_s", bucket_count(n_scores, 500_000), "_b")
    tot = b.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    wk = Window.partitionBy(*by).orderBy("_b")
    off = tot.select(*by, "_b", F.coalesce(F.sum("_bneg").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)).alias("_off"))
    # One offset row per bucket is broadcast; per group and bucket the table
    # grows with the groups and is joined like any table.
    j = b.join(off if by else F.broadcast(off), [*by, "_b"])
    wr = Window.partitionBy(*by, "_b").orderBy("_s")
    j = j.withColumn("_below", F.col("_off") + F.coalesce(
        F.sum("_neg").over(wr.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    g = j.groupBy(*by).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"),
    )
    return g.select(
        *by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def confusion_matrix(df: DataFrame, label: str, pred: str, n_classes: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts of (actual, predicted) for every pair of classes, zeros
    included. The class grid is ``n_classes`` squared rows."""
    spark = df.sparkSession
    counts = df.groupBy(*by, F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    cell = F.explode(F.sequence(F.lit(0), F.lit(n_classes * n_classes - 1))).alias("_cell")
    base = counts.select(*by).distinct() if by else spark.range(1)
    grid = base.select(*by, cell).select(
        *by, F.floor(F.col("_cell") / n_classes).cast("int").alias("actual"),
        F.pmod(F.col("_cell"), F.lit(n_classes)).cast("int").alias("predicted"))
    return grid.join(counts, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
