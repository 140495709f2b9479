"""Labelled tumour measurements read from a delimited file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_FEATURES = 30
FEATURES = [f"rv_{i}" for i in range(1, N_FEATURES + 1)]


def _normalised(raw: DataFrame) -> DataFrame:
    d = F.upper(F.trim(F.col("diagnosis")))
    # A row without an id cannot be told apart from others, so a missing id
    # counts as a missing value.
    any_null = F.col("sample_id").isNull()
    for c in FEATURES:
        any_null = any_null | F.col(c).isNull()
    return raw.select(
        "sample_id",
        d.alias("diagnosis"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        any_null.alias("has_null"),
    )


def clean_samples(raw: DataFrame) -> DataFrame:
    """Normalise the diagnosis, drop rows without a B/M label or with a
    missing measurement, count identical rows once, and drop a sample id whose
    remaining rows disagree. One min/max aggregate per sample id finds the
    disagreeing ids in the same pass that removes repeats."""
    n = _normalised(raw).where(F.col("diagnosis").isin("B", "M") & ~F.col("has_null"))
    row = F.struct("diagnosis", "features")
    per_id = n.groupBy("sample_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    kept = per_id.where(F.col("lo") == F.col("hi"))
    label = F.when(F.col("lo.diagnosis") == "M", 1).otherwise(0).cast("int")
    return kept.select(
        "sample_id",
        label.alias("label"),
        F.when(label == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1), F.lit(0))).alias("onehot"),
        F.col("lo.features").alias("features"),
    )


def drop_counts(raw: DataFrame) -> DataFrame:
    """Rows dropped per reason (bad_label, missing_value, repeat,
    conflicting_id) and rows kept, as a long (reason, rows) table."""
    n = _normalised(raw)
    labelled = F.col("diagnosis").isin("B", "M")
    usable = n.where(labelled & ~F.col("has_null"))
    row = F.struct("diagnosis", "features")
    per_id = usable.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    same = F.col("lo") == F.col("hi")
    by_id = per_id.groupBy().agg(
        F.coalesce(F.sum(F.when(same, F.col("n") - 1)), F.lit(0)).cast("long").alias("repeat"),
        F.coalesce(F.sum(F.when(~same, F.col("n"))), F.lit(0)).cast("long").alias("conflicting_id"),
        F.count_if(same).alias("kept"),
    ).select(F.inline(F.array(
        F.struct(F.lit("repeat").alias("reason"), F.col("repeat").alias("rows")),
        F.struct(F.lit("conflicting_id").alias("reason"), F.col("conflicting_id").alias("rows")),
        F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows")),
    )))
    by_row = n.groupBy().agg(
        F.count_if(~labelled | F.col("diagnosis").isNull()).alias("bad_label"),
        F.count_if(labelled & F.col("has_null")).alias("missing_value"),
    ).select(F.inline(F.array(
        F.struct(F.lit("bad_label").alias("reason"), F.col("bad_label").alias("rows")),
        F.struct(F.lit("missing_value").alias("reason"), F.col("missing_value").alias("rows")),
    )))
    return by_row.unionByName(by_id)


def unlabelled_samples(raw: DataFrame) -> DataFrame:
    """(sample_id, missing, features) for samples that no row gives a diagnosis.
    ``missing`` counts measurements that are null or NaN. Of different rows of a
    sample, that with the fewest missing counts. Rows without id are left out."""
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in FEATURES]
    missing = sum((v.isNull().cast("int") for v in values[1:]), values[0].isNull().cast("int"))
    labelled = F.coalesce(F.upper(F.trim("diagnosis")).isin("B", "M"), F.lit(False))
    rows = raw.where("sample_id is not null").select("sample_id", labelled.alias("labelled"), F.struct(missing.alias("missing"), F.array(*values).alias("features")).alias("row"))
    return rows.groupBy("sample_id").agg(F.bool_or("labelled").alias("labelled"), F.min("row").alias("row")).where("not labelled").select("sample_id", "row.*")
