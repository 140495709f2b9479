"""Model parameters saved as a table.

A checkpoint is a set of rows (run_id, model, step, name, shape, vals,
saved_at), one per parameter, with ``vals`` row-major: element (i, j) of an
[a, b] parameter sits at i * b + j. Tables are appended to, never rewritten.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.arrays import shape_product
from furrow.sources import store
from furrow.session import collect_bounded

PARAM_SCHEMA = T.StructType([
    T.StructField("param_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("vals", T.ArrayType(T.DoubleType())),
    T.StructField("saved_at", T.TimestampType()),
])

# Largest number of parameter values a job brings to the driver.
MAX_PARAM_VALUES = 20_000_000


def latest_saves(params: DataFrame) -> DataFrame:
    """One row per (run, step, name): the latest save, ties to larger id."""
    w = params.groupBy("run_id", "step", "name").agg(
        F.max(F.struct("saved_at", "param_id", "model", "shape", "vals")).alias("w")
    )
    return w.select(
        "run_id", "step", "name",
        F.col("w.model").alias("model"), F.col("w.shape").alias("shape"),
        F.col("w.vals").alias("vals"), F.col("w.saved_at").alias("saved_at"),
        F.col("w.param_id").alias("param_id"),
    ).withColumn("complete", F.size("vals").cast("long") == shape_product(F.col("shape")))


def value_summaries(params: DataFrame) -> DataFrame:
    """Mean, population standard deviation, largest and smallest value of every
    saved parameter, one row each. Parameters without values, with a null or NaN
    among them, or with fewer or more than their shape needs give no rows."""
    vals = F.col("vals")
    usable = (F.size(vals) > 0) & ~F.exists(vals, lambda v: v.isNull() | F.isnan(v)) & (F.size(vals) == shape_product(F.col("shape")))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    means = params.where(usable).withColumn("_mean", total(vals) / F.size(vals))
    spread = F.sqrt(total(F.transform(vals, lambda v: (v - F.col("_mean")) * (v - F.col("_mean")))) / F.size(vals))
    metrics = {"mean": F.col("_mean"), "stddev": spread, "max": F.array_max(vals), "min": F.array_min(vals)}
    rows = F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in metrics.items())))
    return means.select("run_id", "step", "name", "saved_at", "param_id", rows)


def latest_checkpoint(params: DataFrame) -> DataFrame:
    """The newest checkpoint of every run of which no save is incomplete, one
    row per parameter."""
    s = latest_saves(params)
    complete = F.coalesce(F.size("vals").cast("long") == shape_product(F.col("shape")), F.lit(False))
    steps = params.groupBy("run_id", "step").agg(F.bool_and(complete).alias("ok"))
    best = steps.where("ok").groupBy("run_id").agg(F.max("step").alias("step"))
    return s.join(best, ["run_id", "step"]).select("run_id", "name", "model", "step", "shape", "vals")


def checkpoint_steps(params: DataFrame, run_id: int) -> DataFrame:
    """All complete checkpoints of one run, one row per (step, name)."""
    s = latest_saves(params).where(F.col("run_id") == run_id)
    ok = s.groupBy("step").agg(F.bool_and("complete").alias("ok")).where("ok").select("step")
    return s.join(ok, "step").select("run_id", "step", "name", "model", "shape", "vals")


def rename_params(checkpoint: DataFrame, run_id: int, name_map: dict[str, str]) -> DataFrame:
    """Mapped parameters of one run under new names; others are left out."""
    spark = checkpoint.sparkSession
    mapping = spark.createDataFrame(list(name_map.items()), "old_name string, new_name string")
    src = checkpoint.where(F.col("run_id") == run_id).select(
        F.col("name").alias("old_name"), "shape", "vals"
    )
    return F.broadcast(mapping).join(src, "old_name").select("new_name", "old_name", "shape", "vals")


def load_params(checkpoint: DataFrame, run_id: int | None = None) -> dict[str, np.ndarray]:
    """Bring one run's parameters to the driver as arrays of their shapes.

    Parameters are bounded by the model's architecture, not by data, and the
    total count is checked before anything is used.
    """
    df = checkpoint if run_id is None else checkpoint.where(F.col("run_id") == run_id)
    rows = collect_bounded(df.select("name", "shape", "vals"), 10_000, "model parameters")
    total = sum(len(r["vals"]) for r in rows)
    if total > MAX_PARAM_VALUES:
        raise ValueError(f"model has {total} values; more than {MAX_PARAM_VALUES}")
    out = {}
    for r in rows:
        shape = tuple(int(d) for d in r["shape"])
        vals = np.asarray(r["vals"], dtype=np.float64)
        if vals.size != int(np.prod(shape)):
            raise ValueError(f"parameter {r['name']} has {vals.size} values for shape {shape}")
        out[r["name"]] = vals.reshape(shape)
    return out


def params_frame(spark: SparkSession, params: dict[str, np.ndarray], run_id: int, model: str,
                 step: int, first_param_id: int = 0, saved_at: _dt.datetime | None = None) -> DataFrame:
    """A checkpoint DataFrame for in-memory parameters of a fitted model."""
    when = saved_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for i, (name, arr) in enumerate(sorted(params.items())):
        a = np.asarray(arr, dtype=np.float64)
        shape = [int(d) for d in a.shape] or [1]
        rows.append((first_param_id + i, int(run_id), model, int(step), name, shape,
                     [float(v) for v in a.reshape(-1)], when))
    return spark.createDataFrame(rows, PARAM_SCHEMA)


def write_checkpoint(params: DataFrame, table: str) -> None:
    """Append checkpoint rows to a parameter table, partitioned by run."""
    params.write.mode("append").partitionBy("run_id").parquet(table)


def read_checkpoint_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def with_new_run(checkpoint: DataFrame, run_id: int) -> DataFrame:
    """Checkpoint rows restated under another run id, with fresh ids."""
    return checkpoint.select(
        F.abs(F.xxhash64(F.lit(run_id), F.col("step"), F.col("name"))).alias("param_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "model", "step", "name", "shape", "vals",
        F.current_timestamp().alias("saved_at"),
    )


def save_model(spark: SparkSession, table: str, params: dict[str, np.ndarray], fitted_on: DataFrame, run_id: int, model: str, step: int) -> int:
    """Commit weights, scaling and a fingerprint of the training rows as one new
    version of the model at ``table``; returns its number. Readers see all of
    them or none."""
    mark = F.xxhash64(*fitted_on.columns)
    seen = fitted_on.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.pmod(mark, F.lit(1 << 31))), F.lit(0)).alias("mark")).first()
    version = (store.latest_version(spark, table) or 0) + 1
    fingerprint = {"data/fingerprint": np.array([seen["rows"], seen["mark"] % (1 << 53)])}
    store.commit(params_frame(spark, params | fingerprint, run_id, model, step), table, version)
    return version


def load_model(spark: SparkSession, table: str) -> dict[str, np.ndarray]:
    """The parameters of the newest model committed whole."""
    rows = store.read_latest(spark, table)
    if rows is None:
        raise FileNotFoundError(f"no model at {table}")
    return load_params(rows)
