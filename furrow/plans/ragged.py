"""Jobs over variable-length recorded sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.operators import networks as N
from furrow.operators.scoring import by_length, list_array, map_batches, ragged_tensor, score_ragged, step_counts
from furrow.operators.splits import random_split
from furrow.operators.training import FitConfig, fit_network
from furrow.operators.windows import pad_sequences
from furrow.plans.tumours import stored_weights
from furrow.session import collect_bounded, run_dir
from furrow.sources import checkpoints as ck
from furrow.sources.tables import read_table

GRU_RUN = 5105
WIDTH = 2


def raw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ragged_series")


def has_null(col: str) -> F.Column:
    return F.exists(F.col(col), lambda s: s.isNull() | F.exists(s, lambda v: v.isNull() | F.isnan(v)))


def ragged_padded_sequences(spark: SparkSession, data_dir: str, max_len: int = 60) -> DataFrame:
    """Sequences cut or padded with zero steps to ``max_len``, with their
    true lengths."""
    p = pad_sequences(raw_series(spark, data_dir), "x", max_len, WIDTH)
    return p.select("seq_id", "seq_len", "padded", "y")


def score_ragged_gru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state and prediction of the stored GRU over every sequence,
    honouring each true length; a NULL inside gives NULL outputs."""
    p = stored_weights(spark, data_dir, GRU_RUN)
    units = p["gru_0/candidate/bias"].shape[0]
    spec = {"cells": [("gru", units)], "readout": "last", "n_out": p["output/bias"].shape[0], "in_features": WIDTH}
    return score_ragged(raw_series(spark, data_dir), p, spec, "x", WIDTH, ["seq_id"]).select(
        "seq_id", "seq_len", "final_state", "prediction")


def ragged_variable_length_fit(spark: SparkSession, data_dir: str, max_len: int = 60, seed: int = 7,
                               units: int = 16, out_dir: str | None = None) -> DataFrame:
    """Predict the step after each sequence with a GRU whose state freezes
    past each true length, so padding never changes a forecast; per split
    the sequence count, RMSE over both values and the RMSE of the training
    mean of y."""
    out_dir = out_dir or run_dir(spark, "ragged_variable_length_fit")
    p = ragged_padded_sequences(spark, data_dir, max_len).where((F.col("seq_len") > 0) & ~has_null("padded"))
    p = random_split(p, "seq_id", seed).persist(StorageLevel.MEMORY_AND_DISK)
    spec = {"cells": [("gru", units)], "readout": "last", "n_out": WIDTH, "in_features": WIDTH}
    examples = p.where(F.col("split") != "test").select(
        F.col("seq_id").alias("id"), F.when(F.col("split") == "train", "train").otherwise("val").alias("role"),
        F.flatten(F.slice("padded", F.lit(1), F.col("seq_len"))).alias("x"), "y", F.col("seq_len").alias("len"))
    cfg = FitConfig(lr=0.01, batch=70, steps=1200, steps_per_round=400, seed=seed)
    fit = fit_network(examples, spec, None, cfg)
    ck.write_checkpoint(ck.params_frame(spark, fit.params, 0, "ragged_variable_length", fit.state["t"]),
                        f"{out_dir}/checkpoint")
    mean_y = collect_bounded(p.where(F.col("split") == "train").select(F.posexplode("y").alias("i", "v"))
                             .groupBy("i").agg(F.avg("v").alias("m")), WIDTH, "target means")
    means = [0.0] * WIDTH
    for r in mean_y:
        means[int(r["i"])] = float(r["m"])
    params = fit.params

    def fn(b):
        X = np.asarray(b.column("padded").flatten().flatten().to_numpy(zero_copy_only=False),
                       dtype=np.float64).reshape(-1, max_len, WIDTH)
        ln = np.asarray(b.column("seq_len").to_numpy(), dtype=np.int64)
        pred = np.zeros((len(X), WIDTH))
        for s in range(0, len(X), 2048):
            pred[s:s + 2048], _ = N.forward(params, spec, X[s:s + 2048], lengths=ln[s:s + 2048])
        return {"forecast": list_array(pred)}

    scored = map_batches(p, ["seq_id", "split", "y"], fn,
                         T.StructType([T.StructField("forecast", T.ArrayType(T.DoubleType(), False))]))
    scored.write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    p.unpersist()
    s = spark.read.parquet(f"{out_dir}/forecasts")
    m = F.array(*[F.lit(v) for v in means])
    se = F.aggregate(F.zip_with("forecast", "y", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, v: a + v)
    be = F.aggregate(F.zip_with(m, "y", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, v: a + v)
    return s.groupBy("split").agg(F.count(F.lit(1)).alias("sequences"),
                                  F.sqrt(F.sum(se) / F.sum(F.size("y"))).alias("rmse"),
                                  F.sqrt(F.sum(be) / F.sum(F.size("y"))).alias("baseline_rmse"))


def ragged_sequence_to_sequence(spark: SparkSession, data_dir: str, seed: int = 7, units: int = 16,
                                out_dir: str | None = None) -> DataFrame:
    """One shared projection applied at every step of a GRU forecasts the
    next step (the last step's target is y); per split the forecast step
    count, RMSE and the RMSE of repeating the current step."""
    out_dir = out_dir or run_dir(spark, "ragged_sequence_to_sequence")
    raw = raw_series(spark, data_dir).where((F.size("x") > 0) & ~has_null("x") & ~F.exists("y", lambda v: v.isNull()))
    seqs = raw.select("seq_id", "x", F.concat(F.slice("x", 2, F.size("x")), F.array("y")).alias("targets"))
    seqs = random_split(seqs, "seq_id", seed).persist(StorageLevel.MEMORY_AND_DISK)
    spec = {"cells": [("gru", units)], "readout": "sequence", "n_out": WIDTH, "in_features": WIDTH}
    examples = seqs.where(F.col("split") != "test").select(
        F.col("seq_id").alias("id"), F.when(F.col("split") == "train", "train").otherwise("val").alias("role"),
        F.flatten("x").alias("x"), F.flatten("targets").alias("y"), F.size("x").alias("len"))
    cfg = FitConfig(lr=0.01, batch=70, steps=900, steps_per_round=300, seed=seed)
    fit = fit_network(examples, spec, None, cfg)
    ck.write_checkpoint(ck.params_frame(spark, fit.params, 0, "ragged_sequence_to_sequence", fit.state["t"]),
                        f"{out_dir}/checkpoint")
    params = fit.params

    def fn(b):
        ln = step_counts(b.column("x"))
        n = len(ln)
        sse = np.zeros(n)
        base = np.zeros(n)
        flat = []
        preds = [None] * n
        for idx in by_length(np.argsort(ln, kind="stable"), ln, 256):
            X, _, _ = ragged_tensor(b.column("x").take(pa.array(idx)), WIDTH)
            Y, _, _ = ragged_tensor(b.column("targets").take(pa.array(idx)), WIDTH)
            pr, _ = N.forward(params, spec, X, lengths=ln[idx])
            for j, i in enumerate(idx):
                L = int(ln[i])
                preds[i] = pr[j, :L]
                sse[i] = float(((pr[j, :L] - Y[j, :L]) ** 2).sum())
                base[i] = float(((X[j, :L] - Y[j, :L]) ** 2).sum())
        for i in range(n):
            flat.append(preds[i].reshape(-1))
        vals = np.concatenate(flat) if flat else np.zeros(0)
        offs = np.concatenate([[0], np.cumsum([len(f) // WIDTH for f in flat])]).astype(np.int32)
        inner = pa.ListArray.from_arrays(pa.array(np.arange(0, len(vals) + 1, WIDTH, dtype=np.int32)),
                                         pa.array(vals, pa.float64()))
        outer = pa.ListArray.from_arrays(pa.array(offs), inner)
        return {"forecast": outer, "sse": pa.array(sse), "base_sse": pa.array(base),
                "steps": pa.array(ln.astype(np.int64))}

    added = T.StructType([
        T.StructField("forecast", T.ArrayType(T.ArrayType(T.DoubleType(), False), False)),
        T.StructField("sse", T.DoubleType()), T.StructField("base_sse", T.DoubleType()),
        T.StructField("steps", T.LongType()),
    ])
    scored = map_batches(seqs.select("seq_id", "split", "x", "targets"), ["seq_id", "split"], fn, added)
    scored.write.mode("overwrite").parquet(f"{out_dir}/forecasts")
    seqs.unpersist()
    s = spark.read.parquet(f"{out_dir}/forecasts")
    return s.groupBy("split").agg(F.sum("steps").alias("steps"),
                                  F.sqrt(F.sum("sse") / (F.sum("steps") * WIDTH)).alias("rmse"),
                                  F.sqrt(F.sum("base_sse") / (F.sum("steps") * WIDTH)).alias("baseline_rmse"))
