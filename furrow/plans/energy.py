"""Jobs scoring and evaluating the stored energy forecaster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.scoring import score_network
from furrow.operators.splits import chrono_split
from furrow.operators.windows import M, POS, values_of
from furrow.plans.meters import appliance_windows
from furrow.plans.tumours import stored_weights

ENERGY_RUN = 5103
UNITS = 16


def lstm_spec(units: int = UNITS, n_out: int = 1) -> dict:
    return {"cells": [("lstm", units)], "readout": "last", "n_out": n_out, "in_features": 1}


def stored_lstm(spark: SparkSession, data_dir: str, run_id: int = ENERGY_RUN) -> dict:
    """The stored cell, renamed to the kernel names the scorer uses."""
    p = stored_weights(spark, data_dir, run_id)
    return {"lstm_0/kernel": p["lstm_0/kernel"], "lstm_0/bias": p["lstm_0/bias"],
            "output/kernel": p["output/kernel"], "output/bias": p["output/bias"]}


def forecasts_with_windows(spark: SparkSession, data_dir: str, columns: list[str], only: Column | None = None) -> DataFrame:
    """The forecast of every 28/1/14 window, or of those that ``only``
    selects, with the given ``columns`` of the window: house_id, anchor_ts,
    x_rows, target_ts, actual, split."""
    params = stored_lstm(spark, data_dir)
    w = appliance_windows(spark, data_dir, 28, 1, 14).withColumn("split", chrono_split(F.col(POS), F.col(M), 4))
    w = (w if only is None else w.where(only)).withColumnsRenamed({"anchor": "anchor_ts"}).withColumns({
        "target_ts": F.element_at(values_of("y_rows", "ts"), 1),
        "actual": F.element_at(values_of("y_rows", "appliances_wh"), 1)})
    w = w.select(*columns, values_of("x_rows", "appliances_wh").alias("x"))
    units = params["lstm_0/kernel"].shape[1] // 4
    s = score_network(w, params, lstm_spec(units), "x", 28, columns)
    return s.select(*columns, F.element_at("forecast", 1).alias("forecast"))


def score_energy_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every window's target by the stored one-layer LSTM."""
    return forecasts_with_windows(spark, data_dir, ["house_id", "anchor_ts"])


def energy_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast next to the reading observed at its target time. The
    target is carried inside the window, so tied times cannot duplicate rows."""
    f = forecasts_with_windows(spark, data_dir, ["house_id", "anchor_ts", "target_ts", "actual"])
    return f.select("house_id", "anchor_ts", "target_ts", "forecast", "actual",
                    (F.col("forecast") - F.col("actual")).alias("error"))


def energy_fit_diagnosis(spark: SparkSession, data_dir: str, base_error: float = 10000.0,
                         tolerance: float = 0.1) -> DataFrame:
    """High bias (train MSE above base) and high variance (val MSE above
    train MSE by more than the tolerance) per house."""
    f = forecasts_with_windows(spark, data_dir, ["house_id", "actual", "split"])
    e2 = (F.col("forecast") - F.col("actual")) ** 2
    g = f.groupBy("house_id").agg(
        F.avg(F.when(F.col("split") == "train", e2)).alias("train_mse"),
        F.avg(F.when(F.col("split") == "val", e2)).alias("val_mse"),
        F.avg(F.when(F.col("split") == "test", e2)).alias("test_mse"),
    )
    return g.select("house_id", "train_mse", "val_mse", "test_mse",
                    (F.col("train_mse") > F.lit(base_error)).alias("high_bias"),
                    (F.col("val_mse") > F.col("train_mse") * F.lit(1 + tolerance)).alias("high_variance"))


def energy_forecast_rmse_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows, RMSE and mean actual per house and split."""
    f = forecasts_with_windows(spark, data_dir, ["house_id", "actual", "split"])
    e2 = (F.col("forecast") - F.col("actual")) ** 2
    return f.groupBy("house_id", "split").agg(
        F.count(F.lit(1)).alias("windows"), F.sqrt(F.avg(e2)).alias("rmse"), F.avg("actual").alias("mean_actual"))


def energy_forecast_trace(spark: SparkSession, data_dir: str, index: int = 0) -> DataFrame:
    """Inputs, actual and forecast of the test window at position ``index``
    (in anchor order) of every house."""
    test_start = F.col(M) - F.floor(F.col(M) / 5)
    chosen = forecasts_with_windows(spark, data_dir, ["house_id", "x_rows", "target_ts", "actual"],
                                    (F.col("split") == "test") & (F.col(POS) == test_start + index))
    inputs = chosen.select("house_id", F.posexplode("x_rows").alias("p", "r")).select(
        "house_id", F.lit("input").alias("kind"), (F.col("p") + 1).cast("int").alias("position"),
        F.col("r.ts").alias("ts"), F.col("r.appliances_wh").alias("value"))
    target = chosen.select("house_id", "target_ts", "actual", "forecast").select(
        "house_id", F.inline(F.array(
            F.struct(F.lit("actual").alias("kind"), F.lit(1).alias("position"), F.col("target_ts").alias("ts"),
                     F.col("actual").alias("value")),
            F.struct(F.lit("forecast").alias("kind"), F.lit(1).alias("position"), F.col("target_ts").alias("ts"),
                     F.col("forecast").alias("value")),
        )))
    return inputs.unionByName(target)
