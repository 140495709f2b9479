"""Jobs over regression-experiment observations and line models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import linear as lin
from furrow.operators.metrics import scalar_errors
from furrow.operators.ordering import COUNT, RANK, bucket_count, global_rank, with_quantile_bucket
from furrow.operators.splits import chrono_split, sample_batches
from furrow.plans.checkpoints import LATEST_CHECKPOINT_CTE
from furrow.session import collect_bounded, run_dir
from furrow.sources import checkpoints as ck
from furrow.sources import curves
from furrow.sources.tables import read_table

LINE_RUN = 5106


def ingest_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with finite values, repeated rows once."""
    return curves.clean_points(read_table(spark, data_dir, "curve_points"))


def experiment(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return curves.experiment_points(ingest_curve_points(spark, data_dir), name)


def paired_product_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired experiment with y_product = y1 * y2."""
    return curves.product_target(ingest_curve_points(spark, data_dir))


def line_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of y1 on x per experiment."""
    return lin.least_squares_line(ingest_curve_points(spark, data_dir), "x", "y1", by=["experiment"])


def paired_lines_multi_target_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One two-output linear model of (y1, y2) on x with R squared."""
    return lin.multi_target_fit(experiment(spark, data_dir, "paired_lines"), "x", ["y1", "y2"])


def positions(df: DataFrame, key: str = "obs_id") -> DataFrame:
    """0-based position of every row in ``key`` order (``_rank``) and the
    row count (``_n``), ranked in balanced key-range buckets."""
    n = df.count()
    b = with_quantile_bucket(df, key, bucket_count(n))
    return global_rank(b, [F.col(key)], F.col("_qb")).drop("_qb")


def cyclic_batches(df: DataFrame, key: str, size: int, steps: int) -> DataFrame:
    """Step i takes positions s..s+size-1, s = (i*size) mod (n-size), or 0
    when n equals size; no rows when n < size."""
    ranked = positions(df, key)
    n = ranked.select(COUNT).limit(1).collect()
    n = int(n[0][0]) if n else 0
    spark = df.sparkSession
    if n < size:
        return spark.createDataFrame([], f"step int, position long, {key} long")
    period = n - size
    plan = spark.range(steps).select(F.col("id").cast("int").alias("step"))
    start = F.lit(0) if period == 0 else F.pmod(F.col("step") * size, F.lit(period))
    plan = plan.select("step", F.explode(F.sequence(start, start + size - 1)).alias("position"))
    return plan.join(ranked.select(F.col(RANK).alias("position"), key, *[c for c in ranked.columns if c in ("x", "y1")]),
                     "position").select("step", F.col("position").cast("long"), key,
                                        *[c for c in ("x", "y1") if c in ranked.columns])


def line_cyclic_batches(spark: SparkSession, data_dir: str, size: int = 10, steps: int = 1000) -> DataFrame:
    """Deterministic cyclic mini-batches over 'step_line' in obs_id order."""
    b = cyclic_batches(experiment(spark, data_dir, "step_line"), "obs_id", size, steps)
    return b.select("step", "position", "obs_id")


def curve_sample_batches(spark: SparkSession, data_dir: str, experiment_name: str = "noisy_line",
                         size: int = 120, steps: int = 10000, seed: int = 7) -> DataFrame:
    """A fresh pseudo-random mini-batch of obs_ids for every step."""
    return sample_batches(experiment(spark, data_dir, experiment_name), "obs_id", size, steps, seed)


def line_sgd_cyclic(spark: SparkSession, data_dir: str, size: int = 10, steps: int = 1000, lr: float = 0.01) -> DataFrame:
    """Plain gradient descent from zero over cyclic batches of 'noisy_line';
    per step the cost before and the weight and bias after the update."""
    b = cyclic_batches(experiment(spark, data_dir, "noisy_line"), "obs_id", size, steps)
    stats = lin.ordered_statistics(lin.batch_statistics(b, "x", "y1"), steps)
    _, trace = lin.sgd_steps(stats, lin.LineState(), lr)
    return lin.trace_frame(spark, trace)


def line_adam_fit(spark: SparkSession, data_dir: str, size: int = 120, steps: int = 10000, lr: float = 0.01,
                  seed: int = 7, log_table: str | None = None, checkpoint_table: str | None = None) -> DataFrame:
    """Adam from zero on random mini-batches of 'noisy_line'; one row with
    the steps, the final weight and bias, and their MSE over all rows. The
    parameters and the cost of every step are written too."""
    pts = experiment(spark, data_dir, "noisy_line")
    b = sample_batches(pts, "obs_id", size, steps, seed).join(pts.select("obs_id", "x", "y1"), "obs_id")
    stats = lin.ordered_statistics(lin.batch_statistics(b, "x", "y1"), steps)
    state, trace = lin.adam_steps(stats, lin.LineState(), lr)
    out = run_dir(spark, "line-adam-fit")
    lin.trace_frame(spark, trace).withColumn("run", F.lit("line_adam_fit")).write.mode("append").parquet(log_table or f"{out}/log")
    ck.write_checkpoint(ck.params_frame(spark, {"weight": np.array([state.weight]), "bias": np.array([state.bias])},
                                        9106, "line_fit", state.step), checkpoint_table or f"{out}/params")
    full = lin.full_statistics(pts, "x", "y1")
    mse = lin.line_cost(state.weight, state.bias, full)
    return spark.createDataFrame([(int(state.step), float(state.weight), float(state.bias), float(mse))],
                                 "steps int, weight double, bias double, mse double")


def stored_line(spark: SparkSession, data_dir: str, run_id: int = LINE_RUN) -> tuple[float, float, int]:
    cp = ck.latest_checkpoint(read_table(spark, data_dir, "model_params")).where(F.col("run_id") == run_id)
    p = ck.load_params(cp)
    step = int(cp.select("step").limit(1).collect()[0][0])
    return float(p["weight"].reshape(-1)[0]), float(p["bias"].reshape(-1)[0]), step


def resume_line_fit(spark: SparkSession, data_dir: str, steps: int = 100, lr: float = 0.01,
                    checkpoint_table: str | None = None) -> DataFrame:
    """Continue full-batch descent of the stored line for ``steps`` steps
    from its latest checkpoint; stopping and resuming gives the same result
    because each step depends only on the current weights and the data."""
    w, b, s = stored_line(spark, data_dir)
    full = lin.full_statistics(experiment(spark, data_dir, "noisy_line"), "x", "y1")
    stats = [dict(full, step=s + i + 1) for i in range(steps)]
    state, _ = lin.sgd_steps(stats, lin.LineState(w, b, s), lr)
    ck.write_checkpoint(ck.params_frame(spark, {"weight": np.array([state.weight]), "bias": np.array([state.bias])},
                                        LINE_RUN, "line_fit", state.step), checkpoint_table or f"{run_dir(spark, 'resumed-line')}/params")
    mse = lin.line_cost(state.weight, state.bias, full)
    return spark.createDataFrame([(int(state.step), float(state.weight), float(state.bias), float(mse))],
                                 "step long, weight double, bias double, mse double")


def score_line_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """'noisy_line' observations with the stored line's prediction."""
    w, b, _ = stored_line(spark, data_dir)
    pts = experiment(spark, data_dir, "noisy_line")
    return pts.select("obs_id", "x", "y1", (F.lit(w) * F.col("x") + F.lit(b)).alias("prediction"))


def line_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE and R squared of the stored line on its observations."""
    return scalar_errors(score_line_fit(spark, data_dir), "y1", "prediction").select("rows", "mse", "rmse", "r2")


def with_tail_split(df: DataFrame, key: str = "obs_id") -> DataFrame:
    """Rows in key order: last n div 5 test, last r div 5 of the rest val."""
    r = positions(df, key)
    return r.withColumn("split", chrono_split(F.col(RANK), F.col(COUNT), 4)).drop(RANK, COUNT)


def line_losses(points: DataFrame, lines: DataFrame, by: list[str]) -> DataFrame:
    """Mean squared error on (x, y1) of every line (w, b) for each value of
    ``by``. Means, variances and the covariance tell it for any line, so the
    points are read once, however many lines there are."""
    moments = points.groupBy(*by).agg(
        F.count("*").alias("rows"), F.avg("x").alias("_x"), F.avg("y1").alias("_y"), F.var_pop("x").alias("_xx"),
        F.var_pop("y1").alias("_yy"), F.covar_pop("x", "y1").alias("_xy"))
    w, off = F.col("w"), F.col("w") * F.col("_x") + F.col("b") - F.col("_y")
    mse = F.greatest(F.lit(0.0), F.col("_yy") - 2 * w * F.col("_xy") + w * w * F.col("_xx")) + off * off
    return lines.crossJoin(moments).select(*lines.columns, *by, "rows", mse.alias("mse"))


def line_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss per split of the stored line at each complete checkpoint."""
    cps = ck.checkpoint_steps(read_table(spark, data_dir, "model_params"), LINE_RUN)
    lines = cps.groupBy("step").agg(
        F.max(F.when(F.col("name") == "weight", F.element_at("vals", 1))).alias("w"),
        F.max(F.when(F.col("name") == "bias", F.element_at("vals", 1))).alias("b"),
    )
    points = with_tail_split(experiment(spark, data_dir, "noisy_line"))
    return line_losses(points, lines, ["split"]).select("step", "split", "rows", "mse")


def line_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted points of every split in one labelled table."""
    s = with_tail_split(score_line_fit(spark, data_dir))
    return s.select("obs_id", "split", "x", F.inline(F.array(
        F.struct(F.lit("actual").alias("series"), F.col("y1").alias("value")),
        F.struct(F.lit("predicted").alias("series"), F.col("prediction").alias("value")),
    ))).select("obs_id", "series", "split", "x", "value")


CURVE_RUN = 5102


def stored_mlp_layers(spark: SparkSession, data_dir: str, run_id: int = CURVE_RUN):
    p = ck.load_params(ck.latest_checkpoint(read_table(spark, data_dir, "model_params")).where(F.col("run_id") == run_id))
    return [(p["hidden_0/kernel"], p["hidden_0/bias"], "relu"), (p["hidden_1/kernel"], p["hidden_1/bias"], "relu"),
            (p["output/kernel"], p["output/bias"], "linear")], p


def score_curve_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """'curve' observations scored by the stored 1-10-20-1 ReLU network."""
    from furrow.operators.scoring import score_mlp

    layers, _ = stored_mlp_layers(spark, data_dir)
    pts = experiment(spark, data_dir, "curve").select("obs_id", "x", "y1")
    return score_mlp(pts, "x", layers, ["obs_id", "x", "y1"])


def curve_sorted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-network predictions with their 1-based rank along x."""
    s = score_curve_mlp(spark, data_dir)
    n = s.count()
    b = with_quantile_bucket(s, "x", bucket_count(n))
    r = global_rank(b, [F.col("x"), F.col("obs_id")], F.col("_qb"))
    return r.select("obs_id", (F.col(RANK) + 1).cast("long").alias("rank"), "x", "y1", "prediction")


def curve_grid_predictions(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """The stored network on n evenly spaced x across the observed range."""
    from furrow.operators.scoring import score_mlp

    pts = experiment(spark, data_dir, "curve")
    lo_hi = ck.collect_bounded(pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")), 1, "range")[0]
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    step = (hi - lo) / (n - 1) if n > 1 else 0.0
    grid = spark.range(n).select(F.col("id").cast("int").alias("i"),
                                 (F.lit(lo) + F.col("id") * F.lit(step)).alias("x"))
    layers, _ = stored_mlp_layers(spark, data_dir)
    return score_mlp(grid, "x", layers, ["i", "x"])


def curve_regularized_loss(spark: SparkSession, data_dir: str, beta: float = 1e-5) -> DataFrame:
    """MSE of the stored network plus beta/2 times the squared hidden kernels."""
    _, p = stored_mlp_layers(spark, data_dir)
    pen = beta * float((p["hidden_0/kernel"] ** 2).sum() + (p["hidden_1/kernel"] ** 2).sum()) / 2.0
    s = score_curve_mlp(spark, data_dir)
    e = F.col("prediction") - F.col("y1")
    return s.agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse")).select(
        "rows", "mse", F.lit(pen).alias("penalty"), (F.col("mse") + F.lit(pen)).alias("loss"))


def _mlp_examples(pts: DataFrame) -> DataFrame:
    s = with_tail_split(pts)
    return s.select(F.col("obs_id").alias("id"), F.when(F.col("split") == "train", "train").otherwise("val").alias("role"),
                    F.array("x").alias("x"), F.array("y1").alias("y"), "split")


def _mlp_spec(widths=(10, 20)) -> dict:
    return {"cells": [], "readout": "flat", "dense": [(w, "relu") for w in widths], "n_out": 1, "in_features": 1}


def _mlp_report(spark: SparkSession, s: DataFrame, params: dict, spec: dict, out: str | None) -> DataFrame:
    from furrow.operators.scoring import score_mlp

    layers = [(params[f"dense_{j}/kernel"], params[f"dense_{j}/bias"], act) for j, (_, act) in enumerate(spec["dense"])]
    layers.append((params["output/kernel"], params["output/bias"], "linear"))
    scored = score_mlp(s.select("obs_id", "x", "y1", "split"), "x", layers, ["obs_id", "x", "y1", "split"])
    if out:
        scored.write.mode("overwrite").parquet(out)
        scored = spark.read.parquet(out)
    train_mean = collect_bounded(scored.where(F.col("split") == "train").agg(F.avg("y1").alias("m")), 1, "mean")
    mean_train = F.lit(train_mean[0]["m"])
    e = F.col("prediction") - F.col("y1")
    b = F.col("_m") - F.col("y1")
    return scored.withColumn("_m", mean_train).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(b * b).alias("baseline_mse"))


def curve_mlp_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 3000) -> DataFrame:
    """Fit ReLU layers of 10 and 20 units and a linear output to the curve
    experiment (Adam 0.01, batches of 120) and report MSE per split next to
    the MSE of the training mean. Writes the checkpoint, the training log
    and predictions ordered along x."""
    from furrow.operators.training import FitConfig, fit_network

    out_dir = out_dir or run_dir(spark, "curve_mlp_job")
    pts = experiment(spark, data_dir, "curve")
    ex = _mlp_examples(pts).persist()
    spec = _mlp_spec()
    fit = fit_network(ex.where(F.col("split") != "test"), spec, 1,
                      FitConfig(lr=0.01, batch=120, steps=steps, steps_per_round=1000))
    named = {k.replace("dense_", "hidden_"): v for k, v in fit.params.items()}
    ck.write_checkpoint(ck.params_frame(spark, named, 0, "curve_mlp", fit.state["t"]), f"{out_dir}/checkpoint")
    spark.createDataFrame([("curve_mlp_job", int(a), b, "mse", c, float(d)) for a, b, c, d in fit.log],
                          "run string, step long, split string, metric string, value double, learning_rate double"
                          ).write.mode("append").parquet(f"{out_dir}/training_log")
    report = _mlp_report(spark, with_tail_split(pts), fit.params, spec, f"{out_dir}/predictions_raw")
    preds = spark.read.parquet(f"{out_dir}/predictions_raw")
    n = preds.count()
    ranked = global_rank(with_quantile_bucket(preds, "x", bucket_count(n)), [F.col("x"), F.col("obs_id")], F.col("_qb"))
    ranked.select((F.col(RANK) + 1).alias("rank"), "obs_id", "split", "x", "y1", "prediction").repartitionByRange(
        "x", "obs_id").sortWithinPartitions("x", "obs_id").write.mode(
        "overwrite").parquet(f"{out_dir}/predictions_sorted")
    ex.unpersist()
    return report


def transfer_fit(spark: SparkSession, data_dir: str, widths=(10, 20, 20), steps: int = 2000,
                 out_dir: str | None = None) -> DataFrame:
    """Start a deeper curve network from the stored run's two hidden layers,
    initialise the new layer and the output afresh, and train it. Reports
    per split the stored network's MSE and the new network's MSE."""
    from furrow.operators.training import FitConfig, fit_network

    out_dir = out_dir or run_dir(spark, "transfer_fit")
    layers, stored = stored_mlp_layers(spark, data_dir)
    renamed = ck.rename_params(ck.latest_checkpoint(read_table(spark, data_dir, "model_params")), CURVE_RUN,
                               {"hidden_0/kernel": "dense_0/kernel", "hidden_0/bias": "dense_0/bias",
                                "hidden_1/kernel": "dense_1/kernel", "hidden_1/bias": "dense_1/bias"})
    init = ck.load_params(renamed.withColumnRenamed("new_name", "name"))
    pts = experiment(spark, data_dir, "curve")
    spec = _mlp_spec(widths)
    ex = _mlp_examples(pts)
    fit = fit_network(ex.where(F.col("split") != "test"), spec, 1,
                      FitConfig(lr=0.01, batch=120, steps=steps, steps_per_round=1000), init=init)
    ck.write_checkpoint(ck.params_frame(spark, fit.params, 0, "curve_mlp_transfer", fit.state["t"]),
                        f"{out_dir}/checkpoint")
    split = with_tail_split(pts)
    new = _mlp_report(spark, split, fit.params, spec, None).select("split", "rows", "mse", "baseline_mse")
    old_p = {"dense_0/kernel": stored["hidden_0/kernel"], "dense_0/bias": stored["hidden_0/bias"],
             "dense_1/kernel": stored["hidden_1/kernel"], "dense_1/bias": stored["hidden_1/bias"],
             "output/kernel": stored["output/kernel"], "output/bias": stored["output/bias"]}
    old = _mlp_report(spark, split, old_p, _mlp_spec((10, 20)), None).select("split", F.col("mse").alias("stored_mse"))
    return new.join(old, "split").select("split", "rows", "stored_mse", "mse", "baseline_mse")


def training_log_export(spark: SparkSession, data_dir: str, rounds: int = 4, steps_per_round: int = 250,
                        log_table: str | None = None) -> DataFrame:
    """Continue training the stored curve network and append, after every
    round, its loss and RMSE per split, the learning rate, and the mean,
    population standard deviation, minimum and maximum of every parameter
    as a long (run, step, scope, metric, value) table; scope is a split,
    a parameter name or 'all'."""
    from furrow.operators.training import FitConfig, fit_network

    log_table = log_table or f"{run_dir(spark, 'training_log_export')}/log"
    _, stored = stored_mlp_layers(spark, data_dir)
    init = {"dense_0/kernel": stored["hidden_0/kernel"], "dense_0/bias": stored["hidden_0/bias"],
            "dense_1/kernel": stored["hidden_1/kernel"], "dense_1/bias": stored["hidden_1/bias"],
            "output/kernel": stored["output/kernel"], "output/bias": stored["output/bias"]}
    pts = experiment(spark, data_dir, "curve")
    ex = _mlp_examples(pts)
    start = int(ck.latest_checkpoint(read_table(spark, data_dir, "model_params"))
                                   .where(F.col("run_id") == CURVE_RUN).select("step").limit(1).collect()[0][0])
    schema = "run string, step long, scope string, metric string, value double"

    def on_round(r, t0, params, log):
        rows = []
        for step, split, mse, lr in [e for e in log if e[0] == t0]:
            rows += [("curve_mlp", start + step, split, "loss", mse),
                     ("curve_mlp", start + step, split, "rmse", None if mse is None else float(np.sqrt(mse)))]
        rows.append(("curve_mlp", start + t0, "all", "learning_rate", float(log[-1][3])))
        for name, arr in sorted(params.items()):
            a = np.asarray(arr).reshape(-1)
            for metric, v in (("mean", a.mean()), ("std_pop", a.std()), ("min", a.min()), ("max", a.max())):
                rows.append(("curve_mlp", start + t0, name.replace("dense_", "hidden_"), metric, float(v)))
        spark.createDataFrame(rows, schema).write.mode("append").parquet(log_table)

    fit_network(ex.where(F.col("split") != "test"), _mlp_spec(), 1,
                FitConfig(lr=0.01, batch=120, steps=rounds * steps_per_round, steps_per_round=steps_per_round),
                init=init, on_round=on_round)
    return spark.read.parquet(log_table)


# Reference SQL (DuckDB) restating what the jobs above return.

CLEAN_POINTS_CTE = """
, pts AS (SELECT DISTINCT obs_id, experiment, x, y1, y2 FROM curve_points
          WHERE isfinite(x) AND isfinite(y1) AND (y2 IS NULL OR isfinite(y2)))
"""

CLEAN_POINTS_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_POINTS_CTE + "SELECT * FROM pts"

PRODUCT_TARGET_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_POINTS_CTE + """
SELECT obs_id, x, y1, y2, y1 * y2 AS y_product FROM pts WHERE experiment = 'paired_lines'"""

LEAST_SQUARES_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_POINTS_CTE + """
SELECT experiment, count(*)::BIGINT AS rows, regr_slope(y1, x) AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y1, x) END AS intercept
FROM pts GROUP BY experiment"""

MULTI_TARGET_FIT_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_POINTS_CTE + """
, p AS (SELECT * FROM pts WHERE experiment = 'paired_lines')
, f AS (SELECT regr_slope(y1, x) AS s1, regr_intercept(y1, x) AS i1, regr_slope(y2, x) AS s2,
               regr_intercept(y2, x) AS i2, avg(y1) AS m1, avg(y2) AS m2 FROM p)
, r AS (SELECT 1 - sum((y1 - i1 - s1 * x) ^ 2) / sum((y1 - m1) ^ 2) AS r1,
               1 - sum((y2 - i2 - s2 * x) ^ 2) / sum((y2 - m2) ^ 2) AS r2 FROM p, f)
SELECT 'y1' AS target, s1 AS slope, i1 AS intercept, r1 AS r2_target, (r1 + r2) / 2 AS r2 FROM f, r
UNION ALL SELECT 'y2', s2, i2, r2, (r1 + r2) / 2 FROM f, r"""

CYCLIC_BATCHES_SQL = "WITH dummy AS (SELECT 1)" + CLEAN_POINTS_CTE + """
, o AS (SELECT obs_id, row_number() OVER (ORDER BY obs_id) - 1 AS position, count(*) OVER () AS n
        FROM pts WHERE experiment = 'step_line')
, s AS (SELECT step::INT AS step, CASE WHEN n = 10 THEN 0 ELSE (step * 10) % (n - 10) END AS start
        FROM range(1000) r(step), (SELECT max(n) AS n FROM o) WHERE n >= 10)
SELECT s.step, o.position::BIGINT AS position, o.obs_id FROM s JOIN o ON o.position BETWEEN s.start AND s.start + 9"""

LINE_SCORES_CTE = LATEST_CHECKPOINT_CTE + CLEAN_POINTS_CTE + """
, wb AS (SELECT max(CASE WHEN name = 'weight' THEN vals[1] END) AS w, max(CASE WHEN name = 'bias' THEN vals[1] END) AS b
         FROM lc WHERE run_id = 5106)
, scored AS (SELECT obs_id, x, y1, w * x + b AS prediction FROM pts, wb WHERE experiment = 'noisy_line')
, tail AS (SELECT *, row_number() OVER (ORDER BY obs_id) - 1 AS p, count(*) OVER () AS n FROM scored)
, split AS (SELECT *, CASE WHEN p >= n - n // 5 THEN 'test' WHEN p >= (n - n // 5) - (n - n // 5) // 5 THEN 'val'
                      ELSE 'train' END AS split FROM tail)
"""

LINE_SCORES_SQL = LINE_SCORES_CTE + "SELECT obs_id, x, y1, prediction FROM scored"

LINE_FIT_ERRORS_SQL = LINE_SCORES_CTE + """
SELECT count(*)::BIGINT AS rows, avg((prediction - y1) ^ 2) AS mse, sqrt(avg((prediction - y1) ^ 2)) AS rmse,
       CASE WHEN var_pop(y1) > 0 THEN 1 - sum((prediction - y1) ^ 2) / sum((y1 - m) ^ 2) END AS r2
FROM scored, (SELECT avg(y1) AS m FROM scored)"""

LINE_SPLIT_REPORT_SQL = LINE_SCORES_CTE + """
SELECT obs_id, 'actual' AS series, split, x, y1 AS value FROM split
UNION ALL SELECT obs_id, 'predicted', split, x, prediction FROM split"""

LEARNING_CURVE_SQL = LINE_SCORES_CTE + """
, saves AS (SELECT * FROM lc_w WHERE run_id = 5106)
, ok AS (SELECT step FROM saves GROUP BY step HAVING bool_and(complete))
, cps AS (SELECT s.step, max(CASE WHEN name = 'weight' THEN vals[1] END) AS w,
                 max(CASE WHEN name = 'bias' THEN vals[1] END) AS b FROM saves s JOIN ok USING (step) GROUP BY s.step)
SELECT cps.step, split.split, count(*)::BIGINT AS rows, avg((cps.w * split.x + cps.b - split.y1) ^ 2) AS mse
FROM cps, split GROUP BY cps.step, split.split"""

CURVE_MLP_SCORES_CTE = LATEST_CHECKPOINT_CTE + CLEAN_POINTS_CTE + """
, k AS (SELECT max(CASE WHEN name = 'hidden_0/kernel' THEN vals END) AS k0, max(CASE WHEN name = 'hidden_0/bias' THEN vals END) AS b0,
               max(CASE WHEN name = 'hidden_1/kernel' THEN vals END) AS k1, max(CASE WHEN name = 'hidden_1/bias' THEN vals END) AS b1,
               max(CASE WHEN name = 'output/kernel' THEN vals END) AS k2, max(CASE WHEN name = 'output/bias' THEN vals END) AS b2
        FROM lc WHERE run_id = 5102)
, h1 AS (SELECT obs_id, x, y1, k.*, list_transform(range(10), lambda j: greatest(x * k0[j + 1] + b0[j + 1], 0)) AS h
         FROM pts, k WHERE experiment = 'curve')
, h2 AS (SELECT obs_id, x, y1, k2, b2, list_transform(range(20), lambda c: greatest(
           list_sum(list_transform(range(10), lambda j: h[j + 1] * k1[j * 20 + c + 1])) + b1[c + 1], 0)) AS g FROM h1)
, scored AS (SELECT obs_id, x, y1, list_sum(list_transform(range(20), lambda c: g[c + 1] * k2[c + 1])) + b2[1] AS prediction
             FROM h2)
"""

CURVE_MLP_SCORES_SQL = CURVE_MLP_SCORES_CTE + "SELECT * FROM scored"

SORTED_PREDICTIONS_SQL = CURVE_MLP_SCORES_CTE + """
SELECT obs_id, row_number() OVER (ORDER BY x, obs_id)::BIGINT AS rank, x, y1, prediction FROM scored"""

REGULARIZED_LOSS_SQL = CURVE_MLP_SCORES_CTE + """
, pen AS (SELECT 1e-5 * sum(list_sum(list_transform(vals, lambda v: v * v))) / 2 AS penalty
          FROM lc WHERE run_id = 5102 AND name IN ('hidden_0/kernel', 'hidden_1/kernel'))
SELECT count(*)::BIGINT AS rows, avg((prediction - y1) ^ 2) AS mse, any_value(penalty) AS penalty,
       avg((prediction - y1) ^ 2) + any_value(penalty) AS loss FROM scored, pen"""
