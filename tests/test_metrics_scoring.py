"""Metrics on small known cases and scorers against brute-force loops."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators import metrics as MX
from furrow.plans import energy, ragged


def _labels(spark, labels, preds):
    return spark.createDataFrame([(int(a), int(b)) for a, b in zip(labels, preds)], "label int, pred int")


def test_known_classification_case(spark):
    df = _labels(spark, [0, 0, 1, 1], [0, 1, 1, 1])
    c = MX.classification_counts(df, "label", "pred").collect()[0]
    assert c["accuracy"] == 0.75 and c["precision"] == pytest.approx(2 / 3)
    auc = MX.roc_auc(df.withColumn("s", F.col("pred").cast("double")), "label", "s").collect()[0]
    assert auc["auc"] == pytest.approx(0.75)
    cm = {(r["actual"], r["predicted"]): r["count"] for r in MX.confusion_matrix(df, "label", "pred", 2).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_precision_without_predicted_positives_is_zero(spark):
    c = MX.classification_counts(_labels(spark, [0, 1], [0, 0]), "label", "pred").collect()[0]
    assert c["precision"] == 0.0


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.random(400), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, s double")
    got = MX.roc_auc(df, "label", "s").collect()[0]["auc"]
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert got == pytest.approx(want)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, s double")
    assert MX.roc_auc(df, "label", "s").collect()[0]["auc"] is None


def test_summary_uses_population_deviation(spark):
    df = spark.createDataFrame([([1.0, 2.0, None, 3.0, 4.0],)], "a array<double>")
    r = MX.column_summary(df, "a").collect()[0]
    assert (r["n"], r["mean"], r["std_pop"]) == (4, 2.5, pytest.approx(math.sqrt(1.25)))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "v double")
    h = {r["bin"]: r["count"] for r in MX.histogram(df, "v", 5).collect()}
    assert h == {1: 2, 2: 2, 3: 0, 4: 0, 5: 1}
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert {r["bin"]: r["count"] for r in MX.histogram(const, "v", 3).collect()} == {1: 2, 2: 0, 3: 0}


def test_cross_entropy_of_equal_large_logits(spark):
    df = spark.createDataFrame([([1000.0] * 10, 3)], "l array<double>, y int")
    v = df.select(MX.softmax_cross_entropy(F.col("l"), F.col("y")).alias("ce")).collect()[0]["ce"]
    assert v == pytest.approx(math.log(10))


def test_r_squared_can_be_negative(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "y double, p double")
    assert MX.scalar_errors(df, "y", "p").collect()[0]["r2"] == pytest.approx(-6.0)


def _sig(z):
    return 1 / (1 + np.exp(-z))


def test_energy_scorer_matches_a_plain_loop(spark, small_dir):
    params = energy.stored_lstm(spark, small_dir)
    got = energy.forecasts_with_windows(spark, small_dir, ["x_rows"]).limit(40).collect()
    W, b = params["lstm_0/kernel"], params["lstm_0/bias"]
    K, c0 = params["output/kernel"], params["output/bias"]
    for r in got:
        h, c = np.zeros(16), np.zeros(16)
        for step in r["x_rows"]:
            z = np.concatenate([[step["appliances_wh"]], h]) @ W + b
            i, g, f, o = z[:16], z[16:32], z[32:48], z[48:]
            c = _sig(f + 1) * c + _sig(i) * np.tanh(g)
            h = _sig(o) * np.tanh(c)
        assert r["forecast"] == pytest.approx(float(h @ K[:, 0] + c0[0]), rel=1e-9, abs=1e-9)


def test_ragged_gru_scorer_matches_a_plain_loop(spark, odd_dir):
    p = ragged.stored_weights(spark, odd_dir, ragged.GRU_RUN)
    raw = {r["seq_id"]: r["x"] for r in ragged.raw_series(spark, odd_dir).collect()}
    got = ragged.score_ragged_gru(spark, odd_dir).collect()
    Wg, bg, Wc, bc = p["gru_0/gates/kernel"], p["gru_0/gates/bias"], p["gru_0/candidate/kernel"], p["gru_0/candidate/bias"]
    for r in got:
        x = raw[r["seq_id"]]
        if any(s is None or any(v is None for v in s) for s in x):
            assert r["final_state"] is None and r["prediction"] is None
            continue
        h = np.zeros(8)
        for s in x:
            g = _sig(np.concatenate([s, h]) @ Wg + bg)
            rr, u = g[:8], g[8:]
            n = np.tanh(np.concatenate([s, rr * h]) @ Wc + bc)
            h = u * h + (1 - u) * n
        assert r["seq_len"] == len(x)
        assert r["final_state"] == pytest.approx(list(h), abs=1e-9)
        assert r["prediction"] == pytest.approx(list(h @ p["output/kernel"] + p["output/bias"]), abs=1e-9)
