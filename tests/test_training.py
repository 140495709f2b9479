"""Shard training learns planted signals and does not depend on partitioning."""

import datetime as dt
import math

import numpy as np

from furrow.operators import training
from furrow.operators.training import FitConfig, fit_network


def _sines(spark, n=500):
    rows = []
    for k, scale in ((1, 1.0), (2, 40.0)):
        for i in range(n):
            x = -5 * math.pi + i * 15 * math.pi / (n - 1)
            rows.append((k, dt.datetime(2016, 1, 1) + dt.timedelta(hours=i), scale * (math.sin(x) / 2 + math.sin(5 * x))))
    return spark.createDataFrame(rows, "k long, ts timestamp, v double")


def _examples(spark, n=600):
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, size=(n, 6))
    y = x[:, -1] * 0.8 + 0.1
    return spark.createDataFrame([(i, "train" if i % 5 else "val", [float(v) for v in x[i]], [float(y[i])])
                                  for i in range(n)], "id long, role string, x array<double>, y array<double>")


def test_fit_does_not_depend_on_partitioning(spark):
    spec = {"cells": [("gru", 4)], "readout": "last", "n_out": 1, "in_features": 1}
    cfg = FitConfig(lr=0.01, batch=32, steps=60, steps_per_round=30, rows_per_shard=100)
    ex = _examples(spark)
    a = fit_network(ex, spec, 6, cfg)
    b = fit_network(ex.repartition(5), spec, 6, cfg)
    assert a.shards == b.shards > 1
    for k in a.params:
        assert np.allclose(a.params[k], b.params[k])
    assert a.log[0][2] > a.log[-1][2]


def test_shards_train_the_same_alone_and_together(spark, monkeypatch):
    spec = {"cells": [("ln_lstm", 4)], "readout": "last", "n_out": 1, "in_features": 1, "cell_keep": 0.8}
    cfg = FitConfig(lr=0.01, batch=32, steps=40, steps_per_round=20, rows_per_shard=50, average_last=True)
    fits = []
    for tasks in (10, 2):
        monkeypatch.setattr(training, "_tasks", lambda spark, n_shards: tasks)
        fits.append(fit_network(_examples(spark), spec, 6, cfg))
    assert fits[0].shards == 10
    for k in fits[0].params:
        assert np.allclose(fits[0].params[k], fits[1].params[k], rtol=1e-9)
    assert np.allclose([row[2] for row in fits[0].log], [row[2] for row in fits[1].log])


def test_tasks_keep_cores_busy_and_stay_small(spark):
    cores = spark.sparkContext.defaultParallelism
    assert training._tasks(spark, 1) == 1
    assert training._tasks(spark, 8 * cores) == cores
    assert training._tasks(spark, 8 * cores + 1) == 2 * cores
