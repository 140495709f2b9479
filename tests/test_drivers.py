"""Linear regression on many features against dense solutions."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators.regression import Scatter, least_squares, scatter
from furrow.plans import drivers
from furrow.sources.classes import add_classes, read_classes


def dense(x, y):
    """The smallest weights of a least-squares fit with an intercept."""
    w = np.linalg.pinv(x - x.mean(0), rcond=1e-11) @ (y - y.mean())
    return w, y.mean() - w @ x.mean(0)


def test_dependent_and_constant_features():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 6)) * [1, 100, 0.01, 1, 1, 1] + [0, 1e5, 0, 7, 0, 0]
    x[:, 3], x[:, 4] = 7, x[:, 0] + 2 * x[:, 5]
    y = x @ [1, 0.1, 50, 3, 2, -1] + rng.normal(size=400)
    parts = np.array_split(np.column_stack([x, y]), [3, 3, 150])
    total = Scatter.of(np.zeros((0, 7)))
    for p in parts:
        total = total + Scatter.of(p)
    got, want = least_squares(total), dense(x, y)
    assert got[0][3] == 0 and np.allclose(got[0], want[0], rtol=1e-6, atol=1e-8) and np.isclose(got[1], want[1], rtol=1e-6)


def test_thirty_measurements_in_one_pass(spark, large_dir):
    raw = spark.read.parquet(f"{large_dir}/tumour_samples.parquet").select([f"rv_{i}" for i in range(1, 31)]).dropna()
    rows = np.array(raw.collect())
    got = least_squares(scatter(raw, F.array(*raw.columns), 30))
    want = np.linalg.lstsq(np.column_stack([rows[:, :-1], np.ones(len(rows))]), rows[:, -1], rcond=None)[0]
    assert np.allclose(got[0], want[:-1], rtol=1e-5, atol=1e-9) and np.isclose(got[1], want[-1], rtol=1e-5)


def test_classes_are_never_renumbered(spark, tmp_path):
    table = os.fspath(tmp_path / "classes")
    first = add_classes(spark.createDataFrame([("n",), ("b",), (None,), ("n",)], "c string"), table)
    later = add_classes(spark.createDataFrame([("a",), ("n",)], "c string"), table)
    assert first == {"b": 0, "n": 1} and later == read_classes(spark, table) == {"b": 0, "n": 1, "a": 2}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_weights_equal_a_dense_fit(spark, request, which):
    folder = request.getfixturevalue(which)
    numbers = ["appliances_wh", "lights_wh", *(f"{c}[{i}]" for c in ("room_temp_c", "room_rh_pct") for i in range(1, 10)), *(f"outdoor.{c}" for c in drivers.WEATHER)]
    rows = duckdb.sql(f"""
        WITH v AS (SELECT *, row_number() OVER (PARTITION BY house_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn FROM '{folder}/meter_readings.parquet')
        , c AS (SELECT house_id, ts, [{', '.join(numbers)}]::DOUBLE[] AS x FROM v WHERE rn = 1)
        , r AS (SELECT house_id, x, row_number() OVER s - 1 AS p, lead(x[1], 14) OVER s AS y, count(*) OVER (PARTITION BY house_id) - 14 AS m
                FROM c WHERE len(list_filter(x, lambda v: isfinite(v))) = 24 WINDOW s AS (PARTITION BY house_id ORDER BY ts))
        SELECT house_id, x, y, p >= m - m // 5 AS test, m // 5 > 0 AND p + 14 >= m - m // 5 AS near FROM r WHERE y IS NOT NULL""").fetchall()
    houses = {h: (r, b) for h, r, b in duckdb.sql(f"SELECT house_id, min(region), min(building) FROM '{folder}/houses.parquet' GROUP BY 1").fetchall()}
    classes = sorted({f"region={r}" for r, _ in houses.values()} | {f"building={b}" for _, b in houses.values()})
    x = np.array([r[1] + [float(c in (f"region={houses[r[0]][0]}", f"building={houses[r[0]][1]}")) for c in classes] for r in rows])
    y, test, near = (np.array([r[k] for r in rows]) for k in (2, 3, 4))
    weights, intercept = dense(x[~test & ~near], y[~test & ~near])
    got = {r.feature: r for r in drivers.energy_driver_forecast(spark, folder).collect()}
    assert set(got) == {*drivers.FEATURES, *classes, "intercept"}
    error = x[test] @ weights + intercept - y[test]
    for r in got.values():
        assert (r.train_windows, r.test_windows) == ((~test & ~near).sum(), test.sum())
        assert np.isclose(r.test_rmse, np.sqrt((error**2).mean()), rtol=1e-5) and np.isclose(r.test_r2, 1 - (error**2).mean() / y[test].var(), rtol=1e-4, atol=1e-5)
    for name, w in zip([*drivers.FEATURES, *classes, "intercept"], [*weights, intercept]):
        assert np.isclose(got[name].weight, w, rtol=1e-4, atol=1e-5), name
