"""Mergeable summaries of distributions, and the drift of meters told by them."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators import distributions
from furrow.plans import meters


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_drift_equals_exact_shares(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW meter_readings AS SELECT * FROM '{folder}/meter_readings.parquet'")
    want = {r[:2]: r[2:] for r in con.sql(meters.DRIFT_SQL).fetchall()}
    got = {(r.house_id, r.month): (r.readings, r.outside, r["shift"]) for r in meters.meter_drift_watch(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, (readings, outside, shift) in want.items():
        assert got[key][:2] == (readings, outside) and abs(got[key][2] - shift) <= 0.01


def test_difference_survives_merging_in_any_batches(spark):
    rng = np.random.default_rng(3)
    a, b = rng.lognormal(4, 1, 40_000), np.round(rng.lognormal(4.2, 1, 30_000), -1)
    values = np.concatenate([a, b])
    every = np.sort(values)
    exact = np.abs(np.searchsorted(np.sort(a), every, "right") / len(a) - np.searchsorted(np.sort(b), every, "right") / len(b)).max()
    rows = spark.createDataFrame([("a" if i < len(a) else "b", i % 37, float(v)) for i, v in enumerate(values)], "side string, batch int, v double")
    parts = distributions.summaries(rows, ["side", "batch"], "v")
    both = distributions.merged(parts, ["side"]).select("side", F.struct("n", "numbers", "sketch").alias("s"))
    pair = both.where("side = 'a'").select(F.col("s").alias("x")).crossJoin(both.where("side = 'b'").select(F.col("s").alias("y")))
    assert abs(pair.select(distributions.largest_difference("x", "y")).first()[0] - exact) <= 0.005


def test_nan_is_larger_than_any_number(spark):
    nan = float("nan")
    rows = spark.createDataFrame([("a", 1.0), ("a", nan), ("b", nan), ("b", nan), ("b", None), ("c", 1.0), ("c", 5.0)], "side string, v double")
    s = {r.side: r for r in distributions.summaries(rows, ["side"], "v").collect()}
    assert s["b"].n == 2 and s["b"].numbers == 0 and np.isnan(s["a"].high) and s["a"].low == 1.0
    all_ = distributions.summaries(rows, ["side"], "v").select("side", F.struct("n", "numbers", "sketch").alias("s"))
    pair = lambda p, q: all_.where(F.col("side") == p).select(F.col("s").alias("x")).crossJoin(all_.where(F.col("side") == q).select(F.col("s").alias("y")))
    for p, q, apart in (("a", "b", 0.5), ("b", "b", 0.0), ("a", "c", 0.5), ("b", "c", 1.0)):
        assert np.isclose(pair(p, q).select(distributions.largest_difference("x", "y")).first()[0], apart)
