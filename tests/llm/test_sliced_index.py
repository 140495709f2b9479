"""Top-k search against all inner products. All vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from furrow.llm import sliced_index


@pytest.mark.parametrize("spread", [0.004, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(sliced_index, "BLOCK_ROWS", 90)
    monkeypatch.setattr(sliced_index, "QUERY_ROWS", 7)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, spread) for _ in range(5)]) for i in range(400)]
    rows += [(500, None), (550, [1.0, None]), (600, [float("nan")] * 5), (650, [float("inf")] * 5), (None, [1.0] * 5), (700, [1.0, -2.0]), (750, [])]
    df = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = {}
    for r in sliced_index.top_k(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    sound = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in sound:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q)[:5]
            want[q] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {q: sorted(x) for q, x in got.items()} == want


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (0, [1.0])], "vec_id long, embedding array<float>")
    got = sliced_index.top_k(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 256 * 512)]
    assert sliced_index.top_k(df.limit(0), F.lit(True)).collect() == []


def test_queries_are_not_sent_through_the_driver(spark, capsys):
    """Each block of rows gets a copy of all queries, so they are many."""
    df = spark.createDataFrame([(i, [float(i % 7), -300.0]) for i in range(60)], "vec_id long, embedding array<double>")
    top = sliced_index.top_k(df, F.col("vec_id") % 20 == 0, k=1)
    top.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted((r.query_id, r.vec_id) for r in top.collect()) == [(0, 1), (20, 6), (40, 6)]
