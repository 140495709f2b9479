"""Budgets against a plain recursion, and prefixes of seeded orders. Rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from furrow.llm import mixing


def fill(budget, children):
    """Share ``budget`` among (weight, capacity) by repeated rounds."""
    got, left = [0.0] * len(children), budget
    for _ in range(200):
        live = [i for i, (w, c) in enumerate(children) if w and c - got[i] > 1e-9]
        total = sum(children[i][0] for i in live)
        if not live or left < 1e-9:
            break
        for i in live:
            got[i] += min(children[i][1] - got[i], left * children[i][0] / total)
        left = budget - sum(got)
    return got


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 10.0), ("a", "y", 100.0), ("a", "z", 5.0), ("b", "x", 30.0), ("b", "y", 1.0), ("c", "x", 500.0)]
    weights = {"top": {"a": 2.0, "*": 1.0}, "low": {"x": 3.0}}
    df = spark.createDataFrame(leaves, "top string, low string, capacity double")
    for total in (4, 60, 150, 400, 10_000):
        got = {(r.top, r.low): r.budget for r in mixing.share_out(df, ["top", "low"], weights, total).collect()}
        tops = fill(total, [(2 if t == "a" else 1, sum(c for x, _, c in leaves if x == t)) for t in "abc"])
        for t, budget in zip("abc", tops):
            own = [(k, c) for x, k, c in leaves if x == t]
            for (k, _), b in zip(own, fill(budget, [(3 if k == "x" else 1, c) for k, c in own])):
                assert got[t, k] == pytest.approx(b, abs=1e-6)


def test_selected_tokens_meet_budgets(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), "big" if i % 3 else "small", None) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, leaf string").withColumns({c: F.lit(-1) for c in ("rest", "end", "epochs", "n_tokens", "copies", "budget")})
    args = ({"source": F.col("source")}, {"source": {"big": 1.0, "small": 1.0}})
    mixed = mixing.mix(df, *args)
    assert sorted(mixed.columns) == sorted(df.columns)
    got = mixed.collect()
    assert {(r.rest, r.end, r.epochs, r.budget) for r in got} == {(-1, -1, -1, -1)}
    tokens = Counter()
    for r in got:
        tokens[r.leaf.source] += r.n_tokens * r.copies
    held = sum(i % 7 for i in range(3000))
    for source in ("big", "small"):
        assert held / 2 - 7 <= tokens[source] <= held / 2 + 1e-6
    assert {r.copies for r in got if r.source == "small"} <= {1, 2} and {r.copies for r in got if r.source == "big"} == {1}
    again = mixing.mix(df.repartition(7), *args).select("doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.copies) for r in got)


def test_everything_fits_and_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, "c", "x"), (3, None, "x"), (4, "", "y")], "doc_id long, text string, source string")
    got = mixing.mix(df, {"source": F.col("source")}, {}, total_tokens=100, max_epochs=2).collect()
    assert sorted((str(r.doc_id), r.copies) for r in got) == [("1", 2), ("1", 2), ("None", 2)]
    assert mixing.mix(df.limit(0), {"source": F.col("source")}, {}).collect() == []
