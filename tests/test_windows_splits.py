"""Windows, splits and samplers on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.operators.ordering import COUNT, RANK, global_rank, ranked_within_keys, uniform_buckets
from furrow.operators.splits import chrono_split, epoch_batches, expanding_folds, random_split, sample_batches
from furrow.operators.windows import M, POS, day_bucket, pad_sequences, sliding_windows, values_of


def _series(spark, n, key=1, start=dt.datetime(2017, 1, 1)):
    return spark.createDataFrame([(key, start + dt.timedelta(hours=7 * i), float(i)) for i in range(n)],
                                 "k long, ts timestamp, v double")


def _windows(df, L, H, A, block_rows=100_000):
    w = sliding_windows(df, ["k"], "ts", ["v"], L, H, A, bucket=day_bucket("ts"), block_rows=block_rows)
    return w.select("k", POS, M, values_of("x_rows", "v").alias("x"), values_of("y_rows", "v").alias("y"))


def test_window_counts_and_contents(spark):
    rows = sorted(_windows(_series(spark, 10), 3, 2, 2).collect(), key=lambda r: r[POS])
    assert len(rows) == 5
    assert rows[0]["x"] == [0.0, 1.0, 2.0] and rows[0]["y"] == [4.0, 5.0]
    assert rows[-1]["x"] == [4.0, 5.0, 6.0] and rows[-1]["y"] == [8.0, 9.0]
    assert all(r[M] == 5 for r in rows)


def test_partial_windows_are_dropped(spark):
    assert _windows(_series(spark, 41), 28, 1, 14).count() == 0
    assert _windows(_series(spark, 42), 28, 1, 14).count() == 1


def test_blocks_give_the_same_windows_as_one_block(spark):
    s = _series(spark, 500).unionByName(_series(spark, 37, key=2))
    a = _windows(s, 28, 1, 14).collect()
    b = _windows(s.repartition(7), 28, 1, 14, block_rows=180).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == (500 - 41) + (37 - 41 if 37 > 41 else 0)


def test_ranks_do_not_depend_on_partitioning(spark):
    s = _series(spark, 300)
    a = ranked_within_keys(s, ["k"], ["ts"], day_bucket("ts")).select("ts", RANK, COUNT).collect()
    b = ranked_within_keys(s.repartition(5), ["k"], ["ts"], day_bucket("ts")).select("ts", RANK, COUNT).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r[RANK] for r in a) == list(range(300))


def test_chrono_split_sizes(spark):
    df = spark.range(459).select(F.col("id").alias("p"), F.lit(459).alias("m"))
    got = {r["s"]: r["c"] for r in df.groupBy(chrono_split(F.col("p"), F.col("m")).alias("s")).agg(
        F.count(F.lit(1)).alias("c")).collect()}
    assert got == {"train": 295, "val": 73, "test": 91}


def test_expanding_folds_of_ten(spark):
    df = spark.range(10).select(F.col("id").alias("p"), F.lit(10).alias("m"))
    f = expanding_folds(df, "p", "m", 4).collect()
    tests = sorted((r["fold"], r["p"]) for r in f if r["role"] == "test")
    assert tests == [(0, 2), (0, 3), (1, 4), (1, 5), (2, 6), (2, 7), (3, 8), (3, 9)]


@pytest.mark.parametrize("n,expect", [(2000, (897, 443, 660)), (1000, (448, 222, 330)), (569, (255, 126, 188))])
def test_random_split_exact_sizes(spark, n, expect):
    df = spark.range(n).withColumnRenamed("id", "sid")
    s = random_split(df, "sid", 7)
    got = {r["split"]: r["c"] for r in s.groupBy("split").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert (got["train"], got["val"], got["test"]) == expect
    again = random_split(df.repartition(3), "sid", 7)
    assert sorted(s.collect()) == sorted(again.collect())
    other = random_split(df, "sid", 8)
    assert sorted(s.collect()) != sorted(other.collect())


def test_global_rank_is_a_permutation(spark):
    df = spark.range(1000).withColumn("u", F.rand(3))
    r = global_rank(df, [F.col("u"), F.col("id")], uniform_buckets(F.col("u"), 7)).collect()
    by_u = sorted(r, key=lambda x: (x["u"], x["id"]))
    assert [x[RANK] for x in by_u] == list(range(1000))


def test_sample_batches_distinct_and_sized(spark):
    df = spark.range(50).withColumnRenamed("id", "oid")
    b = sample_batches(df, "oid", 12, 30, 7)
    per = b.groupBy("step").agg(F.count(F.lit(1)).alias("c"), F.count_distinct("oid").alias("d")).collect()
    assert len(per) == 30 and all(r["c"] == 12 and r["d"] == 12 for r in per)
    small = sample_batches(spark.range(5).withColumnRenamed("id", "oid"), "oid", 12, 3, 7)
    assert small.count() == 15


def test_epoch_batches_cover_every_row_once(spark):
    df = spark.range(250).withColumnRenamed("id", "iid")
    e = epoch_batches(df, "iid", 100, 3, 7)
    per = e.groupBy("epoch", "batch").agg(F.count(F.lit(1)).alias("c")).collect()
    assert sorted(r["c"] for r in per if r["epoch"] == 0) == [50, 100, 100]
    assert e.groupBy("epoch").agg(F.count_distinct("iid").alias("d")).where("d != 250").count() == 0


def test_pad_sequences(spark):
    df = spark.createDataFrame([(1, [[1.0, 1.0], [2.0, 2.0], [3.0, 3.0], [4.0, 4.0]]), (2, []), (3, None),
                                (4, [[1.0, None]])], "id long, x array<array<double>>")
    r = {row["id"]: row for row in pad_sequences(df, "x", 7, 2).collect()}
    assert r[1]["seq_len"] == 4 and r[1]["padded"][4:] == [[0.0, 0.0]] * 3
    assert r[2]["seq_len"] == 0 and r[3]["seq_len"] == 0 and r[3]["padded"] == [[0.0, 0.0]] * 7
    assert r[4]["padded"][0] == [1.0, None]


def test_sample_batches_on_many_rows(spark):
    df = spark.range(20000).withColumnRenamed("id", "oid")
    steps, size = 150, 6
    b = sample_batches(df, "oid", size, steps, 11)
    per = b.groupBy("step").agg(F.count(F.lit(1)).alias("c"), F.count_distinct("oid").alias("d")).collect()
    assert len(per) == steps and all(r["c"] == size and r["d"] == size for r in per)
    again = sample_batches(df.repartition(7), "oid", size, steps, 11)
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, again.collect()))
    # Every row is equally likely: 900 picks over 20000 rows leave few repeats.
    picks = b.groupBy("oid").count()
    assert picks.where("count > 3").count() == 0 and picks.count() > 850


def test_rows_added_later_only_displace_picks(spark):
    rows = lambda n: spark.range(n).withColumnRenamed("id", "oid")
    before = set(map(tuple, sample_batches(rows(3000), "oid", 10, 60, 3).collect()))
    for more in (3600, 30000):
        after = set(map(tuple, sample_batches(rows(more), "oid", 10, 60, 3).collect()))
        assert {(s, i) for s, i in after if i < 3000} <= before
        assert len(after) == 600


def test_each_level_is_drawn_with_its_chance(spark):
    from furrow.operators import splits

    # All rows of all steps down to level 7 hold a share of 1/128 of the draws.
    df = spark.range(3000).withColumnRenamed("id", "oid")
    n = splits._smallest_draws(df, "oid", 3000, 400, 5, 7).count()
    expected = 3000 * 400 / 128
    assert abs(n - expected) < 5 * expected ** 0.5


def test_step_short_of_rows_reads_another_level(spark, monkeypatch):
    from furrow.operators import splits

    monkeypatch.setattr(splits.math, "log2", lambda x: 12)
    df = spark.range(2000).withColumnRenamed("id", "oid")
    got = sample_batches(df, "oid", 3, 20, 1)
    monkeypatch.undo()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sample_batches(df, "oid", 3, 20, 1).collect()))


def test_parts_with_a_gap_share_no_times(spark):
    from pyspark.sql import functions as F

    from furrow.operators.splits import chrono_split, without_overlap
    from furrow.operators.windows import M, POS, sliding_windows

    rows = [(k, dt.date(2020, 1, 1) + dt.timedelta(days=i * (i % 3 + 1)), float(i)) for k, n in (("a", 90), ("b", 40), ("c", 11)) for i in range(n)]
    df = spark.createDataFrame(rows, "key string, day date, v double").dropDuplicates(["key", "day"])
    w = sliding_windows(df, ["key"], "day", ["v"], 5, 2, 3).withColumn("split", chrono_split(F.col(POS), F.col(M)))
    kept = without_overlap(w, ["key"], "day").collect()
    parts = {}
    for r in kept:
        parts.setdefault((r.key, r.split), []).append((r.x_rows[0].day, r.y_rows[-1].day))
    for (key, part), spans in parts.items():
        for later in {"train": ["val", "test"], "val": ["test"], "test": []}[part]:
            assert all(end < start for _, end in spans for start, _ in parts.get((key, later), []))
    assert ("a", "train") in parts and sum(r.split == "test" for r in kept) == w.where("split = 'test'").count()
    assert {r.anchor for r in kept if r.key == "a"} < {r.anchor for r in w.where("key = 'a'").collect()}
