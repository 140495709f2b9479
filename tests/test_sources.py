"""Cleaning rules on small rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from furrow.functions.parsing import parse_decimal, parse_ymd
from furrow.sources import checkpoints, meters, rates, tumours


def test_dates_and_rates_parse_strictly(spark):
    df = spark.createDataFrame([("2017-1-5", " 1.2345 "), ("2017-02-30", "1.10"), ("2017-13-01", "N/A"),
                                ("05-01-2017", "-"), ("2017-01-05 10:00", "NaN"), ("", ""), (None, None),
                                ("Footer: rates are indicative", "1d")], "d string, r string")
    got = df.select(parse_ymd(F.col("d")).alias("d"), parse_decimal(F.col("r")).alias("r")).collect()
    assert got[0]["d"] == dt.date(2017, 1, 5) and got[0]["r"] == 1.2345
    assert all(r["d"] is None for r in got[1:])
    assert [r["r"] for r in got[1:]] == [1.1, None, None, None, None, None, None]


def test_currency_codes(spark):
    df = spark.createDataFrame([("USD/EUR",), (" usd/eur",), ("USD/EUR ",), ("Euro reference rate USD",)], "c string")
    assert {r[0] for r in df.select(rates.currency_code(F.col("c"))).collect()} == {"USD"}


def test_latest_load_wins_whatever_the_order(spark):
    t0 = dt.datetime(2019, 1, 1)
    lines = [(1, "a.csv", 1, "GBP/EUR", "2017-1-5", "0.80", t0), (2, "a-rev.csv", 1, "GBP/EUR", "2017-01-05", "0.81",
             t0 + dt.timedelta(days=1)), (3, "b.csv", 1, "GBP/EUR", "2017-01-05", "0.79", t0),
             (4, "a.csv", 2, "GBP/EUR", "rates end", None, t0)]
    schema = "line_id long, file_name string, line_no int, column_name string, rate_date string, rate_text string, loaded_at timestamp"
    df = spark.createDataFrame(lines, schema)
    got = rates.clean_rates(df).collect()
    assert [(r["rate"], r["line_id"]) for r in got] == [(0.81, 2)]
    twice = rates.clean_rates(df.unionByName(df).repartition(3)).collect()
    assert [(r["rate"], r["line_id"]) for r in twice] == [(0.81, 2)]
    assert [r["reason"] for r in rates.quarantine_lines(df).collect()] == ["bad_date"]


def test_meter_versions(spark):
    t = dt.datetime(2017, 3, 1)
    rows = [(10, 1, t, t, 5.0, 1.0, [20.0, None], None), (10, 1, t, t, 5.0, 1.0, [20.0, None], None),
            (11, 1, t, t + dt.timedelta(hours=3), None, 2.0, [None, None], (3.0, 700.0, 80.0, None)),
            (12, 1, t, t + dt.timedelta(hours=3), 9.0, 2.0, [21.0, 23.0], None)]
    schema = ("reading_id long, house_id long, ts timestamp, received_at timestamp, appliances_wh double, "
              "lights_wh double, room_temp_c array<double>, "
              "outdoor struct<t_out double, pressure_mm_hg double, rh_out double, windspeed double>")
    df = spark.createDataFrame(rows, schema)
    r = meters.current_readings(df).collect()[0]
    assert (r["reading_id"], r["appliances_wh"], r["mean_room_temp_c"], r["n_versions"]) == (12, 9.0, 22.0, 3)
    # made-up delivery order: the later version arrives first
    merged = meters.state_to_current(meters.merge_deliveries(meters.reduce_versions(meters.reading_versions(
        df.where("reading_id = 12"))), df.where("reading_id != 12"))).collect()[0]
    assert merged == r


def test_tumour_cleaning(spark):
    f = [1.0] * 30
    rows = [(1, " m ", *f), (1, "M", *f), (2, "b", *f), (2, "B", *([2.0] + f[1:])), (3, "?", *f), (4, None, *f),
            (5, "B", *([None] + f[1:]))]
    cols = ", ".join(f"rv_{i} double" for i in range(1, 31))
    df = spark.createDataFrame(rows, f"sample_id long, diagnosis string, {cols}")
    got = tumours.clean_samples(df).collect()
    assert [(r["sample_id"], r["label"], r["onehot"]) for r in got] == [(1, 1, [0, 1])]
    counts = {r["reason"]: r["rows"] for r in tumours.drop_counts(df).collect()}
    assert counts == {"bad_label": 2, "missing_value": 1, "repeat": 1, "conflicting_id": 2, "kept": 1}


def test_latest_complete_checkpoint(spark):
    t = dt.datetime(2018, 1, 1)
    rows = [(1, 7, "m", 10, "w", [2], [1.0, 2.0], t), (2, 7, "m", 20, "w", [2], [3.0], t),
            (3, 7, "m", 20, "b", [1], [1.0], t), (4, 7, "m", 10, "b", [1], [0.5], t),
            (5, 7, "m", 10, "w", [2], [5.0, 6.0], t + dt.timedelta(minutes=5)), (6, 8, "m", 10, "w", [3], [1.0], t)]
    df = spark.createDataFrame(rows, checkpoints.PARAM_SCHEMA)
    got = {(r["run_id"], r["name"]): (r["step"], r["vals"]) for r in checkpoints.latest_checkpoint(df).collect()}
    assert got == {(7, "w"): (10, [5.0, 6.0]), (7, "b"): (10, [0.5])}


def _write_text(folder, name, text):
    import os

    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_series_csv_keeps_header_names_and_nulls_bad_text(spark):
    import tempfile

    from furrow.sources.delimited import read_series_csv

    folder = tempfile.mkdtemp(prefix="furrow-csv-")
    # Rates made up for the test; the footer and bad cells are deliberate.
    _write_text(folder, "gbp.csv", "Date,GBP/EUR,Exchange rate\n2017-1-5,0.8512,1\n2017-02-30,0.85,2\n"
                                   "2017-01-06,N/A,\n2017-01-09, 0.8601 ,3.5\nRates are indicative,,\n")
    df = read_series_csv(spark, folder, "Date", {"GBP/EUR": "rate", "Exchange rate": "other"})
    assert df.columns == ["date", "rate", "other", "source_file"]
    rows = sorted(df.collect(), key=lambda r: (r["date"] is None, r["date"] or dt.date.min, r["rate"] or 0))
    assert [(r["date"], r["rate"], r["other"]) for r in rows] == [
        (dt.date(2017, 1, 5), 0.8512, 1.0), (dt.date(2017, 1, 6), None, None),
        (dt.date(2017, 1, 9), 0.8601, 3.5), (None, None, None), (None, 0.85, 2.0)]
    assert all(r["source_file"].endswith("gbp.csv") for r in rows)


def test_series_csv_strict_mode_fails_on_a_bad_date(spark):
    import tempfile

    import pytest

    from furrow.sources.delimited import read_series_csv

    folder = tempfile.mkdtemp(prefix="furrow-csv-")
    _write_text(folder, "s.csv", "Date,v\n2017-01-05,1\n05/01/2017,2\n")
    with pytest.raises(Exception, match="unparsable date"):
        read_series_csv(spark, folder, "Date", ["v"], strict=True).collect()
    with pytest.raises(ValueError):
        read_series_csv(spark, folder, "When", ["v"])


def test_labeled_csv_feeds_the_sample_cleaning(spark):
    import tempfile

    from furrow.sources.delimited import read_labeled_csv

    folder = tempfile.mkdtemp(prefix="furrow-csv-")
    # Measurements made up for the test: a repeat, a conflict, a bad label and a missing value.
    lines = ["id,diagnosis,a,b,c", "1,M,1.0,2.0,3.0", "1,M,1.0,2.0,3.0", "2, b ,0.5,0.25,0.125",
             "3,M,1,1,1", "3,B,1,1,1", "4,X,1,1,1", "5,B,1,NaN,1", "x6,B,1,1,1"]
    _write_text(folder, "samples.csv", "\n".join(lines) + "\n")
    raw = read_labeled_csv(spark, folder, 3)
    assert raw.columns == ["sample_id", "diagnosis", "rv_1", "rv_2", "rv_3"]
    assert raw.count() == 8
    n = tumours.N_FEATURES
    padded = raw.select("*", *[F.lit(0.0).alias(f"rv_{i}") for i in range(4, n + 1)])
    got = {r["sample_id"]: (r["label"], r["features"][:3]) for r in tumours.clean_samples(padded).collect()}
    assert got == {1: (1, [1.0, 2.0, 3.0]), 2: (0, [0.5, 0.25, 0.125])}


def test_revision_audit_equals_leaving_each_file_out(spark):
    import itertools
    import random

    rng = random.Random(3)
    files = ["a.csv", "b.csv", "a-rev.csv", "b-rev.csv", "c-rev.csv", "d-rev.csv"]
    t0 = dt.datetime(2018, 1, 1)
    lines = [(i, rng.choice(files[:5]), 1, rng.choice(["USD/EUR", "GBP/EUR"]), f"2017-1-{rng.randrange(1, 12)}", rng.choice(["1.1", "1.10", "1.2", "1.3", "N/A"]),
              t0 + dt.timedelta(hours=rng.randrange(6))) for i in range(60)] + [(99, "d-rev.csv", 1, "USD/EUR", "end", None, t0)]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, column_name string, rate_date string, rate_text string, loaded_at timestamp")

    def clean(without):
        best = {}
        for line, name, _, column, day, rate, at in lines:
            if name != without and rate not in (None, "N/A"):
                best[column, day] = max(best.get((column, day), (t0, -1, 0)), (at, line, float(rate)))
        return {k: v[2] for k, v in best.items()}

    got = {r.file_name: tuple(r)[1:] for r in rates.revision_audit(df).collect()}
    assert set(got) == set(files[2:])
    for name in got:
        mine, other = clean(None), clean(name)
        change = [abs(mine[k] - other[k]) for k in other if mine[k] != other[k]]
        restated = len({(x[3], x[4]) for x in lines if x[1] == name and x[5] not in (None, "N/A")})
        want = (restated, len(change), len(mine) - len(other), sum(change) / len(change) if change else None, max(change, default=None))
        assert all(a == b or abs(a - b) < 1e-12 for a, b in itertools.zip_longest(got[name], want))
    assert sum(g[1] for g in got.values()) > 0


def test_a_step_with_an_incomplete_save_is_no_checkpoint(spark):
    from furrow.sources.checkpoints import latest_checkpoint

    saves = [(1, 1, 10, [1], [0.5], 1), (2, 1, 20, [2], [1.0], 1), (3, 1, 20, [2], [1.0, 2.0], 2), (4, 2, 10, [2], [1.0], 1)]
    rows = spark.createDataFrame(saves, "param_id long, run_id long, step long, shape array<int>, vals array<double>, s long").selectExpr(
        "*", "'m' AS model", "'w' AS name", "timestamp_seconds(s) AS saved_at")
    assert [(r.run_id, r.step, r.vals) for r in latest_checkpoint(rows).collect()] == [(1, 10, [0.5])]
