"""Training logs that are merged while runs append and readers read."""

import os

import pytest
from pyspark.sql import functions as F

from furrow.plans.checkpoints import latest_entries
from furrow.sources import logs


def entries(spark, *rows):
    numbered = [(run, step, "w", "mean", value, saved) for run, step, value, saved in rows]
    return spark.createDataFrame(numbered, "run_id long, step long, name string, metric string, value double, s long").select(
        "run_id", "step", "name", "metric", "value", F.timestamp_seconds("s").alias("saved_at"), F.lit(1).cast("long").alias("param_id"))


def rows_of(df):
    return sorted((r.run_id, r.step, r.value) for r in df.collect())


@pytest.fixture
def log(spark, tmp_path):
    path = os.fspath(tmp_path / "log")
    for i in range(6):
        logs.append(entries(spark, (1, i // 2, float(i), i)), path, f"p{i}")
    return path


WHOLE = [(1, 0, 1.0), (1, 1, 3.0), (1, 2, 5.0)]


def test_merging_changes_no_row_and_bounds_the_files(spark, log):
    assert rows_of(logs.read(spark, log, latest_entries)) == WHOLE
    assert logs.merge(spark, log, latest_entries) == 6
    assert rows_of(logs.read(spark, log, latest_entries)) == WHOLE and len(logs.live_parts(spark, log)) == 1
    assert logs.merge(spark, log, latest_entries) == 0
    logs.append(entries(spark, (1, 2, 9.0, 9), (2, 0, 7.0, 9)), log, "p6")
    assert logs.merge(spark, log, latest_entries) == 2
    assert rows_of(logs.read(spark, log, latest_entries)) == [*WHOLE[:2], (1, 2, 9.0), (2, 0, 7.0)]
    assert len(logs.live_parts(spark, log)) == 1


def test_a_reader_keeps_the_rows_it_started_with(spark, log):
    before = logs.read(spark, log, latest_entries)
    logs.append(entries(spark, (2, 0, 7.0, 9)), log, "p6")
    logs.merge(spark, log, latest_entries)
    assert rows_of(before) == WHOLE


def test_parts_appended_during_a_merge_stay(spark, log):
    def slow(rows):
        logs.append(entries(spark, (3, 0, 8.0, 9)), log, "late")
        return latest_entries(rows)

    logs.merge(spark, log, slow)
    assert rows_of(logs.read(spark, log, latest_entries)) == [*WHOLE, (3, 0, 8.0)]


def test_a_merge_that_breaks_off_changes_nothing(spark, log, monkeypatch):
    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(logs.store, "commit", fail)
        with pytest.raises(OSError):
            logs.merge(spark, log, latest_entries)
    assert rows_of(logs.read(spark, log, latest_entries)) == WHOLE and len(logs.live_parts(spark, log)) == 6


def test_large_parts_are_left_alone_and_repeats_skipped(spark, log):
    assert not logs.append(entries(spark, (1, 0, 99.0, 99)), log, "p0")
    assert logs.merge(spark, log, latest_entries, file_bytes=1) == 0
    assert rows_of(logs.read(spark, log, latest_entries)) == WHOLE
