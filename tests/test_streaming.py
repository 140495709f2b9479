"""Streams split into several deliveries, stopped and restarted, equal the batch jobs."""

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from furrow.plans import meters as PM
from furrow.plans import rates as PR
from furrow.streaming import ingest


def _deliveries(spark, src, n_files, order_col):
    """Cut a table into ``n_files`` Parquet deliveries, newest rows first."""
    base = tempfile.mkdtemp(prefix="furrow-deliveries-")
    df = spark.read.parquet(src)
    parts = df.withColumn("_f", F.pmod(F.xxhash64(order_col), F.lit(n_files)))
    files = []
    for i in range(n_files):
        out = os.path.join(base, f"part-{i}")
        parts.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")]
    return base, files


def _stage(files, target):
    os.makedirs(target, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(target, f"delivery-{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


def test_rate_stream_with_restarts_equals_batch(spark, mid_dir):
    src = os.path.join(mid_dir, "rate_lines.parquet")
    _, files = _deliveries(spark, src, 5, "line_id")
    work = tempfile.mkdtemp(prefix="furrow-stream-")
    inbox = os.path.join(work, "inbox")
    schema = spark.read.parquet(src).schema
    _stage(files[:2], inbox)
    ingest.ingest_rate_stream(spark, inbox, f"{work}/table", f"{work}/ck", max_files=1, schema=schema)
    _stage(files[2:], inbox)
    ingest.ingest_rate_stream(spark, inbox, f"{work}/table", f"{work}/ck", max_files=2, schema=schema)
    got = ingest.ingest_rate_stream(spark, inbox, f"{work}/table", f"{work}/ck", schema=schema)
    assert_same_rows(rows_of_spark(got), rows_of_spark(PR.ingest_rate_files(spark, mid_dir)))
    q = spark.read.parquet(f"{work}/table/quarantine").drop("batch")
    assert q.count() == PR.quarantine_rate_lines(spark, mid_dir).count()


def test_meter_stream_with_restarts_equals_batch(spark, odd_dir):
    src = os.path.join(odd_dir, "meter_readings.parquet")
    _, files = _deliveries(spark, src, 4, "reading_id")
    work = tempfile.mkdtemp(prefix="furrow-stream-")
    inbox = os.path.join(work, "inbox")
    schema = spark.read.parquet(src).schema
    _stage(files[2:], inbox)
    ingest.ingest_meter_stream(spark, inbox, f"{work}/table", f"{work}/ck", max_files=1, schema=schema)
    _stage(files[:2], inbox)
    got = ingest.ingest_meter_stream(spark, inbox, f"{work}/table", f"{work}/ck", max_files=1, schema=schema)
    assert_same_rows(rows_of_spark(got), rows_of_spark(PM.ingest_meter_readings(spark, odd_dir)))
