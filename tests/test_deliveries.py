"""Loading jobs write their tables; later deliveries merge into them."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from furrow.plans import curves, deliveries
from furrow.sources.tables import read_table


def test_second_delivery_of_readings_is_an_upsert(spark, small_dir, tmp_path):
    table = str(tmp_path / "readings")
    raw = read_table(spark, small_dir, "meter_readings")
    late = raw.where("reading_id % 3 = 0")
    deliveries.merge_readings(raw.where("reading_id % 3 != 0"), table)
    got = deliveries.merge_readings(late, table).toPandas()
    df = pq.read_table(os.path.join(small_dir, "meter_readings.parquet")).to_pandas()
    want = df.sort_values(["received_at", "reading_id"]).groupby(["house_id", "ts"]).reading_id.agg(["last", "nunique"])
    got = got.set_index(["house_id", "ts"]).sort_index()
    assert len(got) == len(want) and (got.reading_id.to_numpy() == want["last"].to_numpy()).all() and (got.n_versions.to_numpy() == want["nunique"].to_numpy()).all()
    checks = spark.read.parquet(f"{table}/checks")
    assert checks.count() == 2 and checks.groupBy().sum("rows").first()[0] == len(df)


def test_rates_samples_and_images(spark, small_dir, tmp_path):
    read = lambda *parts: spark.read.parquet(str(tmp_path.joinpath(*parts)))
    rates = deliveries.load_rate_files(spark, small_dir, str(tmp_path / "r"))
    counts = {r["measure"]: r["value"] for r in read("r", "counts").collect()}
    assert counts["lines_read"] == read_table(spark, small_dir, "rate_lines").count() == counts["lines_usable"] + counts["lines_quarantined"]
    assert counts["lines_quarantined"] == read("r", "quarantine").count() > 0 and counts["rates_kept"] == rates.count() == read("r", "rates").count()
    samples = deliveries.load_tumour_samples(spark, small_dir, str(tmp_path / "t"))
    assert samples.count() == read("t", "samples").count() > 0 and read("t", "dropped").count() > 0
    images = deliveries.load_digit_images(spark, small_dir, str(tmp_path / "d"))
    raw = pq.read_table(os.path.join(small_dir, "digit_images.parquet")).to_pandas()
    sound = (raw.pixels.map(len) == 784) & raw.label.between(0, 9)
    assert images.count() == sound.sum() and read("d", "quarantine").count() == (~sound).sum()


def test_line_fits_write_parameters_and_log(spark, small_dir, tmp_path):
    fit = curves.line_adam_fit(spark, small_dir, steps=300, log_table=str(tmp_path / "log"), checkpoint_table=str(tmp_path / "params")).first()
    saved = {r["name"]: r["vals"][0] for r in spark.read.parquet(str(tmp_path / "params")).collect()}
    assert saved == {"weight": pytest.approx(fit["weight"]), "bias": pytest.approx(fit["bias"])}
    assert spark.read.parquet(str(tmp_path / "log")).count() == 300
    more = curves.resume_line_fit(spark, small_dir, checkpoint_table=str(tmp_path / "resumed")).first()
    saved = {r["name"]: r["vals"][0] for r in spark.read.parquet(str(tmp_path / "resumed")).collect()}
    assert np.isclose(saved["weight"], more["weight"]) and np.isclose(saved["bias"], more["bias"])
