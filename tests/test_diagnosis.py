"""Diagnosis of samples without one, by a model saved with its scaling."""

import math
import os

import pytest
from pyspark.sql import functions as F

from furrow.plans import tumours as jobs
from furrow.sources import checkpoints, tumours


@pytest.fixture(scope="module")
def fitted(spark, mid_dir, tmp_path_factory):
    out = os.fspath(tmp_path_factory.mktemp("fit"))
    report = jobs.tumour_classifier_job(spark, mid_dir, out_dir=out).collect()
    return out, report


def test_a_hidden_diagnosis_gets_the_jobs_probability(spark, mid_dir, fitted):
    out, report = fitted
    assert all(r.accuracy > 0.8 for r in report)
    raw = spark.read.parquet(f"{mid_dir}/tumour_samples.parquet")
    known = {r.sample_id: r.prob_m for r in spark.read.parquet(f"{out}/scores").collect()}
    hidden = raw.withColumn("diagnosis", F.when(F.col("sample_id") % 2 == 0, F.lit(" ? ")))
    got = {r.sample_id: r for r in jobs.diagnose(tumours.unlabelled_samples(hidden), checkpoints.load_model(spark, f"{out}/model")).collect()}
    assert set(known) <= set(got)
    for k, p in known.items():
        assert math.isclose(got[k].prob_m, p, rel_tol=1e-9) and got[k].predicted == ("M" if p > 0.5 else "B")
    assert all((r.missing > 0) == (r.prob_m is None) == (r.predicted is None) for r in got.values())


def test_only_samples_without_diagnosis(spark, odd_dir, fitted):
    raw = spark.read.parquet(f"{odd_dir}/tumour_samples.parquet")
    want = {r.sample_id for r in raw.where("coalesce(upper(trim(diagnosis)), '') not in ('B', 'M')").collect()}
    got = jobs.tumour_diagnose_unlabelled(spark, odd_dir, f"{fitted[0]}/model").collect()
    assert want and sorted(r.sample_id for r in got) == sorted(want)
