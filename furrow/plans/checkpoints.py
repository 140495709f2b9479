"""Jobs over saved model parameters."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import run_dir, written
from furrow.sources import checkpoints as ck
from furrow.sources import logs
from furrow.sources.tables import read_table

# Default name map: the curve network's first hidden layer seeds an encoder.
DEFAULT_NAME_MAP = {"hidden_0/kernel": "encoder/kernel", "hidden_0/bias": "encoder/bias"}


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_params")


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest complete checkpoint of every run, one row per parameter."""
    return ck.latest_checkpoint(model_params(spark, data_dir))


def rename_checkpoint_params(spark: SparkSession, data_dir: str, run_id: int = 5102,
                             name_map: dict | None = None, out_table: str | None = None) -> DataFrame:
    """Selected parameters of one run under new names, written as a table."""
    m = DEFAULT_NAME_MAP if name_map is None else name_map
    out = ck.rename_params(latest_checkpoint(spark, data_dir), run_id, m)
    table = out_table or run_dir(spark, "rename_checkpoint_params")
    out.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def energy_checkpoint_roundtrip(spark: SparkSession, data_dir: str, source_run: int = 5103,
                                new_run: int = 9103, table: str | None = None) -> DataFrame:
    """Write the energy forecaster's latest checkpoint under a new run id and
    read it back; the reloaded parameters equal the source."""
    src = latest_checkpoint(spark, data_dir).where(F.col("run_id") == source_run)
    table = table or run_dir(spark, "energy_checkpoint")
    ck.write_checkpoint(ck.with_new_run(src, new_run), table)
    back = ck.latest_checkpoint(ck.read_checkpoint_table(spark, table)).where(F.col("run_id") == new_run)
    return back.select("name", "shape", "vals")


LOG_KEY = ["run_id", "step", "name", "metric"]


def latest_entries(entries: DataFrame) -> DataFrame:
    """One entry per run, step, parameter and metric: the one saved last."""
    last = F.max(F.struct("saved_at", "param_id", "value")).alias("last")
    return entries.groupBy(*LOG_KEY).agg(last).select(*LOG_KEY, "last.value", "last.saved_at", "last.param_id")


def training_log_compaction(spark: SparkSession, data_dir: str, log: str | None = None, merge_every: int = 8) -> DataFrame:
    """Append the summaries of every saved checkpoint to a training log in the
    order of saving, one small part each, while a second thread merges the
    parts written so far. Returns the whole log."""
    log = log or run_dir(spark, "training_log")
    entries = written(ck.value_summaries(model_params(spark, data_dir)), "parameter_summaries")
    delivery = ["saved_at", "run_id", "step"]
    with ThreadPoolExecutor(1) as merger:
        merges = []
        for i, d in enumerate(entries.select(*delivery).distinct().orderBy(*delivery).toLocalIterator(), 1):
            rows = entries.where((F.col("saved_at") == F.lit(d.saved_at)) & (F.col("run_id") == d.run_id) & (F.col("step") == d.step))
            logs.append(rows.coalesce(1), log, f"{d.saved_at:%Y%m%dT%H%M%S%f}-{d.run_id}-{d.step}")
            if i % merge_every == 0:
                merges.append(merger.submit(logs.merge, spark, log, latest_entries))
        for done in merges:
            done.result()
    logs.merge(spark, log, latest_entries)
    return logs.read(spark, log, latest_entries).select(*LOG_KEY, "value")


# Reference SQL (DuckDB) restating what the jobs above return.

LATEST_CHECKPOINT_CTE = """
WITH lc_s AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, step, name ORDER BY saved_at DESC, param_id DESC) AS rn
  FROM model_params)
, lc_w AS (SELECT run_id, step, name, model, shape, vals,
                  len(vals) = list_reduce(list_transform(shape, lambda d: d::BIGINT), lambda a, b: a * b) AS complete
           FROM lc_s WHERE rn = 1)
, lc_best AS (SELECT run_id, max(step) AS step FROM (
    SELECT run_id, step FROM model_params GROUP BY run_id, step
    HAVING bool_and(len(vals) = list_reduce(list_transform(shape, lambda d: d::BIGINT), lambda a, b: a * b))) GROUP BY run_id)
, lc AS (SELECT w.run_id, w.name, w.model, w.step, w.shape, w.vals FROM lc_w w JOIN lc_best USING (run_id, step))
"""

LATEST_CHECKPOINT_SQL = LATEST_CHECKPOINT_CTE + "SELECT * FROM lc"

RENAMED_PARAMS_SQL = LATEST_CHECKPOINT_CTE + """
SELECT m.new_name, m.old_name, lc.shape, lc.vals
FROM lc JOIN (VALUES ('hidden_0/kernel', 'encoder/kernel'), ('hidden_0/bias', 'encoder/bias')) m(old_name, new_name)
  ON lc.name = m.old_name WHERE lc.run_id = 5102
"""

ROUNDTRIP_CHECKPOINT_SQL = LATEST_CHECKPOINT_CTE + "SELECT name, shape, vals FROM lc WHERE run_id = 5103"

PARAMETER_LOG_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, step, name ORDER BY saved_at DESC, param_id DESC) AS rn
  FROM model_params
  WHERE len(vals) > 0 AND len(list_filter(vals, lambda v: v IS NULL OR isnan(v))) = 0
    AND len(vals) = list_product(shape))
SELECT run_id, step, name, m.metric, m.value
FROM e, (SELECT 'mean' AS metric, list_avg(e.vals) AS value UNION ALL SELECT 'stddev', list_stddev_pop(e.vals)
         UNION ALL SELECT 'max', list_max(e.vals) UNION ALL SELECT 'min', list_min(e.vals)) m
WHERE rn = 1
"""
