"""Session helpers: shared working folders and size-checked collection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, model checkpoints and logs below it so that
    a lost executor never loses state held on one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    path = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def run_name() -> str:
    """A name that no other run has."""
    return uuid.uuid4().hex


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/furrow/{job}/{run_name()}"


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result whose size is bounded by design, checking the bound.

    Used only for model parameters, split boundaries and per-step statistics,
    never for data rows.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def written_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back, so
    that later steps neither recompute it nor hold it in a cache."""
    return written_at(df, run_dir(df.sparkSession, job))
