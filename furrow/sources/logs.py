"""Logs that grow by many small appends and are merged while in use.

Each append is a folder of its own below ``parts``. A merge writes the rows of
many small parts as one new folder below ``merged`` and then commits a list
that names this folder and the parts it replaces. Only that last step changes
what readers see, so a merge broken off before it changes nothing, and parts
appended during a merge stay in use. No folder is deleted or written twice:
a reader keeps the files it started with.

Rows have keys, and readers keep the latest row of each key. That makes two
merges at the same time harmless too: at worst both results are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from furrow.session import run_name
from furrow.sources import store

#: Parts of this size are left alone; merged files have about this size.
FILE_BYTES = 128 << 20

Latest = Callable[[DataFrame], DataFrame]


def append(rows: DataFrame, log: str, part: str) -> bool:
    """Add ``rows`` as ``part``; False if an earlier try has added it already."""
    path = f"{log}/parts/{part}"
    if store.path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        return False
    rows.write.mode("overwrite").parquet(path)
    return True


def live_parts(spark: SparkSession, log: str) -> list[str]:
    """Folders that together hold the log now."""
    merges = store.read_latest(spark, f"{log}/merges")
    known = {} if merges is None else {r["part"]: r["live"] for r in merges.collect()}
    appended = [f"parts/{name}" for name in store.committed_folders(spark, f"{log}/parts")]
    merged = [part for part, live in known.items() if live and part.startswith("merged/")]
    return sorted(merged + [part for part in appended if known.get(part, True)])


def read(spark: SparkSession, log: str, latest: Latest) -> DataFrame:
    """The log as it is now; later appends and merges don't change the result."""
    parts = live_parts(spark, log)
    if not parts:
        raise FileNotFoundError(f"nothing has been appended to {log}")
    return latest(spark.read.parquet(*(f"{log}/{part}" for part in parts)))


def merge(spark: SparkSession, log: str, latest: Latest, file_bytes: int = FILE_BYTES) -> int:
    """Merge all parts smaller than ``file_bytes``; returns how many there were."""
    sizes = {part: store.size_of(spark, f"{log}/{part}") for part in live_parts(spark, log)}
    small = [part for part, size in sizes.items() if size < file_bytes]
    if len(small) < 2:
        return 0
    new = f"merged/{run_name()}"
    rows = latest(spark.read.parquet(*(f"{log}/{part}" for part in small)))
    rows.repartition(-(-sum(sizes[part] for part in small) // file_bytes)).write.parquet(f"{log}/{new}")
    version = store.latest_version(spark, f"{log}/merges")
    before = [] if version is None else [tuple(r) for r in store.read_latest(spark, f"{log}/merges").collect()]
    known = dict(before) | dict.fromkeys(small, False) | {new: True}
    listed = spark.createDataFrame(list(known.items()), "part string, live boolean").coalesce(1)
    store.commit(listed, f"{log}/merges", (version or 0) + 1)
    return len(small)
