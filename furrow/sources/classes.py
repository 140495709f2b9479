"""Numbers for the values of class columns, which stay the same for ever."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.session import collect_bounded
from furrow.sources import store

#: Classes become columns of a model, so there can't be very many.
MAX_CLASSES = 10_000


def read_classes(spark: SparkSession, table: str) -> dict[str, int]:
    """The saved classes and their numbers, from 0."""
    rows = store.read_latest(spark, table)
    found = [] if rows is None else collect_bounded(rows, MAX_CLASSES, "classes")
    return {r["name"]: r["number"] for r in sorted(found, key=lambda r: r["number"])}


def add_classes(names: DataFrame, table: str) -> dict[str, int]:
    """Give the new values of the only column of ``names`` the next free numbers,
    in alphabetical order, and save all as a new version. Saved classes keep
    their numbers. Nulls are no class."""
    spark = names.sparkSession
    known = read_classes(spark, table)
    column = names.columns[0]
    found = collect_bounded(names.where(names[column].isNotNull()).distinct(), MAX_CLASSES, "classes")
    new = sorted({r[0] for r in found} - set(known))
    if new or not known:
        known |= {name: len(known) + i for i, name in enumerate(new)}
        rows = spark.createDataFrame(list(known.items()), "name string, number int")
        store.commit(rows, table, (store.latest_version(spark, table) or 0) + 1)
    return known
