"""Maps of fixed size that tell which hashes may be in a table.

A map travels to all tasks, so its size must not follow the data. A fuller map
only lets more hashes through to the exact step behind it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_BITS = 26
_BITMAP = 32768  # bits of one of Spark's bitmaps


def marked(hashes: DataFrame, column: str) -> np.ndarray:
    """A map in which the cells of all 64-bit hashes of a column are set."""
    cell = F.shiftrightunsigned(column, 64 - MAP_BITS) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(cell).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect()
    marks = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for r in rows:
        at = (r["k"] - 1) * (_BITMAP // 8)
        marks[at:at + _BITMAP // 8] = np.frombuffer(r["bits"], np.uint8)
    return marks


def may_hold(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (marks[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


_PART = 16  # bits of a cell's number within its part of the map


def packed_cells(hashes: np.ndarray, most: int) -> pa.RecordBatch:
    """(part, cells) for the cells of some hashes: two bytes for each hash, and
    each cell ``most`` times at most."""
    cells = np.sort((hashes >> np.uint64(64 - MAP_BITS)).astype(np.uint32))
    keep = np.ones(len(cells), bool)
    keep[most:] = cells[most:] != cells[:-most]
    cells = cells[keep]
    part, at = np.unique(cells >> _PART, return_index=True)
    packed = [x.tobytes() for x in np.split(cells.astype("<u2"), at[1:])] if len(cells) else []
    return pa.record_batch({"part": pa.array(part, pa.int32()), "cells": pa.array(packed, pa.binary())})


def marked_often(packed: DataFrame, least: int) -> np.ndarray:
    """A map in which the cells are set that ``packed_cells`` with ``most`` of at
    least ``least`` gave ``least`` times or more, so those of all hashes as frequent."""
    def count(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells")):
                n = counts.setdefault(part, np.zeros(1 << _PART, np.int64))
                n += np.bincount(np.frombuffer(cells.as_buffer(), "<u2"), minlength=1 << _PART)
        often = {part: np.packbits(n >= least, bitorder="little").tobytes() for part, n in counts.items() if n.max() >= least}
        yield pa.record_batch({"part": pa.array(often.keys(), pa.int32()), "bits": pa.array(often.values(), pa.binary())})

    marks = np.zeros((1 << MAP_BITS - _PART, (1 << _PART) // 8), np.uint8)
    for r in packed.repartition("part").mapInArrow(count, "part int, bits binary").collect():
        marks[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return marks.reshape(-1)


def rows_among(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` the table ``wanted`` has too, and
    perhaps a few more: a join behind it shuffles hardly any row in vain."""
    marks = marked(wanted.select(F.xxhash64(key).alias("_hash")), "_hash")

    def choose(batches):
        for batch in batches:
            may = may_hold(marks, batch.column("_hash").to_numpy().view(np.uint64))
            yield batch.filter(pa.array(may)).drop_columns(["_hash"])

    return df.withColumn("_hash", F.xxhash64(key)).mapInArrow(choose, df.schema)
