"""Exact top-k search by inner product over a bit-sliced index.

Vectors are stored in blocks. For each attribute and binary digit, a bitmap
says which rows of the block have that digit set. A query adds the bitmaps of
its attributes with bitwise full adders, which gives every row's score as
bitmaps too, and picks the top rows from the highest digit down. Rows that tie
at the boundary are told apart by their ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.tables import materialize, shuffle_partitions

BLOCK_ROWS = 16384
QUERY_ROWS = 256
#: Copies of a block that answer different queries at the same time.
LANES = 8


def _slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps (attribute, digit, word) of a matrix of numbers from 0 up."""
    digits = max(1, int(values.max(initial=0)).bit_length())
    rows = -(-len(values) // 64) * 64
    out = np.zeros((values.shape[1], digits, rows // 64), np.uint64)
    padded = np.zeros((values.shape[1], rows), np.int64)
    padded[:, :len(values)] = values.T
    for b in range(digits):
        out[:, b] = np.packbits((padded >> b & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)
    return out


def _one(maps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of one digit: the sum's digit and the carries."""
    carries = []
    while len(maps) > 2:
        k = len(maps) // 3
        a, b, c = maps[:k], maps[k:2 * k], maps[2 * k:3 * k]
        half = a ^ b
        carries.append((a & b) | (c & half))
        maps = np.concatenate([half ^ c, maps[3 * k:]])
    if len(maps) == 2:
        carries.append((maps[0] & maps[1])[None])
        maps = (maps[0] ^ maps[1])[None]
    return maps[0], carries


class Block:
    """Bit-sliced rows, in order of id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.up = _slices(self.values - self.values.min(0))
        self.down = _slices(self.values.max(0) - self.values)
        self.words = self.up.shape[2]
        self.all = np.zeros(self.words * 64, np.uint8)
        self.all[:len(ids)] = 1

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of every row's inner product, less a constant, lowest digit
        first. Attributes with a negative factor count down from their top."""
        sized = np.abs(query)
        maps: dict[int, list[np.ndarray]] = {}
        for j in range(int(sized.max(initial=0)).bit_length()):
            has = sized >> j & 1 == 1
            for store, use in ((self.up, has & (query > 0)), (self.down, has & (query < 0))):
                if use.any():
                    for b in range(store.shape[1]):
                        maps.setdefault(j + b, []).append(store[use, b])
        out, digit = [], 0
        while maps:
            here = maps.pop(digit, None)
            if here is None:
                out.append(np.zeros(self.words, np.uint64))
            else:
                total, carries = _one(np.concatenate(here))
                out.append(total)
                if carries:
                    maps.setdefault(digit + 1, []).extend(carries)
            digit += 1
        return out

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best rows, but the query's own."""
        may = self.all.copy()
        may[:len(self.ids)][self.ids == query_id] = 0
        tied = np.packbits(may, bitorder="little").view(np.uint64)
        sure = np.zeros_like(tied)
        for digit in reversed(self.scores(query)):
            high = tied & digit
            if int(np.bitwise_count(sure | high).sum()) > k:
                tied = high
            else:
                sure |= high
                tied &= ~digit
        rows = lambda maps: np.flatnonzero(np.unpackbits(maps.view(np.uint8), bitorder="little"))
        best = rows(sure)
        best = np.concatenate([best, rows(tied)[:max(0, k - len(best))]])
        return self.ids[best], self.values[best] @ query


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` (vec_id,
    embedding; others are ignored) with the highest inner product with each
    row that ``is_query`` selects, ties to the smaller vec_id.

    Components x become floor(scale * x) first. Rows with the query's vec_id
    are not its candidates, and a repeated query is answered once. Vectors that
    are null or hold null or non-finite components, and rows without vec_id,
    take no part. Shorter vectors count as padded with zeros.
    """
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).where(F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"), "_query")
    rows = materialize(rows, "sliced-rows")
    size = rows.agg(F.count("*"), F.sum(F.col("_query").cast("long")), F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    blocks, chunks, width = max(1, -(-size[0] // BLOCK_ROWS)), max(1, -(-(size[1] or 0) // QUERY_ROWS)), size[2] or 0
    # Numbers travel in as few bytes as all of them fit in.
    kind = np.min_scalar_type(min(size[3] or 0, -1 - (size[4] or 0), -1))

    def pack(batches):
        ids, values = {}, {}
        for batch in batches:
            for group, i, v in zip(*(batch.column(c).to_pylist() for c in ("part", "vec_id", "v"))):
                ids.setdefault(group, []).append(i)
                values.setdefault(group, []).append(np.pad(np.array(v, kind), (0, width - len(v))))
        for group in ids:
            yield pa.record_batch({"part": pa.array([group], pa.int32()), "ids": pa.array([np.array(ids[group], np.int64).tobytes()], pa.binary()),
                                   "v": pa.array([np.concatenate(values[group]).tobytes()], pa.binary())})

    def unpack(cell, count):
        return np.frombuffer(cell.as_buffer(), kind).astype(np.int64).reshape(count, width)

    def packed(df, parts):
        df = df.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), "vec_id", "v")
        return df.repartition(min(parts, shuffle_partitions(df)), "part").mapInArrow(pack, "part int, ids binary, v binary")

    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    stored = packed(rows, blocks).select(F.col("part").alias("block"), F.col("ids").alias("block_ids"), F.col("v").alias("block_v"), lanes.alias("lane"))
    asked = packed(rows.where("_query").drop("_query").distinct(), chunks).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), (F.col("part") % LANES).alias("lane"), "ids", "v")

    def search(batches):
        held, block = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                name = batch.column("block")[i].as_py()
                if name != held:
                    ids = np.frombuffer(batch.column("block_ids")[i].as_buffer(), np.int64)
                    held, block = name, Block(ids, unpack(batch.column("block_v")[i], len(ids)))
                asks = np.frombuffer(batch.column("ids")[i].as_buffer(), np.int64)
                values = unpack(batch.column("v")[i], len(asks))
                found = [block.top(a, v, k) for a, v in zip(asks.tolist(), values)]
                yield pa.record_batch({"query_id": pa.array(np.repeat(asks, [len(x) for x, _ in found])),
                                       "vec_id": pa.array(np.concatenate([x for x, _ in found])), "score": pa.array(np.concatenate([s for _, s in found]))})

    # Every block gets all queries, which are far more rows than Spark expects here: it would send them through the driver.
    best = stored.join(asked.hint("merge"), ["block", "lane"]).select("block", "block_ids", "block_v", "ids", "v").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
