"""Grouping of items that share signatures, exact checks and components.

Items are 64-bit class ids. Signatures travel between executors as packed
arrays, one row for each task and destination, so tens of millions of them
cost little. Within a task only one item of each signature is sent on and the
others are linked to it at once, so a signature that very many items share
never gathers in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import join_large, materialize, shuffle_partitions

#: Shingles that one comparison task holds for each of its two blocks.
BLOCK_FEATURES = 1_000_000
#: Links that one task merges where few are left, so that small tables need few tasks.
TASK_LINKS = 50_000
_SKETCH_BITS = 1024


def exchange(df: DataFrame, emit: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
             reduce: Callable[[np.ndarray], dict[str, np.ndarray]], dtype: np.dtype, schema: str) -> DataFrame:
    """Bring records with equal ``sig`` together. ``emit`` turns a batch into
    record arrays; ``reduce`` gets a partition's records sorted by ``sig``."""
    parts = shuffle_partitions(df)

    def send(batches):
        for batch in batches:
            for records in emit(batch):
                if not len(records):
                    continue
                to = (records["sig"] >> np.uint64(16)) % np.uint64(parts)
                order = np.argsort(to.astype(np.int32), kind="stable")
                records, to = records[order], to[order]
                first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
                ends = np.append(first[1:], len(to))
                yield pa.record_batch({
                    "bucket": pa.array(to[first].astype(np.int32)),
                    "records": pa.array([records[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})

    def receive(batches):
        got = [np.frombuffer(x.as_buffer(), dtype) for b in batches for x in b.column("records")]
        if got:
            records = np.concatenate(got)
            out = reduce(records[np.argsort(records["sig"], kind="stable")])
            yield pa.record_batch({k: pa.array(v) for k, v in out.items()})

    sent = df.mapInArrow(send, "bucket int, records binary")
    return sent.repartitionById(parts, "bucket").mapInArrow(receive, schema)


SIGNATURE = np.dtype([("sig", "u8"), ("item", "i8"), ("linked", "u1")])


def signature_records(sig: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Records for ``shared_signatures``: for each signature of the batch one
    item, and a ready link to it from each further item."""
    order = np.lexsort((item, sig))
    sig, item = sig[order], item[order]
    keep = np.ones(len(sig), bool)
    keep[1:] = (sig[1:] != sig[:-1]) | (item[1:] != item[:-1])
    sig, item = sig[keep], item[keep]
    head = np.ones(len(sig), bool)
    head[1:] = sig[1:] != sig[:-1]
    leader = item[np.flatnonzero(head)][np.cumsum(head) - 1] if len(sig) else item
    links = np.unique(np.stack([item[~head], leader[~head]], 1), axis=0)
    out = np.zeros(int(head.sum()) + len(links), SIGNATURE)
    out["sig"] = np.concatenate([sig[head], links[:, 1].astype(np.uint64)])
    out["item"] = np.concatenate([item[head], links[:, 0]])
    out["linked"][int(head.sum()):] = 1
    return out


def _meet(records: np.ndarray) -> dict[str, np.ndarray]:
    ready = records["linked"] == 1
    sig, item = records["sig"][~ready], records["item"][~ready]
    head = np.ones(len(sig), bool)
    head[1:] = sig[1:] != sig[:-1]
    first = np.flatnonzero(head)
    leader = np.minimum.reduceat(item, first)[np.cumsum(head) - 1] if len(sig) else item
    apart = leader != item
    links = np.concatenate([np.stack([item[apart], leader[apart]], 1),
                            np.stack([records["item"][ready], records["sig"][ready].astype(np.int64)], 1)])
    links = np.unique(links, axis=0)
    return {"a": links[:, 0], "b": links[:, 1]}


def shared_signatures(df: DataFrame, emit: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect all items with a common signature."""
    return exchange(df, emit, _meet, SIGNATURE, "a long, b long")


def _contract(batches):
    parent: dict[int, int] = {}

    def root(x):
        top = x
        while parent.get(top, top) != top:
            top = parent[top]
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    moved, given = False, set()
    for batch in batches:
        moved = moved or bool(np.any(batch.column("moved")))
        for a, b in zip(batch.column("node").to_pylist(), batch.column("root").to_pylist()):
            given.add((a, b))
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    out = [(x, root(x)) for x in parent if root(x) != x]
    if out:
        moved = moved or set(out) != given
        yield pa.record_batch({"node": pa.array([x for x, _ in out], pa.int64()), "root": pa.array([y for _, y in out], pa.int64()),
                               "moved": pa.array([moved] * len(out))})


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots
    themselves; the root is a component's smallest node.

    Each pass merges the links of one node, then lets every node point to its
    root's root; the last pass is one that finds no root to be a node itself.
    Rows are spread by the node, of which each has few, never by the root,
    which may have very many.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"), F.lit(True).alias("moved")).where("node != root")
    tasks = parts = shuffle_partitions(links)
    while True:
        spread = edges.repartition(parts, "node").coalesce(tasks)
        merged = materialize(spread.mapInArrow(_contract, "node long, root long, moved boolean"), "components")
        left, moved = merged.agg(F.count("*"), F.max("moved")).first()
        if not moved:
            return merged.select("node", "root")
        tasks = min(parts, math.ceil(left / TASK_LINKS))
        above = merged.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        edges = join_large(merged.select("node", "root"), above, "root").select(
            "node", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved"))


def with_blocks(members: DataFrame) -> DataFrame:
    """Add ``blocks`` and ``block`` to (item, root, n): a group with many
    shingles is split, so that a task compares two blocks at a time."""
    size = members.groupBy("root").agg(F.ceil(F.sum("n") / F.lit(BLOCK_FEATURES)).cast("int").alias("blocks"))
    return join_large(members, size, "root").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


def spanning_links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs with 100 * intersection >= percent * union that connect all that
    such pairs connect. Between different blocks only, if there are two.

    Pairs already connected are passed over. The parity of set bits bounds the
    number of differing shingles from below and rules out most of the rest.
    """
    m = len(sets)
    n = np.array([len(x) for x in sets])
    label = np.arange(m)
    across = len(np.unique(blocks)) > 1
    found = []
    sketch = None
    if m > 2:
        sketch = np.stack([np.packbits(np.bincount((x & np.uint64(_SKETCH_BITS - 1)).astype(np.int64), minlength=_SKETCH_BITS).astype(np.uint8) & 1) for x in sets]).view(np.uint64)
    for i in range(m - 1):
        rest = slice(i + 1, m)
        may = (label[rest] != label[i]) & (100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i]))
        if across:
            may &= blocks[rest] != blocks[i]
        at = np.flatnonzero(may) + i + 1
        if sketch is not None and len(at):
            apart = np.bitwise_count(sketch[at] ^ sketch[i]).sum(1, dtype=np.int64)
            at = at[apart * (100 + percent) <= (n[at] + n[i]) * (100 - percent)]
        for j in at.tolist():
            if label[j] != label[i]:
                c = _common(sets[i], sets[j])
                if 100 * c >= percent * (n[i] + n[j] - c):
                    found.append((i, j))
                    label[label == label[j]] = label[i]
    return found


def verified_links(members: DataFrame, percent: int) -> DataFrame:
    """Exact links (a, b) among the members of each group, enough to connect
    all linked ones. ``members``: root, item, blocks, block, and the sorted
    distinct shingle hashes as binary ``shingles``."""
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = members.withColumn("other", pair).select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "item", "block", "shingles")
    tasks = tasks.repartition(shuffle_partitions(members), "task").sortWithinPartitions("task", "item")

    def compare(batches):
        held, current = [], None

        def links():
            found = spanning_links([np.frombuffer(x[2], np.uint64) for x in held], np.array([x[1] for x in held]), percent)
            return [(held[i][0], held[j][0]) for i, j in found]

        out = []
        for batch in batches:
            for task, *rest in zip(*(batch.column(c).to_pylist() for c in ("task", "item", "block", "shingles"))):
                if task != current:
                    if len(held) > 1:
                        out += links()
                    held, current = [], task
                if not held or held[-1][0] != rest[0]:
                    held.append(rest)
        if len(held) > 1:
            out += links()
        yield pa.record_batch({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return tasks.mapInArrow(compare, "a long, b long")
