"""Documents whose word-shingle sets are similar, by partition signatures.

Two sets of similar size with Jaccard similarity s or more differ in few
shingles. The space of shingle hashes is cut into more partitions than that
number, so at least one partition, or one small subset of partitions, holds
the same shingles in both sets and gives both the same signature. No linked
pair is missed; exact comparison removes the pairs that should not be there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import links as L
from furrow.llm import textops as X
from furrow.llm.marks import rows_among
from furrow.llm.tables import join_large, materialize


def band_of(size: int, percent: int) -> int:
    """Number of the size band; band 0 holds sets too small to differ."""
    return int(np.searchsorted(_band_tops(percent), size))


#: Band limits and plans made so far; plain tables, so that they travel to tasks with the code.
_tops: dict[int, np.ndarray] = {}
_plans: dict[tuple[int, int], tuple] = {}


def _band_tops(percent: int) -> np.ndarray:
    if percent not in _tops:
        tops = [max(1, percent // (100 - percent))]
        while tops[-1] < 1 << 40:
            tops.append(tops[-1] * 3 // 2 if tops[-1] > 1 else 2)
        _tops[percent] = np.array(tops)
    return _tops[percent]


def _plan(band: int, percent: int):
    """(differences allowed, partition edges, subsets of partitions, their codes) of a band."""
    if (band, percent) not in _plans:
        _plans[band, percent] = _make_plan(band, percent)
    return _plans[band, percent]


def _make_plan(band: int, percent: int):
    k = int(2 * _band_tops(percent)[band] * (100 - percent) // (100 + percent))
    if k <= 3:
        parts, subsets = k + 2, np.array(list(combinations(range(k + 2), 2)))
    else:
        parts = k + 1 + max(2, k // 2)
        subsets = np.arange(parts)[:, None]
    edges = np.array([(i << 64) // parts for i in range(parts)] , np.uint64)
    codes = X.mix(np.arange(len(subsets), dtype=np.uint64) + np.uint64((band + 1) << 32))
    return k, edges, subsets, codes


#: Shingles are counted in so many cells by some of their bits.
CELLS = 1 << 20
_SLICES = 64


def _cells(shingles: np.ndarray) -> np.ndarray:
    return ((shingles >> np.uint64(6)) & np.uint64(CELLS - 1)).astype(np.int64)


def frequent_cells(docs: DataFrame, shingle: int) -> np.ndarray:
    """For each cell whether documents hold its shingles more than twice as
    often as usual. The size is fixed, whatever the number of documents."""
    def count(batches):
        total = np.zeros(CELLS, np.int32)
        for batch in batches:
            for _, _, sets, _ in X.text_sets(batch.column("text"), shingle):
                total += np.bincount(_cells(sets), minlength=CELLS).astype(np.int32)
        yield pa.record_batch({"slice": pa.array(range(_SLICES), pa.int32()), "counts": pa.array([x.tobytes() for x in total.reshape(_SLICES, -1)], pa.binary())})

    def add(batches):
        total = {}
        for batch in batches:
            for k, v in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                total[k] = total.get(k, 0) + np.frombuffer(v.as_buffer(), np.int32).astype(np.int64)
        for k, v in total.items():
            yield pa.record_batch({"slice": pa.array([k], pa.int32()), "counts": pa.array([np.packbits(v > 2 * v.mean()).tobytes()], pa.binary())})

    form = "slice int, counts binary"
    rows = docs.mapInArrow(count, form).repartitionById(_SLICES, "slice").mapInArrow(add, form).collect()
    found = {r["slice"]: np.frombuffer(r["counts"], np.uint8) for r in rows}
    return np.concatenate([found[i] for i in range(_SLICES)]) if found else np.zeros(CELLS // 8, np.uint8)


def signatures(shingles: np.ndarray, percent: int = 80, frequent: np.ndarray | None = None) -> np.ndarray:
    """Signatures of one set, given as sorted distinct hashes. Two sets with
    100 * intersection >= percent * union have one in common, unless they are
    equal and of at most ``percent / (100 - percent)`` shingles.

    With more than three differences allowed, each partition is a subset of
    its own, and of p partitions with k differences the k + 1 with the most
    shingles suffice: sets that agree in p - k partitions agree in one of
    these. Shingles in ``frequent`` cells (packed bits) count little here, so a
    passage that many documents hold doesn't bring them all together.
    """
    n = len(shingles)
    weight = np.full(n, 100)
    if frequent is not None:
        cell = _cells(shingles)
        weight[(frequent[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1] = 1
    weight = np.concatenate([[0], np.cumsum(weight)])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(X.mix(shingles), dtype=np.uint64)])
    out = []
    for band in range(max(1, band_of(n, percent)), band_of(100 * n // percent, percent) + 1):
        k, edges, subsets, codes = _plan(band, percent)
        at = np.append(np.searchsorted(shingles, edges), n)
        content = X.mix((total[at[1:]] - total[at[:-1]])[subsets] * X._POSITION_CODE[:subsets.shape[1]]).sum(1, dtype=np.uint64)
        sig = X.mix(content + codes)
        if k > 3:
            sig = sig[np.lexsort((sig, weight[at[:-1]] - weight[at[1:]]))[:k + 1]]
        out.append(sig)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit id for each distinct set."""
    return X.mix(X.sums(X.mix(shingles ^ np.uint64(0x5DEECE66D)), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``
    (doc_id, text; other columns are ignored).

    Words are split at white space and A-Z count as a-z. A set holds the
    distinct runs of ``shingle`` words, or the whole text if it is shorter.
    Rows link when 100 * intersection >= percent * union; component_id is the
    smallest doc_id reachable by links. Null and empty texts have no shingles
    and link with nothing. Rows without doc_id link with nothing and get a null
    component_id. Repeated rows each keep their own row in the result.
    """
    docs = docs.select("doc_id", "text")
    frequent = frequent_cells(docs, shingle)

    def describe(batches):
        for batch in batches:
            for i, j, sets, at in X.text_sets(batch.column("text"), shingle):
                n = np.diff(at)
                yield pa.record_batch({"doc_id": batch.column("doc_id")[i:j], "n_shingles": pa.array(n),
                                       "item": pa.array(set_ids(sets, at), mask=n == 0)})

    def emit(batch):
        for _, _, sets, at in X.text_sets(batch.column("text"), shingle):
            ids = set_ids(sets, at)
            _, first = np.unique(ids, return_index=True)
            sig = [(signatures(sets[at[i]:at[i + 1]], percent, frequent), ids[i]) for i in first.tolist() if at[i + 1] > at[i]]
            if sig:
                yield L.signature_records(np.concatenate([s for s, _ in sig]), np.repeat([i for _, i in sig], [len(s) for s, _ in sig]))

    described = materialize(docs.mapInArrow(describe, "doc_id long, n_shingles long, item long"), "similar-documents")
    known = described.where("doc_id is not null and item is not null")
    classes = materialize(known.groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")), "similar-classes")
    near = L.components(L.shared_signatures(docs.where("doc_id is not null"), emit))
    members = near.select(F.col("node").alias("item"), "root").union(near.select("root", "root").distinct())
    members = materialize(L.with_blocks(members.join(classes, "item")), "similar-members")

    def shingles(batches):
        for batch in batches:
            items = batch.column("item").to_numpy()
            for i, j, sets, at in X.text_sets(batch.column("text"), shingle):
                same = np.flatnonzero(set_ids(sets, at) == items[i:j])
                cut = [sets[at[x]:at[x + 1]].tobytes() for x in same.tolist()]
                rows = pa.array(same + i)
                yield pa.record_batch([*(batch.column(c).take(rows) for c in ("root", "item", "blocks", "block")), pa.array(cut, pa.binary())],
                                      names=["root", "item", "blocks", "block", "shingles"])

    # Always by shuffle: the plan, and with it the cost, is then the same for few and many members.
    texts = rows_among(docs, "doc_id", members).join(members.hint("merge"), "doc_id").select("root", "item", "blocks", "block", "text")
    texts = texts.mapInArrow(shingles, "root long, item long, blocks int, block int, shingles binary")
    linked = L.components(L.verified_links(texts, percent)).withColumnRenamed("node", "item")
    grouped = classes.join(linked, "item", "left").select("item", "doc_id", F.coalesce("root", "item").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = join_large(grouped.select("item", "root"), lowest, "root").select("item", "component_id")
    out = join_large(described, labels, "item")
    return out.select("doc_id", "n_shingles", F.when(F.col("item").isNull(), F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
