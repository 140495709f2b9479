"""Removal of passages that repeat across documents.

Paragraphs (lines) whose sets of word shingles collide in a band of MinHash
values are compared exactly; linked ones form components of which the first
paragraph stays. A passage pasted into another paragraph leaves their
similarity low, so runs of words that repeat are looked for too. Runs are
compared only around short ones that several documents hold, chosen by content
so that no long run is without one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm import links as L
from furrow.llm import textops as X
from furrow.llm.marks import marked, may_hold, rows_among
from furrow.llm.similarity_join import set_ids
from furrow.llm.tables import join_large, materialize

SHINGLE = 5
#: Words of the short runs that lead to longer ones.
ANCHOR = 16
_TAG = (1 << 31) - 1


def tune_bands(similarity: float, recall: float, most: int = 8) -> tuple[int, int]:
    """(bands, rows): the most selective banding of at most ``most`` bands in
    which a pair of the given similarity collides with chance ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, 9):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands <= most:
            best = (bands, rows)
    return best


class Layout:
    """Words of a chunk of texts with its lines."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.bounds = X.word_spans(data, offsets)
        n = len(self.starts)
        self.words = X.word_hashes(data, self.starts, self.ends)
        first = np.zeros(n + 1, bool)
        first[self.bounds] = True
        lines = np.concatenate([[0], np.cumsum(data == 10, dtype=np.int32)])[self.starts]
        line = first[:n].copy()
        line[1:] |= lines[1:] != lines[:-1]
        self.lines = np.append(np.flatnonzero(line), n)
        self.text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))

    def place(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each unit's text and its first word within the text."""
        text = np.searchsorted(self.bounds, units[:-1], "right") - 1
        return text, (units[:-1] - self.bounds[text]).astype(np.int32)

    def lowest(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all short runs, and the lowest of them in the ``min_words``
        words from each place on; 0 where these do not stand in one text."""
        h, span = X.run_hashes(self.words, ANCHOR), min_words - ANCHOR + 1
        if len(h) < span:
            return h, h[:0]
        low = _over(np.minimum, h, span)
        low[np.arange(len(low)) + min_words > self.text_end[:len(low)]] = 0
        return h, low

    def anchors(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of short runs, of which each run of ``min_words``
        words in a text holds one: that with its lowest hash."""
        h, low = self.lowest(min_words)
        if not len(low):
            return np.zeros(0, np.int64), low
        edge = np.zeros(min_words - ANCHOR, np.uint64)
        at = np.flatnonzero(_over(np.maximum, np.concatenate([edge, low, edge]), min_words - ANCHOR + 1) == h)
        return at, h[at]

    def led_to(self, marks: np.ndarray, min_words: int) -> np.ndarray:
        """Places of runs of ``min_words`` words whose own short run is marked."""
        _, low = self.lowest(min_words)
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]])) if len(low) else np.zeros(0, np.int64)
        led = may_hold(marks, low[first]) & (low[first] != 0)
        return np.flatnonzero(np.repeat(led, np.diff(np.append(first, len(low)))))


def _over(best, values: np.ndarray, span: int) -> np.ndarray:
    """``best`` of every ``span`` neighbouring values."""
    done = 1
    while 2 * done <= span:
        values, done = best(values[:-done], values[done:]), 2 * done
    return best(values[:len(values) - span + done], values[span - done:]) if done < span else values


def _layouts(column: pa.Array):
    data, offsets = X.utf8(column)
    for i, j, part, at in X.chunks(data, offsets):
        yield i, j, Layout(part, at)


def _line_ids(layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id of each line's shingle set, the sets and their offsets."""
    sets, at = X.sorted_sets(*X.shingle_hashes(layout.words, layout.lines, SHINGLE))
    return set_ids(sets, at), sets, at


def outermost(runs: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Places of each run's smallest and largest document."""
    order = np.lexsort((docs, runs))
    new = np.concatenate([[True], np.diff(runs[order]) != 0, [True]])
    return order[new[:-1] | new[1:]] if len(runs) else order


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, place, kept_doc_id) for every run of ``min_words`` words that a
    document with a smaller doc_id has too. The place is the first word's number
    plus 2**32 times the last 31 bits of the run's hash."""
    def list_anchors(batches):
        for batch in batches:
            for i, j, layout in _layouts(batch.column("text")):
                at, h = layout.anchors(min_words)
                ids = batch.column("doc_id").to_numpy()[i:j][np.searchsorted(layout.bounds, at, "right") - 1]
                keep = outermost(h, ids)
                yield pa.record_batch({"run": pa.array(h[keep].view(np.int64)), "doc_id": pa.array(ids[keep])})

    # Few runs repeat within a task, so they are shuffled as they are: summing up first would add a second document to each.
    shared = docs.mapInArrow(list_anchors, "run long, doc_id long").repartition("run").groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    marks = marked(shared, "run")

    def list_runs(batches):
        for batch in batches:
            for i, j, layout in _layouts(batch.column("text")):
                at = layout.led_to(marks, min_words)
                text = np.searchsorted(layout.bounds, at, "right") - 1
                yield pa.record_batch({"run": pa.array(X.run_hashes(layout.words, min_words)[at].view(np.int64)),
                                       "doc_id": batch.column("doc_id")[i:j].take(pa.array(text)), "at": pa.array((at - layout.bounds[text]).astype(np.int32))})

    # A window needs each run's rows together once; a join with the runs' first documents would shuffle them twice.
    runs = docs.mapInArrow(list_runs, "run long, doc_id long, at int").withColumn("kept_doc_id", F.min("doc_id").over(Window.partitionBy("run")))
    place = F.shiftleft(F.col("run").bitwiseAND(F.lit(_TAG)), 32) + F.col("at")
    return runs.where("doc_id > kept_doc_id").select("doc_id", place.alias("place"), "kept_doc_id")


def similar_paragraphs(docs: DataFrame, percent: int, min_words: int, recall: float) -> DataFrame:
    """(doc_id, at, unit, kept_doc_id) for every paragraph that is not the
    first of its component."""
    bands, rows = tune_bands(percent / 100, recall)
    factors = np.random.default_rng(11).integers(1, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def list_all(batches):
        for batch in batches:
            for i, j, layout in _layouts(batch.column("text")):
                items, _, at = _line_ids(layout)
                text, place = layout.place(layout.lines)
                use = np.flatnonzero(np.diff(layout.lines) >= min_words)
                yield pa.record_batch({"doc_id": batch.column("doc_id")[i:j].take(pa.array(text[use])), "at": pa.array(place[use]),
                                       "item": pa.array(items[use]), "n": pa.array(np.diff(at)[use])})

    def emit(batch):
        for _, _, layout in _layouts(batch.column("text")):
            items, sets, at = _line_ids(layout)
            use = np.flatnonzero(np.diff(layout.lines) >= min_words)
            if not len(use):
                continue
            sig = []
            for b in range(bands):
                key = np.full(len(use), b + 1, np.uint64)
                for factor in factors[b]:
                    key = X.mix(key + np.minimum.reduceat(X.mix(sets * factor), at[:-1])[use])
                sig.append(key)
            yield L.signature_records(np.concatenate(sig), np.tile(items[use], bands))

    paragraphs = materialize(docs.mapInArrow(list_all, "doc_id long, at int, item long, n long"), "paragraphs")
    classes = materialize(paragraphs.groupBy("item").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.first("n").alias("n"), F.count("*").alias("copies")), "paragraph-classes")
    near = L.components(L.shared_signatures(docs, emit))
    members = near.select(F.col("node").alias("item"), "root").union(near.select("root", "root").distinct())
    members = L.with_blocks(members.join(classes, "item").select("item", "root", "n", "first"))
    wanted = members.groupBy("first.doc_id").agg(F.collect_list(F.struct("root", "item", "blocks", "block", "first.at")).alias("wanted"))
    wanted = materialize(wanted, "paragraph-members")

    def shingles(batches):
        for batch in batches:
            asked = batch.column("wanted").to_pylist()
            for i, j, layout in _layouts(batch.column("text")):
                items, sets, at = _line_ids(layout)
                text, place = layout.place(layout.lines)
                where = {(t, p): k for k, (t, p) in enumerate(zip(text.tolist(), place.tolist()))}
                found = []
                for t in range(i, j):
                    for w in asked[t]:
                        k = where.get((t - i, w["at"]))
                        if k is not None and items[k] == w["item"]:
                            found.append((w["root"], w["item"], w["blocks"], w["block"], sets[at[k]:at[k + 1]].tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.record_batch([pa.array([f[c] for f in found], kind) for c, kind in enumerate(kinds)], names=["root", "item", "blocks", "block", "shingles"])

    # Both joins with texts always shuffle, so the cost grows evenly with the input.
    texts = rows_among(docs, "doc_id", wanted).join(wanted.hint("merge"), "doc_id").select("wanted", "text").mapInArrow(shingles, "root long, item long, blocks int, block int, shingles binary")
    linked = L.components(L.verified_links(texts, percent)).withColumnRenamed("node", "item")
    grouped = classes.join(linked, "item", "left").withColumn("root", F.coalesce("root", "item"))
    groups = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1")
    labels = join_large(grouped.select("item", "root"), groups, "root", "inner").select("item", "kept")
    return join_large(paragraphs, labels, "item", "inner").where("struct(doc_id, at) != kept").select(
        "doc_id", "at", F.col("item").alias("unit"), F.col("kept.doc_id").alias("kept_doc_id"))


def repeated_passages(docs: DataFrame, percent: int = 80, min_words: int = 50, recall: float = 0.99, all_rows: bool = False,
                      names: tuple[str, str] = ("passages", "rest")) -> DataFrame:
    """All columns of ``docs`` (doc_id, text, ...) for the rows with repeated
    passages, with ``passages`` (array of start, end, n_words, kept_doc_id;
    places in characters) and ``rest``, the text without them. ``names`` calls
    these two otherwise; they replace columns of the same names.

    A paragraph of at least ``min_words`` words is repeated if its component
    has an earlier one by doc_id and place. So is every run of ``min_words``
    words that a document with a smaller doc_id has too. Pairs of paragraphs at the
    similarity ``percent`` are found with chance ``recall``, equal ones always.
    Rows with the same doc_id count as one document. Null texts and rows without
    doc_id have no repeated passages; with ``all_rows`` they and all others are
    returned too, with no passages and their text as the rest.
    """
    docs = docs.drop(*names)
    sound = docs.where("doc_id is not null and text is not null")
    narrow = sound.select("doc_id", "text")
    lines = similar_paragraphs(narrow, percent, min_words, recall).select("doc_id", F.col("at").cast("long").alias("place"), "unit", "kept_doc_id")
    runs = repeated_runs(narrow, min_words).select("doc_id", "place", F.lit(None).cast("long").alias("unit"), "kept_doc_id")
    units = materialize(runs.unionByName(lines), "repeated-units")
    found = units.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "unit", "kept_doc_id"))).alias("_found"))
    found = found.select("doc_id", *(F.col(f"_found.{c}").alias(f"_{c}") for c in ("place", "unit", "kept_doc_id")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int64()), ("kept_doc_id", pa.int64())]))

    def cut(batches):
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                texts, (places, units, kept) = batch.column("text"), (batch.column(c) for c in ("_place", "_unit", "_kept_doc_id"))
                data, offsets = X.utf8(texts)
                rows, passages, rests = [], [], []
                for i, j, part, at in X.chunks(data, offsets):
                    sought = [places[t].is_valid for t in range(i, j)]
                    layout = Layout(part, at) if any(sought) else None
                    if layout:
                        ids, tags = _line_ids(layout)[0], (X.run_hashes(layout.words, min_words) & np.uint64(_TAG)).astype(np.int64)
                    for t in range(i, j):
                        spans = []
                        if sought[t - i]:
                            unit = units[t].values
                            known = (places[t].values.to_numpy(), unit.fill_null(0).to_numpy(), unit.is_null().to_numpy(zero_copy_only=False), kept[t].values.to_numpy())
                            spans = _spans(layout, t - i, ids, tags, *known, min_words)
                        if not spans and all_rows:
                            rows.append(t)
                            passages.append([])
                            rests.append(texts[t].as_py())
                        elif spans:
                            raw = part[at[t - i]:at[t - i + 1]]
                            chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                            keep, made = np.ones(len(raw), bool), []
                            for a, b, source in spans:
                                x, y = int(layout.starts[a] - at[t - i]), int(layout.ends[b - 1] - at[t - i])
                                keep[x:y] = False
                                made.append({"start": int(chars[x]), "end": int(chars[y]), "n_words": b - a, "kept_doc_id": source})
                            rows.append(t)
                            passages.append(made)
                            rests.append(raw[keep].tobytes().decode())
                out = batch.take(pa.array(rows, pa.int64())).drop_columns(["_place", "_unit", "_kept_doc_id"])
                yield pa.record_batch([*out.columns, pa.array(passages, kind), pa.array(rests, pa.string())], names=[*out.schema.names, *names])

    found = found.hint("merge")
    joined = docs.join(found, "doc_id", "left") if all_rows else rows_among(sound, "doc_id", units).join(found, "doc_id")
    return joined.select(*docs.columns, "_place", "_unit", "_kept_doc_id").mapInArrow(
        cut, f"{schema}, `{names[0]}` array<struct<start: long, end: long, n_words: long, kept_doc_id: long>>, `{names[1]}` string")


def _spans(layout: Layout, t: int, ids: np.ndarray, tags: np.ndarray, place: np.ndarray, unit: np.ndarray, is_run: np.ndarray, kept: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Runs of words (first, end, kept_doc_id) to remove from text ``t``. What
    was found in another text with the same doc_id is passed over."""
    first, end = int(layout.bounds[t]), int(layout.bounds[t + 1])
    begins, tag, source = first + (place[is_run] & 0xFFFFFFFF), place[is_run] >> 32, kept[is_run]
    mine = begins + min_words <= end
    mine[mine] = tags[begins[mine]] == tag[mine]
    begins, source = begins[mine], source[mine]
    ends = begins + min_words
    at = first + place[~is_run]
    k = np.minimum(np.searchsorted(layout.lines, at), len(layout.lines) - 2)
    same = (layout.lines[k] == at) & (at < end) & (ids[k] == unit[~is_run])
    begins, ends = np.concatenate([begins, at[same]]), np.concatenate([ends, layout.lines[k[same] + 1]])
    source = np.concatenate([source, kept[~is_run][same]])
    if not len(begins):
        return []
    order = np.argsort(begins, kind="stable")
    begins, ends, source = begins[order], np.maximum.accumulate(ends[order]), source[order]
    new = np.flatnonzero(np.concatenate([[True], begins[1:] > ends[:-1]]))
    return list(zip(begins[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), source[new].tolist()))
