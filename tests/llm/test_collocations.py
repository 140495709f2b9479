import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from furrow.llm import collocations as C
from furrow.llm import marks as M


def expected(rows, least, top, percent):
    """The same rules in plain loops."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                count.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *w), a in found.items():
        inside = any(q[0] == lang and len(q) > len(w) + 1 and 100 * b >= percent * a and any(list(q[i:i + len(w)]) == w for i in range(1, len(q) - len(w) + 1)) for q, b in found.items())
        if not inside:
            score, _, left, right = min((1000 * a * total[lang] // (count[lang, *w[:k]] * count[lang, *w[k:]]), k, count[lang, *w[:k]], count[lang, *w[k:]]) for k in range(1, len(w)))
            out.append((lang, " ".join(w), a, left, right, total[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    rank, ranked = Counter(), []
    for lang, *r in out:
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], *r))
    return ranked


def made_up_rows(seed=3):
    r = random.Random(seed)
    words = ["the", "The", "of", "état", "x", "new", "york", "中文", "a-b", "don't", "\x01"]
    rows = [(r.choice(["en", "fr", None, "EN"]), "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "  "]) for _ in range(r.randrange(40)))) for _ in range(120)]
    return rows + [("en", "red green blue grey pink"), ("en", "red green blue grey pink teal")] * 5 + [("en", None), (None, ""), ("fr", "a a a a a a a a")] * 3


def test_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(C.X, "CHUNK_BYTES", 64)
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    for least, top, percent in ((4, 15, 100), (8, 1000, 60)):
        got = sorted(tuple(r) for r in C.collocations(df, least, top, percent).collect())
        want = sorted(expected(rows, least, top, percent))
        assert len(want) > 15
        assert got == want


def test_tables_without_phrases(spark):
    df = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert C.collocations(df).collect() == []
    assert C.collocations(df.limit(0)).collect() == []


@pytest.mark.parametrize("room,container", [(100, 10), (5000, 50), (10**6, 10**6)])
def test_trie_counts_whatever_its_room(room, container):
    rng = np.random.default_rng(1)
    phrase = rng.zipf(1.3, 20_000).astype(np.uint64)
    trie, got = C.PhraseTrie(room, container), Counter()
    runs = []
    for part in np.array_split(phrase, 37):
        node = C.X.mix(part % np.uint64(50))
        runs += trie.add(node, part, C.below(node, part), np.ones(len(part), np.int64))
    runs += trie.finish()
    for node, word, keys, n in runs:
        assert (np.diff(keys.astype(object)) > 0).all() and (C.below(node, word) == keys).all()
        got.update(dict(zip(word.tolist(), n.tolist())))
    assert got == Counter(phrase.tolist())


def test_rare_phrases_of_frequent_pairs_are_not_kept(spark, monkeypatch):
    """All pairs of these words are frequent, and of the longer phrases only one is."""
    tables, write = {}, C.materialize
    monkeypatch.setattr(C, "materialize", lambda df, job: tables.setdefault(job, write(df, job)))
    r = random.Random(5)
    words = [f"w{i}" for i in range(20)]
    rows = [("en", " ".join(r.choices(words, k=500)) + ". red green blue") for _ in range(160)]
    steps, _ = C.frequent_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(3), 100)
    assert steps.count() == 1 + 23 + 402 + 1
    counted = tables["long-phrase-runs"].where("text is null").groupBy("node", "word").sum("n").collect()
    assert [n for *_, n in counted] == [160]


def test_hardly_any_rare_pair_passes_for_a_frequent_one(spark):
    """Also with so many frequent phrases that one rare pair in 200 shares a cell with one."""
    frequent = spark.range(350_000).select(F.xxhash64("id").alias("phrase"))
    known = C._known(frequent)

    def passing(keys):
        return C._pairs(SimpleNamespace(together=lambda _: np.ones(len(keys), bool), hashes=lambda _: keys), known)

    assert passing(frequent.toPandas()["phrase"].to_numpy().view(np.uint64)).all()
    assert passing(C.X.mix(np.arange(1_000_000, dtype=np.uint64))).mean() < 0.0005


def test_packed_cells_keep_what_is_frequent(spark):
    rng = np.random.default_rng(2)
    keys = C.X.mix(rng.zipf(1.2, 30_000).astype(np.uint64))
    batches = [M.packed_cells(part, 7) for part in np.array_split(keys, 9)]
    marks = M.marked_often(spark.createDataFrame(pa.Table.from_batches(batches)), 7)
    key, n = np.unique(keys, return_counts=True)
    assert M.may_hold(marks, key[n >= 7]).all()
    assert M.may_hold(marks, key[n < 7]).mean() < 0.01
