"""Removal of repeated passages from texts made up for the test."""

import random

import numpy as np
import pytest

from furrow.llm import paragraph_dedup
from furrow.llm import textops as X
from furrow.llm.marks import MAP_BITS


def sentence(rng, n):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n)) + "."


def prose(rng, sentences=6):
    return " ".join(sentence(rng, rng.randrange(6, 12)) for _ in range(sentences))


def test_pasted_repeated_and_edited_passages(spark):
    rng = random.Random(9)
    pasted, line = prose(rng, 7), prose(rng, 8)
    words = line.split()
    words[30] = "changed"
    common = sentence(rng, 12)
    texts = {i: "\n".join(prose(rng, rng.randrange(3, 9)) for _ in range(3)) for i in range(40)}
    clean = dict(texts)
    for i in (3, 11, 12, 30):
        a, b = texts[i].split("\n", 1)
        texts[i] = f"{a} stray words {pasted} {sentence(rng, 7)}\n{b}"
    for i in (5, 20):
        texts[i] += "\n" + line
    texts[25] += "\n" + " ".join(words)
    for i in range(32, 40):
        texts[i] += "\n" + common
    texts[50] = texts[7]
    rows = [(i, t, "p", 2) for i, t in texts.items()] + [(60, None, "", 1), (61, "", "", 1), (None, texts[7], "", 1), (50, texts[50], "p", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rest string, place int").repartition(4)
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(df).collect()}
    assert set(got) == {11, 12, 30, 20, 25, 50}
    for i in (11, 12, 30):
        assert got[i].passages[0].kept_doc_id in (3, 11, 12) and got[i].passages[0].n_words >= 35 and len(got[i].passages) == 1
        assert pasted[len(pasted) // 3:-20] not in got[i].rest
    for i in (20, 25):
        assert got[i].rest.strip("\n") == clean[i] and got[i].passages[0].kept_doc_id == 5
    assert got[50].rest.strip() == ""
    for i, r in got.items():
        left = r.text
        for p in reversed(r.passages):
            left = left[:p.start] + left[p.end:]
        assert left == r.rest


def test_every_long_run_is_found(spark, monkeypatch):
    """Words cut are those in runs of 50 words that an earlier text has."""
    monkeypatch.setattr(X, "CHUNK_BYTES", 900)
    rng = random.Random(4)
    shared = [[f"w{rng.randrange(10**6)}" for _ in range(rng.choice([49, 50, 51, 80, 300]))] for _ in range(12)]
    texts = {}
    for i in range(60):
        words = []
        for _ in range(rng.randrange(1, 4)):
            words += [f"x{rng.randrange(10**6)}" for _ in range(rng.randrange(60))]
            run = rng.choice(shared)
            a = rng.randrange(len(run) // 3)
            words += run[a:] if rng.random() < 0.4 else run
        texts[i] = " ".join(words)
    texts |= {70: "same " * 200, 71: "same " * 300, 72: None, 73: ""}
    seen, want = set(), {}
    for i, t in texts.items():
        words = (t or "").split()
        runs = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {p for k, r in enumerate(runs) if r in seen for p in range(k, k + 50)}
        if gone:
            want[i] = [w for p, w in enumerate(words) if p not in gone]
        seen |= set(runs)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    # Paragraphs must be equal here to count as similar.
    got = {r.doc_id: r.rest.split() for r in paragraph_dedup.repeated_passages(df, percent=99).collect()}
    assert got == want and len(want) > 30


def test_bands_reach_recall():
    bands, rows = paragraph_dedup.tune_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands <= 8 and rows == 3


def test_nothing_to_find(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert paragraph_dedup.repeated_passages(df).collect() == []
    assert paragraph_dedup.repeated_passages(df.limit(0)).collect() == []


def test_very_common_runs_leave_a_chunk_once_or_twice():
    runs = np.array([7, 5, 7, 7, 9, 7, 5, 2**63 + 1], np.uint64)
    docs = np.array([4, 1, 3, 8, 2, 5, 1, 6])
    kept = paragraph_dedup.outermost(runs, docs)
    assert sorted(zip(runs[kept].tolist(), docs[kept].tolist())) == [(5, 1), (5, 1), (7, 3), (7, 8), (9, 2), (2**63 + 1, 6)]
    assert len(paragraph_dedup.outermost(runs[:0], docs[:0])) == 0


def test_runs_over_the_edge_of_a_repeated_passage_mostly_stay():
    """Only runs whose own short run others have are compared, and no repeated run is lost."""
    rng = np.random.default_rng(3)
    texts = [[f"w{x}" for x in rng.integers(0, 10**9, 8000)] for _ in range(2)]
    passages = range(50, 8000, 200)
    for k in passages:
        texts[1][k:k + 100] = texts[0][k:k + 100]
    columns = [np.frombuffer(" ".join(t).encode(), np.uint8) for t in texts]
    one, two = (paragraph_dedup.Layout(c, np.array([0, len(c)])) for c in columns)
    marks = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    cells = (np.intersect1d(one.anchors(50)[1], two.anchors(50)[1]) >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    np.bitwise_or.at(marks, cells >> 3, (1 << (cells & 7)).astype(np.uint8))
    at = two.led_to(marks, 50)
    repeated = {k + i for k in passages for i in range(51)}
    assert repeated <= set(at.tolist())
    # There are up to 68 more around each passage that hold some shared short run.
    assert len(at) < len(repeated) + 50 * len(passages)
    assert len(paragraph_dedup.Layout(columns[0][:0], np.array([0, 0])).led_to(marks, 50)) == 0
