"""Similar documents against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import pytest

from furrow.llm import links, similarity_join, textops


def shingles(text):
    w = (text or "").translate({i: i + 32 for i in range(65, 91)})
    for c in "\t\n\v\f\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, s in sets}
    def top(x):
        while label[x] != x:
            x = label[x]
        return x
    for a, (i, s) in enumerate(sets):
        for j, t in sets[:a]:
            if s and t and 100 * len(s & t) >= 80 * len(s | t):
                x, y = top(i), top(j)
                label[max(x, y)] = min(x, y)
    return {i: (len(s), top(i)) for i, s in sets}


def edited(rng, words, k):
    words = list(words)
    for _ in range(k):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def made_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"word{i}" for i in range(400)]
    rows = ["", None, "one", "One", "one two", " \n\t", "ünï çode Ünï", "a b c d e", "a b  c\nd e f", "a b c d e f g h i", "a b c d e f g h i j"]
    for size in (6, 9, 14, 30, 60, 150, 400):
        base = [rng.choice(vocabulary) for _ in range(size)]
        rows += [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 5])) for _ in range(14)]
        rows += [" ".join(base[:size - d]) for d in range(4)]
    rows += [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([5, 20, 80, 300]))) for _ in range(40)]
    rng.shuffle(rows)
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_FEATURES", 1000)
    rows = made_rows(seed)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, item int, root string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(df).collect()}
    assert got == brute(rows)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(5)
    frequent = rng.integers(0, 256, similarity_join.CELLS // 8, dtype=np.uint8)
    for _ in range(3000):
        n = int(rng.integers(1, 300))
        a = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2)
        drop = int(rng.integers(0, n // 5 + 1))
        add = int(rng.integers(0, n // 5 + 1))
        b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**63, add, dtype=np.uint64)]))
        a = np.unique(a)
        c = len(np.intersect1d(a, b))
        if 100 * c >= 80 * (len(a) + len(b) - c) and not (len(a) == len(b) == c):
            assert np.intersect1d(similarity_join.signatures(a, 80, frequent), similarity_join.signatures(b, 80, frequent)).size


def test_rows_without_id_and_repeated_rows(spark):
    t = "a b c d e f g h"
    df = spark.createDataFrame([(None, t), (7, t), (7, t), (9, t.upper()), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similarity_join.similar_documents(df).collect()), key=str)
    assert got == sorted([(None, 4, None), (7, 4, 7), (7, 4, 7), (9, 4, 7), (None, 0, None)], key=str)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.similar_documents(df).collect() == []


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, x) for x in range(1001, 1400)] + [(2000, 2001)]
    random.Random(3).shuffle(chain)
    got = {r.node: r.root for r in links.components(spark.createDataFrame(chain, "a long, b long").repartition(7)).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, **{x: 1000 for x in range(1001, 1400)}, 2001: 2000}


def test_components_of_one_short_chain(spark):
    # Many numberings, as the links of some meet in one partition at once.
    for k in range(0, 60, 10):
        chain = spark.createDataFrame([(k + 3, k + 2), (k + 2, k + 1)], "a long, b long")
        assert {r.node: r.root for r in links.components(chain).collect()} == {k + 2: k + 1, k + 3: k + 1}


def test_words_and_shingles_of_odd_texts():
    import pyarrow as pa
    texts = ["", None, "a", "A b", "x" * 3000, "p q r s t", "  p q r s T\n"]
    sets = [s[at[i]:at[i + 1]].tolist() for _, _, s, at in textops.text_sets(pa.array(texts)) for i in range(len(at) - 1)]
    assert [len(s) for s in sets] == [0, 0, 1, 1, 1, 1, 1]
    assert sets[5] == sets[6]
