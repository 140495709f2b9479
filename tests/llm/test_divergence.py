"""Quality measures against plain Python. All texts are made up."""

import math
import random
import re

from pyspark.sql import functions as F

from furrow.llm import divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    seen, lines = set(), 0
    for x in text.split("\n"):
        if WORD.search(x):
            lines += x in seen
            seen.add(x)
    runs = {}
    for i in range(len(words) - 4):
        runs.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered), failed


def test_measures_equal_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a b c d e a b c d e", "x " * 40, "a\nb\n\n\na\n a\nb", " ü z \U0001f600 <b>|#", "w\x0bv\x0cu\x85t\x1cs"]
    texts += [" ".join(rng.choice("abcdef") for _ in range(n)).replace(" f ", "\n") for n in (5, 9, 30, 200, 900)]
    texts += [" ".join(f"w{rng.randrange(400)}" for _ in range(3000)) + " tail of it" * 3]
    df = spark.createDataFrame([(i, t, ["en", None, "xx"][i % 3], 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, known int")
    for r in divergence.judge(df).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_distance(spark):
    df = spark.createDataFrame([([1.0, 1.0], [3.0, 3.0]), ([1.0, 0.0], [0.0, 2.0]), ([0.0, 0.0], [1.0, 1.0]), ([3.0, 1.0], [1.0, 1.0])], "p array<double>, q array<double>")
    got = [r[0] for r in df.select(divergence.distance(F.col("p"), F.col("q"))).collect()]
    js = (0.75 * math.log2(0.75 / 0.625) + 0.25 * math.log2(0.25 / 0.375) + 0.5 * math.log2(0.5 / 0.625) + 0.5 * math.log2(0.5 / 0.375)) / 2
    assert got[:2] == [0.0, 1.0] and got[2] is None and abs(got[3] - math.sqrt(js)) < 1e-12


def test_unusual_text_is_dropped_and_usual_text_kept(spark):
    rng = random.Random(1)
    vocabulary = ["the", "of", "and", "to", "in", "house", "river", "green", "walking", "table", "under", "stone"]
    usual = [" ".join(rng.choice(vocabulary) for _ in range(200)) for _ in range(60)]
    odd = " ".join(rng.choice(vocabulary) + rng.choice(["###", "$$$", "%%%"]) for _ in range(200))
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*usual, odd])], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in divergence.judge(df).where("kept").collect()}
    assert kept == set(range(60))


def test_long_text_without_common_words_is_dropped(spark):
    rng = random.Random(6)
    names = [f"{a}{b}" for a in ("river", "stone", "house", "green") for b in ("side", "bed", "way", "field", "mark")]
    prose = lambda n: " ".join(rng.choice(divergence.COMMON_WORDS["en"] if rng.random() < 0.23 else names) for _ in range(n))
    usual = [prose(n) for n in (60, 90, 150, 300, 700, 3000) for _ in range(20)]
    odd = [" ".join(rng.choice(names) for _ in range(n)) for n in (300, 1000)]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*usual, *odd])], "doc_id long, text string, lang string")
    assert {r.doc_id for r in divergence.judge(df).where("kept").collect()} == set(range(len(usual)))


def test_empty_table(spark):
    assert divergence.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
