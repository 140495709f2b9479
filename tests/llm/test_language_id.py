"""Held-out accuracy of language identification and the effect of each kind of
evidence. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from furrow.llm import language_id

SYLLABLES = {"de": ["sch", "ung", "ein", "keit", "zu"], "en": ["the", "ing", "wh", "sh", "ly"], "es": ["ción", "os", "ll", "ñ", "ar"], "fr": ["eau", "oux", "é", "tion", "qu"]}


def text(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = []
    for i in range(800):
        lang = rng.choice(sorted(SYLLABLES))
        declared = lang if rng.random() < 0.7 else rng.choice(["en", None])
        made.append((i, lang, text(rng, lang), declared, f"host-{lang}-{i % 3}", lang if i % 2 else "com"))
    return made


def found(spark, rows, **columns):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, declared string, host string, suffix string")
    use = {k: F.col(k) for k in ("declared", "host", "suffix")} | columns
    return {r.doc_id: r for r in language_id.identify(df, **use).collect()}


def test_accuracy_on_texts_with_wrong_or_no_declaration(spark, rows):
    got = found(spark, rows)
    held_out = [r for r in rows if r[3] != r[1]]
    assert sum(got[r[0]].language == r[1] for r in held_out) >= 0.98 * len(held_out)
    assert all(r.kept for r in got.values())


def test_other_evidence_decides_short_texts_and_odd_rows(spark, rows):
    odd = [(1000, "", "um um", None, "host-de-0", "de"), (1001, "", "um um", None, "host-en-0", "com"), (1002, "", None, "en", None, None),
           (1003, "", "", None, "host-en-0", None), (1004, "", "12 ## 7", "en-GB", "x", "y"), (1005, "", "the thing", None, None, None),
           (None, "", "the shing whing", "en", "host-en-1", None), (1005, "", "the thing", None, None, None)]
    got = found(spark, rows + odd)
    assert got[1000].language == "de" and got[1001].language == "en" and got[1005].language == "en" and got[None].kept
    assert [(got[i].language, got[i].kept) for i in (1002, 1003, 1004)] == [(None, False)] * 3
    assert found(spark, []) == {}
