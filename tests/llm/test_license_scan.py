"""Licence findings against a plain search. All texts are made up."""

import random
import re

from furrow.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    at, labels = [], set()
    for phrase, label in license_scan.PHRASES.items():
        p = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(p)] == p:
                at.append(i)
                labels.add(label)
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_base_findings_equal_plain_search(spark):
    rng = random.Random(3)
    parts = ["mit", "MIT", "License", "license", "apache", "general", "public", "é", "x9", "-", "\n", "licenseé", "µ"]
    texts = [None, "", "mit", "license", "MIT-License mit license"] + [rng.choice([" ", ","]).join(rng.choice(parts) for _ in range(n)) for n in range(150)]
    df = spark.createDataFrame([(i, t, "l") for i, t in enumerate(texts)], "doc_id long, text string, labels string").repartition(3)
    rows = license_scan.scan(df).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_notices_are_found_with_small_changes(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["river", "the", "of", "to", "software", "stone", "a", "is"]) for _ in range(n))
    texts = {}
    for i, (label, (notice, _)) in enumerate(license_scan.NOTICES.items()):
        texts[i] = (label, prose(50) + ". " + notice.capitalize() + "! " + prose(30))
    changed = license_scan.NOTICES["bsd"][0].replace("provided", "granted")
    texts[90] = ("bsd", changed)
    for i in range(100, 260):
        texts[i] = ("", prose(80))
    df = spark.createDataFrame([(i, t) for i, (_, t) in texts.items()], "doc_id long, text string")
    for r in license_scan.scan(df).collect():
        label = texts[r.doc_id][0]
        assert label in r.labels.split(",") and (label or r.labels == "")
        assert r.score == (0 if not label else 1) or r.doc_id == 90 and 0.9 < r.score < 1
    assert license_scan.scan(df.limit(0)).collect() == []


def test_a_footer_of_most_texts_is_found(spark):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choice(["river", "stone", "cloud", "field"]) for _ in range(40))
    footer = license_scan.NOTICES["isc"][0]
    df = spark.createDataFrame([(i, prose() + (". " + footer if i % 3 else "")) for i in range(240)], "doc_id long, text string")
    for r in license_scan.scan(df).collect():
        assert (r.labels, r.score) == (("isc", 1) if r.doc_id % 3 else ("", 0))


def test_a_notice_is_found_whatever_rare_words_stand_elsewhere(spark):
    notice, (phrase,) = license_scan.NOTICES["mit-notice"]
    others = " ".join(w for w in notice.split() if w not in phrase.split())
    df = spark.createDataFrame([(1, f"{others} and then {phrase}")] + [(i, phrase) for i in range(2, 50)], "doc_id long, text string")
    assert {r.labels for r in license_scan.scan(df).collect()} == {"mit-notice"}


def test_words_between_phrases_may_be_added_or_missing(spark):
    gpl = license_scan.NOTICES["gpl-notice"][0].replace("as\npublished by", "in the form published by")
    mit = license_scan.NOTICES["mit-license"][0].replace("the authors or copyright holders", "Example Works of Anytown")
    far = license_scan.NOTICES["gpl-notice"][0].replace("as\npublished by", "word " * 60)
    df = spark.createDataFrame([(1, "intro " + gpl), (2, mit), (3, far)], "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.scan(df).collect()}
    assert found[1].labels == "gpl,gpl-notice" and 0.9 < found[1].score < 1 and found[1].notices[0].start == 1
    assert found[2].labels == "mit-license,mit-notice" and min(n.share for n in found[2].notices if n.label == "mit-license") > 0.9
    assert found[3].labels == "gpl"


def test_clauses_tell_licences_apart(spark):
    df = spark.createDataFrame([(i, license_scan.NOTICES[k][0]) for i, k in enumerate(["bsd-2-clause", "bsd-3-clause"])], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan(df).collect()} == {0: "bsd,bsd-2-clause", 1: "bsd,bsd-3-clause"}
