"""Quality filter by distance from how a language is usually written.

A text's character classes and common words are compared with the averages of
all documents of its language by Jensen-Shannon distance, after plain rules on
length and repetition. How far common words may be off follows from how far
they are in the language's other texts. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import materialize

#: Frequent function words of each language.
COMMON_WORDS = {
    "de": ["auf", "das", "dem", "den", "der", "des", "die", "ein", "für", "ist", "mit", "und", "von", "zu"],
    "en": ["a", "and", "are", "for", "in", "is", "it", "of", "on", "that", "the", "to", "was", "with"],
    "es": ["con", "de", "del", "el", "en", "la", "las", "los", "para", "por", "que", "se", "un", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "un", "une"],
}
SPACE = r"\x20\x09-\x0D"
CLASSES = 5
#: Interquartile range of distance * sqrt(words) if chance alone picks the words.
CHANCE_SPREAD = 0.4


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that remain when ``pattern`` is removed."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def repeated_window_words(words: Column, size: int = 5) -> Column:
    """Words inside runs of ``size`` words that occur twice or more."""
    def windows(ws):
        hashes = F.transform(ws, lambda w, i: F.xxhash64(w, *[F.get(ws, i + j) for j in range(1, size)]))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(ws) - (size - 1), F.lit(0)))

    def covered(starts):
        steps = F.transform(starts, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - x, F.lit(size))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeated(pairs):
        same = lambda p, q: F.coalesce(p["h"] == q["h"], F.lit(False))
        kept = F.filter(pairs, lambda p, k: same(p, F.get(pairs, k + 1)) | (same(p, F.get(pairs, k - 1)) & (k > 0)))
        return bound(F.sort_array(F.transform(kept, lambda p: p["i"])), covered)

    def measure(hashes):
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(bound(pairs, repeated))

    return bound(bound(words, windows), measure)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of counts;
    null if either holds nothing."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    def both(t):
        shares = F.zip_with(p, q, lambda x, y: F.struct((x / t[0]).alias("x"), (y / t[1]).alias("y")))
        terms = F.transform(shares, lambda s: part(s["x"], (s["x"] + s["y"]) / 2) + part(s["y"], (s["x"] + s["y"]) / 2))
        return F.when((t[0] > 0) & (t[1] > 0), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))
    return bound(F.array(total(p), total(q)), both)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each row's whole text that the filter works on."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    known = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}]+", "  "), F.lit(" "))
    hits = bound(plain, lambda t: F.transform(
        lists[known], lambda w: ((F.octet_length(t) - F.octet_length(F.replace(t, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.octet_length(w) + 2)).cast("long")))
    return docs.select(
        "doc_id", known.alias("known"), F.size(words).cast("long").alias("n_words"),
        (F.length(text) - _count(text, f"[^{SPACE}]+")).cast("long").alias("word_chars"),
        _count(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        _count(text, r"[^\p{Lu}]+").alias("n_upper"), _count(text, r"[^\p{L}\p{M}]+").alias("n_letters"),
        _count(text, r"[^\p{N}]+").alias("n_digits"), hits.alias("hits"))


def judge(docs: DataFrame, max_class_distance: float = 0.3, max_word_spread: float = 3.0,
          min_words: int = 10, min_words_compared: int = 50, max_repeat_percent: int = 20) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang; others are ignored).

    A text fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` per cent of them in repeated five-word runs. It is
    kept if it passes these and is near the averages of its language: by
    character classes up to ``max_class_distance``, by common words up to the
    language's mean distance or, if that is more, ``max_word_spread``
    interquartile ranges above the upper quartile. As chance takes short texts
    farther from the average, quartiles are those of distance * sqrt(words). Texts under ``min_words_compared`` words are too short
    for histograms and are judged by the base rules alone. Null texts count as
    empty. Rows without a language listed in ``COMMON_WORDS`` are compared
    with each other by character classes only.
    """
    measured = materialize(text_measures(docs), "text-measures")
    other = F.col("word_chars") - F.col("n_letters") - F.col("n_digits") - F.col("n_symbols")
    classes = [F.col("n_upper"), F.col("n_letters") - F.col("n_upper"), F.col("n_digits"), F.col("n_symbols"), F.greatest(other, F.lit(0))]
    common = max(map(len, COMMON_WORDS.values()))
    counted = reduce(lambda a, b: a + b, [F.coalesce(F.get("hits", F.lit(i)), F.lit(0)) for i in range(common)])
    rows = measured.withColumn("classes", F.array(*[x.cast("double") for x in classes])).withColumn(
        "common", F.array(*[F.coalesce(F.get("hits", F.lit(i)), F.lit(0)).cast("double") for i in range(common)], F.greatest(F.col("n_words") - counted, F.lit(0)).cast("double")))
    # One row for each listed language and one for the rest.
    usual = rows.groupBy("known").agg(
        F.array(*[F.sum(F.col("classes")[i]) for i in range(CLASSES)]).alias("usual_classes"),
        F.array(*[F.sum(F.col("common")[i]) for i in range(common + 1)]).alias("usual_common"))
    rows = rows.join(F.broadcast(usual), "known")
    long_enough = F.col("n_words") >= min_words_compared
    class_distance = F.when(long_enough, distance(F.col("classes"), F.col("usual_classes")))
    word_distance = F.when(long_enough & (F.col("known") != ""), distance(F.col("common"), F.col("usual_common")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.select(
        "known", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        class_distance.alias("class_distance"), word_distance.alias("word_distance"))
    scaled = F.col("word_distance") * F.sqrt("n_words")
    spread = rows.groupBy("known").agg(F.avg("word_distance").alias("mean"), F.percentile_approx(scaled, [0.25, 0.75]).alias("quartiles"))
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    limits = spread.select("known", "mean", (high + max_word_spread * F.greatest(high - low, F.lit(CHANCE_SPREAD))).alias("limit"))
    far = (F.col("word_distance") > F.col("mean")) & (scaled > F.col("limit"))
    return rows.join(F.broadcast(limits), "known").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
        & ~F.coalesce(far, F.lit(False))).drop("known", "mean", "limit")
