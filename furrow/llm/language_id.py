"""Language identification that weighs several kinds of evidence.

The bytes of a text give a likelihood for each language. To it come the
language its markup declares, the suffix of its address, and what other texts
of its host are written in, smoothed towards the host's suffix and towards all
texts. All of it is learned from the table itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import textops as X
from furrow.llm.tables import join_hot, materialize

GRAMS = 1 << 16
_LETTER = np.full(256, 32, np.uint32)
_LETTER[128:] = np.arange(128, 256)
for _c in range(26):
    _LETTER[65 + _c] = _LETTER[97 + _c] = 97 + _c


def trigrams(column: pa.Array):
    """For each chunk: first text, last text + 1, the cells of all runs of
    three letters (other characters count as one space), and their offsets."""
    data, offsets = X.utf8(column)
    for i, j, part, at in X.chunks(data, offsets):
        b = _LETTER[part]
        if len(b) < 3:
            yield i, j, np.zeros(0, np.int64), np.zeros(j - i + 1, np.int64)
            continue
        cell = (b[:-2] * np.uint32(40503) + b[1:-1] * np.uint32(2654435) + b[2:] * np.uint32(97)) % np.uint32(GRAMS)
        keep = (b[:-2] != 32).astype(np.int8) + (b[1:-1] != 32) + (b[2:] != 32) >= 2
        for back in (1, 2):
            over = at[1:-1] - back
            keep[over[(over >= 0) & (over < len(keep))]] = False
        count = np.concatenate([[0], np.cumsum(keep)])
        yield i, j, cell[keep].astype(np.int64), count[np.minimum(at, len(keep))]


def fit(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-probability of every trigram cell in each language, then of a text
    in none of them, from all rows with a declared language. The size is
    fixed by the number of languages."""
    slices = 16

    def count(batches):
        total = np.zeros((len(languages), GRAMS), np.int64)
        for batch in batches:
            declared = np.array([languages.index(x) if x in languages else -1 for x in batch.column("declared").to_pylist()])
            for i, j, cells, at in trigrams(batch.column("text")):
                owner = np.repeat(declared[i:j], np.diff(at))
                for k in range(len(languages)):
                    total[k] += np.bincount(cells[owner == k], minlength=GRAMS)
        rows = total.reshape(len(languages) * slices, -1)
        yield pa.record_batch({"slice": pa.array(range(len(rows)), pa.int32()), "counts": pa.array([x.tobytes() for x in rows], pa.binary())})

    def add(batches):
        total = {}
        for batch in batches:
            for k, v in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                total[k] = total.get(k, 0) + np.frombuffer(v.as_buffer(), np.int64)
        yield pa.record_batch({"slice": pa.array(list(total), pa.int32()), "counts": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    form, parts = "slice int, counts binary", len(languages) * slices
    rows = docs.where(F.col("declared").isin(*languages)).select("text", "declared").mapInArrow(count, form)
    found = {r["slice"]: np.frombuffer(r["counts"], np.int64) for r in rows.repartitionById(parts, "slice").mapInArrow(add, form).collect()}
    counts = np.concatenate([found.get(i, np.zeros(GRAMS // slices, np.int64)) for i in range(parts)]).reshape(len(languages), GRAMS)
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * GRAMS)
    return np.log(np.vstack([share, np.full(GRAMS, 1 / GRAMS)])).astype(np.float32)


def _counts(rows: DataFrame, key: str, languages: tuple[str, ...]) -> DataFrame:
    """For each value of ``key`` how many texts look like each language."""
    return rows.where(f"{key} is not null").groupBy(key).agg(
        F.array(*[F.sum((F.col("looks") == i).cast("double")) for i in range(len(languages))]).alias(f"{key}_counts"))


def identify(docs: DataFrame, declared: Column, host: Column, suffix: Column, languages: tuple[str, ...] = ("de", "en", "es", "fr"),
             key: str = "doc_id", text_weight: float = 0.3, smoothing: float = 20.0) -> DataFrame:
    """(key, declared, language, probability, text_language, n_trigrams, kept)
    for every row of ``docs``, which needs ``key`` and ``text``.

    ``declared``, ``host`` and ``suffix`` are expressions over ``docs``; where
    one is null it gives no evidence. A row's own text is not counted in what
    is known of its host and suffix. ``text_weight`` makes up for overlapping
    trigrams; ``smoothing`` is how many texts a more general prior is worth.
    A row is kept unless it has no letters to judge (language is null then) or
    fits a random sequence of letters better than any language. Null texts
    count as empty.
    """
    n = len(languages)
    docs = docs.select(F.col(key).alias("id"), "text", F.lower(F.trim(F.split(declared, "-")[0])).alias("declared"), host.alias("host"), suffix.alias("suffix"))
    model = fit(docs, languages)

    def score(batches):
        for batch in batches:
            for i, j, cells, at in trigrams(batch.column("text")):
                fits = np.stack([_sums(row[cells], at) for row in model], 1)
                yield pa.record_batch({**{c: batch.column(c)[i:j] for c in ("id", "declared", "host", "suffix")},
                                       "n": pa.array(np.diff(at)), "looks": pa.array(fits[:, :n].argmax(1).astype(np.int32), mask=np.diff(at) == 0),
                                       "fits": pa.ListArray.from_arrays(pa.array(np.arange(0, fits.size + 1, n + 1, dtype=np.int32)), pa.array(fits.ravel()))})

    scored = docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, declared string, host string, suffix string, n long, looks int, fits array<double>")
    scored = scored.withColumn("says", F.when(F.col("declared").isin(*languages), F.col("declared")).when(F.col("declared").isNotNull(), F.lit("other")))
    scored = materialize(scored, "language-scores")
    everywhere = scored.agg(*[F.sum((F.col("looks") == i).cast("double")) for i in range(n)]).first()
    total = sum(x or 0 for x in everywhere) + n
    general = F.array(*[F.lit(((x or 0) + 1) / total) for x in everywhere])

    rows = scored.join(F.broadcast(_counts(scored, "says", languages)), "says", "left")  # one row for each language and one for others
    rows = join_hot(join_hot(rows, _counts(scored, "suffix", languages), "suffix", spread=F.xxhash64("id")), _counts(scored, "host", languages), "host", spread=F.xxhash64("id"))

    def others(counts: str) -> list[Column]:
        return [F.coalesce(F.col(counts)[i] - F.coalesce((F.col("looks") == i).cast("double"), F.lit(0.0)), F.lit(0.0)) for i in range(n)]

    def prior(counts: str, above: list[Column]) -> list[Column]:
        mine = others(counts)
        return [(mine[i] + smoothing * above[i]) / (sum(mine[1:], mine[0]) + smoothing) for i in range(n)]

    rows = rows.withColumn("by_suffix", F.array(*prior("suffix_counts", [general[i] for i in range(n)])))
    rows = rows.withColumn("by_host", F.array(*prior("host_counts", [F.col("by_suffix")[i] for i in range(n)])))
    said = others("says_counts")
    # How likely this declaration is for each language, up to a common factor.
    stated = [F.when(F.col("says").isNull(), 0.0).otherwise(F.log((said[i] + 1) / (general[i] * total + 1))) for i in range(n)]
    rows = rows.withColumn("evidence", F.array(*[text_weight * F.col("fits")[i] + stated[i] + F.log(F.col("by_host")[i]) for i in range(n)]))
    top = F.array_max("evidence")
    rows = rows.withColumn("probability", 1 / F.aggregate("evidence", F.lit(0.0), lambda a, x: a + F.exp(x - top)))
    name = lambda i: F.get(F.array(*map(F.lit, languages)), i.cast("int"))
    known = F.array_max(F.slice("fits", 1, n)) >= F.col("fits")[n]
    seen = F.col("n") > 0
    return rows.select(F.col("id").alias(key), "declared", F.when(seen, name(F.array_position("evidence", top) - 1)).alias("language"),
                       F.when(seen, F.col("probability")).alias("probability"), name(F.col("looks")).alias("text_language"),
                       F.col("n").alias("n_trigrams"), (seen & known).alias("kept"))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]
