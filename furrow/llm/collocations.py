"""Phrases whose words stand together more often than chance explains.

Phrases form a trie: each is a node, the phrase without its last word, and that
word. A task counts such steps in containers that hash them to counts, spread by
node. A container that fills up bursts into smaller ones, and when memory runs
short the fullest leave the task as sorted runs, which Spark adds up.

Longer phrases can only be frequent where every pair of neighbouring words is,
so pairs are counted first and the others only between frequent pairs. As a
larger table has more such pairs, those others are first counted together with
all that share a cell of a map, and one by one only in cells that are frequent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm import textops as X
from furrow.llm.marks import MAP_BITS, marked, marked_often, may_hold, packed_cells
from furrow.llm.tables import materialize

LONGEST = 5

#: Phrases whose cells a task packs at once.
_PACKED = 4_000_000

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32, *b".,;:!?"]] = True
_BREAK = _GAP.copy()
_BREAK[[9, 32]] = False


#: Nodes, words, and phrases as 64-bit hashes, and counts.
Run = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def below(node: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The phrases that words give below their nodes."""
    return X.mix(node + X.mix(word + np.uint64(0x2545F4914F6CDD1D)))


class PhraseTrie:
    """Counts of phrases in one task, about ``room`` of them at once at most."""

    bits = 4  # of the node, which one level of containers looks at

    def __init__(self, room: int = 1_500_000, container: int = 200_000):
        self.room, self.container = room, container
        self.burst = {(0, 0)}
        self.held: dict[tuple[int, int], Run] = {}
        self.new: list[Run] = []
        self.waiting = 0

    def add(self, *run: np.ndarray) -> Iterator[Run]:
        """Count phrases; gives the runs that have to leave."""
        self.new.append(run)
        self.waiting += len(run[0])
        if self.waiting >= self.room // 2:
            yield from self._settle()

    def _settle(self) -> Iterator[Run]:
        if self.new:
            new, self.new, self.waiting = self.new, [], 0
            self._place(tuple(np.concatenate(x) for x in zip(*new)), 0, 0)
        while sum(len(x[0]) for x in self.held.values()) > self.room // 2:
            yield self.held.pop(max(self.held, key=lambda k: len(self.held[k][0])))

    def _place(self, run: Run, depth: int, at: int) -> None:
        """Put rows below the place ``at`` of a level."""
        if not len(run[0]):
            return
        if (depth, at) not in self.burst:
            run = _merged(self.held.pop((depth, at), None), run)
            if len(run[0]) <= self.container or depth == 32 // self.bits:
                self.held[depth, at] = run
                return
            self.burst.add((depth, at))
        width = 1 << self.bits
        child = ((run[0] >> np.uint64(64 - self.bits * (depth + 1))) & np.uint64(width - 1)).astype(np.uint8)
        order = np.argsort(child, kind="stable")
        edges = np.searchsorted(child[order], np.arange(width + 1))
        for c in range(width):
            part = order[edges[c]:edges[c + 1]]
            self._place(tuple(x[part] for x in run), depth + 1, at << self.bits | c)

    def finish(self) -> Iterator[Run]:
        yield from self._settle()
        yield from self.held.values()
        self.held = {}


def _merged(held: Run | None, run: Run) -> Run:
    """Rows of a container with new ones, sorted by phrase and added up."""
    if held is not None:
        run = tuple(np.concatenate(x) for x in zip(held, run))
    node, word, phrase, n = run
    order = np.argsort(phrase)
    phrase = phrase[order]
    first = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]]))
    return node[order[first]], word[order[first]], phrase[first], np.add.reduceat(n[order], first)


def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Pieces:
    """Words of some texts, the piece each stands in, and hashes of phrases."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.data = data
        self.starts, self.ends, bounds = X.word_spans(data, offsets, _GAP)
        self.words = X.word_hashes(data, self.starts, self.ends)
        n = np.diff(bounds)
        self.lang = np.repeat(langs, n)
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
        self.piece = breaks[self.starts] + np.repeat(np.arange(len(n)), n)

        self.phrases = [below(np.zeros(1, np.uint64), self.lang)]

    def hashes(self, size: int) -> np.ndarray:
        """The phrase of ``size`` words from each place on; that of no words is
        the language's."""
        while len(self.phrases) <= size:
            k = len(self.phrases)
            self.phrases.append(below(self.phrases[-1][:max(0, len(self.words) - k + 1)], self.words[k - 1:]))
        return self.phrases[size]

    def together(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each place on stand in one piece."""
        count = max(0, len(self.words) - size + 1)
        return self.piece[:count] == self.piece[size - 1:size - 1 + count]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[Pieces, dict[int, str]]]:
    """The pieces of a batch, and the names of its languages by their keys."""
    names = batch.column("lang").fill_null("und").dictionary_encode()
    keys = np.array([_language_key(x) for x in names.dictionary.to_pylist()], np.uint64)
    called = dict(zip(keys.tolist(), names.dictionary.to_pylist()))
    langs = keys[names.indices.to_numpy(zero_copy_only=False)]
    data, offsets = X.utf8(batch.column("text"))
    for i, j, part, at in X.chunks(data, offsets):
        yield Pieces(part, at, langs[i:j]), called


class Seen:
    """Remembers hashes; sometimes forgets one."""

    def __init__(self, bits: int = 20):
        self.slots = np.zeros(1 << bits, np.uint64)

    def first(self, keys: np.ndarray) -> np.ndarray:
        """Places of the keys that are new."""
        _, at = np.unique(keys, return_index=True)
        slot = (keys[at] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        at, slot = (x[self.slots[slot] != keys[at]] for x in (at, slot))
        self.slots[slot] = keys[at]
        return at


def _known(phrases: DataFrame) -> np.ndarray:
    """A map with two cells for each phrase, from different bits of its hash: with
    one, the rare pairs that share a cell would grow with the square of a table."""
    return marked(phrases.select(F.explode(F.array("phrase", F.shiftleft("phrase", MAP_BITS))).alias("phrase")), "phrase")


def _pairs(pieces: Pieces, known: np.ndarray) -> np.ndarray:
    """Whether a pair of words that ``_known`` has starts at each place."""
    pair = pieces.together(2)
    keys = pieces.hashes(2)[pair]
    may = may_hold(known, keys)
    may[may] = may_hold(known, keys[may] << np.uint64(MAP_BITS))
    pair[pair] = may
    return pair


def _between(pair: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of phrases of each longer size that consist of such pairs."""
    good = pair
    for size in range(3, LONGEST + 1):
        good = good[:-1] & pair[size - 2:]
        yield size, np.flatnonzero(good)


def _keyed(steps: DataFrame) -> DataFrame:
    """Add each step's ``phrase``."""
    def key(batches):
        for batch in batches:
            node, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("node", "word"))
            yield batch.append_column("phrase", pa.array(below(node, word).view(np.int64)))

    return steps.mapInArrow(key, "node long, word long, n long, phrase long")


def _steps(run: Run) -> pa.RecordBatch:
    node, word, _, n = run
    return pa.record_batch({"node": pa.array(node.view(np.int64)), "word": pa.array(word.view(np.int64)), "n": pa.array(n), "text": pa.nulls(len(n), pa.string())})


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(node, word, n, phrase) for every phrase of up to five words that
    ``docs`` (lang, text) hold ``least`` times or more, and (word, text) for at
    least the words of those with more than one. A language is a step from node 0 that counts its words."""
    form = "node long, word long, n long, text string"

    def count_short(batches):
        trie = PhraseTrie()
        for batch in batches:
            for p, _ in _pieces(batch):
                lang, n = np.unique(p.lang, return_counts=True)
                root = np.zeros(len(lang), np.uint64)
                pair = np.flatnonzero(p.together(2))
                for run in ((root, lang, below(root, lang), n), (p.hashes(0), p.words, p.hashes(1), np.ones(len(p.words), np.int64)),
                            (p.hashes(1)[pair], p.words[pair + 1], p.hashes(2)[pair], np.ones(len(pair), np.int64))):
                    yield from map(_steps, trie.add(*run))
        yield from map(_steps, trie.finish())

    def frequent(steps):
        return steps.groupBy("node", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    # Both keys of a step spread it, so a word that very many phrases begin with is no burden. Runs are summed already, so they go out as they are.
    short = docs.mapInArrow(count_short, form).select("node", "word", "n").repartition("node", "word")
    short = materialize(_keyed(frequent(short)), "short-phrases")
    marks = _known(short)

    def pack_long(batches):
        held, waiting = [], 0
        for batch in batches:
            for p, _ in _pieces(batch):
                held.append(np.concatenate([p.hashes(size)[at] for size, at in _between(_pairs(p, marks))]))
                waiting += len(held[-1])
                if waiting >= _PACKED:
                    yield packed_cells(np.concatenate(held), least)
                    held, waiting = [], 0
        if held:
            yield packed_cells(np.concatenate(held), least)

    often = marked_often(docs.mapInArrow(pack_long, "part int, cells binary"), least)

    def count_long(batches):
        trie, seen = PhraseTrie(), Seen()
        for batch in batches:
            for p, called in _pieces(batch):
                pair = _pairs(p, marks)
                known = np.flatnonzero(np.append(pair, False)[:len(p.words)] | np.append(False, pair)[:len(p.words)])
                new = known[seen.first(p.words[known])]
                names = [p.data[a:b].tobytes().lower().decode() for a, b in zip(p.starts[new].tolist(), p.ends[new].tolist())]
                langs = np.array(list(called), np.uint64)
                langs = langs[seen.first(langs)]
                words = np.concatenate([p.words[new], langs])
                yield pa.record_batch({"node": pa.nulls(len(words), pa.int64()), "word": pa.array(words.view(np.int64)), "n": pa.nulls(len(words), pa.int64()),
                                       "text": pa.array(names + [called[k] for k in langs.tolist()], pa.string())})
                for size, at in _between(pair):
                    at = at[may_hold(often, p.hashes(size)[at])]
                    yield from map(_steps, trie.add(p.hashes(size - 1)[at], p.words[at + size - 1], p.hashes(size)[at], np.ones(len(at), np.int64)))
        yield from map(_steps, trie.finish())

    long = materialize(docs.mapInArrow(count_long, form), "long-phrase-runs")
    words = materialize(long.where("text is not null").groupBy("word").agg(F.min("text").alias("text")), "phrase-words")
    steps = _keyed(frequent(long.where("text is null").select("node", "word", "n").repartition("node", "word")))
    return materialize(short.unionByName(steps), "frequent-phrases"), words


def spelled(steps: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, n, size, phrase, a) for the phrases of ``frequent_phrases`` whose words have a text."""
    steps = steps.withColumnRenamed("n", "a")
    level = steps.where("node = 0").join(words, "word").select(F.col("phrase").alias("node"), F.col("text").alias("lang"), F.col("a").alias("n"), F.lit(None).cast("string").alias("before"))
    levels = []
    for size in range(1, LONGEST + 1):
        found = steps.join(level, "node").join(words, "word")
        found = materialize(found.select(F.col("phrase").alias("node"), "lang", "n", F.concat_ws(" ", "before", "text").alias("before"), "a"), "spelled-phrases")
        levels.append(found.select("lang", "n", F.lit(size).alias("size"), F.col("before").alias("phrase"), "a"))
        level = found.drop("a")
    return reduce(DataFrame.unionByName, levels)


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``top``
    phrases of two to five words, by falling score.

    ``docs`` has lang (null counts as ``und``) and text (null counts as empty);
    other columns are ignored, and repeated rows count each. A-Z count as a-z.
    Texts are cut into pieces at . , ; : ! ? and line ends, and pieces into words
    at spaces and tabs. A phrase occurs ``a`` >= ``least`` times inside pieces,
    among the ``n`` words of its language. Its score is the lowest of
    floor(1000 * a * n / (l * r)) over all cuts into a first part that occurs l
    times and a rest that occurs r times. A phrase inside a longer one that
    occurs at least ``absorb_percent`` % as often is left out. Equal scores go
    by falling ``a``, then by phrase. Tables without frequent phrases give no
    rows.

    Phrases are told apart by 64-bit hashes.
    """
    phrases = spelled(*frequent_phrases(docs.select("lang", "text"), least))
    words = F.split("phrase", " ")

    def part(first, length) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    # Of all longer phrases around a phrase, one with a single word more occurs most often.
    size = F.col("size")
    inner = phrases.where("size > 2").select("lang", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"), F.col("a").alias("around"))
    absorbed = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    found = phrases.where("size > 1").join(absorbed, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {absorb_percent} * a"))

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "n", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cuts = cuts.withColumns({"above": _exact("a") * F.lit(1000).cast("decimal(4,0)") * _exact("n"), "below": _exact("l") * _exact("r")})
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
