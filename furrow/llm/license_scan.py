"""Licence scan with a positional index of rare licence words.

The index lists where each word of the licence notices stands in them. Texts
with two words of a mandatory phrase at the right distance are looked at: if
two of the phrases' rarest words point to nearly the same start of the same
notice, its mandatory phrases are checked near there, each at a place of its
own as words may have been added or left out between them, and the rest of its
words are compared. Plain phrases such as "mit license" are found wherever their words
follow each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import textops as X
from furrow.llm.notices import LICENSES, STATEMENTS

#: Label of each phrase.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licences and notices by label, each with the phrases that must be there.
NOTICES = LICENSES | STATEMENTS

_APART = np.ones(256, bool)
_APART[128:] = False
for _a, _b in ((48, 58), (65, 91), (97, 123)):
    _APART[_a:_b] = False


def _hashes(text: str) -> np.ndarray:
    data, at = X.utf8(pa.array([text]))
    starts, ends, _ = X.word_spans(data, at, _APART)
    return X.word_hashes(data, starts, ends)


def _places(words: np.ndarray, left: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` follow each other within one text."""
    at = np.flatnonzero(words == phrase[0])
    at = at[left[at] >= len(phrase)]
    for j in range(1, len(phrase)):
        at = at[words[at + j] == phrase[j]]
    return at


class Index:
    """Postings of the notices' words and how rare each word is."""

    def __init__(self, notices: dict[str, tuple[str, list[str]]], weight: dict[int, float], anchors: int):
        self.labels = list(notices)
        self.words = [_hashes(text) for text, _ in notices.values()]
        #: How many words may be added or missing between a notice's phrases.
        self.slack = [8 + len(words) // 8 for words in self.words]
        self.anchors = anchors
        self.keys = []
        for label, (text, phrases) in notices.items():
            whole, keys = _hashes(text), []
            for phrase in map(_hashes, phrases):
                at = _places(whole, len(whole) - np.arange(len(whole)), phrase)
                if not len(at):
                    raise ValueError(f"{label}: a mandatory phrase isn't in the notice")
                keys.append((int(at[0]), phrase))
            self.keys.append(keys)
        self.weight = weight
        self.mandatory = [set(np.concatenate([p for _, p in keys] or [words]).tolist()) for keys, words in zip(self.keys, self.words)]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for n, words in enumerate(self.words):
            for at, word in enumerate(words.tolist()):
                self.postings.setdefault(word, []).append((n, at))
        self.known = np.array(sorted(self.postings), np.uint64)

    def likely(self, words: np.ndarray) -> np.ndarray:
        """Places in ``words`` where a notice can stand: those of its first
        mandatory phrase's rarest word with the next rarest at the right
        distance, however frequent both are."""
        found = []
        for keys, whole in zip(self.keys, self.words):
            if not keys:
                found.append(np.flatnonzero(np.isin(words, whole)))
                continue
            phrase = keys[0][1]
            rarest = sorted(range(len(phrase)), key=lambda k: -self.weight[int(phrase[k])])
            a, b = rarest[0], rarest[min(1, len(phrase) - 1)]
            at = np.flatnonzero(words == phrase[a])
            at = at[(at + b - a >= 0) & (at + b - a < len(words))]
            found.append(at[words[at + b - a] == phrase[b]])
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def match(self, words: np.ndarray, at: np.ndarray) -> list[tuple[str, int, float]]:
        """(label, start, share of the notice's words in place) in one text's
        ``words``, of which ``at`` are licence words."""
        own = sorted(set(words[at].tolist()), key=lambda w: (-self.weight[w], w))
        rare: dict[int, list[int]] = {}
        for w in own:
            for n in {n for n, _ in self.postings[w]}:
                if w in self.mandatory[n] and len(rare.setdefault(n, [])) < self.anchors:
                    rare[n].append(w)
        chosen = {(n, w) for n, ws in rare.items() for w in ws}
        hits: dict[int, list[tuple[int, int]]] = {}
        for place, w in zip(at.tolist(), words[at].tolist()):
            for n, where in self.postings[w]:
                if (n, w) in chosen:
                    hits.setdefault(n, []).append((place - where, w))
        found = []
        left = np.arange(len(words), 0, -1)
        for n, votes in hits.items():
            starts, slack = self._starts(n, votes), self.slack[n]
            keys = [(k, _places(words, left, phrase)) for k, phrase in self.keys[n]]
            # Where each phrase puts the notice's first word.
            shifts = [places - k for k, places in keys]
            for start in (shifts[0] if shifts else starts).tolist():
                if not _near(starts, start, slack):
                    continue
                near = [_nearest(x, start) for x in shifts] or [start]
                if all(x is not None and abs(x - start) <= slack for x in near):
                    found.append((self.labels[n], max(0, start), self._share(n, words, near)))
        return found

    def _starts(self, n: int, votes: list[tuple[int, int]]) -> np.ndarray:
        """Starts of notice ``n`` that two of its rarest words agree on, give or
        take the slack, in order."""
        votes.sort()
        start, word = np.array([s for s, _ in votes], np.int64), np.array([w for _, w in votes], np.uint64)
        if len(self.mandatory[n]) < 2:
            return start
        # The nearest vote of another word, on either side, ends the run of equal words that a vote is in.
        change = np.flatnonzero(word[1:] != word[:-1])
        run = np.searchsorted(change, np.arange(len(word)))
        edges = np.concatenate([[-1], change, [len(word) - 1]])
        before, after = edges[run], edges[run + 1] + 1
        close = np.zeros(len(word), bool)
        ok = before >= 0
        close[ok] |= start[ok] - start[before[ok]] <= self.slack[n]
        ok = after < len(word)
        close[ok] |= start[after[ok]] - start[ok] <= self.slack[n]
        return start[close]

    def _share(self, n: int, words: np.ndarray, shifts: list[int]) -> float:
        """Share of the notice's words that stand where one of its phrases puts them."""
        whole = self.words[n]
        same = np.zeros(len(whole), bool)
        for shift in set(shifts):
            a, b = max(0, shift), min(len(words), shift + len(whole))
            same[a - shift:b - shift] |= words[a:b] == whole[a - shift:b - shift]
        return float(same.mean())


def _nearest(places: np.ndarray, to: int) -> int | None:
    """The one of sorted ``places`` that is nearest to ``to``."""
    i = np.searchsorted(places, to)
    return min((int(x) for x in places[max(0, i - 1):i + 1]), key=lambda x: abs(x - to), default=None)


def _near(places: np.ndarray, to: int, slack: int) -> bool:
    found = _nearest(places, to)
    return found is not None and abs(found - to) <= slack


def scan(docs: DataFrame, notices: dict[str, tuple[str, list[str]]] | None = None, anchors: int = 6) -> DataFrame:
    """Licence findings for every row of ``docs`` (doc_id, text; others are
    ignored).

    n_words counts the text's words; n_base, first_word and last_word are the
    number, smallest and largest start of phrase places; base_labels and labels
    are sorted and joined by commas, the latter with the notices' labels;
    score is the largest share of a found notice's words that stand in place,
    or 0. ``notices`` found are (label, start, share). Of each notice's
    mandatory words the ``anchors`` rarest that a text has are looked up, so
    what is found doesn't depend on the other texts. Null texts count as empty.
    """
    notices = NOTICES if notices is None else notices
    phrases = [(_hashes(p), label) for p, label in PHRASES.items()]
    vocabulary = np.unique(np.concatenate([_hashes(text) for text, _ in notices.values()]))

    def texts(batch):
        data, offsets = X.utf8(batch.column("text"))
        for i, j, part, at in X.chunks(data, offsets):
            starts, ends, bounds = X.word_spans(part, at, _APART)
            words = X.word_hashes(part, starts, ends)
            slot = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            yield i, j, words, bounds, slot, np.flatnonzero(vocabulary[slot] == words)

    def count(batches):
        total, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for i, j, _, bounds, slot, hit in texts(batch):
                owner = np.searchsorted(bounds, hit, "right") - 1
                total += np.bincount(np.unique(owner * len(vocabulary) + slot[hit]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"slot": pa.array(range(-1, len(vocabulary)), pa.int32()), "n": pa.array([rows, *total.tolist()], pa.int64())})

    # One row for each word of the notices.
    counted = {r["slot"]: r["n"] for r in docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    rows = counted.get(-1, 0)
    often = np.array([counted.get(i, 0) for i in range(len(vocabulary))])
    index = Index(notices, {w: float(np.log((rows + 1) / (n + 1))) for w, n in zip(vocabulary.tolist(), often.tolist())}, anchors)

    def find(batches):
        for batch in batches:
            for i, j, words, bounds, _, hit in texts(batch):
                left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
                m = j - i
                base = [(_places(words, left, p), label) for p, label in phrases]
                owners = [np.searchsorted(bounds, at, "right") - 1 for at, _ in base]
                labels = [set() for _ in range(m)]
                n_base, first, last = np.zeros(m, np.int64), np.full(m, len(words)), np.full(m, -1)
                for (at, label), own in zip(base, owners):
                    np.add.at(n_base, own, 1)
                    np.minimum.at(first, own, at - bounds[own])
                    np.maximum.at(last, own, at - bounds[own])
                    for x in set(own.tolist()):
                        labels[x].add(label)
                found = [[] for _ in range(m)]
                owner = np.searchsorted(bounds, hit, "right") - 1
                for x in np.unique(np.searchsorted(bounds, index.likely(words), "right") - 1).tolist():
                    a, b = np.searchsorted(owner, [x, x + 1])
                    found[x] = index.match(words[bounds[x]:bounds[x + 1]], hit[a:b] - bounds[x])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[i:j], "n_words": pa.array(np.diff(bounds)), "n_base": pa.array(n_base),
                    "first_word": pa.array(first, pa.int64(), mask=n_base == 0), "last_word": pa.array(last, pa.int64(), mask=n_base == 0),
                    "base_labels": pa.array([",".join(sorted(x)) for x in labels]),
                    "labels": pa.array([",".join(sorted(x | {f[0] for f in y})) for x, y in zip(labels, found)]),
                    "score": pa.array([max((f[2] for f in y), default=0.0) for y in found], pa.float64()),
                    "notices": pa.array([[{"label": l, "start": s, "share": q} for l, s, q in sorted(y)] for y in found],
                                        pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())])))})

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "notices array<struct<label: string, start: long, share: double>>")
