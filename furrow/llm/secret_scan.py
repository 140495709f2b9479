"""Passwords, keys and other secrets in texts.

Three patterns find secrets that name themselves. A small convolutional network
over characters judges every other string that could be one, in its context. It
learns from labelled findings, by default from what the patterns find and leave
in the same table, and its thresholds keep a stated share of known secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import textops as X
from furrow.llm.tables import materialize
from furrow.operators.training import ROUND_SCHEMA, average_shards

KINDS = ("assign", "access", "hex", "model")
#: Names of secrets, in small letters as the text that their pattern reads.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(rb"""(?:%s)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""" % b"|".join(NAMES))
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
#: Turns hexadecimal digits into zeros and all else into spaces, so that a plain search finds long runs.
_ZEROS = bytes(48 if c in b"0123456789abcdef" else 32 for c in range(256))
#: A candidate is a run of so many of these characters, at least one of them a digit.
SHORTEST = 12
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.~-"]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True

BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH = BEFORE + INSIDE + AFTER
_SPAN, _VECTOR, _FILTERS = 5, 8, 32
#: Forms of the network's weights: letters, kernel, bias and output.
_WEIGHTS = ((256, _VECTOR), (_SPAN * _VECTOR, _FILTERS), (_FILTERS,), (_FILTERS + 1,))
#: Windows that one task learns from, about.
SHARD_WINDOWS = 16_000
_DEALT = pa.schema([("window", pa.binary()), ("secret", pa.bool_()), ("held", pa.bool_()), ("shard", pa.int32())])
#: Steps of a logit that thresholds tell apart.
_FINE = 100
#: Candidates have one of three shapes, each with a threshold of its own.
SHAPES = ("hexadecimal", "letters of one case", "mixed")


def named_secrets(text: bytes) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, start of the secret itself) in bytes, for each kind
    from left to right without overlaps. Plain searches are much faster than the
    patterns, which therefore read only texts that can match."""
    small = text.lower()
    found = []
    if any(name in small for name in NAMES):
        found += [(0, m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(small) if m.end() - m.start(1) >= 6]
    found += [(1, m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"0" * 24 in text.translate(_ZEROS):
        found += [(2, m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return found


class Candidates:
    """Strings of some texts that could be secrets, with their windows: a long
    one is cut into stretches, each with a window of its own."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, _ = X.word_spans(data, offsets, _OUTSIDE)
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        digits = np.flatnonzero(_DIGIT[data])
        with_digit = np.searchsorted(digits, ends) > np.searchsorted(digits, starts)
        self.starts, self.ends = starts[with_digit], ends[with_digit]
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the windows of some candidates, and whose each is."""
        starts, ends, text = self.starts[which], self.ends[which], self.text[which]
        stretches = -(-(ends - starts) // INSIDE)
        of = np.repeat(np.arange(len(which)), stretches)
        begin = starts[of] + INSIDE * (np.arange(len(of)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
        at = begin[:, None] + np.arange(-BEFORE, INSIDE + AFTER)
        real = (at >= self.offsets[text][of, None]) & (at < self.offsets[text + 1][of, None])
        letter = np.minimum(self.data[np.clip(at, 0, max(0, len(self.data) - 1))], 127).astype(np.uint8)
        inside = (at >= starts[of, None]) & (at < ends[of, None])
        return np.where(real, letter + np.uint8(128) * inside, 0).astype(np.uint8), of


def shapes(windows: np.ndarray) -> np.ndarray:
    """The shape of each window's candidate."""
    c = np.where(windows >= 128, windows - 128, 0)
    letter = (c >= 65) & (c <= 90) | (c >= 97) & (c <= 122)
    other = letter & ~((c >= 97) & (c <= 102)) | (c > 0) & ~letter & ~((c >= 48) & (c <= 57))
    both = ((c >= 65) & (c <= 90)).any(1) & ((c >= 97) & (c <= 122)).any(1)
    return np.where(~other.any(1), 0, np.where(~both, 1, 2))


@dataclass
class Model:
    """The network's weights, its calibration and a threshold for each shape."""

    letters: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: tuple[float, ...] = (0.5, 0.5, 0.5)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest value in a window, and where it is."""
        seen = np.lib.stride_tricks.sliding_window_view(self.letters[windows], _SPAN, 1)
        value = seen.transpose(0, 1, 3, 2).reshape(len(windows), WIDTH - _SPAN + 1, -1) @ self.kernel
        at = value.argmax(1)
        return np.maximum(np.take_along_axis(value, at[:, None], 1)[:, 0] + self.bias, 0), at

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.pooled(windows[k:k + 512])[0] @ self.out[:-1] + self.out[-1] for k in range(0, len(windows), 512)]
        return np.concatenate(parts or [np.zeros(0)])

    def probability(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated chance that each window's candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.logits(windows) + self.scale[1], -30, 30)))

    def accepts(self, windows: np.ndarray) -> np.ndarray:
        return self.probability(windows) >= np.array(self.threshold)[shapes(windows)]


def _views(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Candidates in their own context, without any, and in that of another one,
    so that the network learns what secrets look like and not only what stands
    before them."""
    bare, other = np.where(windows >= 128, windows, 0), windows[rng.permutation(len(windows))]
    return np.concatenate([windows, bare, np.where(windows >= 128, windows, np.where(other >= 128, 0, other))]).astype(np.uint8)


def _model(values: np.ndarray) -> Model:
    """A model whose weights are views of one array."""
    ends = np.cumsum([np.prod(x) for x in _WEIGHTS])
    return Model(*(values[end - np.prod(x):end].reshape(x) for x, end in zip(_WEIGHTS, ends)))


def _train(state: np.ndarray, windows: np.ndarray, labels: np.ndarray, weights: tuple[float, float], done: int, epochs: int, seed: list[int]) -> np.ndarray:
    """Weights and their two Adam moments after some epochs on labelled windows,
    each counting by its label's weight; ``done`` epochs came before."""
    rng = np.random.default_rng(seed)
    x, y = _views(windows, rng), np.tile(labels, 3).astype(float)
    weight = np.where(y > 0, weights[1], weights[0])
    values, first, second = state = state.copy()
    m, batches = _model(values), max(1, len(y) // 256)
    step = done * batches
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), batches):
            top, at = m.pooled(x[part])
            error = (1 / (1 + np.exp(-np.clip(top @ m.out[:-1] + m.out[-1], -30, 30))) - y[part]) * weight[part] / len(part)
            back = error[:, None] * m.out[:-1] * (top > 0)
            codes = x[part][np.arange(len(part))[:, None, None], at[:, :, None] + np.arange(_SPAN)]  # what each filter saw
            seen = m.letters[codes].reshape(len(part), _FILTERS, -1)
            parts = (back[:, :, None] * m.kernel.T).reshape(-1, _VECTOR)
            letters = np.stack([np.bincount(codes.ravel(), x, len(m.letters)) for x in parts.T], 1)
            slope = np.concatenate([letters.ravel(), np.einsum("nf,nfk->kf", back, seen).ravel(), back.sum(0), error @ top, [error.sum()]])
            step += 1
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            values -= 0.005 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return state


def _lowest_accepted(p: np.ndarray, n: np.ndarray, recall: float) -> float:
    """The highest of the values ``p``, each of which occurs ``n`` times, that a
    share ``recall`` of them reaches."""
    order = np.argsort(p)
    return float(p[order][np.searchsorted(np.cumsum(n[order]), int((n.sum() - 1) * (1 - recall)), "right")])


def _calibrated(m: Model, logits: np.ndarray, shape: np.ndarray, labels: np.ndarray, n: np.ndarray, recall: float) -> Model:
    """Fit the model's scale and thresholds to ``n`` windows of each logit, shape and label."""
    s = np.stack([logits, np.ones(len(labels))], 1)
    target = np.where(labels, 1 - 1 / (n[labels].sum() + 2), 1 / (n[~labels].sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(25):  # Newton steps of a logistic fit to the scores
        p = 1 / (1 + np.exp(-np.clip(s @ w, -30, 30)))
        w -= np.linalg.solve((s * (n * p * (1 - p))[:, None]).T @ s + 1e-3 * np.eye(2), s.T @ (n * (p - target)) + 1e-3 * (w - [1, 0]))
    m.scale = float(w[0]), float(w[1])
    p = 1 / (1 + np.exp(-np.clip(s @ w, -30, 30)))
    known = [labels & (shape == k) for k in range(len(SHAPES))]
    # A shape without enough known secrets goes by all of them.
    known = [x if n[x].sum() >= 20 else labels for x in known]
    m.threshold = tuple(max(0.5, _lowest_accepted(p[x], n[x], recall)) if x.any() else 0.5 for x in known)
    return m


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, list]]:
    data, offsets = X.utf8(batch.column("text"))
    for i, j, part, at in X.chunks(data, offsets):
        raw, edges = part.tobytes(), at.tolist()
        yield i, j, part, at, [named_secrets(raw[a:b]) for a, b in zip(edges, edges[1:])]


def _covered(c: Candidates, named: list) -> np.ndarray:
    """Whether a candidate overlaps what a pattern found."""
    secrets = np.array([(a + start, a + end) for a, found in zip(c.offsets.tolist(), named) for _, _, end, start in found], np.int64).reshape(-1, 2)
    begun, over = np.sort(secrets, 0).T
    return np.searchsorted(begun, c.ends) > np.searchsorted(over, c.starts, "right")


def labelled_findings(docs: DataFrame, most: int | None = None) -> DataFrame:
    """(window, secret) for all candidates of ``docs``, as labelled by the
    patterns; with ``most``, for so many of each label, chosen by hash."""
    def find(batches):
        for batch in batches:
            for _, _, part, at, named in _chunks(batch):
                c = Candidates(part, at)
                windows, of = c.windows(np.arange(len(c)))
                yield pa.record_batch({"window": pa.array([w.tobytes() for w in windows], pa.binary()), "secret": pa.array(_covered(c, named)[of])})

    found = docs.select("text").mapInArrow(find, "window binary, secret boolean").distinct()
    if most is None:
        return found
    halves = [found.where(F.col("secret") == x).orderBy(F.xxhash64("window"), "window").limit(most) for x in (True, False)]
    return halves[0].unionByName(halves[1])


def _windows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WIDTH)


def learn(findings: DataFrame, least: int = 50, recall: float = 0.98, rounds: int = 4, epochs: int = 3, seed: int = 5) -> Model | None:
    """A model from all of (window, secret); none if a label has under ``least``.

    Four fifths of the windows train the network. They are dealt into shards, of
    which each task trains one for some epochs; then the weights are averaged
    and the next round begins. The other fifth, scored by tasks too, gives the
    calibration and the thresholds: the highest that accept the share ``recall``
    of its secrets of a shape.
    """
    findings = materialize(findings, "labelled-windows")
    counts = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    if min(counts.get(x, 0) for x in (False, True)) < least:
        return None
    total = sum(counts.values())
    weights = total / (2 * counts[False]), total / (2 * counts[True])
    shards = math.ceil(total / SHARD_WINDOWS)
    place = F.xxhash64("window")
    shard = F.pmod(F.xxhash64(place), F.lit(shards)).cast("int")
    dealt = findings.select("window", "secret", (F.pmod(place, F.lit(5)) == 0).alias("held"), shard.alias("shard"))
    dealt = dealt.repartitionById(shards, "shard").persist(StorageLevel.MEMORY_AND_DISK)

    def part(batches, held):
        """A shard's number, and its windows that are held back or not, with their labels."""
        table = pa.Table.from_batches([b.cast(_DEALT) for b in batches], _DEALT)
        windows, labels = _windows(table.column("window")), table.column("secret").to_numpy()
        which = np.flatnonzero(table.column("held").to_numpy() == held)
        which = which[np.lexsort(windows[which].T)]  # whatever order the rows came in
        return table.column("shard")[0].as_py() if len(which) else 0, windows[which], labels[which]

    rng = np.random.default_rng(seed)
    state = np.zeros((3, sum(int(np.prod(x)) for x in _WEIGHTS)))
    state[0] = np.concatenate([rng.normal(0, spread, np.prod(x)) for x, spread in zip(_WEIGHTS, (0.5, 0.2, 0, 0.2))])
    for r in range(rounds):
        def train(batches, state=state, r=r):
            k, windows, labels = part(batches, False)
            if len(labels):
                done = _train(state, windows, labels, weights, r * epochs, epochs, [seed, r, k])
                yield pa.record_batch({"shard": pa.array([k], pa.int32()), "n_train": pa.array([len(labels)]), "vals": pa.array([done.ravel()]),
                                       "train_sse": pa.array([0.0]), "train_n": pa.array([0]), "val_sse": pa.array([0.0]), "val_n": pa.array([0])})

        state = average_shards(dealt.mapInArrow(train, ROUND_SCHEMA), shards)[1].reshape(state.shape)
    m = _model(state[0])

    def score(batches):
        k, windows, labels = part(batches, True)
        windows = _views(windows, np.random.default_rng([seed, rounds, k]))
        yield pa.record_batch({"logit": pa.array(np.floor(_FINE * np.clip(m.logits(windows), -30, 30)).astype(np.int32)),
                               "shape": pa.array(shapes(windows).astype(np.int32)), "secret": pa.array(np.tile(labels, 3))})

    scores = dealt.mapInArrow(score, "logit int, shape int, secret boolean").groupBy("logit", "shape", "secret").count().toArrow()
    dealt.unpersist()
    logit, shape, secret, n = (scores.column(c).to_numpy() for c in ("logit", "shape", "secret", "count"))
    return _calibrated(m, logit / _FINE, shape, secret.astype(bool), n, recall)


def scan(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text; others are
    ignored). Each span has kind, start and end in characters, in this order of
    start and kind: ``assign`` (a secret with its name), ``access`` (an access
    key), ``hex`` (a long hexadecimal string) and ``model`` (a candidate that the
    model accepts and no pattern found). Null and empty texts have no spans;
    repeated rows and rows without doc_id keep their own row. Without a model
    there are only the patterns' spans."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            for i, j, part, at, named in _chunks(batch):
                spans = [[(k, a, b) for k, a, b, _ in found] for found in named]
                if model is not None:
                    c = Candidates(part, at)
                    free = np.flatnonzero(~_covered(c, named))
                    windows, of = c.windows(free)
                    for k in np.unique(of[model.accepts(windows)]).tolist():
                        t = int(c.text[free[k]])
                        spans[t].append((3, int(c.starts[free[k]] - at[t]), int(c.ends[free[k]] - at[t])))
                for t, found in enumerate(spans):
                    if found:
                        raw = part[at[t]:at[t + 1]]
                        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                        spans[t] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted((int(chars[a]), k, int(chars[b])) for k, a, b in found)]
                yield pa.record_batch({"doc_id": batch.column("doc_id")[i:j], "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``scan`` with a model that learns from all candidates in ``docs`` itself."""
    return scan(docs, learn(labelled_findings(docs)))
