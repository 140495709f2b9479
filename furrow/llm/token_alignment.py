"""How the tokens of two tokenizers match, over all texts.

Neither tokenizer has a token that goes on after a word's end, so a text falls
into segments, white space and the word after it, that both encode on their own.
Each distinct segment of a chunk is encoded and aligned once. Most tokens have a
partner with the same bytes; such pairs are counted in a vector as long as the
vocabulary, and only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm import textops as X
from furrow.llm.tables import materialize

#: Pairs whose counts travel to the tasks at once.
PAIRS_AT_ONCE = 3_000_000
_CHUNK = 4 << 20
_PART = 1 << 16
_SLICES = 64


class Tokens:
    """The bytes of every token id."""

    def __init__(self, text: list[bytes]):
        self.size = np.array([len(x) for x in text], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        names = np.array([str(i).encode() for i in range(len(text))])
        self.digits = names.view(np.uint8).reshape(len(text), -1)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[X.gather(self.start[ids], self.size[ids])]


@dataclass
class Pair:
    """Two tokenizers as their files' contents, which tasks load on their own."""

    byte_level: str
    pieces: bytes
    a: Tokens
    b: Tokens
    same: np.ndarray  # for each A id the B id with the same bytes, or -1

    def encoders(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        first = Tokenizer.from_str(self.byte_level)
        first.encode_special_tokens = True
        second = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        return (lambda text: np.array(first.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64),
                lambda text: np.array(second.encode(text), np.int64))


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load(byte_level_file: str, piece_file: str) -> Pair:
    """Read a byte-level BPE (JSON) and a SentencePiece model."""
    import sentencepiece
    from tokenizers import Tokenizer

    with open(byte_level_file, encoding="utf-8") as f:
        first = f.read()
    with open(piece_file, "rb") as f:
        second = f.read()
    letters = _byte_letters()
    vocabulary = Tokenizer.from_str(first).get_vocab(with_added_tokens=False)
    a = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        a[i] = bytes(letters[c] for c in token)
    model = sentencepiece.SentencePieceProcessor(model_proto=second)
    b = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
         else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    if any(w[i] in _BEGINS and not w[i - 1:i].isspace() for w in b for i in range(1, len(w))):
        raise ValueError(f"{os.path.basename(piece_file)} has pieces that go on after a word's end")
    known = {w: i for i, w in reversed(list(enumerate(b))) if w and not model.is_byte(i)}
    return Pair(first, second, Tokens(a), Tokens(b), np.array([known.get(w, -1) for w in a], np.int64))


_BEGINS = b" \n"  # the white space at which a segment may begin
_UNSURE = np.zeros(256, bool)
_UNSURE[[*range(9, 14), *range(28, 33)]] = True


def _may_be_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the characters that end before the places ``at`` may be white
    space to a tokenizer."""
    may = _UNSURE[data[at - 1]]
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    if len(wide):
        z, y, x = (data[np.maximum(at[wide] - k, 0)] for k in (1, 2, 3))
        may[wide] = ((y == 0xC2) & np.isin(z, [0x85, 0xA0]) | (x == 0xE1) & (y == 0x9A) | (x == 0xE3) & (y == 0x80) & (z == 0x80)
                     | (x == 0xE2) & ((y == 0x80) & ((z <= 0x8A) | np.isin(z, [0xA8, 0xA9, 0xAF])) | (y == 0x81) & (z == 0x9F)))
    return may


def segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a space or line end follows a character that is surely no white
    space, and where texts begin."""
    at = np.flatnonzero(np.isin(data[1:], list(_BEGINS))) + 1
    return np.union1d(at[~_may_be_space(data, at)], offsets[:-1][np.diff(offsets) > 0])


class Segments:
    """Alignment of distinct segments: for each the tokens' and groups' number,
    the links and the groups as text."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pair: Pair, encoders):
        self.pair, self.encoders = pair, encoders
        self.data, self.starts, self.ends = data, starts, ends
        n = len(starts)
        self.n_a, self.n_b, self.n_groups = (np.zeros(n, np.int64) for _ in range(3))
        self.sound = np.ones(n, bool)
        self.text: list[bytes] = [b""] * n
        links, of = [], []
        blank = _may_be_space(data, ends)  # at a text's end; it would run on into the next segment
        for i in np.flatnonzero(blank).tolist():
            self._encode(np.array([i]), links, of)
        rest = np.flatnonzero(~blank)
        part = np.cumsum((ends - starts)[rest]) // _PART
        for group in np.split(rest, np.flatnonzero(np.diff(part)) + 1):
            if len(group):
                self._encode(group, links, of)
        of = np.concatenate(of or [np.zeros(0, np.int64)])
        order = np.argsort(of, kind="stable")
        self.links = np.concatenate(links or [np.zeros(0, np.int64)])[order]
        self.n_links = np.bincount(of, minlength=n)
        self.link_at = np.cumsum(self.n_links) - self.n_links

    def _encode(self, which: np.ndarray, links: list, of: list) -> None:
        """Encode segments in a row, after a word that shields the first."""
        size = self.ends[which] - self.starts[which]
        raw = np.concatenate([np.frombuffer(b" a", np.uint8), self.data[X.gather(self.starts[which], size)]])
        text = raw.tobytes().decode()
        a, b = self.encoders[0](text), self.encoders[1](text[1:])
        if not (np.array_equal(self.pair.a.joined(a), raw) and np.array_equal(self.pair.b.joined(b), raw)):
            if len(which) == 1:
                self.sound[which] = False
            else:
                self._encode(which[:len(which) // 2], links, of)
                self._encode(which[len(which) // 2:], links, of)
            return
        end = np.cumsum(np.concatenate([[2], size]))
        end_a, end_b = np.cumsum(self.pair.a.size[a]), np.cumsum(self.pair.b.size[b])
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        cuts = np.union1d(end_a, end_b)  # the bytes between two cuts are in one A token and one B token
        seg_a, seg_b, seg_cut, seg_group = (np.searchsorted(end, x) for x in (end_a, end_b, cuts, both))
        for out, seg in ((self.n_a, seg_a), (self.n_b, seg_b), (self.n_groups, seg_group)):
            out[which] = np.bincount(seg, minlength=len(end))[1:]
        own = seg_cut > 0
        key = a[np.searchsorted(end_a, cuts[own])] * len(self.pair.b.size) + b[np.searchsorted(end_b, cuts[own])]
        links.append(key)
        of.append(which[seg_cut[own] - 1])

        group = np.concatenate([np.searchsorted(both, end_a) * 2, np.searchsorted(both, end_b) * 2 + 1])
        order = np.argsort(group, kind="stable")
        group, seg = group[order], np.concatenate([seg_a, seg_b])[order]
        first = np.concatenate([[True], group[1:] != group[:-1]])
        width = max(self.pair.a.digits.shape[1], self.pair.b.digits.shape[1])
        letters = np.zeros((len(order), width + 1), np.uint8)
        letters[:, 0] = np.where(first, np.where(group % 2 == 0, ord(";"), ord("|")), ord(","))
        from_a = order < len(a)
        letters[from_a, 1:self.pair.a.digits.shape[1] + 1] = self.pair.a.digits[a[order[from_a]]]
        letters[~from_a, 1:self.pair.b.digits.shape[1] + 1] = self.pair.b.digits[b[order[~from_a] - len(a)]]
        used = letters > 0
        written = letters[used].tobytes()
        until = np.cumsum(np.bincount(seg, used.sum(1), minlength=len(end))).astype(np.int64).tolist()
        for i, x, y in zip(which.tolist(), until, until[1:]):
            self.text[i] = written[x:y]


class Chunk:
    """Some texts as rows of segments. ``doc`` and ``seg`` say which segment
    stands in which text, for texts whose tokens give back their bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, pair: Pair, encoders):
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        starts = segment_starts(data, offsets)
        ends = np.append(starts, len(data))[1:]
        _, first, seg = np.unique(X.word_hashes(data, starts, ends, X.EXACT), return_index=True, return_inverse=True)
        self.distinct = Segments(data, starts[first], ends[first], pair, encoders)
        self.n = len(full)
        doc = np.searchsorted(offsets, starts, "right") - 1
        sound = np.ones(self.n, bool)
        sound[doc[~self.distinct.sound[seg]]] = False
        self.doc, self.seg = doc[sound[doc]], seg[sound[doc]]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum over its segments' values."""
        total = np.concatenate([[0], np.cumsum(values[self.seg])])
        return np.diff(total[np.searchsorted(self.doc, np.arange(self.n + 1))])

    def held(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs, and how many texts hold each."""
        d = self.distinct
        pairs, code = np.unique(d.links, return_inverse=True)
        both = np.unique(self.doc * len(d.n_a) + self.seg)
        doc, seg = both // max(1, len(d.n_a)), both % max(1, len(d.n_a))
        code = code[X.gather(d.link_at[seg], d.n_links[seg])]
        once = np.unique(np.repeat(doc, d.n_links[seg]) * max(1, len(pairs)) + code)
        return pairs, np.bincount(once % max(1, len(pairs)), minlength=len(pairs))

    def digests(self) -> list[str]:
        at = np.searchsorted(self.doc, np.arange(self.n + 1)).tolist()
        text, seg = self.distinct.text, self.seg.tolist()
        return [hashlib.sha256(b"".join([text[i] for i in seg[x:y]])[1:]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned(docs: DataFrame, pair: Pair) -> DataFrame:
    """A row for every text with its figures and links (A id times B's size plus
    B id), and rows with the task's counts: ``pairs`` with ``n``, the texts that
    hold each, and slices of the ``vector`` of pairs with the same bytes."""
    n_a, n_b = len(pair.a.size), len(pair.b.size)
    kind = "int" if n_a * n_b < 1 << 31 else "long"
    number = pa.int32() if kind == "int" else pa.int64()
    form = f"doc_id long, {', '.join(f'{c} long' for c in FIGURES)}, groups_sha256 string, links array<{kind}>, pairs array<long>, n array<long>, slice int, vector binary"
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in FIGURES), ("groups_sha256", pa.string()), ("links", pa.list_(number)),
                        ("pairs", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())), ("slice", pa.int32()), ("vector", pa.binary())])

    def rows(size, **columns):
        return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

    def run(batches):
        encoders = pair.encoders()
        same = np.zeros(n_a, np.int64)
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def counts():
            at = np.append(np.arange(0, len(keys), 10_000), len(keys)).astype(np.int32)
            return rows(len(at) - 1, pairs=pa.ListArray.from_arrays(pa.array(at), pa.array(keys)), n=pa.ListArray.from_arrays(pa.array(at), pa.array(n)))

        for batch in batches:
            data, offsets = X.utf8(batch.column("text"))
            for i, j, part, at in X.chunks(data, offsets, _CHUNK):
                chunk = Chunk(part, at, pair, encoders)
                d = chunk.distinct
                size = chunk.sum(d.n_links)
                links = d.links[X.gather(d.link_at[chunk.seg], d.n_links[chunk.seg])].astype(number.to_pandas_dtype())
                until = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                yield rows(j - i, doc_id=batch.column("doc_id")[i:j], **{c: pa.array(chunk.sum(getattr(d, c))) for c in FIGURES},
                           groups_sha256=pa.array(chunk.digests(), pa.string()), links=pa.ListArray.from_arrays(until, pa.array(links)))
                pairs, held = chunk.held()
                plain = pair.same[pairs // n_b] == pairs % n_b
                same[pairs[plain] // n_b] += held[plain]
                keys, at = np.unique(np.concatenate([keys, pairs[~plain]]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, held[~plain]]), minlength=len(keys)).astype(np.int64)
                if len(keys) > 1_000_000:
                    yield counts()
                    keys, n = keys[:0], n[:0]
        yield counts()
        yield rows(_SLICES, slice=pa.array(range(_SLICES), pa.int32()), vector=pa.array([x.tobytes() for x in np.array_split(same, _SLICES)], pa.binary()))

    return materialize(docs.mapInArrow(run, form), "aligned-texts")


def _pair_counts(aligned: DataFrame, n_a: int, n_b: int) -> tuple[np.ndarray, DataFrame]:
    """In how many texts each A id is linked with the B id of the same bytes,
    and (a, pair, n) for all other linked pairs."""
    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(batch.column("slice").to_pylist(), batch.column("vector")):
                total[k] = total.get(k, 0) + np.frombuffer(v.as_buffer(), np.int64)
        for k, v in total.items():
            yield pa.record_batch({"slice": pa.array([k], pa.int32()), "vector": pa.array([v.tobytes()], pa.binary())})

    vectors = aligned.where("slice is not null").select("slice", "vector").repartitionById(_SLICES, "slice").mapInArrow(add, "slice int, vector binary").collect()
    parts = {r["slice"]: np.frombuffer(r["vector"], np.int64) for r in vectors}
    same = np.concatenate([parts[k] for k in range(_SLICES)]) if parts else np.zeros(n_a, np.int64)
    others = aligned.where("pairs is not null").select(F.inline(F.arrays_zip("pairs", "n"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("n").alias("n"))
    return same, materialize(others.select(F.expr(f"cast(pair div {n_b} as int)").alias("a"), "pair", "n"), "token-pair-counts")


def _ranges(counts: DataFrame, n_a: int) -> list[tuple[int, int]]:
    """Ranges of A ids with about PAIRS_AT_ONCE pairs at most."""
    size = np.zeros(n_a + 1, np.int64)
    for r in counts.groupBy("a").count().collect():  # at most one row for each id
        size[r["a"] + 1] = r["count"]
    part = np.cumsum(size)[1:] // PAIRS_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), n_a]
    return list(zip(edges, edges[1:]))


def align(docs: DataFrame, pair: Pair) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum)
    for every row of ``docs`` (doc_id, text; others are ignored).

    A text with a space before it is encoded by both tokenizers, special tokens
    being plain text. Places where tokens of both end cut it into groups. Tokens
    that share a byte are linked; a pair's count is the number of rows of
    ``docs`` that hold it linked. ``n_best`` counts the links whose count is the
    highest of their A id, and ``count_sum`` adds up the counts of all links. The
    digest is of ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those whose
    tokens don't give their bytes back, have zeros and an empty digest. Repeated
    rows, and rows without doc_id, each count and keep their own row.

    Counts of at most PAIRS_AT_ONCE pairs travel to the tasks at once; if large
    vocabularies have more, links are looked up in several rounds.
    """
    n_a, n_b = len(pair.a.size), len(pair.b.size)
    aligned = _aligned(docs.select("doc_id", "text"), pair)
    same, counts = _pair_counts(aligned, n_a, n_b)
    texts = aligned.where("links is not null").select("doc_id", *FIGURES, "groups_sha256", "links", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    form = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema)

    def look_up(first: int, last: int):
        part = counts.where((F.col("a") >= first) & (F.col("a") < last)).toArrow()
        own = np.arange(first, last)[same[first:last] > 0]
        keys = np.concatenate([part.column("pair").to_numpy(), own * n_b + pair.same[own]])
        n = np.concatenate([part.column("n").to_numpy(), same[own]])
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        top = np.zeros(n_a, np.int64)
        np.maximum.at(top, keys // n_b, n)
        best = n == top[keys // n_b]

        def run(batches):
            for whole in batches:
                for batch in (whole.slice(k, 1000) for k in range(0, whole.num_rows, 1000)):
                    links = batch.column("links")
                    at = links.offsets.to_numpy().astype(np.int64)
                    found, of = np.unique(links.flatten().to_numpy(), return_inverse=True)
                    place = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                    hit = keys[place] == found if len(keys) else np.zeros(len(found), bool)
                    for name, value in (("n_best", best), ("count_sum", n)):
                        each = np.where(hit, value[place], 0).astype(np.int64) if len(keys) else np.zeros(len(found), np.int64)
                        total = np.concatenate([[0], np.cumsum(each[of])])
                        k = batch.schema.get_field_index(name)
                        batch = batch.set_column(k, name, pa.array(batch.column(name).to_numpy() + np.diff(total[at - at[0]])))
                    yield batch

        return run

    ranges = _ranges(counts, n_a)
    for k, r in enumerate(ranges):
        texts = texts.mapInArrow(look_up(*r), form)
        if k < len(ranges) - 1:
            texts = materialize(texts, "scored-texts")
    return texts.drop("links")
