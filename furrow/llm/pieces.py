"""Encoding and decoding with a SentencePiece vocabulary in NumPy batches.

A word is a run of spaces and what follows up to the next space or line end.
Each distinct word of a chunk is split once. Words of equal length advance
together, and hashes of their substrings are looked up among the sorted hashes
of the pieces. With a unigram vocabulary, the pieces with the highest total score
are found by keeping the best predecessor of each place. The scores of a merge
vocabulary (BPE) are ranks, which don't add up; there the best pair of
neighbouring pieces is merged until none is left. Bytes that no piece covers
become byte pieces.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furrow.llm import textops as X

CHUNK = 2 << 20
_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 20
_LAST = -1e8  # lower scores mark pieces to use after all others


@dataclass
class Vocabulary:
    """Pieces by id with their scores; spaces stand for the space mark."""

    text: list[bytes]
    score: np.ndarray
    byte_ids: np.ndarray
    listed: np.ndarray

    def __post_init__(self):
        ids = np.flatnonzero(self.listed)
        keys = np.array([_hash(self.text[i]) for i in ids.tolist()], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order].astype(np.int32)
        self.longest = max((len(self.text[i]) for i in ids.tolist()), default=1)
        self.near = np.zeros(1 << _FILTER_BITS, bool)
        self.near[(self.keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        ranks = self.score[ids][self.score[ids] > _LAST]
        self.merges = len(ids) > 1 and len(np.unique(ranks)) == len(ranks) and bool((ranks == np.round(ranks)).all())
        self.known = {self.text[i]: (-float(self.score[i]), i) for i in ids.tolist()} if self.merges else {}
        self.byte_score = float(self.score[ids][self.score[ids] > _LAST].min(initial=0.0)) - 10.0
        self.size = np.array([len(x) for x in self.text], np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self.bytes = np.frombuffer(b"".join(self.text), np.uint8)


def _hash(piece: bytes) -> int:
    data = np.frombuffer(piece, np.uint8)
    up, _ = X._power_tables(len(data))
    return int(X.mix((_CODE[data] * up).sum(dtype=np.uint64, keepdims=True))[0])


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    texts, listed, byte_ids = [], np.zeros(n, bool), np.full(256, model.unk_id(), np.int32)
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            byte_ids[value] = i
            texts.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(model.id_to_piece(i).replace("▁", " ").encode())
            listed[i] = True
    if (byte_ids == model.unk_id()).any():
        raise ValueError(f"{os.path.basename(path)} has no byte pieces, so it can't keep every text")
    return Vocabulary(texts, np.array([model.get_score(i) for i in range(n)]), byte_ids, listed)


def best_pieces(words: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words of one length (a matrix of bytes), word after word,
    and how many each has. Of equal scores the longer last piece wins."""
    m, n = words.shape
    up, down = X._power_tables(n + 1)
    total = np.zeros((m, n + 1), np.uint64)
    np.cumsum(_CODE[words] * up[:-1], axis=1, out=total[:, 1:])
    best = np.full((m, n + 1), -np.inf)
    best[:, 0] = 0.0
    back = np.zeros((m, n + 1), np.int32)
    piece = np.zeros((m, n + 1), np.int32)
    rows = np.arange(m)
    for end in range(1, n + 1):
        first = max(0, end - v.longest)
        h = X.mix((total[:, end, None] - total[:, first:end]) * down[first:end])
        score = np.full(h.shape, -np.inf)
        ids = np.zeros(h.shape, np.int32)
        at = np.nonzero(v.near[(h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        key = h[at]
        slot = np.minimum(np.searchsorted(v.keys, key), len(v.keys) - 1)
        hit = v.keys[slot] == key
        at, found = (at[0][hit], at[1][hit]), v.ids[slot[hit]]
        ids[at] = found
        score[at] = v.score[found]
        bare = np.isneginf(score[:, -1])
        ids[bare, -1] = v.byte_ids[words[bare, end - 1]]
        score[bare, -1] = v.byte_score
        score += best[:, first:end]
        pick = np.argmax(score, axis=1)
        best[:, end], back[:, end], piece[:, end] = score[rows, pick], pick + first, ids[rows, pick]
    out = np.zeros((m, n), np.int32)
    used = np.zeros(m, np.int64)
    place = np.full(m, n)
    while (live := np.flatnonzero(place > 0)).size:
        out[live, n - 1 - used[live]] = piece[live, place[live]]
        used[live] += 1
        place[live] = back[live, place[live]]
    return out[np.arange(n) >= (n - used)[:, None]], used


def _look_up(h: np.ndarray, v: Vocabulary) -> np.ndarray:
    """Ids of the pieces with these hashes, or -1."""
    ids = np.full(h.shape, -1, np.int32)
    at = np.nonzero(v.near[(h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
    slot = np.minimum(np.searchsorted(v.keys, h[at]), len(v.keys) - 1)
    ids[at] = np.where(v.keys[slot] == h[at], v.ids[slot], -1)
    return ids


def merged_pieces(words: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Like ``best_pieces``, for a merge vocabulary: from single characters on,
    the pair that makes the piece with the highest score is merged, the first one
    of equals."""
    m, n = words.shape
    up, down = X._power_tables(n + 1)
    total = np.zeros((m, n + 1), np.uint64)
    np.cumsum(_CODE[words] * up[:-1], axis=1, out=total[:, 1:])

    def score(row, first, end):
        """Of the piece between two places, if there is one."""
        ids = _look_up(X.mix((total[row, end] - total[row, first]) * down[first]), v)
        return np.where(ids >= 0, v.score[ids], -np.inf)

    # A piece is known by its first byte; ``after`` and ``before`` lead to its neighbours.
    start = np.ones((m, n + 1), bool)
    start[:, 1:n] = (words[:, 1:] & 0xC0) != 0x80
    place = np.broadcast_to(np.arange(n + 1), (m, n + 1))
    after = np.full((m, n + 1), n)
    after[:, :-1] = np.minimum.accumulate(np.where(start, place, n)[:, :0:-1], axis=1)[:, ::-1]
    before = np.zeros((m, n + 1), np.int64)
    before[:, 1:] = np.maximum.accumulate(np.where(start, place, 0)[:, :-1], axis=1)
    gain = np.full((m, n), -np.inf)
    row, first = np.nonzero(start[:, :-1] & (after[:, :-1] < n))
    gain[row, first] = score(row, first, after[row, after[row, first]])
    live = np.arange(m)
    while len(live):
        first = gain[live].argmax(1)
        more = gain[live, first] > -np.inf
        live, first = live[more], first[more]
        gone = after[live, first]
        end = after[live, gone]
        start[live, gone] = False
        gain[live, gone] = -np.inf
        after[live, first], before[live, end] = end, first
        gain[live, first] = -np.inf
        k = end < n
        gain[live[k], first[k]] = score(live[k], first[k], after[live[k], end[k]])
        k = first > 0
        left = before[live[k], first[k]]
        gain[live[k], left] = score(live[k], left, end[k])
    row, first = np.nonzero(start[:, :-1])
    end = after[row, first]
    ids = _look_up(X.mix((total[row, end] - total[row, first]) * down[first]), v)
    bare = ids < 0
    count = np.where(bare, end - first, 1)
    at = X.gather(first, count)
    out = np.where(np.repeat(bare, count), v.byte_ids[words[np.repeat(row, count), at]], np.repeat(ids, count))
    return out.astype(np.int32), np.bincount(row, count, minlength=m).astype(np.int64)


#: Longer words are merged one by one, with a heap.
_LONG = 256


def _merged_word(word: bytes, v: Vocabulary) -> list[int]:
    """The same for one long word, in time that hardly grows faster than it."""
    starts = [i for i, b in enumerate(word) if b & 0xC0 != 0x80 or i == 0]
    after = dict(zip(starts, [*starts[1:], len(word)]))
    before = dict(zip(starts[1:], starts))
    heap = []

    def offer(first):
        end = after.get(after[first])
        found = end and v.known.get(word[first:end])
        if found:
            heap.append((found[0], first, end)) if building else heapq.heappush(heap, (found[0], first, end))

    building = True
    for i in starts:
        offer(i)
    heapq.heapify(heap)
    building = False
    while heap:
        _, first, end = heapq.heappop(heap)
        gone = after.get(first)
        if gone is None or after.get(gone) != end:
            continue
        del after[gone]
        after[first] = end
        before.pop(gone, None)
        if end < len(word):
            before[end] = first
        offer(first)
        if first in before:
            offer(before[first])
    out = []
    for first in sorted(after):
        found = v.known.get(word[first:after[first]])
        out += [found[1]] if found else v.byte_ids[list(word[first:after[first]])].tolist()
    return out


def encode(column: pa.Array, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and each text's offsets. A text is encoded with a
    space before it; null counts as empty and has no pieces."""
    column = column.fill_null("")
    spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), "", pc.binary_join_element_wise(pa.scalar(" "), column, ""))
    data, offsets = X.utf8(spaced)
    ids, counts = [], []
    i, n = 0, len(column)
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK, "right")) - 1))
        a, b = _encode_chunk(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], v)
        ids.append(a)
        counts.append(b)
        i = j
    return np.concatenate(ids or [np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum(np.concatenate(counts or [np.zeros(0, np.int64)]))])


def _encode_chunk(data: np.ndarray, offsets: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    space, line = data == 32, data == 10
    begins = np.zeros(len(data) + 1, bool)
    begins[:-1] = line
    begins[1:-1] |= (space[1:] & ~space[:-1]) | line[:-1]
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins[:-1])
    sizes = np.diff(np.append(starts, len(data)))
    keys = X.word_hashes(data, starts, starts + sizes, X.EXACT)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    length = sizes[first]
    counts = np.zeros(len(first), np.int64)
    at = np.zeros(len(first), np.int64)
    made, filled = [], 0
    order = np.argsort(length, kind="stable")
    edges = np.flatnonzero(np.diff(length[order], prepend=-1))
    for group in np.split(order, edges[1:]):
        size = int(length[group[0]])
        if v.merges and size > _LONG:
            for part in group.tolist():
                ids = np.array(_merged_word(data[starts[first[part]]:starts[first[part]] + size].tobytes(), v), np.int32)
                at[part], counts[part] = filled, len(ids)
                made.append(ids)
                filled += len(ids)
            continue
        step = max(1, (1 << 20) // (size * min(size, v.longest)))
        for part in (group[k:k + step] for k in range(0, len(group), step)):
            words = data[starts[first[part]][:, None] + np.arange(size)]
            ids, used = (merged_pieces if v.merges else best_pieces)(words, v)
            at[part] = filled + np.cumsum(used) - used
            counts[part] = used
            made.append(ids)
            filled += len(ids)
    per_word = counts[which]
    ids = np.concatenate(made)[X.gather(at[which], per_word)]
    until = np.concatenate([[0], np.cumsum(per_word)])[np.searchsorted(starts, offsets)]
    return ids, np.diff(until)


def decode(ids: np.ndarray, offsets: np.ndarray, v: Vocabulary) -> pa.Array:
    """The texts that ``encode`` was given."""
    size = v.size[ids]
    data = v.bytes[X.gather(v.start[ids], size)]
    at = np.concatenate([[0], np.cumsum(size)])[offsets]
    keep = np.ones(len(data), bool)
    full = at[1:] > at[:-1]
    keep[at[:-1][full]] = False  # the space before each text
    at = at - np.concatenate([[0], np.cumsum(full)])
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[keep].tobytes()))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, exact) for every row of ``docs`` (doc_id,
    text; others are ignored). ``exact`` says that decoding gives the text
    back. Null and empty texts have no tokens. The vocabulary, whose size the
    model fixes, travels with the task."""
    vocabulary = load(model_file)

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            step = 500
            for k in range(0, len(texts), step):
                part = texts[k:k + step]
                ids, offsets = encode(part, vocabulary)
                back = decode(ids, offsets, vocabulary)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[k:k + step],
                    "token_ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    "n_tokens": pa.array(np.diff(offsets)),
                    "exact": pc.equal(back, part.fill_null("").cast(pa.large_string()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, exact boolean")
