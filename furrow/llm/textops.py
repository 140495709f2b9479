"""NumPy kernels over the UTF-8 bytes of an Arrow string column.

Words are maximal runs of bytes that are not white space (space, tab to
carriage return). Everything works on chunks of a quarter of a megabyte of text,
so memory does not grow with a batch. A longer text is a chunk of its own, of
which only the places and hashes of its words are held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]
_POSITION_CODE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n; only short tables are kept."""
    if n <= len(_powers["up"]):
        return _powers["up"][:n], _powers["down"][:n]
    made = {}
    for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
        steps = np.full(max(n, 2 * CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        made[name] = np.multiply.accumulate(steps)
    if n <= 2 * CHUNK_BYTES + 1:
        _powers.update(made)
    return made["up"][:n], made["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, size: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text + 1, bytes, offsets) of runs of whole texts."""
    size = size or CHUNK_BYTES
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        j = min(j, n)
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words
    before it. A word never runs over the end of a text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each word; A-Z count as a-z unless ``code`` is EXACT."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = int(np.searchsorted(ends, a + CHUNK_BYTES, "right"))
        if j <= i:
            out[i] = _long_word(data[a:ends[i]], code)
            i += 1
            continue
        up, down = _power_tables(int(ends[j - 1]) - a + 1)
        total = np.zeros(len(up), np.uint64)
        np.cumsum(code[data[a:ends[j - 1]]] * up[:-1], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return mix(out)


def _long_word(word: np.ndarray, code: np.ndarray) -> int:
    """The sum that ``word_hashes`` mixes, for a word longer than a chunk."""
    up, _ = _power_tables(CHUNK_BYTES)
    total = 0
    for a in range(0, len(word), CHUNK_BYTES):
        part = word[a:a + CHUNK_BYTES]
        total += pow(_BASE, a, 1 << 64) * int((code[part] * up[:len(part)]).sum(dtype=np.uint64))
    return total % (1 << 64)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each unit, in order, and
    the units' offsets. ``bounds`` holds each unit's first word, then the end.
    A unit with fewer words gives its whole sequence as one; one without words
    gives nothing."""
    count = np.diff(bounds)
    left = np.repeat(bounds[1:], count) - np.arange(bounds[0], bounds[-1])
    words = words[bounds[0]:bounds[-1]]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    h = words * _POSITION_CODE[0]
    for j in range(1, size):
        h += np.where(left > j, padded[j:j + len(words)], np.uint64(0)) * _POSITION_CODE[j]
    keep = left >= size
    short = (count > 0) & (count < size)
    keep[(bounds[:-1] - bounds[0])[short]] = True
    made = np.where(count >= size, count - size + 1, (count > 0).astype(count.dtype))
    return mix(h[keep]), np.concatenate([[0], np.cumsum(made)])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, whatever text they are in."""
    n = max(0, len(words) - size + 1)
    up, down = _power_tables(len(words) + 1)
    total = np.zeros(len(up), np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[len(words) - n + 1:] - total[:n]) * down[:n] + np.uint64(size)) if n else total[:0]


def sorted_sets(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unit's distinct values in ascending order, and the new offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    inner = offsets[:-1][offsets[:-1] < len(values)]
    keep[inner] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[offsets]


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of runs with given starts and lengths, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each unit's values modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_sets(column: pa.Array, size: int = 5) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text + 1, sorted distinct shingle hashes, offsets)."""
    data, offsets = utf8(column)
    for i, j, part, at in chunks(data, offsets):
        starts, ends, bounds = word_spans(part, at)
        yield i, j, *sorted_sets(*shingle_hashes(word_hashes(part, starts, ends), bounds, size))
