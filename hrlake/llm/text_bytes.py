"""Word hashes, shingles and encoded words over whole Arrow batches of text.

Texts are handled as one array of UTF-8 bytes with document offsets, so numpy
does the work for thousands of documents at once. Spans are hashed with prefix
sums of a polynomial modulo 2^64 over a table of random byte values. Words are
runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

MASK = 2**64 - 1
BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 18
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_VALUE = BYTE_VALUE.copy()
FOLDED_VALUE[65:91] = BYTE_VALUE[97:123]  # A-Z count as a-z
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to n, and their inverses."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        _powers = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, np.uint64))]) for b in (BASE, pow(BASE, -1, 2**64)))
    return _powers


def slices(texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as (bytes, offsets), several documents at a time; a null text is empty.

    A slice ends at a document's end, so one longer than `max_bytes` is a slice
    of its own.
    """
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(chunk):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


class SpanHasher:
    """Hashes of any spans of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUE):
        up, self.down = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each document's first word (one more than documents)."""
    blank = BLANK[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = blank
    before[offsets] = True
    starts = np.flatnonzero(~blank & before[:-1])
    after = before[1:].copy()
    after[:-1] = blank[1:]
    inner = offsets[1:-1]
    after[inner[inner > 0] - 1] = True
    after[-1:] = True
    ends = np.flatnonzero(~blank & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... for each pair of first and count, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(firsts - before, counts)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words in each document, and where each document's begin.

    A document with fewer words has one shingle, the whole sequence; without
    words it has none.
    """
    counts = np.diff(firsts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = spread(firsts[:-1], rows)
    length = np.repeat(np.minimum(counts, size), rows)
    out = length.astype(np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + np.where(k < length, padded[at + k], np.uint64(0))
    return mixed(out), np.concatenate([[0], np.cumsum(rows)])


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; A-Z count as a-z."""
    for data, offsets in slices(texts):
        starts, ends, firsts = word_spans(data, offsets)
        hashes, begins = shingles(SpanHasher(data, FOLDED_VALUE)(starts, ends), firsts, size)
        for a, b in zip(begins[:-1], begins[1:]):
            yield np.unique(hashes[a:b])


class PieceEncoder:
    """Token ids of byte strings, encoding each distinct string once.

    `encode` turns a list of strings into their ids. Strings are told apart by
    a 64-bit hash. The table starts anew when it holds `max_pieces`, which
    bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_pieces: int = 200_000):
        self.encode, self.max_pieces = encode, max_pieces
        self._reset()

    def _reset(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint16), 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self.encode(pieces)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        if len(flat) and flat.max() > np.iinfo(self.ids.dtype).max:
            self.ids = self.ids.astype(np.uint32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = self.used + np.cumsum(sizes) - sizes
        self.used += len(flat)
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.size = np.insert(self.keys, place, keys), np.insert(self.at, place, at), np.insert(self.size, place, sizes)

    def __call__(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces between consecutive cuts, joined, and the number of ids of each."""
        keys, first, inverse = np.unique(SpanHasher(data)(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self.keys) > self.max_pieces:
            self._reset()
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[cuts[i] : cuts[i + 1]].decode() for i in first[new]])
            place = np.searchsorted(self.keys, keys)
        at, size = self.at[place][inverse], self.size[place][inverse].astype(np.int64)
        return self.ids[spread(at, size)], size
