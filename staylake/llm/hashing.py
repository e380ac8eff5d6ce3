"""Vectorised hashing of words and word sequences in Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time, to bound a task's memory.
SLICE_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of many spans of one array of symbols, by prefix sums of a
    polynomial: equal spans have equal hashes wherever they stand."""

    BASE = 0xA0761D6478BD642F

    def __init__(self, symbols: int):
        self.values = mix(np.arange(1, symbols + 1, dtype=np.uint64))
        self.up = self.down = np.ones(1, np.uint64)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    def __call__(self, symbols: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        n = len(symbols) + 1
        if len(self.up) < n:
            self.up, self.down = self._powers(self.BASE, n), self._powers(pow(self.BASE, -1, 1 << 64), n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[symbols] * self.up[:n - 1])])
        return mix((sums[stop] - sums[begin]) * self.down[begin])


# The bytes that separate words: space and the control characters 9 to 13.
_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_spans = SpanHash(256)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins and
    the last ends. Nulls have no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, in order and end to end, with A-Z lower-cased,
    and how many words each text has. Words are runs without white space (ASCII)."""
    data, offsets = text_buffers(texts)
    found, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        to = min(at + SLICE_BYTES, len(data))
        while to < len(data) and not _GAP[data[to]]:  # cut between words
            gap = np.flatnonzero(_GAP[data[to:to + SLICE_BYTES]])
            to = to + int(gap[0]) if len(gap) else min(to + SLICE_BYTES, len(data))
        part = data[at:to]
        inside = ~_GAP[part]
        fresh = np.zeros(len(part) + 1, bool)  # where a text begins, no word goes on
        starts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to, "right")] - at
        fresh[starts] = True
        begin = inside.copy()
        begin[1:] &= ~inside[:-1] | fresh[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | fresh[1:-1]
        begin, end = np.flatnonzero(begin), np.flatnonzero(end) + 1
        found.append(_spans(_FOLD[part], begin, end))
        places.append(begin + at)
        at = to
    counts = np.diff(np.searchsorted(np.concatenate(places), offsets))
    return np.concatenate(found), counts


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` neighbouring words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        out = mix(out + words[k:len(words) - length + 1 + k] + np.uint64(k + 1))
    return out


def by_text(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The values of each text, given how many it has."""
    ends = np.cumsum(counts)
    for begin, end in zip((ends - counts).tolist(), ends.tolist()):
        yield values[begin:end]
