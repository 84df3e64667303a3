"""Words of whole Arrow text columns as numpy arrays.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r, which
in UTF-8 is the same as a run of other characters. Working on the column's
bytes at once costs a few nanoseconds a byte, where a Python list of words
would cost hundreds of nanoseconds a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
STEP = 1 << 15  # bytes that are hashed at once
_BASE = 0x9E3779B97F4A7C15 | 1
_SOLID = ~np.isin(np.arange(256), list(SPACES))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int) -> np.ndarray:
    out = np.full(STEP + 1, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


@dataclass
class Words:
    """Words of a text column: word i is ``data[starts[i]:ends[i]]``, and text
    t has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        return span_hashes(self.data, self.starts, self.ends, lower)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans ascend and don't overlap."""
    value = _VALUE[_LOWER] if lower else _VALUE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(out):
        lo = starts[i]
        j = int(np.searchsorted(ends, lo + STEP, "right"))
        if j <= i:  # one span longer than a step
            span = data[lo:ends[i]].tobytes()
            digest = hashlib.blake2b(span.lower() if lower else span, digest_size=8)
            out[i] = int.from_bytes(digest.digest(), "little")
            i += 1
            continue
        size = int(ends[j - 1] - lo)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(value[data[lo:lo + size]] * _UP[:size], out=total[1:])
        first, last = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (total[last] - total[first]) * _DOWN[first]
        i = j
    return mixed(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = _SOLID[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:] & (cut | ~solid[:-1]))
    ends = np.flatnonzero(solid[:-1] & (cut | ~solid[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def pieces(batches: Iterable[pa.RecordBatch], text_col: str,
           size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text, one row
    at least, so that memory doesn't follow the number of rows in a batch."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch[text_col]).fill_null(0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(run)) + 1), len(run)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every run of ``size`` words that lies in one text, and
    the index of its first word.

    Word hashes are the digits of a number to an odd base modulo 2**64. The sum
    for a doubled length comes from two sums of half the length, so a window
    costs about log2(size) steps.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total, length = np.zeros(len(hashes), np.uint64), 0
    part, width = hashes, 1
    while width <= size:  # part[i] covers words i to i + width - 1
        if size & width:
            k = len(hashes) - length - width + 1
            total = total[:k] * np.uint64(pow(_BASE, width, 2**64)) + part[length:length + k]
            length += width
        k = len(part) - width
        part = part[:max(k, 0)] * np.uint64(pow(_BASE, width, 2**64)) + part[width:]
        width *= 2
    left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)  # words to the text's end
    at = np.flatnonzero(left >= size)
    return mixed(total[:n][at]), at
