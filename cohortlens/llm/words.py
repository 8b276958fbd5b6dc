"""Words of whole texts as numpy arrays of 64-bit hashes, straight from Arrow's UTF-8 buffers.

A task sees its documents as Arrow batches.  ``chunks`` cuts a batch into pieces of bounded
size (one longer text is a piece of its own), ``split`` finds the words of a piece and hashes
each one; no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken in pieces of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 19

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITESPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes that are no part of a letter-or-digit word: all of ASCII but digits and letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of some texts: ``hashes`` in reading order, text ``i`` owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown to the longest piece seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            self.up, self.down = (np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up, self.down


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def chunks(texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES,
           lower: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into pieces: index of the first text, bytes (A-Z ``lower``-cased), offsets. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        piece = data[offsets[at]:offsets[end]]
        yield at, lowered(piece) if lower else piece, offsets[at:end + 1] - offsets[at]
        at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next one, without those that the mask ``skipped`` marks."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers.upto(len(data))
    values = np.where(skipped, np.uint64(0), _BYTE_VALUES[data])
    values *= up[:len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts])


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Words between ``separators`` of the texts in ``data``; equal words have equal hashes."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(empty.astype(np.uint64), np.zeros(len(offsets), np.int64), empty, empty)
    inside = ~separators[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begin[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    end[last] = inside[last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(span_hashes(data, starts, ~inside), np.searchsorted(starts, offsets), starts, ends)


def beginnings(data: np.ndarray, words: Words, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in bytes: which words are at least that long, and the hashes of their beginnings."""
    up, down = _powers.upto(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)])
    for n in lengths:
        long = np.flatnonzero(words.ends - words.starts >= n)
        start = words.starts[long]
        yield long, mix((total[start + n] - total[start]) * down[start] + np.uint64(n)) if len(long) else words.hashes[:0]


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words, by the position of its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, k, np.uint64)
    for i in range(k):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += hashes[i:i + n]
    return mix(total)


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``k``-word shingles of each text; a shorter text is one shingle, an empty one none."""
    shingles = runs(words.hashes, k)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= k:
            yield np.unique(shingles[a:b - k + 1])
        else:
            yield runs(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
