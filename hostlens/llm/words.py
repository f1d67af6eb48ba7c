"""Words and shingles of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this size, so that memory stays flat.
SLICE_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters; other signs count as letters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_M1, _M2, _M3 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, each to a different one."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of texts ``first`` to ``last`` (exclusive) of a batch.

    ``text[i]`` is the text of word ``i``, ``offsets`` where each text's words
    begin, and ``start`` and ``end`` the bytes of each word in ``data``.
    """

    first: int
    last: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if column.offset:
        column = pa.concat_arrays([column])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets


def split_words(column: pa.Array, lower: bool = False, between: np.ndarray = _IS_SPACE) -> Iterator[Words]:
    """Words of whole texts, in slices of the batch.

    They stand between ASCII white space, or the bytes that ``between`` marks.
    """
    data, offsets = texts(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _split(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, last, lower, between)
        first = last


def _split(data: np.ndarray, offsets: np.ndarray, first: int, last: int, lower: bool,
           between: np.ndarray) -> Words:
    n = len(data)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    end = np.flatnonzero(ends) + 1
    # Eight bytes from every position on, so that short words need one look.
    padded = np.concatenate([_LOWER[data] if lower else data, np.zeros(8, np.uint8)])
    eight = np.ndarray((n + 1,), np.dtype("<u8"), padded, 0, (1,))
    length = end - start
    hashes = mix((eight[start] & _KEEP[np.minimum(length, 8)]) ^ (length.astype(np.uint64) * _M3))
    more, at = np.flatnonzero(length > 8), 8
    while more.size:
        rest = np.minimum(length[more] - at, 8)
        hashes[more] = mix(hashes[more] * _M3 ^ (eight[start[more] + at] & _KEEP[rest]))
        at += 8
        more = more[length[more] > at]
    return Words(first, last, data, start, end, hashes, np.searchsorted(start, offsets))


def shingles(hashes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words (one more array entry a window)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    odd = np.random.default_rng(seed).integers(0, 2**63, width, np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k:k + n] * odd[k]
    return mix(total)


def windows_inside(offsets: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` words that lie within one text."""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    inside = np.zeros(int(offsets[-1]) + 1, np.int32)
    full = np.diff(offsets) >= width
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - width + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:n]))


def beginnings(words: Words, letters: int) -> np.ndarray:
    """Hashes of the first ``letters`` (8 at most) characters of every word, A-Z in lower case."""
    begins = (words.data & 0xC0) != 0x80
    places = np.append(np.flatnonzero(begins), np.full(letters, len(words.data)))
    length = np.minimum(words.end, places[np.cumsum(begins)[words.start] - 1 + letters]) - words.start
    padded = np.concatenate([_LOWER[words.data], np.zeros(32, np.uint8)])
    eight = np.ndarray((len(words.data) + 25,), np.dtype("<u8"), padded, 0, (1,))
    hashes = length.astype(np.uint64) * _M3
    for at in range(0, int(length.max(initial=0)), 8):
        hashes = mix(hashes * _M3 ^ (eight[words.start + at] & _KEEP[np.clip(length - at, 0, 8)]))
    return hashes
