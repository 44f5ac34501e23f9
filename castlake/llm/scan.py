"""Vectorised scans over the UTF-8 bytes of Arrow text columns.

The helpers work on the column's own buffers, a bounded slice at a time, so a
batch of long texts needs little more memory than the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

# The six ASCII white-space bytes: tab, line feed, vertical tab, form feed, carriage return, space.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows (null: no bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer row makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def _powers(n: int) -> np.ndarray:
    return _mix((np.arange(n, dtype=np.uint64) + np.uint64(1)) * _STEP) | np.uint64(1)


_POWERS = _powers(4096)


def word_hashes(raw: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every white-space separated word, and where each starts.

    ``fold`` treats A-Z as a-z.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[raw]
    edge = np.diff(inside.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    letters = raw[inside]
    first = np.zeros(len(starts), np.int64)
    np.cumsum(lengths[:-1], out=first[1:])
    place = np.arange(len(letters), dtype=np.int64) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    values = (_BYTE_FOLDED if fold else _BYTE)[letters] * powers[place]
    return _mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), starts


def words_by_row(column: pa.Array, fold: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each row's whole text, in order."""
    raw, offsets = text_bytes(column)
    for first, last in slices(offsets):
        base = offsets[first]
        part = raw[base:offsets[last]]
        if last - first == 1:
            yield word_hashes(part, fold)[0]
            continue
        # A separator between rows keeps words from running across them.
        gaps = offsets[first + 1:last] - base
        hashes, starts = word_hashes(np.insert(part, gaps, 32), fold)
        bounds = np.searchsorted(starts, offsets[first + 1:last] - base + np.arange(last - first - 1))
        yield from np.split(hashes, bounds)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if not len(words):
        return words
    span = min(size, len(words))
    total = np.zeros(len(words) - span + 1, np.uint64)
    for i in range(span):
        total += words[i:len(words) - span + 1 + i] * _POWERS[i]
    return np.unique(_mix(total + np.uint64(span)))
