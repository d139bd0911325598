"""Words and word n-grams of whole text columns as 64-bit hashes.

The functions work on the UTF-8 bytes of an Arrow column, a block of rows at a
time, so that a task's memory follows the block and not its partition.  Hashes
are stable across tasks, runs and machines.  Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; small enough for the arrays to stay in cache.
PIECE = 1 << 17
#: Bytes of text that callers handle at a time.
BLOCK = 4 << 20

_C1, _C2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = np.uint64(0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _C1
    x = (x ^ (x >> np.uint64(27))) * _C2
    return x ^ (x >> np.uint64(31))


def _word_bytes(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators.encode("ascii"))] = False
    return table


#: Words are runs without ASCII white space.
SPACED = _word_bytes(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = _word_bytes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_FOLD = np.arange(256)
_FOLD[ord("A") : ord("Z") + 1] += 32
_VALUES = mix((np.arange(1, 257, dtype=np.uint64)) * _STEP)[_FOLD]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, PIECE), _powers(_INVERSE, PIECE)


@dataclass
class Words:
    """Words of a block of rows: row r has words bounds[r] to bounds[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offsets into data, as are ends
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int64), self.counts)


def text_blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of up to limit bytes.

    A longer text comes alone and whole.  Nulls read as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> Words:
    """Words of a block that text_blocks gave."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + PIECE, "right")))
        n = int(ends[to - 1] - origin)
        powers, inverses = (_POWERS, _INVERSES) if n <= PIECE else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data[origin : origin + n]] * powers[:n], out=sums[1:])
        begin = starts[at:to] - origin
        hashes[at:to] = (sums[ends[at:to] - origin] - sums[begin]) * inverses[begin]
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on, over row ends too."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = out * _GRAM + hashes[k : k + size]
    return mix(out)


def within_rows(words: Words, n: int) -> np.ndarray:
    """For each position of ngrams: whether its n words are of one row."""
    rows = words.rows()
    size = max(0, len(rows) - n + 1)
    return rows[:size] == rows[n - 1 : n - 1 + size]
