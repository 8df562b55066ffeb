"""Vectorised reading of text columns inside Arrow batches.

Texts are handled as UTF-8 bytes: every word rule of this package is a set of bytes, and every
byte of a non-ASCII character is either in or out of it as a whole. Hashes are 64-bit polynomial
hashes taken from one running sum per slice, so the hash of any word, line or window of words
costs a subtraction and a multiplication. Equal content gives equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash factor and of its inverse modulo 2**64, grown on demand.

    The tables stay out of pickles, so a task sent to a worker carries none of them.
    """

    def __init__(self) -> None:
        self.tables: list[np.ndarray] = []

    def __getstate__(self) -> dict:
        return {"tables": []}

    def upto(self, n: int) -> list[np.ndarray]:
        if not self.tables or len(self.tables[0]) <= n:
            self.tables = []
            for base in (_FACTOR, _INVERSE):
                steps = np.full(max(n + 1, SLICE_BYTES + 2), base, dtype=np.uint64)
                steps[0] = 1
                self.tables.append(np.multiply.accumulate(steps))
        return self.tables


_POWERS = _Powers()


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags that is true for the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words that white space separates: every byte but space and \\x09 to \\x0D.
SPACED = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words of letters and digits: ASCII letters, ASCII digits and every non-ASCII character.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
LINES = ~byte_class([(0x0A, 0x0A)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


class Slice:
    """A run of consecutive texts of a batch: rows ``first`` to ``last`` (exclusive).

    ``data`` holds their bytes one after another; text i lies at ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int, last: int):
        self.data, self.bounds, self.first, self.last = data, bounds, first, last

    def __len__(self) -> int:
        return self.last - self.first

    def lower(self) -> "Slice":
        """The same texts with A-Z in lower case."""
        return Slice(_LOWER[self.data], self.bounds, self.first, self.last)

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and ``edges``: text i has words edges[i]:edges[i + 1]."""
        flag = inside[self.data]
        before = np.empty_like(flag)
        before[:1] = False
        before[1:] = flag[:-1]
        cuts = self.bounds[:-1][self.bounds[:-1] < len(flag)]
        before[cuts] = False
        starts = np.flatnonzero(flag & ~before)
        after = np.empty_like(flag)
        after[-1:] = False
        after[:-1] = flag[1:]
        last = self.bounds[1:] - 1
        after[last[last >= 0]] = False
        ends = np.flatnonzero(flag & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    @cached_property
    def _total(self) -> np.ndarray:
        return running_sum(_BYTE_VALUES[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span."""
        return span_hashes(self._total, starts, ends)

    def sums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What ``hashes`` scrambles: equal for equal spans, and enough to pick one of them by."""
        return (self._total[ends] - self._total[starts]) * _POWERS.upto(len(self._total))[1][starts]


def running_sum(values: np.ndarray) -> np.ndarray:
    """Weighted running sums from which ``span_hashes`` takes the hash of any span."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.upto(len(values))[0][: len(values)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = _POWERS.upto(len(total))[1]
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``limit`` bytes; a longer text has one of its own.

    Null counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield Slice(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], first, last)
        first = last


def segment_ids(edges: np.ndarray) -> np.ndarray:
    """The text index of each of its items, from ``edges`` as ``Slice.words`` gives them."""
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def windows(edges: np.ndarray, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of every ``width`` consecutive words of one text.

    With ``short`` a text of fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(edges)
    per = np.maximum(counts - width + 1, (counts > 0).astype(counts.dtype) if short else 0)
    doc = np.repeat(np.arange(len(counts)), per)
    starts = edges[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(per) - per, per)
    return starts, np.minimum(starts + width, edges[doc + 1])
