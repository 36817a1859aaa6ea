"""Vectorised word scanning over Arrow string columns.

Texts stay in their Arrow buffer as UTF-8 bytes. Word borders come from a table
of byte classes, and hashes of any run of bytes or words come from running sums,
so a whole batch of documents costs a few numpy passes and no per-word Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text scanned at once; a longer document is scanned alone.
SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: ASCII white space: blank and the control characters 9 to 13.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Words between white space.
BLANK_WORDS = ~SPACE
#: Words of digits, lower-case ASCII letters and all non-ASCII characters.
ALNUM_WORDS = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(size, base, np.uint64)]), dtype=np.uint64)
                 for base in (_MULTIPLIER, _INVERSE))


class Runs:
    """Hashes of runs ``[start, end)`` of a sequence of non-zero 64-bit values."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values)).bit_length())
        powers, self._inverses = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])


class Texts:
    """Some documents' texts as one byte array with offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, member: np.ndarray, lower: bool = False) -> Words:
        return Words(self, LOWER[self.data] if lower else self.data, member)


class Words:
    """Word borders of some texts. Words ``bounds[i]`` to ``bounds[i + 1]`` are those of text i."""

    def __init__(self, texts: Texts, data: np.ndarray, member: np.ndarray):
        self.data = data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = member[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, texts.offsets)
        self._bytes = None

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of each word, or of the byte runs given."""
        if self._bytes is None:
            self._bytes = Runs(_BYTE_VALUES[self.data])
        return self._bytes.hash(self.start if start is None else start, self.end if end is None else end)

    def text(self, first: int, last: int, joint: bytes = b" ") -> bytes:
        """Words first to last - 1, joined."""
        raw = self.data
        return joint.join(raw[a:b].tobytes() for a, b in zip(self.start[first:last], self.end[first:last]))


def texts_of(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
