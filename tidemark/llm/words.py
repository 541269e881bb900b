"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Finding and hashing words one Python object at a time is the slow part of
shingling and scoring.  Here a block of texts is one byte array: a lookup
table says which bytes belong to words, and prefix sums of a polynomial give
the 64-bit hash of any span in constant time.  Hashes depend only on the
bytes of the span, so they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about this many bytes, so that the working
#: arrays stay small; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20260117).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that separate words: space and the control characters 9 to 13.
_BYTES = np.arange(256)
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Letters and digits; every byte of a character beyond ASCII counts as one.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Codes in which A to Z count as a to z.
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_FOLDED_CODES = _BYTE_CODES[_LOWER]


class Block(NamedTuple):
    """Some texts: their joined bytes, and where each begins (with the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Every word of a block: its bytes' span, and ``bounds`` such that the
    words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of texts; a null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: Block, is_word: np.ndarray) -> Words:
    """The maximal runs of bytes marked in ``is_word``, never across texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = is_word[block.data]
    edge = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    starts = inside[1:-1] & ~inside[:-2]
    starts[edge] = inside[1:-1][edge]
    ends = inside[1:-1] & ~inside[2:]
    ends[edge - 1] = inside[1:-1][edge - 1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, block.offsets))


class SpanHashes:
    """Hashes of spans of a block; A to Z count as a to z unless ``exact``."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, exact: bool = False):
        powers, self._inverse = self._tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_BYTE_CODES if exact else _FOLDED_CODES)[data] * powers[: len(data)], out=self._sums[1:])

    @classmethod
    def _tables(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._powers) < size:
            size = max(size, BLOCK_BYTES + 1)
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls._powers, cls._inverses

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start up to its end."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
