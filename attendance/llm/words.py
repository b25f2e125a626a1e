"""Words of whole Arrow text columns as numpy arrays.

A word is a run of characters other than space and the ASCII control spaces
(tab to carriage return); A-Z count as a-z. Everything works on the UTF-8 bytes
of a block of texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """A block of texts: their bytes, and where each text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and its text's number in the block."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, none
        solid = ~_SPACE[self.data]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[edges] = solid[edges]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:]
        last = np.append(edges[1:], len(self.data)) - 1
        ends[last] = solid[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, starts, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
        """64-bit hashes of byte ranges; with ``fold``, A-Z are taken as a-z."""
        data = np.zeros(len(self.data) + 8, np.uint8)
        data[:-8] = _LOWER[self.data] if fold else self.data
        eight = np.ndarray(len(self.data) + 1, "<u8", data, strides=(1,))  # the 8 bytes from each place on
        size = ends - starts
        h = mix((eight[starts] & _FIRST[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD)
        at, long = 8, np.flatnonzero(size > 8)
        while len(long):
            more = eight[starts[long] + at] & _FIRST[np.minimum(size[long] - at, 8)]
            h[long] = mix(h[long] * _ODD + more)
            at += 8
            long = long[size[long] > at]
        return h


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a text column into blocks of about ``limit`` bytes; null is the empty text."""
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        array = array.cast(pa.large_string()).fill_null("")
        if not len(array):
            continue
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
        data = array.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(array):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            to = min(to, len(array))
            yield Texts(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
            at = to
