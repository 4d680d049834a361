"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; letters A-Z count as a-z.  A word is known by a 64-bit hash of its bytes.  Among a billion
different words about one pair in 37 collides by chance, which shifts a count or a similarity by one word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    powers = np.full(length, _BASE, np.uint64)
    inverses = np.full(length, inverse, np.uint64)
    powers[0] = inverses[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverses)


class RangeHash:
    """Hash of any byte range of a buffer in constant time; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray):
        size = max(PIECE_BYTES, 1 << int(len(data)).bit_length()) + 1
        powers, self._inverses = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])


class ShortRanges:
    """Hash of short byte ranges, with A-Z lower-cased; takes no memory for each byte of the buffer."""

    def __init__(self, data: np.ndarray):
        self._data = data

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = end - start
        sums = np.zeros(len(start), np.uint64)
        for i in range(int(length.max(initial=0))):
            more = np.flatnonzero(length > i)
            sums[more] += _LOWER_CODES[self._data[start[more] + i]] * np.uint64(pow(_BASE, i, 2**64))
        return mix(sums)


class Words(NamedTuple):
    """Words of a run of texts: text i owns words starts[i] to starts[i + 1]; word j is bytes first[j] to end[j]."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    end: np.ndarray
    ranges: ShortRanges

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; a null counts as an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` text bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        lengths = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def words_of(column: pa.Array, between: np.ndarray = _IS_SPACE) -> Words:
    """The words of each text of a column; ``between`` marks the byte values that stand between words.

    The bytes are gone through a piece at a time, so a long text takes memory for its words, not for each byte.
    """
    data, offsets = text_bytes(column)
    powers, inverses = _powers(PIECE_BYTES + 1)
    # Room for the most words that the bytes can hold; memory that stays unused is never taken.
    room = len(data) // 2 + len(column) + 1
    first, end, hashes = np.empty(room, np.int64), np.empty(room, np.int64), np.empty(room, np.uint64)
    begun = done = 0
    open_word, open_sum = -1, 0
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at : at + PIECE_BYTES]
        edge = np.zeros(len(piece) + 1, bool)
        edge[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, at + len(piece), side="right")] - at] = True
        inside = ~between[piece]
        follows = at + len(piece) < len(data) and not between[data[at + len(piece)]]
        begins = inside & (edge[:-1] | ~np.concatenate([[open_word >= 0], inside[:-1]]))
        finishes = inside & (edge[1:] | ~np.concatenate([inside[1:], [follows]]))
        own_first, own_end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER_CODES[piece] * powers[: len(piece)])])
        first[begun : begun + len(own_first)] = own_first + at
        end[done : done + len(own_end)] = own_end + at
        begun += len(own_first)
        if open_word >= 0:
            stop = own_end[0] if len(own_end) else len(piece)
            open_sum = (open_sum + int(sums[stop]) * pow(_BASE, at - open_word, 2**64)) % 2**64
            if len(own_end):
                hashes[done : done + 1] = mix(np.array([open_sum], np.uint64))
                own_end = own_end[1:]
                done, open_word = done + 1, -1
        whole = own_first[: len(own_end)]
        hashes[done : done + len(whole)] = mix((sums[own_end] - sums[whole]) * inverses[whole])
        done += len(whole)
        if len(own_first) > len(own_end):
            open_word = at + int(own_first[-1])
            open_sum = int(((sums[-1:] - sums[own_first[-1:]]) * inverses[own_first[-1:]])[0])
    first = first[:begun]
    return Words(hashes[:done], np.searchsorted(first, offsets), first, end[:done], ShortRanges(data))


def total(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]
