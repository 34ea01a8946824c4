"""Whole texts inside tasks: bounded slices of Arrow batches and vectorised word hashes.

Texts are handled as UTF-8 bytes.  Word hashes come from one running
polynomial over the bytes of a slice, so a word costs a few array operations
instead of a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once in a task; one longer text makes a slice of its own.
# Word hashes take many times its memory, in every Python worker.
SLICE_BYTES = 1 << 19
# Bytes of one long text that are counted at once.
PART_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that belong to a word: everything but ASCII white space, or ASCII
# letters and digits with all bytes of non-ASCII characters.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True
LETTERS = ALPHANUMERIC.copy()
LETTERS[48:58] = False


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Each batch in slices of bounded text size, with the texts as binary (null: empty)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = offsets(column)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), column.slice(at, to - at)
            at = to


def offsets(column: pa.Array) -> np.ndarray:
    """Where each text of a large binary column starts in its data, and where the last one ends."""
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]


def data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column's texts end to end, and the offsets into them."""
    ends = offsets(column)
    buffer = column.buffers()[2]
    if buffer is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(buffer, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def parts(text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A slice's bytes and offsets in parts of at most PART_BYTES; only one long text gives several."""
    for at in range(0, max(len(text), 1), PART_BYTES):
        to = min(at + PART_BYTES, len(text))
        yield text[at:to], np.clip(ends, at, to) - at


def words(text: np.ndarray, ends: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, stops) of the maximal runs of ``members`` bytes; no word spans two texts."""
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = members[text]
    cut = ends[1:-1]
    begins = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    joined = cut[inside[cut] & inside[cut + 1]]
    begins[joined] = closes[joined] = True
    return np.flatnonzero(begins), np.flatnonzero(closes)


class Hasher:
    """64-bit hashes of any byte ranges of one text array, after one pass over it."""

    def __init__(self, text: np.ndarray):
        self._scale = _powers(_INVERSE, len(text) + 1)
        self._sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(text)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * self._scale[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between values over all 64 bits."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64; kept for slices of the usual size."""
    table = _tables.get(int(base))
    if table is None or len(table) < count:
        table = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if count <= 2 * SLICE_BYTES:
            _tables[int(base)] = table
    return table[:count]
