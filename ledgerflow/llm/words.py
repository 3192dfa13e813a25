"""Words of whole texts as 64-bit hashes, computed on Arrow's own text buffers.

Texts are taken in slices of about a megabyte (a longer text is a slice of its
own), so a task's memory does not grow with its partition.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(bounds) - 1`` of a column: their bytes and where each row's begin."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of a slice: hashes, byte ranges, and the index of each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def separators(pattern: bytes) -> np.ndarray:
    """A table telling which bytes belong to words, given those that don't."""
    table = np.ones(256, bool)
    table[list(pattern)] = False
    return table


#: Words are runs between ASCII white space.
SPACED = separators(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN = separators(bytes(b for b in range(128) if not chr(b).isalnum()))


def slices(column: pa.Array, size: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[Slice]:
    """The rows of a string column in slices of about ``size`` bytes; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        end = min(end, row + most_rows)
        yield Slice(row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


@functools.lru_cache(maxsize=1)
def _letter_values() -> np.ndarray:
    """A random 64-bit value for each byte; capitals A-Z count as small letters."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for ranges of equal bytes (A-Z as a-z) wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    forward, back = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _letter_values()[data]
    values *= forward[:len(data)]
    np.cumsum(values, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def words(part: Slice, table: np.ndarray = SPACED) -> Words:
    """The words of a slice by a table of word bytes; no word crosses from row to row."""
    inside = table[part.data]
    n = len(inside)
    first = np.zeros(n + 1, bool)
    first[part.bounds] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:n]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return Words(range_hashes(part.data, starts, ends), starts, ends, np.searchsorted(starts, part.bounds))
