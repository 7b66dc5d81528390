"""Tokens of Arrow text columns as numpy arrays, without a Python object per word.

Words and punctuation are found on the raw UTF-8 bytes: bytes above 0x7F count
as letters, so words of every script stay whole. Columns are handled in slices
of a few hundred kilobytes, whatever the batch size, to bound a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

SPACE, WORD, MARK = 0, 1, 2
_CLASS = np.full(256, MARK, np.uint8)
_CLASS[:33] = SPACE
_CLASS[128:] = WORD
for _first, _last in ("09", "AZ", "az"):
    _CLASS[ord(_first) : ord(_last) + 1] = WORD

#: ASCII white space, by byte.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Kinds by which only white space separates tokens.
UNBROKEN = np.where(BLANK, SPACE, WORD).astype(np.uint8)

_random = np.random.default_rng(42)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_POWER = _random.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Tokens of some texts in order: text number, byte span in its slice, kind and 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bytes, offsets)`` of consecutive rows, about ``size`` bytes at a time.

    Row ``i`` of a slice is ``bytes[offsets[i]:offsets[i + 1]]``; a null is empty.
    A longer text gets a slice of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def tokenize(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = _CLASS) -> Tokens:
    """Split a slice into runs of bytes of one kind, without those of white space.

    By default these are runs of letters and digits, and of other visible characters.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Tokens(none, none, none, none, none.astype(np.uint64))
    kind = kinds[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(first)
    end = np.append(start[1:], len(data))
    place = np.arange(len(data)) - np.repeat(start, end - start)
    value = np.add.reduceat(_BYTE[data] * _POWER[place & 4095], start)
    value = (value ^ (value >> np.uint64(29))) * _MIX
    seen = kind[start] != SPACE
    start, end, value = start[seen], end[seen], value[seen]
    return Tokens(np.searchsorted(offsets, start, "right") - 1, start, end, kind[start], value)
