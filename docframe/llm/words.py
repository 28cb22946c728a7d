"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, no Python strings.

Texts are read straight from the Arrow buffers in pieces of about a quarter of a megabyte, so a task needs
little memory however many rows a batch has; one text always stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES, PIECE_TEXTS = 1 << 18, 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that belong to words: anything but blanks, or ASCII letters, digits and all of non-ASCII.
NON_BLANK = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
LETTERS_DIGITS = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


class Piece(NamedTuple):
    """Neighbouring texts of one column and their words.

    ``first[i]:first[i + 1]`` are the words of text ``row + i``; ``begin`` and ``end`` are byte
    positions in ``data``, where ``offsets`` bound the texts; ``hash`` ignores the case of A-Z.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes and the text boundaries of a string column; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1 + column.offset)[column.offset :] if bounds else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pieces(column: pa.Array, word_bytes: np.ndarray = NON_BLANK) -> Iterator[Piece]:
    """The texts of a column in order, cut into pieces between texts."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    tables = powers(_BASE, PIECE_BYTES), powers(_BASE_INVERSE, PIECE_BYTES)
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        stop = min(stop, row + PIECE_TEXTS)
        own = offsets[row : stop + 1]
        yield _piece(row, data[own[0] : own[-1]], own - own[0], word_bytes, tables)
        row = stop


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of a base, modulo 2 ** 64."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def letter_sums(data: np.ndarray, tables: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums before each byte, and factors: ``(sums[j] - sums[i]) * factors[i]`` tells the bytes from i to j, whatever their case."""
    n = len(data)
    up, down = tables if tables and n < len(tables[0]) else (powers(_BASE, n), powers(_BASE_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[:n], out=sums[1:])
    return sums, down


def _piece(row: int, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> Piece:
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    begin = np.flatnonzero(inside & (border | ~before))
    end = np.flatnonzero(before & (border | ~inside))
    sums, down = letter_sums(data, tables)
    return Piece(row, data, offsets, begin, end, mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, offsets))
