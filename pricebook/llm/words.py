"""Words of UTF-8 text as 64-bit hashes, found with array operations over a whole Arrow batch.

A text column arrives in a task as one contiguous byte buffer.  Words are runs of bytes of a given
class, so their borders and their polynomial hashes come from a few passes over that buffer, without
a Python object per word.  Delimiters are ASCII, so working on bytes equals working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 16  # bytes hashed at once: bounds the scratch arrays, whatever a batch holds
CHUNK_WORDS = 1 << 17  # words whose hashes are held together in one task: a hundred bytes or so each
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260105).integers(1, 1 << 63, 256, dtype=np.uint64)


def _byte_class(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


# Runs of anything but space and the control characters tab to carriage return.
BLANK_SEPARATED = _byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Runs of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = _byte_class(lambda b: b >= 0x80 or chr(b).isalnum())

_PLAIN = _byte_class(lambda b: b < 0x80 and chr(b).isalnum())
_MARKS = _byte_class(lambda b: 0x20 < b < 0x7F and b != 0x27 and not chr(b).isalnum())  # but the apostrophe

_EXACT = np.arange(256, dtype=np.uint8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_forward, _backward = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of the hash base and of its inverse, kept between calls."""
    global _forward, _backward
    if len(_forward) < n:
        size = 1 << (n - 1).bit_length()
        _forward, _backward = _powers(_BASE, size), _powers(_INVERSE, size)
    return _forward[:n], _backward[:n]


@dataclass
class Words:
    """Words of consecutive rows: those of row i are ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray  # int64, one more than rows
    hashes: np.ndarray  # uint64
    starts: np.ndarray  # int64 byte positions in ``data``
    ends: np.ndarray
    data: np.ndarray  # uint8, the text of all rows

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string column; a null row has no bytes."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return at - at[0], whole[at[0] : at[-1]]


def _segments(data: np.ndarray, row_starts: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer where no word is cut: behind a delimiter or at a row's start."""
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + SEGMENT_BYTES)
        while end < n:
            back = np.flatnonzero(~is_word[data[max(at, end - 4096) : end]])
            row = row_starts[np.searchsorted(row_starts, end, "right") - 1]
            cut = max(row if row > at else 0, max(at, end - 4096) + back[-1] + 1 if len(back) else 0)
            if cut > at:
                end = int(cut)
                break
            end = min(n, end + SEGMENT_BYTES)  # one very long word
        yield at, end
        at = end


def hash_words(column: pa.Array, is_word: np.ndarray = BLANK_SEPARATED, lower: bool = False, cut_marks: bool = False) -> Words:
    """The words of every text of a column. ``lower`` folds ASCII capitals before hashing.

    ``cut_marks`` also begins a word at a punctuation mark right behind an ASCII letter or digit.
    """
    offsets, data = _text_buffer(column)
    values = _BYTE_VALUES[_LOWER if lower else _EXACT]
    row_starts = offsets[:-1]
    hashes, starts, ends = [], [], []
    for a, b in _segments(data, row_starts, is_word):
        piece = data[a:b]
        inside = np.zeros(len(piece) + 2, dtype=bool)
        inside[1:-1] = is_word[piece]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        rows = row_starts[np.searchsorted(row_starts, a, "left") : np.searchsorted(row_starts, b, "left")] - a
        begins[rows] = inside[1:-1][rows]
        before = rows[rows > 0] - 1
        stops[before] = inside[1:-1][before]
        if cut_marks:
            cuts = np.flatnonzero(_PLAIN[piece[:-1]] & _MARKS[piece[1:]])
            stops[cuts] = begins[cuts + 1] = True
        s, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        if len(s):
            up, down = powers(len(piece) + 1)
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(values[piece] * up[:-1], out=total[1:])
            hashes.append(mix64((total[e] - total[s]) * down[s]))
            starts.append(s + a)
            ends.append(e + a)
    none = np.zeros(0, np.int64)
    starts = np.concatenate([none, *starts])
    return Words(
        first=np.searchsorted(starts, offsets, "left"),
        hashes=np.concatenate([none.astype(np.uint64), *hashes]),
        starts=starts,
        ends=np.concatenate([none, *ends]),
        data=data,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive values (none if there are fewer).

    Prefix sums of value * base**i give each window as a difference, brought back to a common
    power: the same number that rolling the hash one step at a time gives.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix64((total[width:] - total[:n]) * down[:n])



def chunks(batches: Iterator[pa.RecordBatch], words: int = CHUNK_WORDS) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``words`` words at most, or is a single row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)) // 5 + 1
        group = np.cumsum(sizes) // words
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(int(a), int(b - a))
