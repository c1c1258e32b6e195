"""Whole texts as numpy byte arrays, for word statistics inside Spark tasks.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The functions
here find words, and hash words and word windows, with array operations over
that buffer, so no Python string is made per word. Buffers are taken in slices
of whole texts that fit the processor's cache, which also bounds the memory of a
task; only a single text longer than a slice makes a slice of its own.

Hashes are 64-bit fingerprints that depend on nothing but the bytes hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_WINDOW = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_codes = np.arange(256)
#: Bytes of words that white space separates (space, tab to carriage return).
SPACED = ~((_codes == 32) | ((_codes >= 9) & (_codes <= 13)))
#: Bytes of words made of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = (
    ((_codes >= 48) & (_codes <= 57))
    | ((_codes >= 65) & (_codes <= 90))
    | ((_codes >= 97) & (_codes <= 122))
    | (_codes >= 128)
)
_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)


@dataclass
class Texts:
    """Consecutive texts of one Arrow batch: row ``first + i`` holds
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case; other characters stay."""
        return Texts(self.first, _LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of some texts: byte ranges, and for text i the words
    ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string or binary column in slices of about ``most`` bytes;
    NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = int(offsets[first]), int(offsets[last])
        yield Texts(first, data[low:high], offsets[first : last + 1] - low)
        first = last


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Maximal runs of bytes in ``letters`` that stay within one text."""
    inside = np.zeros(len(texts.data) + 1, bool)
    np.take(letters, texts.data, out=inside[:-1])
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    edges = inside != before
    # A text may end in a word while the next text starts with one.
    seams = texts.offsets[1:-1]
    touching = np.unique(seams[inside[seams] & before[seams]])
    changes = np.flatnonzero(edges)
    if len(touching):
        changes = np.sort(np.concatenate([changes, touching, touching]))
    starts, ends = changes[0::2], changes[1::2]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        with np.errstate(over="ignore"):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (reversible)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which :func:`range_hashes` hashes any range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table("up", _ODD, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range, equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power_table("down", _ODD_INVERSE, len(sums))[starts])


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return range_hashes(byte_sums(texts.data), words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values; entry i covers i to i + size - 1."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= _WINDOW
        out += hashes[k : k + count]
    return mixed(out)


def full_windows(rows: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of the windows that start at each of ``total`` words end in the same text."""
    count = max(total - size + 1, 0)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return row[:count] == row[size - 1 : size - 1 + count]


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's long values."""
    return hashes.view(np.int64)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``, zero for empty ranges."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
