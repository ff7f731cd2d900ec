"""Words, hashes and shingles of many texts at once, as NumPy arrays.

Texts arrive as an Arrow string column: one buffer of UTF-8 bytes with
offsets.  Everything here works on slices of that buffer, whole texts at a
time.  A word's hash comes from a running polynomial sum over the bytes, so
hashing costs the same whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 2 ** 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()

# Bytes between words: ASCII white space.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# Bytes between words of letters and digits; bytes of other scripts belong to words.
NON_ALNUM = np.ones(256, bool)
NON_ALNUM[48:58] = NON_ALNUM[65:91] = NON_ALNUM[97:123] = NON_ALNUM[128:] = False


@dataclass
class Texts:
    """Consecutive texts: rows ``first`` to ``first + len(offsets) - 1`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole texts of about ``limit`` bytes; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, _U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(29))


@dataclass
class Words:
    """Byte spans of all words of some texts; text i has words bounds[i] to bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, ends: np.ndarray | None = None, starts: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of the given spans; A to Z count as a to z."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes, 0 for words that are not longer."""
        out = self.hashes(np.minimum(self.starts + size, self.ends)) ^ _U64(size)
        out[self.ends - self.starts <= size] = 0
        return out


def words(texts: Texts, between: np.ndarray = SPACES, cuts: np.ndarray | None = None) -> Words:
    """Find the words of each text; ``between`` marks the bytes that separate words.

    ``cuts`` lists places where a new word begins without such a byte.
    """
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    if cuts is not None:
        cut[cuts] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    size = 1 << max(21, int(n + 1).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(n + 1, _U64)
    np.cumsum(_VALUES[data] * powers[:n], out=sums[1:])
    return Words(starts, ends, np.searchsorted(starts, offsets), sums, inverse)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words in each text, with bounds per text.

    A text with fewer words has one shingle, made of all of them; a text
    without words has none.
    """
    counts = np.diff(bounds)
    total = np.zeros(len(hashes), _U64)
    padded = np.concatenate([hashes, np.zeros(size, _U64)])
    last = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    for i in range(size):
        step = padded[i:i + len(hashes)] * _U64(pow(_BASE, 2 * i + 1, 1 << 64))
        total += np.where(at + i < last, step, _U64(0))
    first = np.repeat(bounds[:-1], counts)
    keep = (at + size <= last) | (at == first)
    made = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    return mixed(total[keep]), np.concatenate([[0], np.cumsum(made)])
