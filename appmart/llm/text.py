"""Words and hashes of a text column as numpy arrays.

Functions that run inside Spark tasks use these to treat a whole Arrow batch
at once. Texts are seen as UTF-8 bytes: every byte of a non-ASCII character
is 0x80 or more, so classes of ASCII characters can be tested bytewise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are treated together; one longer text is treated alone.
SLICE_BYTES = 1 << 19

# Byte values with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (splitmix64)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def slices(batch: pa.RecordBatch, column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(begin, end - begin)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each text starts and ends; NULL is empty."""
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    starts, ends = edges[:-1] - edges[0], edges[1:] - edges[0]
    if column.null_count:
        missing = column.is_null().to_numpy(zero_copy_only=False)
        ends[missing] = starts[missing]
    if data is None or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), starts, ends
    return np.frombuffer(data, np.uint8, edges[-1] - edges[0], edges[0]), starts, ends


def words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the bytes marked in ``in_word`` (256 flags) within each text.

    Returns where each word starts and ends, and for each text the index of
    its first word, with the number of all words at the end.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(starts) + 1, np.int64)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    # A text's first byte starts a word even if the text before ends in one.
    full = starts[ends > starts]
    cut = full[inside[full] & before[full]]
    before[cut] = False
    begin = np.flatnonzero(inside[:-1] & ~before[:-1])
    after = inside[1:].copy()
    after[cut[cut > 0] - 1] = False
    end = np.flatnonzero(inside[:-1] & ~after) + 1
    first = np.searchsorted(begin, np.append(starts, len(data)))
    return begin, end, first


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a factor, modulo 2**64."""
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


class SegmentHasher:
    """Hashes any segments of a byte array in constant time each, after one pass over it."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = (_BYTE_VALUES[LOWER] if lower else _BYTE_VALUES)[data]
        values *= powers(_FACTOR, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._back = powers(pow(_FACTOR, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out *= np.uint64(_FACTOR)
        out += hashes[k : k + n]
    return mix(out)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of several stretches, given where each starts and how many it has."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def joined_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words with one space after each, and where each word starts in them."""
    size = end - begin + 1
    at = np.cumsum(size)
    out = data[np.minimum(ranges(begin, size), max(len(data) - 1, 0))]
    out[at - 1] = 32
    return out, at - size


class Lookup:
    """Finds the hashes that belong to a fixed set."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        # A first test by some bits of the hash spares most values the search.
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[(self.values >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their numbers in its order."""
        at = np.flatnonzero(self._maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(at):
            return at, at
        number = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        known = self.values[number] == hashes[at]
        return at[known], number[known]
