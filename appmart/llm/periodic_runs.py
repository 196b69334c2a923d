"""Stretches of text that repeat themselves word for word, such as loops of a text generator.

A run is a stretch of consecutive words with a period: words that far apart
are identical. It is as long as it can be, and its period is the smallest
one. Runs are found from seeds instead of comparing all distances:

* At each of several scales, every stretch of as many words as the scale's
  longest period gets a hash, and the smallest hashes of a sliding window are
  its minimizers. Inside a run they repeat at period distance, and no equal
  stretch lies between two of them. So each run of that scale has a pair of
  neighbouring equal minimizers whose distance is its period.
* The pair is extended to both sides by comparing hashes of stretches of
  halving length.
* Periods too short for a window are found by comparing all words with those
  a few places before.

A scale looks only at texts long enough for its periods, so the work grows
with the text and hardly with the number of scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmart.llm.text import SegmentHasher, joined_words, mix, powers, slices, utf8, words

# Words are separated by ASCII white space.
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

# The longest period that is found by direct comparison, and the factor from one scale to the next.
SHORT_PERIOD = 8
SCALE_FACTOR = 1.5

RUNS = T.ArrayType(T.StructType().add("start", "long").add("period", "long").add("length", "long"))

_STEP = 0x9E3779B97F4A7C15


class StretchHasher:
    """Hashes any stretches of a sequence of numbers in constant time each."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_STEP, len(values)), out=self._sums[1:])
        self._back = powers(pow(_STEP, -1, 1 << 64), len(values) + 1)

    def all(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length``."""
        return (self._sums[length:] - self._sums[:-length]) * self._back[:-length]

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self._sums[start + length] - self._sums[start]) * self._back[start]


def _over_windows(better: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = better(values[:-span], values[span:])
        span *= 2
    return better(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``width`` positions."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = np.pad(_over_windows(np.minimum, hashes, width), width - 1)
    return np.flatnonzero(_over_windows(np.maximum, least, width) == hashes)


def _extent(hasher: StretchHasher, n: int, at: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``at`` on (or before it) equal those from ``other`` on (or before it), where ``at < other``."""
    reach = np.zeros(len(at), np.int64)
    step = 1 << max(n.bit_length() - 1, 0)
    while step:
        fits = other + reach + step <= n if forward else at - reach - step >= 0
        a, b = (x[fits] + (reach[fits] if forward else -reach[fits] - step) for x in (at, other))
        same = hasher(a, step) == hasher(b, step)
        reach[np.flatnonzero(fits)[same]] += step
        step //= 2
    return reach


def find_runs(text: np.ndarray, first: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """All runs in word hashes of several texts, as rows of text, start, period and length.

    Text ``i`` has the words from ``first[i]`` up to ``first[i + 1]``. Rows are
    sorted by text, start and period.
    """
    n_words = np.diff(first)
    found = [np.zeros((0, 4), np.int64)]
    low, high = 0, SHORT_PERIOD
    while True:
        # Only texts that can hold a run of this scale, each followed by a value of its own.
        texts = np.flatnonzero(n_words >= max(least_words, least_periods * (low + 1)))
        if not len(texts):
            break
        size = n_words[texts] + 1
        start = np.cumsum(size) - size
        n = int(size.sum())
        owner = np.repeat(np.arange(len(texts)), size)
        row = np.minimum(np.arange(n) - start[owner] + first[texts][owner], len(text) - 1)
        row = text[row]
        row[start + size - 1] = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))

        def add(begin, period, length, texts=texts, start=start, owner=owner) -> None:
            long = (length >= least_words) & (length >= least_periods * period)
            begin, period, length = begin[long], period[long], length[long]
            found.append(np.stack([texts[owner[begin]], begin - start[owner[begin]], period, length], 1))

        if not low:
            for period in range(1, high + 1):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], row[period:] == row[:-period], [False]])))
                begin, length = edges[::2], edges[1::2] - edges[::2] + period
                add(begin, np.full(len(begin), period), length)
        else:
            hasher = StretchHasher(row)
            hashes = hasher.all(high)
            # A window fits twice, one period apart, into the shortest run of the scale.
            at = _minimizers(hashes, (least_periods - 1) * (low + 1) - high + 1)
            at = at[np.lexsort((at, hashes[at]))]
            period = np.diff(at)
            pair = np.flatnonzero((hashes[at[1:]] == hashes[at[:-1]]) & (period > low) & (period <= high))
            at, period = at[pair], period[pair]
            before = _extent(hasher, n, at, at + period, forward=False)
            length = before + _extent(hasher, n, at, at + period, forward=True) + period
            add(at - before, period, length)
        low, high = high, int(high * SCALE_FACTOR)
    runs = np.concatenate(found)
    # A stretch that is found with several periods has the smallest; the others are its multiples.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 3], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, [0, 1, 3]] != runs[:-1, [0, 1, 3]]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def collapse_runs(
    docs: DataFrame, text_column: str = "text", least_words: int = 24, least_periods: int = 3
) -> DataFrame:
    """Find the runs of every text and leave out their repetitions.

    A run has at least ``least_words`` words and ``least_periods`` (3 or more)
    times its period. Words are separated by ASCII white space and compared
    exactly. Returns ``row`` (the input row as a struct, so that its column
    names can't clash), ``runs`` (start, period and length in words, sorted)
    and ``collapsed``: the words outside of runs and in the first period of
    one, joined by single spaces. A word that another run repeats is left out.
    A NULL or empty text has no runs and an empty collapsed text. Texts are
    read whole, however long.
    """
    if least_periods < 3:
        raise ValueError("a run must hold at least three periods")
    at = docs.columns.index(text_column)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, pc.struct_field(batch.column(0), [at])):
                data, starts, ends = utf8(pc.struct_field(part.column(0), [at]))
                begin, end, first = words(data, starts, ends, IN_WORD)
                runs = find_runs(SegmentHasher(data)(begin, end), first, least_words, least_periods)
                repeated = np.zeros(len(begin) + 1, np.int64)
                start = first[runs[:, 0]] + runs[:, 1]
                np.add.at(repeated, start + runs[:, 2], 1)
                np.add.at(repeated, start + runs[:, 3], -1)
                kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
                text, word_at = joined_words(data, begin[kept], end[kept])
                edges = np.append(word_at, len(text))[np.searchsorted(kept, first)]
                yield pa.record_batch(
                    [part.column(0), _as_lists(runs, len(starts)), _as_texts(text, edges)], ["row", "runs", "collapsed"]
                )

    return rows.mapInArrow(collapse, T.StructType([*rows.schema.fields]).add("runs", RUNS).add("collapsed", "string"))


def _as_lists(runs: np.ndarray, n: int) -> pa.Array:
    offsets = np.searchsorted(runs[:, 0], np.arange(n + 1)).astype(np.int32)
    fields = [pa.array(np.ascontiguousarray(runs[:, k])) for k in (1, 2, 3)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "period", "length"]))


def _as_texts(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Texts that stand one after the other in ``data``, each without its last space."""
    texts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))
    return pc.utf8_slice_codeunits(texts, 0, -1).cast(pa.string())


def runs_as_text(runs: Column) -> Column:
    """One line for each run: start, length and period."""
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""
    )


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often; equal ones by their start, then by their period."""
    best = F.array_max(
        F.transform(
            runs,
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("exponent"),
                (-r["start"]).alias("before"),
                (-r["period"]).alias("shorter"),
                r.alias("run"),
            ),
        )
    )
    return best["run"]
