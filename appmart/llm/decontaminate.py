"""Benchmark passages in training documents, found with suffix arrays.

The training texts are the shards: every Arrow slice of documents gets a
suffix array over its words, and every suffix of every benchmark text is
looked up in it by binary search. The suffixes of a shard that start like the
searched one stand together in the array, which gives all places where a
window of benchmark words occurs. Windows that follow one another in both
texts are joined, so the result names each longest verbatim match and where
it lies in the document and in the benchmark text.

Only training suffixes that start with words of a benchmark text can match,
so the array holds these alone, sorted by as many words as a window has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.storage import stored
from appmart.llm.text import SegmentHasher, shingle_hashes, slices, utf8, words

# Words consist of ASCII letters and digits and of all non-ASCII characters.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

# Benchmark characters that one search holds; a larger benchmark is searched in several passes.
BLOCK_CHARS = 4_000_000

_MATCH = "array<struct<item_id:string,doc_word:int,item_word:int,n_words:int>>"


class Windows:
    """All suffixes of the benchmark texts, cut to the window they are compared by."""

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        data, starts, ends = utf8(pa.array(texts, pa.large_string()))
        begin, end, first = words(data, starts, ends, IN_WORD)
        hashes = SegmentHasher(data, lower=True)(begin, end)
        self.item_ids = item_ids
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.window = window
        n = np.diff(first)
        item = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(hashes)) - first[item]
        # A text of fewer words than a window is one window.
        keep = offset <= np.maximum(n[item] - window, 0)
        self.item, self.offset = item[keep], offset[keep]
        self.length = np.minimum(n[self.item], window)
        at = np.flatnonzero(keep)[:, None] + np.arange(window)
        inside = np.arange(window) < self.length[:, None]
        self.words = np.where(inside, numbers[np.minimum(at, max(len(numbers) - 1, 0))] + 1, 0) if len(at) else at
        self.start = min(self.length.min(), 4) if len(at) else 0
        starts_of = np.zeros(0, np.uint64)
        if len(at):
            starts_of = np.unique(shingle_hashes_of(self.words[:, : self.start]))
        self.starts = starts_of


def shingle_hashes_of(rows: np.ndarray) -> np.ndarray:
    """The shingle hash of each row of word numbers."""
    width = rows.shape[1]
    return shingle_hashes(rows.astype(np.uint64).ravel(), width)[::width]


def _packed(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    rows = np.ascontiguousarray(rows.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _is_member(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    where = np.searchsorted(sorted_values, values)
    where[where == len(sorted_values)] = 0
    return sorted_values[where] == values, where


def find_matches(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, dict[int, list[tuple]]]:
    """Number of words of every text, and its longest matches as (item id, word, item word, length)."""
    data, starts, ends = utf8(texts)
    begin, end, first = words(data, starts, ends, IN_WORD)
    n_words = np.diff(first)
    if not len(windows.item) or not len(begin):
        return n_words, {}
    known, number = _is_member(windows.vocabulary, SegmentHasher(data, lower=True)(begin, end))
    # One empty place after each text keeps matches from running into the next one.
    doc = np.repeat(np.arange(len(n_words)), n_words)
    text = np.zeros(len(begin) + len(n_words) + windows.window, np.int64)
    text[np.arange(len(begin)) + doc] = np.where(known, number + 1, 0)
    place = np.flatnonzero(text)
    for k in range(1, windows.start):
        place = place[text[place + k] > 0]
    place = place[_is_member(windows.starts, shingle_hashes_of(text[place[:, None] + np.arange(windows.start)]))[0]]
    if not len(place):
        return n_words, {}

    # The suffix array of this shard, and the range in it of every benchmark suffix.
    suffixes = _packed(text[place[:, None] + np.arange(windows.window)])
    order = np.argsort(suffixes, kind="stable")
    suffixes, place = suffixes[order], place[order]
    low = np.searchsorted(suffixes, _packed(windows.words))
    last = np.where(np.arange(windows.window) < windows.length[:, None], windows.words, 0xFFFFFFFF)
    high = np.searchsorted(suffixes, _packed(last), side="right")
    count = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(count)), count)
    if not len(which):
        return n_words, {}
    at = place[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(which))]
    item, offset, length = windows.item[which], windows.offset[which], windows.length[which]

    # Windows that follow one another in both texts make one longest match.
    order = np.lexsort((at, at - offset, item))
    item, offset, length, at = item[order], offset[order], length[order], at[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (at[1:] - offset[1:] != at[:-1] - offset[:-1]) | (at[1:] != at[:-1] + 1)
    head = np.flatnonzero(new)
    size = np.diff(np.append(head, len(at))) - 1 + length[head]
    at = at[head]
    owner = np.searchsorted(first[:-1] + np.arange(len(n_words)), at, side="right") - 1
    found: dict[int, list[tuple]] = {}
    for d, i, a, b, c in zip(
        owner.tolist(), item[head].tolist(), (at - first[owner] - owner).tolist(), offset[head].tolist(), size.tolist(),
        strict=True,
    ):
        found.setdefault(d, []).append((windows.item_ids[i], a, b, c))
    return n_words, found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[Windows]:
    """The benchmark in parts of bounded size, so that none outgrows the driver or a task."""
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).where(
        "text is not null"
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + chars // BLOCK_CHARS
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect() if n > 1 else items.collect()
        yield Windows([r.id for r in rows], [r.text for r in rows], window)


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
) -> DataFrame:
    """Find the benchmark passages in every document.

    Returns ``row`` (the input row as a struct, so that its column names
    can't clash), ``n_words`` and ``matches``: an array of the longest
    verbatim matches of at least ``window`` words (or of a whole shorter
    benchmark text) with the benchmark text's id, the first word in the
    document and in the benchmark text, and the length in words. Case is
    ignored for A-Z. A NULL or empty text has no words; benchmark texts
    without words or with NULL text match nothing, and a NULL id is given as
    an empty one.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.lit(0).cast("long").alias("n_words"), F.array().cast(_MATCH).alias("matches")
    )
    at = docs.columns.index(text_column)
    for k, windows in enumerate(_blocks(benchmark, item_id_column, item_text_column, window)):
        if k:
            # A stage of its own for each part, so that a task holds one at a time.
            rows = stored(rows)
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, pc.struct_field(batch.column(0), [at])):
                    n_words, found = find_matches(pc.struct_field(part.column(0), [at]), shared.value)
                    matches = part.column(2)
                    if found:
                        names = ("item_id", "doc_word", "item_word", "n_words")
                        more = matches.to_pylist()
                        for d, rows_found in found.items():
                            more[d] += [dict(zip(names, (m[0] or "", *m[1:]), strict=True)) for m in rows_found]
                        matches = pa.array(more, matches.type)
                    yield pa.record_batch([part.column(0), pa.array(n_words), matches], ["row", "n_words", "matches"])

        rows = rows.mapInArrow(search, rows.schema)
    return rows


def contamination(matched: DataFrame, least_percent: int = 5) -> DataFrame:
    """Judge the rows of ``match_benchmark``.

    Adds ``n_hit`` (words inside any match), ``items`` (sorted distinct ids
    of the benchmark texts found) and ``contaminated``: whether matches cover
    at least ``least_percent`` per cent of the words, and one at all.
    """
    spans = F.array_sort(
        F.transform("matches", lambda m: F.struct(m.doc_word.alias("s"), (m.doc_word + m.n_words).alias("e")))
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    n_hit = F.aggregate(
        spans,
        start,
        lambda a, m: F.struct(
            (a.n + F.greatest(F.lit(0), m.e - F.greatest(m.s, a.upto))).alias("n"),
            F.greatest(a.upto, m.e).alias("upto"),
        ),
        lambda a: a.n.cast("long"),
    )
    return matched.withColumns(
        {"n_hit": n_hit, "items": F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))}
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Drop the documents that ``contamination`` marks; the others return unchanged."""
    judged = contamination(match_benchmark(docs, benchmark, text_column, window=window), least_percent)
    return judged.where(~F.col("contaminated")).select("row.*")
