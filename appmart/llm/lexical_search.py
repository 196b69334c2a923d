"""Ranked lexical search of many texts by the terms of given items.

Every task indexes its documents block by block, keeping only the terms that
some item asks for, and searches a block before it reads the next. A search
works in two ways at once:

* the short posting lists of an item are summed term at a time into
  accumulators, which then act as one more list with a bound of its own;
* this list and the long ones are read document at a time. Lists whose bounds
  together can't lift a document into the results name no candidates; they are
  only probed by binary search for documents that other lists leave possible.

The best documents of a task so far give the score that later blocks have to
reach. Each task returns a few documents per item, so little is shuffled.

Scores are integers, so they don't depend on the order of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmart.llm.storage import local_blocks
from appmart.llm.text import Lookup, SegmentHasher, ranges, slices, utf8, words

# Terms consist of ASCII letters and digits and of all non-ASCII characters.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

# Documents that are indexed together, and the share of them that a short list may hold.
BLOCK_DOCUMENTS = 2048
SHORT_SHARE = 1 / 16


class Items:
    """The terms of all items: for each its distinct terms, numbered in ``lookup``, and how often it has them."""

    def __init__(self, ids: list, texts: list[str]):
        data, starts, ends = utf8(pa.array(texts, pa.large_string()))
        begin, end, first = words(data, starts, ends, IN_WORD)
        hashes = SegmentHasher(data, lower=True)(begin, end)
        self.ids = ids
        self.lookup = Lookup(hashes)
        _, number = self.lookup(hashes)
        self.terms = [np.unique(number[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]


class Weights:
    """What the whole collection says about the terms: their weights, and how much long documents count."""

    def __init__(self, n_documents: int, n_terms: int, with_term: np.ndarray):
        self.n_documents, self.n_terms = n_documents, n_terms
        self.weight = np.array(
            [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in with_term.tolist()], np.int64
        )

    def length_factors(self, lengths: np.ndarray) -> np.ndarray:
        """25 for an empty document, 100 for one of average length."""
        # Python's integers, because the products may exceed 64 bits.
        return np.array([25 + 75 * n * self.n_documents // self.n_terms for n in lengths.tolist()], np.int64)


def term_counts(texts: pa.Array, lookup: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length of every text, and for each text and term of ``lookup`` in it: text, term and occurrences."""
    data, starts, ends = utf8(texts)
    begin, end, first = words(data, starts, ends, IN_WORD)
    at, number = lookup(SegmentHasher(data, lower=True)(begin, end))
    owner = np.searchsorted(first, at, side="right") - 1
    pair, count = np.unique(owner * max(len(lookup.values), 1) + number, return_counts=True)
    owner, number = np.divmod(pair, max(len(lookup.values), 1))
    return np.diff(first), owner, number, count


class Block:
    """Posting lists over some documents, sorted by term and then by document."""

    def __init__(self, counts: list[tuple], weights: Weights):
        sizes = [len(c[0]) for c in counts]
        self.n = sum(sizes)
        factor = weights.length_factors(np.concatenate([c[0] for c in counts]))
        doc = np.concatenate([c[1] + shift for c, shift in zip(counts, np.cumsum([0, *sizes[:-1]]), strict=True)])
        term, count = (np.concatenate([c[k] for c in counts]) for k in (2, 3))
        order = np.lexsort((doc, term))
        self.doc, term, count = doc[order], term[order], count[order]
        self.part = 1_000_000_000 * count // (1000 * count + 8 * factor[self.doc])
        self.first = np.searchsorted(term, np.arange(len(weights.weight) + 1))
        self.most = np.zeros(len(weights.weight), np.int64)
        np.maximum.at(self.most, term, self.part)

    def _summed(self, terms: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in the lists of ``terms``, in order, and their summed scores."""
        count = self.first[terms + 1] - self.first[terms]
        place = ranges(self.first[terms], count)
        # Sums stay far below 2**53, so that they are exact.
        sums = np.bincount(self.doc[place], self.part[place] * np.repeat(weight, count), self.n)
        found = np.flatnonzero(sums)
        return found, sums[found].astype(np.int64)

    def search(self, terms: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score ``least`` or more, and their scores; others may be among them."""
        size = self.first[terms + 1] - self.first[terms]
        terms, weight, size = terms[size > 0], weight[size > 0], size[size > 0]
        short = size <= self.n * SHORT_SHARE
        found, score = self._summed(terms[short], weight[short])
        terms, weight = terms[~short], weight[~short]

        # The accumulators (number -1) stand among the long lists by their bound.
        bound = np.append(weight * self.most[terms], score.max(initial=0))
        order = np.argsort(bound, kind="stable")
        below = np.cumsum(bound[order])
        # Lists that together stay below the least score name no candidates.
        n_probed = int(np.searchsorted(below, least))
        probed, leading = order[:n_probed], order[n_probed:]
        if not len(leading):
            return found[:0], score[:0]
        long = leading[leading < len(terms)]
        accumulated = found, score
        if len(long):
            found, score = self._summed(terms[long], weight[long])
            if len(long) < len(leading):
                total = np.zeros(self.n, np.int64)
                total[found] = score
                total[accumulated[0]] += accumulated[1]
                found = np.flatnonzero(total)
                score = total[found]
        for k in range(n_probed - 1, -1, -1):
            keep = score + below[k] >= least
            found, score = found[keep], score[keep]
            if probed[k] == len(terms):
                docs, parts = accumulated
            else:
                term = terms[probed[k]]
                here = slice(self.first[term], self.first[term + 1])
                docs, parts = self.doc[here], self.part[here] * weight[probed[k]]
            if len(docs) and len(found):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                score = score + np.where(docs[at] == found, parts[at], 0)
        return found, score


class Best:
    """The best documents of one item so far: scores, ids, and which ids are NULL."""

    def __init__(self, k: int):
        self.k = k
        self.score, self.id, self.missing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    @property
    def least(self) -> int:
        """The score that a document needs to get in; an equal one may win by its id."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        good = score >= self.least
        if good.any():
            score, ids, missing = (
                np.concatenate(pair)
                for pair in ((self.score, score[good]), (self.id, ids[good]), (self.missing, missing[good]))
            )
            order = np.lexsort((ids, missing, -score))[: self.k]
            self.score, self.id, self.missing = score[order], ids[order], missing[order]


def _collection(docs: DataFrame, lookup: Lookup) -> Weights:
    """Count the documents, their terms, and the documents with each term of ``lookup``."""
    n_known = len(lookup.values)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_known + 2, np.int64)
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                lengths, _, term, _ = term_counts(part.column(1), lookup)
                total[:n_known] += np.bincount(term, minlength=n_known)
                total[n_known:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["number", "n"])

    total = np.zeros(n_known + 2, np.int64)
    for row in docs.mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).collect():
        total[row.number] = row.n
    return Weights(int(total[-2]), int(total[-1]), total[:-2])


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Rank all documents for each item and return the ``k`` best ones.

    Returns the item's id, ``rank`` (from 1), the document's id, which must
    be an integer, and ``score``, a whole number above 0. Equal scores are
    ranked by id, NULL ids last. Rare terms weigh more than common ones, and
    repetitions in a document count less and less, the more so in long
    documents. Case is ignored for A-Z.

    Texts that are NULL or have no terms are never found, and such items find
    nothing. Repeated documents are all ranked. Items that repeat in id and
    text are one item; different texts of one id are ranked by themselves.
    Items are searched in blocks of bounded size, each in two passes over the
    documents, so neither the driver nor a task holds more than one block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = items.select(F.col(item_id_column).alias("id"), F.col(item_text_column).alias("text"))
    id_type = asked.schema["id"].dataType
    found = spark.createDataFrame([], "item long, rank int, id long, score long").select(
        F.lit(None).cast(id_type).alias("item_id"), "rank", F.col("id").alias(id_column), "score"
    )
    for rows in local_blocks(asked.where("text is not null").distinct(), "text"):
        shared_items = Items([r.id for r in rows], [r.text for r in rows])
        weights = _collection(texts, shared_items.lookup)
        if not weights.n_terms:
            break
        shared = spark.sparkContext.broadcast((shared_items, weights))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, weights = shared.value
            best = [Best(k) for _ in asked.terms]
            counts, ids, missing = [], [], []

            def search_block() -> None:
                block = Block(counts, weights)
                names, unnamed = np.concatenate(ids), np.concatenate(missing)
                for (terms, times), top in zip(asked.terms, best, strict=True):
                    at, score = block.search(terms, weights.weight[terms] * times, top.least)
                    top.add(score, names[at], unnamed[at])

            for batch in batches:
                for part in slices(batch, batch.column(1)):
                    counts.append(term_counts(part.column(1), asked.lookup))
                    ids.append(part.column(0).fill_null(0).to_numpy())
                    missing.append(part.column(0).is_null().to_numpy(zero_copy_only=False))
                    if sum(map(len, ids)) >= BLOCK_DOCUMENTS:
                        search_block()
                        counts, ids, missing = [], [], []
            if counts:
                search_block()
            item = np.repeat(np.arange(len(best)), [len(b.score) for b in best])
            if len(item):
                name, unnamed, score = (np.concatenate([getattr(b, x) for b in best]) for x in ("id", "missing", "score"))
                yield pa.record_batch(
                    [pa.array(item), pa.array(name, mask=unnamed), pa.array(score)], ["item", "id", "score"]
                )

        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = texts.mapInArrow(search, "item long, id long, score long").withColumn("rank", F.row_number().over(order))
        names = spark.createDataFrame(list(enumerate(shared_items.ids)), T.StructType().add("item", "long").add("item_id", id_type))
        found = found.unionByName(
            ranked.where(F.col("rank") <= k)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", F.col("id").alias(id_column), "score")
        )
    return found
