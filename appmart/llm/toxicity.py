"""Toxicity scores from the nearest labelled examples.

Terms are words and beginnings of words, so that compounds and inflections of
an insult count too. From the labelled documents, or a sample with both labels
in their natural proportion if there are very many, the fit keeps the terms
that are typical of toxic ones, and their TF-IDF vectors over these terms. A
text is scored by the votes of its nearest examples by cosine, weighted by
similarity; the nearest ids are returned as evidence.

The examples lie in an inverted index cut into blocks. For each block the
index knows the largest weight of every term, which bounds the similarity of
all examples in it: blocks are read from the highest bound down until no
other can hold a nearer example. The neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmart.llm.storage import stored
from appmart.llm.text import SegmentHasher, slices, utf8, words

IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

# Lengths in bytes of the beginnings of words that are terms.
BEGINNINGS = (5, 6, 7, 8, 9, 10)

# Labelled documents to learn from (about so many if there are more), and terms kept at most.
MOST_EXAMPLES = 60_000
MOST_TERMS = 8000

_SCORE = T.StructType().add("score", T.DoubleType()).add("evidence", T.ArrayType(T.LongType()))

BLOCK = 128
NEIGHBOURS = 12


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words and each length of their beginnings: the owner and the hash of every occurrence."""
    data, starts, ends = utf8(texts)
    begin, end, first = words(data, starts, ends, IN_WORD)
    owner = np.repeat(np.arange(len(starts)), np.diff(first))
    hasher = SegmentHasher(data, lower=True)
    yield owner, hasher(begin, end)
    for length in BEGINNINGS:
        longer = end - begin > length
        begin, end, owner = begin[longer], end[longer], owner[longer]
        # The length keeps a beginning apart from an equal whole word.
        yield owner, hasher(begin, begin + length) + np.uint64(length)


class Vectors:
    """Turns texts into TF-IDF vectors of length one over given terms."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]
        # A first test by some bits of the hash spares most terms the search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Term numbers and weights of each text."""
        pairs = []
        for owner, term in text_terms(texts):
            hit = np.flatnonzero(self.maybe[(term >> np.uint64(44)).astype(np.int64)])
            where = np.minimum(np.searchsorted(self.terms, term[hit]), max(len(self.terms) - 1, 0))
            known = self.terms[where] == term[hit] if len(hit) else np.zeros(0, bool)
            pairs.append(owner[hit[known]] * len(self.terms) + where[known])
        pair, count = np.unique(np.concatenate(pairs), return_counts=True)
        owner, term = np.divmod(pair, max(len(self.terms), 1))
        weight = (1 + np.log(count)) * self.idf[term]
        norm = np.sqrt(np.bincount(owner, weight**2, len(texts)))
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        return list(zip(np.split(term, cuts), np.split(weight / norm[owner], cuts), strict=True))


class NearestExamples:
    """Block-max inverted index over the vectors of the examples."""

    def __init__(self, vectors: Vectors, examples: list[tuple[int, int, float, np.ndarray, np.ndarray]]):
        """``examples``: id, label, number of documents it stands for, terms and weights."""
        self.vectors = vectors
        empty = [e for e in examples if not len(e[3])]
        total = sum(e[2] for e in empty)
        #: Share of toxic documents among those without any term.
        self.without_terms = sum(e[2] for e in empty if e[1]) / total if total else 0.0
        # Examples with the same leading term share a block, which keeps the bounds tight.
        filled = sorted((e for e in examples if len(e[3])), key=lambda e: (int(e[3][np.argmax(e[4])]), e[0]))
        self.ids = np.array([e[0] for e in filled], np.int64)
        self.labels = np.array([e[1] for e in filled], np.float64)
        self.stands_for = np.array([e[2] for e in filled], np.float64)
        n_terms, self.blocks = len(vectors.terms), -(-len(filled) // BLOCK)
        example = np.repeat(np.arange(len(filled)), [len(e[3]) for e in filled])
        term = np.concatenate([e[3] for e in filled]) if filled else np.zeros(0, np.int64)
        weight = np.concatenate([e[4] for e in filled]) if filled else np.zeros(0)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        cell = term[order] * self.blocks + self.example // BLOCK
        self.first = np.searchsorted(cell, np.arange(n_terms * self.blocks + 1)).astype(np.int32)
        self.most = np.zeros(n_terms * self.blocks, np.float32)
        np.maximum.at(self.most, cell, np.nextafter(self.weight.astype(np.float32), np.float32(2)))
        self.most = self.most.reshape(n_terms, self.blocks)
        self._known: dict[bytes, tuple[float, np.ndarray]] = {}

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the ``k`` nearest examples; equal ones in order of position."""
        bound = weight @ self.most[term]
        order = np.argsort(-bound, kind="stable")
        found, similarity = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), 4):
            if bound[order[at]] <= 0 or (len(found) == k and bound[order[at]] < similarity[-1]):
                break
            cell = (term[:, None] * self.blocks + order[at : at + 4]).ravel()
            begin, count = self.first[cell], self.first[cell + 1] - self.first[cell]
            place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            share = self.weight[place] * np.repeat(np.repeat(weight, min(4, len(order) - at)), count)
            example, index = np.unique(self.example[place], return_inverse=True)
            found = np.append(found, example)
            similarity = np.append(similarity, np.bincount(index, share, len(example)))
            best = np.lexsort((found, -np.round(similarity, 9)))[:k]
            found, similarity = found[best], similarity[best]
        return found, similarity

    def score(self, term: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """Share of toxic votes, and the ids of the examples that voted, nearest first."""
        if not len(term) or not self.blocks:
            return self.without_terms, self.ids[:0]
        key = term.tobytes() + weight.tobytes()
        if key not in self._known:
            found, similarity = self.nearest(term, weight, NEIGHBOURS)
            vote = similarity**2 * self.stands_for[found]
            score = float((vote * self.labels[found]).sum() / vote.sum()) if vote.sum() else self.without_terms
            if len(self._known) > 50_000:
                self._known.clear()
            self._known[key] = min(1.0, max(0.0, score)), self.ids[found]
        return self._known[key]


def fit_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most_examples: int = MOST_EXAMPLES,
) -> NearestExamples:
    """Fit the index on the labelled documents (labels 0 and 1), or on about ``most_examples`` of them if there are more.

    Both labels are sampled at one rate: with a larger share of toxic examples,
    rare words that the few clean ones happen to lack would count as toxic.
    The sample is the same on every run: the ids with the smallest hashes.
    Labels that are NULL or belong to no document are ignored.
    """
    sample = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)"
    )
    total = sample.count()
    if total > most_examples:
        sample = sample.where(F.xxhash64("id") < int(2**64 * most_examples / total) - 2**63)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample has few rows of two numbers each.
    chosen = stored(texts.join(F.broadcast(sample), "id"))
    sizes = {r.label: r.n for r in chosen.groupBy("label").agg(F.count("*").alias("n")).collect()}

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                toxic = part.column(2).to_numpy() == 1
                for owner, term in text_terms(part.column(1)):
                    order = np.lexsort((owner, term))
                    owner, term = owner[order], term[order]
                    once = np.ones(len(term), bool)
                    once[1:] = (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])
                    owner, term = owner[once], term[once]
                    distinct, index = np.unique(term, return_inverse=True)
                    with_term = np.bincount(index, minlength=len(distinct))
                    with_toxic = np.bincount(index, toxic[owner], len(distinct)).astype(np.int64)
                    yield pa.record_batch(
                        [pa.array(distinct.view(np.int64)), pa.array(with_toxic), pa.array(with_term - with_toxic)],
                        ["term", "n_toxic", "n_clean"],
                    )

    n_toxic, n_clean = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    ratio = (F.col("n_toxic") / n_toxic) / ((F.col("n_clean") + 0.5) / n_clean)
    terms = (
        chosen.mapInArrow(count_terms, "term long, n_toxic long, n_clean long")
        .groupBy("term")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .where((F.col("n_toxic") >= 3) & (ratio >= 4))
        .orderBy(F.desc(F.col("n_toxic") * F.log(ratio)), "term")
        .limit(MOST_TERMS)
        .collect()
    )
    total = n_toxic + n_clean
    vectors = Vectors(
        np.array([t.term for t in terms], np.int64).view(np.uint64),
        np.array([np.log(1 + total / (t.n_toxic + t.n_clean)) for t in terms], np.float64),
    )

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.column(1)):
                made = vectors(part.column(1))
                yield pa.record_batch(
                    [part.column(0), part.column(2), pa.array([m[0] for m in made], pa.list_(pa.int64())),
                     pa.array([m[1] for m in made], pa.list_(pa.float64()))],
                    ["id", "label", "terms", "weights"],
                )

    rows = chosen.mapInArrow(vectorise, "id long, label int, terms array<long>, weights array<double>").toArrow()
    examples = [
        (i, label, 1.0, np.array(t, np.int64), np.array(w, np.float64))
        for i, label, t, w in zip(*(c.to_pylist() for c in rows.columns), strict=True)
    ]
    return NearestExamples(vectors, examples)


def score_toxicity(docs: DataFrame, examples: NearestExamples, text_column: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher means that a toxic label is likelier.

    Returns ``row`` (the input row as a struct, so that its column names
    can't clash), ``score`` and ``evidence`` (ids of the examples that voted). A
    text without any typical term, also a NULL or empty one, gets the share of
    toxic documents among such examples and has no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)
    at = docs.columns.index(text_column)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in slices(batch, batch.column(0).field(at)):
                made = [index.score(*v) for v in index.vectors(part.column(0).field(at))]
                yield pa.record_batch(
                    [part.column(0), pa.array([m[0] for m in made], pa.float64()),
                     pa.array([m[1] for m in made], pa.list_(pa.int64()))],
                    ["row", "score", "evidence"],
                )

    kind = T.StructType([*rows.schema.fields, *_SCORE.fields])
    return rows.mapInArrow(score, kind)


def remove_toxic(docs: DataFrame, examples: NearestExamples, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Drop the documents that score ``least`` or more; the others return unchanged."""
    return score_toxicity(docs, examples, text_column).where(F.col("score") < least).select("row.*")
