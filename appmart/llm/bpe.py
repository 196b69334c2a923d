"""Byte-pair encoding and decoding with a given vocabulary.

Each task splits its texts into words and encodes every distinct word once.
All new words are merged together: an index maps each pair of neighbouring
symbols to all places where it occurs, the merge with the lowest active rank
is applied at all its places, and the lists of the pairs next to them are
brought up to date. That gives the same tokens as merging word by word,
because merges in different words don't affect each other.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.text import slices

# Distinct strings whose tokens a task remembers before it starts anew.
MEMORY_CHUNKS = 60_000

# Texts that are encoded together; the more there are, the fewer times each merge is applied.
SLICE_BYTES = 2 << 20


@functools.cache
def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class _Numbers(dict):
    """Gives every new string the next number."""

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        return number


class WordBpe:
    """Encoder and decoder for a BPE vocabulary whose words end in a suffix.

    ``definition`` is the JSON text of a tokenizer with an NFC and
    lower-case normaliser, a regular expression that picks the words, a
    byte-level alphabet and no decoder.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary: dict[str, int] = model["vocab"]
        suffix: str = model["end_of_word_suffix"] or ""
        self._added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._token = {i: t for t, i in [*vocabulary.items(), *self._added.items()]}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: By rank: the two symbols that are merged and the new one.
        self._merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        first_use: dict[int, int] = {}
        for rank, (a, b, _) in enumerate(self._merges):
            first_use.setdefault(a, rank)
            first_use.setdefault(b, rank)
        if any(first_use.get(new, rank) < rank for rank, (_, _, new) in enumerate(self._merges)):
            raise ValueError("the vocabulary uses a symbol before the merge that makes it")
        codes = np.array([(a << 32) | b for a, b, _ in self._merges], np.int64)
        self._pair_rank = np.argsort(codes)
        self._pairs = codes[self._pair_rank]
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # The library's \s is Unicode white space only.
        self._word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._chunk = regex.compile(r"\P{White_Space}+")
        self._control = re.compile("[\x1c-\x1f]")
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")")
        self._first = np.array([vocabulary[c] for c in _byte_symbols()], np.int64)
        self._last = np.array([vocabulary[c + suffix] for c in _byte_symbols()], np.int64)
        self._forget()

    def _forget(self) -> None:
        """Start a new memory of encoded chunks; added tokens are always in it."""
        self._numbers = _Numbers()
        self._ids: list[bytes] = []
        for token, number in self._added.items():
            self._numbers[token] = len(self._ids)
            self._ids.append(number.to_bytes(4, "little"))

    def chunks(self, text: str) -> list[str]:
        """The parts of a text between white space; special tokens written in it stay whole."""
        found: list[str] = []
        for k, piece in enumerate(self._special.split(text) if "<|" in text else [text]):
            if k % 2:
                found.append(piece)
            elif piece:
                # A capital sigma is lower-cased without regard to its place in the word.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                # Python also splits at four control characters that Unicode doesn't count as white space.
                found += self._chunk.findall(plain) if self._control.search(plain) else plain.split()
        return found

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols, -1 where there is none."""
        pair = (left << 32) | right
        where = np.searchsorted(self._pairs, pair)
        where[where == len(self._pairs)] = 0
        return np.where(self._pairs[where] == pair, self._pair_rank[where], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, all words merged at once through an index of pairs."""
        if not words:
            return []
        encoded = [w.encode("utf-8") for w in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        n = len(data)
        # The place n stands for "no neighbour"; its symbol is in no pair.
        symbols = np.append(self._first[data], -1)
        symbols[ends - 1] = self._last[data[ends - 1]]
        after = np.arange(1, n + 2)
        after[ends - 1] = n
        before = np.arange(-1, n)
        before[np.append(0, ends)] = n
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(ranks: np.ndarray, at: np.ndarray) -> None:
            """Enter places into the lists of the pairs that now begin there."""
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0) :]
            if not len(order):
                return
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, begin, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)], strict=True):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[begin:end])

        note(self._rank(symbols[:n], symbols[after[:n]]), np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right, merged = self._merges[rank]
            # A place is stale once one of its symbols went into another merge.
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of equal symbols every other place begins a pair.
                joined = np.append(False, after[at[:-1]] == at[1:])
                index = np.arange(len(at))
                at = at[(index - np.maximum.accumulate(np.where(joined, 0, index))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = merged, -1
            after[at] = following
            before[following] = at
            previous = before[at]
            note(
                np.concatenate([self._rank(symbols[previous], symbols[at]), self._rank(symbols[at], symbols[following])]),
                np.concatenate([previous, at]),
            )
        left_over = symbols[:n] >= 0
        ids = symbols[:n][left_over].astype("<u4").tobytes()
        cuts = (4 * np.cumsum(left_over)[ends - 1]).tolist()
        return [ids[begin:end] for begin, end in zip([0, *cuts[:-1]], cuts, strict=True)]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; NULL is an empty text."""
        if len(self._numbers) > MEMORY_CHUNKS:
            self._forget()
        numbers = self._numbers
        # Numbers take less memory than the strings of a whole batch.
        split = [array("I", map(numbers.__getitem__, self.chunks(t))) if t else () for t in texts]
        new = [self._word.findall(chunk) for chunk in list(numbers)[len(self._ids) :]]
        distinct = list(dict.fromkeys(word for words in new for word in words))
        tokens = dict(zip(distinct, self.merge(distinct), strict=True))
        self._ids += [b"".join([tokens[word] for word in words]) for words in new]
        ids = self._ids.__getitem__
        return [b"".join(map(ids, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The text of token ids: their symbols joined by spaces, as the vocabulary has no decoder."""
        return " ".join(map(self._token.__getitem__, memoryview(ids).cast("I")))


def encode_texts(
    docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: ``id_column``, ``n_tokens``, ``ids`` (the
    token ids as little-endian unsigned 32-bit integers) and ``decoded``. A
    NULL text counts as empty and has no tokens. Other columns are not read.
    ``vocabulary_path`` names a file on the machine that plans the job; its
    few megabytes are broadcast.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordBpe(shared.value)
        for batch in batches:
            for part in slices(batch, batch.column(1), SLICE_BYTES):
                ids = coder.encode(part.column(1).to_pylist())
                yield pa.record_batch(
                    [
                        part.column(0),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([coder.decode(i) for i in ids], pa.string()),
                    ],
                    [id_column, "n_tokens", "ids", "decoded"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        encode, f"`{id_column}` {kind}, n_tokens long, ids binary, decoded string"
    )
