"""Language of texts and of the spans inside mixed-language texts.

Every word gets a score for each language from the frequency of its letter
groups. The script of a word first narrows the languages it may belong to. The
Viterbi algorithm then finds the sequence of languages with the best total,
where each change of language costs a penalty: a name or a quoted word doesn't
break a span, a sentence in another language does. A text's language is the
one whose spans hold most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.llm.text import slices, utf8, words

IN_WORD = np.zeros(256, bool)
IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

# Ranges of the first byte of a UTF-8 character, each with the scripts it begins: ASCII and Latin, Greek, Cyrillic,
# Armenian and Hebrew, Arabic, Indic to Georgian, further Latin, Kana and CJK, Hangul, presentation forms, other planes.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xDC, 0xE1, 0xE3, 0xEA, 0xEE, 0xF0)
_SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right").astype(np.int8) - 1
_SCRIPT[0x80:0xC0] = 0  # bytes inside a character

# Documents of each language that the model is fitted on, at most.
EXAMPLES_PER_LANGUAGE = 2000
GROUPS = 1 << 16
# What a change of language costs, in units of log probability.
SWITCH = 12.0
# Texts that go through the Viterbi algorithm side by side.
SLICE_BYTES = 8 << 20

_SPANS = "array<struct<start:int,end:int,lang:string>>"


def _letters(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, text starts, and word starts, ends and first word of each text; signs of the Latin-1 and punctuation blocks split words."""
    data, starts, ends = utf8(texts)
    data = data.copy()
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        at = np.flatnonzero(data == lead)
        for k in range(size):
            data[at + k] = 32
    return data, starts, *words(data, starts, ends, IN_WORD)


def _groups(data: np.ndarray) -> np.ndarray:
    """Number of the group of three bytes that ends at each byte; every sign outside words counts as a space."""
    folded = np.where(IN_WORD[data], data, 32).astype(np.uint32)
    folded[(folded >= 65) & (folded <= 90)] += 32
    code = folded.copy()
    code[1:] += folded[:-1] << np.uint32(8)
    code[2:] += folded[:-2] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _script(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Script of each word: the highest range that a character of it begins in."""
    return np.maximum.reduceat(_SCRIPT[data], begin) if len(begin) else np.zeros(0, np.int8)


class LanguageModel:
    """Scores of letter groups for each language, and the languages of each script."""

    def __init__(self, languages: list[str], groups: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = groups + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self.scores -= self.scores.max(axis=1, keepdims=True)
        #: By script and language: 0 where the language is written in it, else a large penalty.
        usual = scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)
        self.outside = np.where(usual | ~usual.any(axis=0), 0, -1000).T.astype(np.float32)

    def word_scores(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        group, script = _groups(data), _script(data, begin)
        out = np.empty((len(begin), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            # A word's groups include the one that ends just after it.
            sums = np.zeros(len(data) + 2)
            np.cumsum(self.scores[group, k], out=sums[1:-1])
            sums[-1] = sums[-2]
            out[:, k] = sums[end + 1] - sums[begin] + self.outside[script, k]
        return out


def best_path(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of every word on the best path of each text, all texts side by side."""
    path = np.zeros(len(scores), np.int16)
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")  # texts longer than each step
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(length), scores.shape[1]), np.float64)
    for t in range(longest):
        n = active[t]
        at = begin[:n] + t
        now = total[:n]
        if t:
            leader = now.argmax(axis=1)
            changed = now[np.arange(n), leader][:, None] - switch
            came_from[at] = np.where(changed > now, leader[:, None], own)
            np.maximum(now, changed, out=now)
        now += scores[at]
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def fit_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Fit the model on all documents with a language, or on about ``per_language`` of those with a frequent one.

    The sample is the same on every run: the ids with the smallest hashes.
    Rows whose text or language is NULL are ignored.
    """
    known = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where("text is not null and lang is not null and id is not null")
    totals = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()
    languages = [r.lang for r in totals]
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = np.zeros((len(number), GROUPS + 256), np.int64)
        for batch in batches:
            for part in slices(batch, batch.column(0)):
                data, starts, begin, _, first = _letters(part.column(0))
                if not len(begin):
                    continue
                lang = np.array([number[x] for x in part.column(1).to_pylist()])
                of_byte = lang[np.searchsorted(starts, np.arange(len(data)), side="right") - 1]
                groups += np.bincount(
                    of_byte * (GROUPS + 256) + _groups(data), minlength=groups.size
                ).reshape(groups.shape)
                of_word = np.repeat(lang, np.diff(first))
                groups += np.bincount(
                    of_word * (GROUPS + 256) + GROUPS + _script(data, begin), minlength=groups.size
                ).reshape(groups.shape)
        lang, column = np.nonzero(groups)
        yield pa.record_batch([pa.array(lang), pa.array(column), pa.array(groups[lang, column])], ["lang", "col", "n"])

    # One row for each language.
    shares = docs.sparkSession.createDataFrame([(r.lang, per_language / r.n) for r in totals], "lang string, share double")
    chosen = known.join(F.broadcast(shares), "lang").where(F.xxhash64("id") / 2.0**64 + 0.5 < F.col("share")).select("text", "lang")
    counted = (
        chosen.mapInArrow(count, "lang long, col long, n long").groupBy("lang", "col").agg(F.sum("n").alias("n")).toArrow()
    )
    table = np.zeros((max(len(languages), 1), GROUPS + 256))
    table[counted["lang"].to_numpy(), counted["col"].to_numpy()] = counted["n"].to_numpy()
    return LanguageModel(languages or ["und"], table[:, :GROUPS], table[:, GROUPS:])


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Predict the language of every text and of its spans.

    Returns one row per input row: ``id_column``, ``lang_pred``, ``score``
    (the share of letters in spans of that language) and ``spans`` with start
    and end in characters. A text without any letter, also a NULL or empty
    one, is ``und`` with score 0 and has no spans. Of languages with equal
    shares the first in alphabetical order wins. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array(known.languages, pa.string())
        for batch in batches:
            for part in slices(batch, batch.column(1), SLICE_BYTES):
                texts = part.column(1)
                data, starts, begin, end, first = _letters(texts)
                path = best_path(known.word_scores(data, begin, end), first)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                size = (end - begin).astype(np.float64)
                n = len(known.languages)
                share = np.bincount(owner * n + path, size, len(texts) * n).reshape(-1, n)
                best, total = share.argmax(axis=1), share.sum(axis=1)
                # Only a text without ASCII letters may have no letter at all.
                ascii_letter = np.append(0, np.cumsum(IN_WORD[data] & (data < 128)))
                has_letter = ascii_letter[np.append(starts[1:], len(data))] > ascii_letter[starts]
                for k in np.flatnonzero(~has_letter):
                    has_letter[k] = any(map(str.isalpha, texts[k].as_py() or ""))
                lang = np.where(has_letter, np.array(known.languages, object)[best], "und")
                score = np.where(has_letter & (total > 0), share.max(axis=1) / np.maximum(total, 1), 0)

                new = np.append(True, (owner[1:] != owner[:-1]) | (path[1:] != path[:-1]))[: len(path)]
                head = np.flatnonzero(new & has_letter[owner])
                tail = np.append(np.flatnonzero(new)[1:], len(path))[has_letter[owner[np.flatnonzero(new)]]] - 1
                character = np.append(0, np.cumsum((utf8(texts)[0] & 0xC0) != 0x80))
                offset = character[starts[owner[head]]]
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(character[begin[head]] - offset, pa.int32()),
                        pa.array(character[end[tail]] - offset, pa.int32()),
                        names.take(pa.array(path[head])),
                    ],
                    ["start", "end", "lang"],
                )
                cuts = pa.array(np.searchsorted(owner[head], np.arange(len(texts) + 1)), pa.int32())
                yield pa.record_batch(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(score), pa.ListArray.from_arrays(cuts, spans)],
                    [id_column, "lang_pred", "score", "spans"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(
        identify, f"`{id_column}` {kind}, lang_pred string, score double, spans {_SPANS}"
    )
