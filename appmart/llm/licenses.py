"""Licences that texts name: in notices, and in identifier tags with expressions.

One Aho-Corasick automaton finds all phrases at once, in the words of the text
joined by single spaces, so that line breaks and punctuation don't matter.
Behind a tag such as ``SPDX-License-Identifier:`` stands an expression. It is
read by a shunting-yard parser, in which ``with`` binds closest and ``or``
least.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from appmart.llm.text import LOWER, joined_words, slices, utf8, words

# Words consist of ASCII letters and digits and of all non-ASCII characters.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

# Notices that name a licence plainly, and further ones, with the licences they stand for.
PLAIN_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    **PLAIN_NOTICES,
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAGS = ("spdx license identifier", "license expression")

# How far the licences of a family restrict reuse, from 0 (hardly) to 1 (no reuse).
RESTRICTION = {
    "0bsd": 0.0, "apache": 0.0, "bsd": 0.0, "cc-by": 0.0, "cc0": 0.0, "isc": 0.0, "mit": 0.0,
    "public-domain": 0.0, "unlicense": 0.0, "zlib": 0.0,
    "epl": 0.25, "lgpl": 0.25, "mpl": 0.25,
    "agpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.5,
    "cc-by-nc": 0.75, "cc-by-nd": 0.75,
    "proprietary": 1.0,
}
UNKNOWN_RESTRICTION = 0.75
# What an exception takes off, such as the one that lets other code link to a library.
EXCEPTION_RELIEF = 0.25

_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_COLON = re.compile(r"""["']?[ \t]*:[ \t"']*""")
_VERSION = re.compile(r"(?:\.0|\+|-only|-or-later)+$")
_BINDS = {"or": 1, "and": 2, "with": 3}

SCAN = (
    "n_words long, notices array<struct<phrase:string,license:string,word:long>>, "
    "expressions array<struct<text:string,word:long,licenses:array<string>,restriction:double>>"
)
_NOTICES = pa.list_(pa.struct([("phrase", pa.string()), ("license", pa.string()), ("word", pa.int64())]))
_EXPRESSIONS = pa.list_(pa.struct([
    ("text", pa.string()), ("word", pa.int64()), ("licenses", pa.list_(pa.string())), ("restriction", pa.float64()),
]))


def restriction(license: str) -> float:
    """How far a licence restricts reuse, by the longest family name that it starts with."""
    families = [f for f in RESTRICTION if license == f or license.startswith(f + "-")]
    return RESTRICTION[max(families, key=len)] if families else UNKNOWN_RESTRICTION


def license_name(identifier: str) -> str:
    """One name for all spellings of a licence: ``GPL-3.0-or-later`` is ``gpl-3``, ``CC-BY-NC-4.0`` is ``cc-by-nc``."""
    name = _VERSION.sub("", identifier.lower())
    return re.sub(r"-[0-9.]+$", "", name) if name.startswith("cc-") else name


def evaluate(expression: str) -> tuple[str, list[str] | None, float | None]:
    """The part of a line that is a licence expression, the licences to comply with, and how far they restrict.

    ``and`` asks for both sides, ``or`` for the less restrictive one (the
    first if equal), and ``with`` makes a licence less restrictive. What
    follows the expression is ignored. Without a complete expression the
    licences and the restriction are None.
    """
    values: list[tuple[float, list[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, also), (left, names) = waiting.pop(), values.pop(), values.pop()
        if operator == "and":
            values.append((max(left, right), names + also))
        elif operator == "or":
            values.append((right, also) if right < left else (left, names))
        else:
            values.append((max(0.0, left - EXCEPTION_RELIEF), names))

    at, wants_value, depth = 0, True, 0
    while token := _TOKEN.match(expression, at):
        word = token[1].lower()
        if wants_value:
            if word in _BINDS or word == ")":
                break
            if word == "(":
                waiting.append(word)
                depth += 1
            else:
                name = license_name(token[1])
                values.append((restriction(name), [name]))
                wants_value = False
        elif word == ")" and depth:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply()
            waiting.append(word)
            wants_value = True
        else:
            break
        at = token.end()
    text = expression[:at].strip()
    if wants_value or depth:
        return text, None, None
    while waiting:
        apply()
    return text, sorted(set(values[0][1])), values[0][0]


def _automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*phrases, *TAGS]:
        # Texts are searched byte by byte.
        automaton.add_word((phrase + " ").encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def find_phrases(texts: pa.Array, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, dict[int, list[tuple[int, str, str]]]]:
    """Number of words of every text, and the phrases in it: first word, phrase, and the line behind it."""
    data, starts, ends = utf8(texts)
    begin, end, first = words(data, starts, ends, IN_WORD)
    joined, word_at = joined_words(LOWER[data], begin, end)
    found: dict[int, list[tuple[int, str, str]]] = {}
    for last, phrase in automaton.iter(joined.tobytes().decode("latin-1")):
        at = last - len(phrase.encode())
        word = int(np.searchsorted(word_at, at, side="right")) - 1
        after = word + phrase.count(" ") + 1
        text = int(np.searchsorted(first, word, side="right")) - 1
        # The first word must be whole, and the last one in the same text.
        if word_at[word] != at or after > first[text + 1]:
            continue
        line = ""
        if phrase in TAGS:
            behind = data[end[after - 1] : ends[text]].tobytes().split(b"\n", 1)[0].decode()
            # A tag is followed by a colon; otherwise these are words of a sentence.
            colon = _COLON.match(behind)
            if not colon:
                continue
            line = behind[colon.end() :]
        found.setdefault(text, []).append((word - int(first[text]), phrase, line))
    return np.diff(first), found


def scan_licenses(docs: DataFrame, text_column: str = "text", phrases: dict[str, str] = NOTICES) -> DataFrame:
    """Find the licences that every text names.

    ``phrases`` are lower-case words separated by single spaces, with the
    licence each stands for. Returns ``row`` (the input row as a struct, so
    that its column names can't clash), ``n_words``, ``notices`` (phrase,
    licence and first word of every place) and ``expressions`` (the text
    behind each identifier tag, the tag's first word, the licences to comply
    with and their restriction from 0 to 1; both NULL if the text is no
    complete expression). Case is ignored for A-Z. NULL and empty texts have
    no words and name nothing.
    """
    at = docs.columns.index(text_column)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases)
        for batch in batches:
            for part in slices(batch, pc.struct_field(batch.column(0), [at])):
                n_words, found = find_phrases(pc.struct_field(part.column(0), [at]), automaton)
                notices, expressions = ([[] for _ in n_words] for _ in range(2))
                for text, places in found.items():
                    for word, phrase, line in sorted(places):
                        if phrase in phrases:
                            notices[text].append({"phrase": phrase, "license": phrases[phrase], "word": word})
                        else:
                            expression, licenses, level = evaluate(line)
                            expressions[text].append(
                                {"text": expression, "word": word, "licenses": licenses, "restriction": level}
                            )
                yield pa.record_batch(
                    [part.column(0), pa.array(n_words), pa.array(notices, _NOTICES), pa.array(expressions, _EXPRESSIONS)],
                    ["row", "n_words", "notices", "expressions"],
                )

    return rows.mapInArrow(scan, T.StructType([*rows.schema.fields, *T.StructType.fromDDL(SCAN).fields]))


def summarise_licenses(scanned: DataFrame) -> DataFrame:
    """Add ``labels`` and ``score`` to the rows of ``scan_licenses``.

    ``labels`` are the sorted distinct licences. ``score`` is the largest
    restriction among them, or 0 if none is named. Where a longer phrase
    starts at the same word, as ``gnu general public license version 3``
    does, the shorter one doesn't count.
    """
    notices = F.filter(
        "notices",
        lambda n: ~F.exists("notices", lambda o: (o["word"] == n["word"]) & (F.length(o["phrase"]) > F.length(n["phrase"]))),
    )
    levels = F.create_map(*[F.lit(x) for name in sorted({*NOTICES.values()}) for x in (name, restriction(name))])
    named = F.transform(notices, lambda n: n["license"])
    return scanned.withColumns({
        "labels": F.array_sort(F.array_distinct(F.concat(
            named, F.flatten(F.transform("expressions", lambda e: F.coalesce(e["licenses"], F.array().cast("array<string>"))))
        ))),
        "score": F.coalesce(
            F.array_max(F.concat(
                F.transform(named, lambda n: F.coalesce(levels[n], F.lit(UNKNOWN_RESTRICTION))),
                F.transform("expressions", lambda e: e["restriction"]),
            )),
            F.lit(0.0),
        ),
    })
