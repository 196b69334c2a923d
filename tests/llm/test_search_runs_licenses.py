"""Ranked search, repeated passages and licences, held against plain Python versions on rows made up for the test."""

import math
import random
import re

import pytest

from appmart.llm import lexical_search, licenses, periodic_runs, queries, storage

ODD_TEXTS = [None, "", " \n", "one", "ONE TWO", "é é é 😀", "a " * 3000, "x" * 5000, "--- !!"]


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranking(rows, items, k=10):
    docs = [(i, _terms(text)) for i, text in rows]
    n_docs, n_terms = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    out = set()
    for item, text in set(items):
        scores = []
        for i, terms in docs:
            m = 25 + 75 * len(terms) * n_docs // n_terms
            score = 0
            for term in _terms(text):
                df = sum(term in set(t) for _, t in docs)
                tf = terms.count(term)
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize(("block", "short", "chars"), [(2048, 1 / 16, 4_000_000), (7, 1 / 4, 300), (1, 0, 4_000_000), (5, 1, 4_000_000)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block, short, chars):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "SHORT_SHARE", short)
    monkeypatch.setattr(storage, "LOCAL_CHARS", chars)
    rng = random.Random(3)
    # Frequent and rare words, and many copies, so that scores are equal.
    def word():
        return f"w{int(rng.paretovariate(0.7)) % 300}"

    rows = [*ODD_TEXTS, *(" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(60))]
    rows = list(enumerate([*rows, *[rows[-1]] * 30]))
    rng.shuffle(rows)
    asked = [(k, " ".join(word() for _ in range(rng.randint(1, 12)))) for k in range(12)]
    asked += [(3, "w1 w1 W2"), (3, "w1 w1 W2"), (90, None), (91, ""), (92, "absent"), (93, rows[0][1]), (None, "w5 é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as score").repartition(3)
    items = spark.createDataFrame(asked, "item_id int, text string").selectExpr("*", "5 as doc_id")
    found = lexical_search.search_documents(docs, items).collect()
    assert {tuple(r) for r in found} == _ranking(rows, asked)
    assert len(found) == len(_ranking(rows, asked))


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a c")], "item_id string, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    found = lexical_search.search_documents(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [("x", 1, 1), ("x", 2, None)]


def _runs(words, least_words=24, least_periods=3):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least_words, least_periods * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _collapsed(words, runs):
    repeated = {k for start, period, length in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in repeated)


@pytest.fixture(scope="module")
def looping_texts():
    """Texts with loops of many periods over few or many different words, also loops within loops."""
    rng = random.Random(5)
    rows = list(ODD_TEXTS)
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            variety = rng.choice([2, 3, 50])
            loop = [f"w{rng.randrange(variety)}" for _ in range(rng.choice([1, 2, 5, 8, 9, 12, 13, 20, 40, 90]))]
            words += (loop * rng.randint(1, 7))[: rng.randint(1, 400)]
            words += [f"w{rng.randrange(variety)}" for _ in range(rng.randint(0, 20))]
        rows.append("\n ".join(words))
    # Words in the order of the Fibonacci string nearly repeat at many distances.
    a, b = ["a"], ["a", "b"]
    while len(b) < 600:
        a, b = b, b + a
    return [*rows, " ".join(b), " ".join(b[:55] * 5 + b[:20])]


@pytest.mark.parametrize(("least_words", "least_periods"), [(24, 3), (5, 4)])
def test_runs_equal_a_search_of_all_periods(spark, looping_texts, least_words, least_periods):
    docs = spark.createDataFrame(list(enumerate(looping_texts)), "doc_id long, text string").selectExpr("*", "1 as runs")
    found = periodic_runs.collapse_runs(docs, least_words=least_words, least_periods=least_periods)
    rows = found.select("row.doc_id", "runs", "collapsed", periodic_runs.runs_as_text("runs").alias("lines"),
                        periodic_runs.strongest_run("runs").alias("best")).collect()
    assert len(rows) == len(looping_texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", looping_texts[row.doc_id] or "")
        runs = _runs(words, least_words, least_periods)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == _collapsed(words, runs)
        assert row.lines == "".join(f"{s},{n},{p}\n" for s, p, n in runs)
        assert (tuple(row.best) if row.best else None) == min(runs, key=lambda r: (-r[2] / r[1], r), default=None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("line", "text", "names", "level"), [
    ("MIT", "MIT", ["mit"], 0.0),
    ("GPL-3.0-or-later OR MIT", "GPL-3.0-or-later OR MIT", ["mit"], 0.0),
    ("MIT AND (LGPL-2.1+ or CC-BY-NC-4.0) */", "MIT AND (LGPL-2.1+ or CC-BY-NC-4.0)", ["lgpl-2.1", "mit"], 0.25),
    ("GPL-2.0-only WITH Classpath-exception-2.0", "GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2"], 0.25),
    ("MIT OR GPL-2.0 AND GPL-3.0", "MIT OR GPL-2.0 AND GPL-3.0", ["mit"], 0.0),
    ("(MIT OR GPL-2.0) AND GPL-3.0", "(MIT OR GPL-2.0) AND GPL-3.0", ["gpl-3", "mit"], 0.5),
    ("MIT in most files", "MIT", ["mit"], 0.0),
    ("Own-1.0", "Own-1.0", ["own-1"], 0.75),
    ("MIT OR", "MIT OR", None, None),
    ("(MIT", "(MIT", None, None),
    ("(" * 5000, "(" * 5000, None, None),
    ("", "", None, None),
])
def test_license_expressions(line, text, names, level):
    assert licenses.evaluate(line) == (text, names, level)


def test_notices_stand_in_whole_words_of_one_text(spark):
    phrases = {**licenses.NOTICES, "naïve word": "own"}
    texts = [
        *ODD_TEXTS,
        "Released under the\nMIT-License. thunder the MIT license; cc by, NC 4.0",
        "GNU General Public License, version 3. Apache License, Version 2.0",
        "ends under the mit",
        "license starts naïve word",
        "// SPDX-License-Identifier: Apache-2.0 OR GPL-3.0\nSPDX license identifier of a sentence",
        '"license-expression": "CC-BY-SA-4.0"',
        "mit",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_words", "2 as labels")
    rows = licenses.summarise_licenses(licenses.scan_licenses(docs.coalesce(1), phrases=phrases)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.row.doc_id] or ""))
        places = sorted(
            (k, phrase) for phrase in phrases for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split(" ")
        )
        assert row.n_words == len(words)
        assert [(n.word, n.phrase) for n in row.notices] == places
    found = {r.row.doc_id - len(ODD_TEXTS): (r.labels, r.score) for r in rows}
    assert [found[k] for k in range(7)] == [
        (["cc-by-nc", "mit"], 0.75),
        (["apache-2", "gpl-3"], 0.5),
        ([], 0.0),
        (["own"], 0.75),
        (["apache-2"], 0.0),
        (["cc-by-sa"], 0.5),
        ([], 0.0),
    ]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_license_labels_and_search_of_a_data_folder(spark, tmp_path):
    texts = [(5, "Free, under the MIT License and under the MIT license. CC BY-NC"), (6, None), (7, "All rights reserved")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "free rights")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: tuple(r)[1:8] for r in queries.license_labels(spark, str(tmp_path)).collect()}
    assert rows == {
        5: (13, 3, 1, 10, "cc-by-nc,mit", "cc-by-nc,mit", 0.75),
        6: (0, 0, None, None, "", "", 0.0),
        7: (3, 0, None, None, "", "proprietary", 1.0),
    }
    assert [(r.item_id, r.rank, r.doc_id) for r in queries.benchmark_search(spark, str(tmp_path)).collect()] == [(1, 1, 7), (1, 2, 5)]
