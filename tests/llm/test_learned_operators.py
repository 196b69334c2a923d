"""Operators that learn from labelled rows, and those that read structure; rows are made up for the test."""

import json
import random

from appmart.llm import language, main_text, tool_calls, toxicity, url_reputation

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "ber", "ung"]}


def _prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_texts_and_spans(spark):
    rng = random.Random(1)
    rows = [(k, _prose(rng, lang, 60), lang) for k, lang in enumerate(["aa", "bb"] * 20)]
    model = language.fit_languages(spark.createDataFrame([*rows, (99, None, "aa")], "doc_id long, text string, lang string"))
    first, second = _prose(rng, "aa", 50), _prose(rng, "bb", 20)
    new = [(0, first), (1, second), (2, f"{first} {second}"), (3, None), (4, ""), (5, "12 — 😀"), (None, "x" * 9000)]
    docs = spark.createDataFrame(new, "doc_id long, text string").selectExpr("*", "1 as score")
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [found[k].lang_pred for k in range(6)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [(s.start, s.end, s.lang) for s in found[2].spans] == [
        (0, len(first), "aa"),
        (len(first) + 1, len(first) + 1 + len(second), "bb"),
    ]
    assert len(found) == 7


def test_toxic_texts_are_found_with_evidence(spark):
    rng = random.Random(2)
    rows = [(k, _prose(rng, "aa", 80) + (" grumblefoo grumblebar" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "0.1 as score")
    examples = toxicity.fit_examples(docs, docs.where("doc_id < 60").selectExpr("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, examples).select("row.doc_id", "row.toxic", "score", "evidence").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    assert all(e % 4 == 0 and e < 60 for r in scored if r.toxic for e in r.evidence)
    kept = toxicity.remove_toxic(docs, examples)
    assert kept.columns == docs.columns and kept.count() == 60
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "grumblefoo " * 5000)], "doc_id long, text string")
    assert toxicity.score_toxicity(odd, examples).where("score between 0 and 1").count() == 3


def test_rare_words_do_not_make_clean_texts_toxic(spark):
    rng = random.Random(4)
    rows = [
        (k, " ".join(f"{rng.randrange(30_000):05x}" for _ in range(40)) + (" grumblefoo" if k % 5 == 0 else ""), int(k % 5 == 0))
        for k in range(18_000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = docs.where("doc_id >= 16000")
    for most in ({}, {"most_examples": 8000}):
        examples = toxicity.fit_examples(docs, docs.where("doc_id < 16000").select("doc_id", "toxic"), **most)
        scored = toxicity.score_toxicity(new, examples).where("score >= 0.5").select("row.toxic").collect()
        assert sum(not r.toxic for r in scored) < 160  # of 1,600 clean texts
        assert sum(r.toxic for r in scored) > 360  # of 400 toxic texts


def test_nearest_examples_equal_a_full_search():
    import numpy as np

    rng = np.random.default_rng(5)
    vectors = toxicity.Vectors(np.arange(50, dtype=np.uint64), np.ones(50))
    examples = []
    for k in range(700):
        terms = np.sort(rng.choice(50, rng.integers(1, 8), replace=False))
        weights = rng.random(len(terms))
        examples.append((k, k % 2, 1.0, terms, weights / np.linalg.norm(weights)))
    index = toxicity.NearestExamples(vectors, examples)
    dense = np.zeros((700, 50))
    for row, i in enumerate(index.ids):
        dense[row, examples[i][3]] = examples[i][4]
    for _, _, _, terms, weights in examples[:100]:
        _, similarity = index.nearest(terms, weights, 12)
        assert np.allclose(similarity, np.sort(dense[:, terms] @ weights)[::-1][:12])


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><a href=/>Menu</a></nav><div class="cookie notice">We use cookies, many, many, many.</div>
    <div id=main><h1>Head &amp; line</h1><p>First  paragraph, with <b>bold</b>,<br>commas, and words.
    <p>Second paragraph, also long enough, is here.</div><div class="sidebar"><p>Other, stories, here</p></div>
    <div class="comments"><p>Reader, one, says, a, lot, of, things.</p></div><footer>&copy; 2024</footer></body>"""
    assert main_text.main_text(page) == (
        "Head & line\nFirst paragraph, with bold, commas, and words.\nSecond paragraph, also long enough, is here."
    )
    assert [main_text.main_text(p) for p in (None, "", "<", "<p>", "plain text", "<div>" * 3000 + "deep")] == [
        "", "", '<', "", "plain text", "deep",
    ]


def test_class_names_leave_out_no_article():
    text = "<h2 class=section-header>Head</h2><p class=byline>By A</p><p>One, two, three, and more words.</p>"
    for page in (
        f"<div class='content has-sidebar'>{text}</div>",
        f"<div class='no-sidebar'>{text}</div>",
        f"<div class='sidebar'>{text}</div><div class='comments-area'><p>Nice</p></div>",
        f"<div class='widget'><article>{text}</article></div><div class=share><p>{'Share, this. ' * 20}</p></div>",
    ):
        assert main_text.main_text(page) == "Head\nBy A\nOne, two, three, and more words."


def test_main_text_keeps_all_parts_beside_the_best():
    long = "<p>" + "Long, text, here. " * 9 + "</p>"
    want = ("Long, text, here. " * 9).strip()
    links = "<ul><li><a href=/a>Other page</a><li><a href=/b>One more</a></ul>"
    assert main_text.main_text(f"<main><h1>Head</h1><p>Intro</p><article>{long}</article>{links}<article><p>Part two</p></article></main>") == (
        f"Head\nIntro\n{want}\nPart two"
    )
    assert main_text.main_text(
        f"<div><section>{long}</section>{links}<table><tr><td>Cell</table><ul><li>Item</ul><section><p>The end</p></section></div>"
    ) == f"{want}\nCell\nItem\nThe end"


def test_urls_follow_the_longest_rule_then_reputation(spark):
    outcomes = [("bad.example.net", 0)] * 60 + [("good.example.net", 1)] * 60 + [("fine.example.com", 1)] * 60 + [(None, 1)]
    urls = [
        None, "no scheme", "http://A.Example.ORG/en/1x?y", "x://org", "http://b.com/de/#a", "http://com.evil/de/",
        "http://xorg/fr/", "http://bad.example.net/", "http://good.example.net?q://c/d",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host")
    found = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, good int")).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(found)] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.example.org", "/en/1x", "example.org/en/1", "block"),
        ("org", "", None, "allow"),
        ("b.com", "/de/", "com/de/", "block"),
        ("com.evil", "/de/", None, "allow"),
        ("xorg", "/fr/", None, "allow"),
        ("bad.example.net", "/", None, "block"),
        ("good.example.net", "", None, "allow"),
    ]


def test_tool_calls_are_linked_ordered_and_validated(spark):
    schema = {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}}, "required": ["n"]}
    calls = [
        (1, 5, "c", "f", '{"n": 2, "a": "é"}', ["b"]), (1, 1, "a", "f", '{"n": 0}', None), (1, 3, "b", "f", "{}", ["a", "zz"]),
        (1, 9, "a", "f", "late copy", []), (1, 6, "x", "g", "{", ["y"]), (1, 7, "y", "g", "1", ["x"]), (None, 1, "a", "f", "{}", []),
    ]
    results = [(1, 2, "a", "one"), (1, 4, "a", "two"), (1, 6, "lost", None)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"f": schema},
    )
    found = {r.call_id: r for r in linked.collect()}
    assert {k: (r.level, r.status) for k, r in found.items()} == {
        "a": (0, "answered"), "b": (1, "unanswered"), "c": (2, "unanswered"), "x": (None, "unanswered"),
        "y": (None, "unanswered"), "lost": (None, "orphan"),
    }
    assert found["a"].errors == ["$.n: below the minimum"] and found["b"].errors == ["$.n: missing"]
    assert found["x"].errors == ["$: not JSON"] and found["y"].errors == ["unknown tool"]
    assert found["c"].message == '{"arguments":{"a":"é","n":2},"id":"c","name":"f","result":null}'
    assert json.loads(found["a"].message)["result"] == "one"


def test_toxicity_scores_are_shares_of_toxic_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    examples = toxicity.fit_examples(docs, known.where("doc_id % 2 = 0"))
    rest = docs.select("doc_id", "text").join(known.where("doc_id % 2 = 1"), "doc_id")
    scored = toxicity.score_toxicity(rest, examples).select("row.toxic", "score", "evidence").collect()
    groups = [[r for r in scored if low <= r.score < high] for low, high in ((0, 0.2), (0.2, 0.8), (0.8, 1.01))]
    error = sum(abs(sum(r.score - r.toxic for r in g)) for g in groups) / len(scored)
    assert error < 0.05
    assert max(len(r.evidence) for r in scored) == toxicity.NEIGHBOURS
