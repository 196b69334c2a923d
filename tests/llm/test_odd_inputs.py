"""Pages, arguments, titles and repeated ids that are easily mistaken; all rows are made up for the test."""

import json
import os

import pytest

import corpus_pipeline
from appmart.llm import main_text, ngram_join, tool_calls, url_reputation

PROSE = "<p>One long paragraph, with commas, of the article.</p><p>Another paragraph, also long, of text.</p>"
TEXT = "One long paragraph, with commas, of the article.\nAnother paragraph, also long, of text."
PAGES = [
    (f'<div style="overflow: hidden">{PROSE}</div>', TEXT),
    (f'<div data-x="a class=menu b">{PROSE}</div>', TEXT),
    ('<div><p title="a hidden gem">One, two and three.</p></div>', "One, two and three."),
    (f'<form><div class="menu"><a href="/">Home</a></div>{PROSE}</form>', TEXT),
    (f"<header><h1>Site</h1></header><article><header><h1>Title</h1><span>By X</span></header>{PROSE}<form>Reply</form></article>",
     f"Title\n{TEXT}"),
    (None, ""), ("", ""), ("<p hidden>none</p>", ""), ("<div>" * 3000 + PROSE, TEXT),
]


def test_main_text_of_a_table(spark):
    rows = [(k % 7, "u", page) for k, (page, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as n_chars")
    found = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect())
    assert found == sorted((k % 7, text, len(text)) for k, (_, text) in enumerate(PAGES))
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_arguments_that_cannot_be_read_are_errors(spark):
    deep = '{"q":' + "[" * 100_000 + "]" * 100_000 + "}"
    arguments = [deep, '{"q":1e999}', '{"q":NaN}', "{", None, '{"q": "x"}', '{"q": "' + "y" * 100_000 + '"}']
    calls = spark.createDataFrame(
        [("c", k, f"k{k}", "find", a, []) for k, a in enumerate(arguments)],
        "conv_id string, turn int, call_id string, name string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame([("c", 9, "k0", "found")], "conv_id string, turn int, call_id string, content string")
    schemas = {"find": {"type": "object", "properties": {"q": {"type": "string"}}}}
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert [bool(rows[f"k{k}"].errors) for k in range(7)] == [True] * 5 + [False] * 2
    assert json.loads(rows["k0"].message)["arguments"] == deep
    assert json.loads(rows["k1"].message)["arguments"] == '{"q":1e999}'
    with pytest.raises(ValueError, match="pattern"):
        tool_calls.link_tool_calls(calls, results, {"find": {"properties": {"q": {"pattern": "a+"}}}})
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_titles_are_compared_whole(spark):
    start = "The same beginning of a title that goes on for more than sixty characters, then "
    pages = spark.createDataFrame(
        [("http://good.net/1", f"<title>{start}good &amp; new</title>"), ("http://bad.net/1", f"<title> {start}bad</title>"),
         ("http://none.net/", None)],
        "url string, html string",
    )
    docs = spark.createDataFrame([(1, f"{start}good & new\nText"), (2, f"{start}bad\nText"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    found = url_reputation.outcomes_by_title(pages, docs, labels).collect()
    assert sorted(map(tuple, found)) == [("bad.net", 0), ("good.net", 1)]


def test_a_unique_text_stays_although_its_id_repeats(spark):
    copied = "one two three four five six seven eight nine ten"
    rows = [(1, copied), (2, copied), (2, "a text of its own with words that nobody else uses"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as text_hash")
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [rows[0], rows[2]]
    assert kept.count() == 3


def test_the_whole_pipeline(spark, small):
    tokens = corpus_pipeline.run(spark, small)
    assert tokens.columns == ["doc_id", "n_tokens", "ids"]
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert 0.5 * docs.count() < tokens.count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").isEmpty()
    assert len(corpus_pipeline.STAGES) == 5 and os.environ["TOKENIZER_DIR"]
