"""Operators with exact results, held against plain Python versions on small rows made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from appmart.llm import bpe, credentials, decontaminate, fingerprint, ngram_join, queries

ODD_TEXTS = [None, "", " \n", "one", "one two", "ONE TWO", "é é é 😀", "x" * 5000, "a " * 3000]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies at many distances, a passage that many texts share, and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = rng.choices(vocabulary, k=40)
    rows = list(ODD_TEXTS)
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(5, 300))
        if rng.random() < 0.5:
            words[len(words) // 2 : len(words) // 2] = passage
        for _ in range(rng.randint(1, 8)):
            copy = list(words)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    return list(enumerate(rows))


def _components(rows, width, percent):
    sets, lists, parent = {}, defaultdict(list), {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        size = min(width, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
        for j, n in Counter(j for s in sets[i] for j in lists[s]).items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
        for s in sets[i]:
            lists[s].append(i)
    return {i: (len(sets[i]), root(i)) for i, _ in rows}


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 4_000_000), (5, 80, 300)])
def test_near_duplicates_lose_no_link(spark, texts, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as digest", "2 as family")
    found = ngram_join.near_duplicate_components(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, width, percent)


def test_linked_sets_share_enough_of_their_prefixes():
    rng = np.random.default_rng(5)
    for percent in (60, 80, 85):
        for _ in range(3000):
            common = int(rng.integers(1, 200))
            more = int(rng.integers(0, common * (100 - percent) // percent + 1))
            own = int(rng.integers(0, more + 1))
            values = rng.choice(1 << 40, common + more, replace=False)
            one, two = values[: common + own], np.append(values[:common], values[common + own :])
            prefixes = [np.sort(s)[: ngram_join.prefix_length(len(s), percent)] for s in (one, two)]
            shared = len(np.intersect1d(*prefixes))
            assert shared >= max(ngram_join.shared_least(len(s), percent) for s in (one, two))


def test_only_texts_that_can_have_a_near_duplicate_are_held_against_others(spark):
    # Texts made up for the test: two versions of one text, and others that share a short passage.
    text = " ".join(f"w{i}" for i in range(200))
    others = [" ".join(["a", "passage", "that", "many", "texts", "share", *(f"t{k}x{i}" for i in range(200))]) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate([text, text + " end", *others])), "doc_id long, text string")
    profiles = ngram_join._profiles(docs, "doc_id", "text", 5)
    found = ngram_join._linkable(docs, profiles, "text", 5, 80).collect()
    assert sorted(r.text for r in found) == sorted([text, text + " end"])


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (None, "a b c d e f"), (None, "alone"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.near_duplicate_components(docs).collect()
    assert len(found) == len(rows)
    assert ngram_join.near_duplicate_components(docs.limit(0)).count() == 0
    assert ngram_join.keep_one_per_group(docs).count() == len(rows)


@pytest.mark.parametrize("block", [4_000_000, 500])
def test_matches_cover_every_repeated_window(spark, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    passages = {"p": texts[-1][1], "q": texts[-9][1], "short": "one two", "none": None, "empty": ""}
    benchmark = spark.createDataFrame(list(passages.items()), "item_id string, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "0L as n_words", "'x' as matches")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    windows = defaultdict(set)
    for item, text in passages.items():
        size = min(13, len(words(text)))
        for k in range(len(words(text)) - size + 1) if size else ():
            windows[tuple(words(text)[k : k + size])].add(item)
    want = {}
    for i, text in texts:
        found, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if here := windows.get(tuple(found[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= here
        want[i] = (len(found), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(found))
    judged = decontaminate.contamination(decontaminate.match_benchmark(docs, benchmark))
    rows = judged.select("row.doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[3]}


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    pieces = [*"abcAB'st 12\n.,!éßΣςİ中́\u0085\x1c😀ﬁ²", "<|endoftext|>", "<|", "ing", "'LL", "가"]
    rows = [*ODD_TEXTS, *("".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(2000))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "1 as ids")
    for row in bpe.encode_texts(docs, path).collect():
        ids = library.encode(rows[row.doc_id] or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.ids)).cast("I")) == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


# Credentials made up for the test.
ACCESS, KEY = "AKIA" + "EXAMPLE1" * 2, "aB3+" * 10


def test_secrets_by_themselves_and_linked(spark):
    rows = [
        *ODD_TEXTS,
        "é😀 password: short x PASSWORD=longer1 token:secret:abcdefgh",
        f"id {ACCESS} key {KEY} at s3://store AKIASHORT {'0a' * 15}",
        f"{KEY} alone, s3://store",
        f"{ACCESS}{' ' * 900}{KEY} too far",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "1 as id", "2 as digest")
    patterns = [
        (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, re.I | re.A),
        (r"(AKIA[A-Z0-9]+)", 20, 0),
        (r"([0-9a-f]+)", 24, 0),
    ]
    found = {
        r[0]: r[1:]
        for r in credentials.find_secrets(docs)
        .select("row.doc_id", credentials.spans_as_text("found"), credentials.spans_as_text("spans"))
        .collect()
    }
    for i, text in enumerate(rows):
        spans = sorted(
            (m.start(), k, m.end())
            for k, (pattern, least, flags) in enumerate(patterns)
            for m in re.finditer(pattern, text or "", flags)
            if len(m[1]) >= least
        )
        assert found[i][0] == ",".join(f"{credentials.KINDS[k]}:{a}:{b}" for a, k, b in spans)
    n = len(ODD_TEXTS)
    assert "key:28:68,endpoint:72:82" in found[n + 1][1]
    assert found[n + 2][1] == ""
    assert "key" not in found[n + 3][1]
    masked = {r.doc_id: r.text for r in credentials.redact_secrets(docs).collect()}
    assert masked[n + 1] == "id [secret] key [secret] at [secret] AKIASHORT [secret]"
    assert all(masked[i] == rows[i] for i in range(n))


def test_keys_after_an_equals_sign_are_linked(spark):
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY}\nSTORE=s3://store\n"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert credentials.redact_secrets(docs).first().text == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\nSTORE=[secret]\n"


def test_secrets_are_counted_by_kind_wherever_they_stand(spark, tmp_path):
    # Secrets made up for the test.
    texts = {1: "f" * 24 + " token=abcdef " + "0" * 30, 2: "AKIA" + "A" * 16 + " AKIA" + "B" * 16, 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.secret_spans(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0, 2), (2, 0, 2, 0), (3, 0, 0, 0)]


def test_edited_texts_stay_near_and_other_texts_far(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprint.edited_likeness(docs).collect()}
    prints = defaultdict(set)
    for k, (i, text) in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)][1] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        prints[text].add(rows[i].fingerprint)
        if len(text) > 400 and len(set(text.split())) > 50:
            assert rows[i].near_edited > 0.5
    assert all(len(p) == 1 for p in prints.values())
    alone = {r.doc_id: r.fingerprint for r in fingerprint.fingerprints(docs).collect()}
    assert alone == {i: r.fingerprint for i, r in rows.items()}
    assert fingerprint.edited_likeness(docs.limit(0)).count() == 0
