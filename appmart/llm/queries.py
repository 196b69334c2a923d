"""The corpus operators applied to the tables of a data folder, one function per result.

Every function takes the session and the folder and covers its whole table.
Texts, spans and fingerprints that are long are given as SHA-256 digests, so
that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmart.llm import (
    bpe,
    credentials,
    decontaminate,
    fingerprint,
    language,
    lexical_search,
    licenses,
    main_text,
    ngram_join,
    toxicity,
    url_reputation,
)

VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from fitting, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited copy and to the next document."""
    return fingerprint.edited_likeness(_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which benchmark texts each document repeats, and whether that contaminates it."""
    matched = decontaminate.match_benchmark(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return decontaminate.contamination(matched).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by rules and by the reputation of its host."""
    pages = _table(spark, sf_dir, "pages")
    outcomes = url_reputation.outcomes_by_title(
        pages, _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    )
    return url_reputation.judge_urls(pages, outcomes)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(~_held_out(3, 1)))
    return language.identify_languages(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 85 per cent of their four-word shingles."""
    return ngram_join.near_duplicate_components(_table(spark, sf_dir, "documents"), width=4, percent=85)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, without what surrounds the article."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples, from four fifths of the labels."""
    docs = _table(spark, sf_dir, "documents")
    examples = toxicity.fit_examples(docs, _table(spark, sf_dir, "labels").where(~_held_out(5, 0)))
    return toxicity.score_toxicity(docs, examples).select(
        "row.doc_id",
        _held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with weak candidates where they complete a credential."""
    found = credentials.find_secrets(_table(spark, sf_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "row.doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(credentials.KINDS[:3])],
        F.sha2(credentials.spans_as_text(F.col("found")), 256).alias("base_sha256"),
        credentials.spans_as_text(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again."""
    return bpe.encode_texts(_table(spark, sf_dir, "documents"), vocabulary_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark text."""
    return lexical_search.search_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names, with the places of plain notices."""
    found = licenses.summarise_licenses(licenses.scan_licenses(_table(spark, sf_dir, "documents")))
    plain = F.filter("notices", lambda n: n["phrase"].isin(*licenses.PLAIN_NOTICES))
    places = F.transform(plain, lambda n: n["word"])
    return found.select(
        "row.doc_id",
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(plain, lambda n: n["license"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expressions",
    )
