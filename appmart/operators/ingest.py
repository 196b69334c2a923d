"""Ingest steps over landed scraper output: search hits, catalogue records and review pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.functions import iso_timestamp_text
from appmart.operators.dedup import keep_first, keep_top_n

METADATA_FIELDS = [
    "appId", "title", "developer", "score", "ratings", "installs", "genre", "price",
    "description", "updated", "version",
]
REVIEW_FIELDS = [
    "reviewId", "userName", "score", "content", "thumbsUpCount", "at", "replyContent", "repliedAt",
]


def search_app_ids(search_hits: DataFrame, terms: list[str] | None = None, max_rank: int = 20) -> DataFrame:
    """Distinct app ids among hits ranked ``max_rank`` or better, for the given terms (default all)."""
    counted = search_hits.where(F.col("hit_rank") <= max_rank)
    if terms is not None:
        counted = counted.where(F.col("term").isin(list(terms)))
    return counted.groupBy("app_id").agg(
        F.count_distinct("term").alias("n_terms"),
        F.min("hit_rank").cast("int").alias("best_rank"),
    )


def app_metadata(app_records: DataFrame) -> DataFrame:
    """The eleven metadata fields of every fetched record, ``updated`` normalised to NULL when falsy.

    A record whose eleven fields are all NULL is a failed fetch and is dropped.
    """
    updated = F.when(~F.col("updated").isin("", "0"), F.col("updated"))
    projected = app_records.select(
        "source_file", "record_no", *[c for c in METADATA_FIELDS if c != "updated"],
        updated.alias("updated"), F.col("updated").alias("_raw_updated"),
    ).select("source_file", "record_no", *METADATA_FIELDS, "_raw_updated")
    # A failed fetch has no field at all; the raw ``updated`` counts, since 0 is a fetched value.
    any_field = F.greatest(*[F.col(c).isNotNull() for c in METADATA_FIELDS if c != "updated"],
                           F.col("_raw_updated").isNotNull())
    return projected.where(any_field).drop("_raw_updated")


def flatten_review_pages(review_pages: DataFrame) -> DataFrame:
    """One row per element of every page's review list, with its 1-based position and the page's fields."""
    exploded = review_pages.select(
        "page_id", "app_id", "fetched_at", F.posexplode("reviews").alias("_pos", "_r")
    )
    return exploded.select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        "app_id",
        "fetched_at",
        *[F.col("_r")[f].alias(f) for f in REVIEW_FIELDS],
    )


def newest_reviews_per_app(flat_reviews: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` distinct reviews of each app, each in its latest fetched copy."""
    identified = flat_reviews.where(F.col("reviewId").isNotNull())
    latest_copy = keep_first(identified, ["app_id", "reviewId"], [F.desc("fetched_at"), F.desc("page_id")])
    ranked = keep_top_n(latest_copy, ["app_id"], [F.desc_nulls_last("at"), F.asc("reviewId")], n)
    return ranked.select(
        "app_id", "reviewId", F.col("rank").cast("int").alias("rank"), "userName", "score", "content",
        "thumbsUpCount", "at", "fetched_at",
    )


def _review_with_text_times(r: F.Column) -> F.Column:
    return F.when(r.isNull(), F.lit(None)).otherwise(
        F.struct(
            *[
                (iso_timestamp_text(r[f]) if f in ("at", "repliedAt") else r[f]).alias(f)
                for f in REVIEW_FIELDS
            ]
        )
    )


def nested_timestamps_to_iso(review_pages: DataFrame) -> DataFrame:
    """Review pages with every nested review timestamp rewritten as ISO-8601 text."""
    return review_pages.select(
        "page_id", "app_id", "fetched_at", F.transform("reviews", _review_with_text_times).alias("reviews")
    )


def review_export_rows(flat_reviews: DataFrame) -> DataFrame:
    """Flattened reviews shaped as review file objects: app id, review fields, ISO times, source position."""
    return flat_reviews.select(
        "app_id",
        *[
            (iso_timestamp_text(f) if f in ("at", "repliedAt") else F.col(f)).alias(f)
            for f in REVIEW_FIELDS
        ],
        "page_id",
        "pos",
    )
