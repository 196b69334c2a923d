"""Cleaning of the raw catalogue and review records into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.functions import (
    installs_strict,
    number_or_null,
    parse_review_time,
    price_from_text,
)
from appmart.operators.dedup import keep_first

CLEAN_APP_COLUMNS = ["appId", "title", "developer", "score", "ratings", "installs", "genre", "price"]
CLEAN_REVIEW_COLUMNS = [
    "app_id", "app_name", "reviewId", "userName", "score", "content", "thumbsUpCount", "at",
]


def latest_run(app_records: DataFrame) -> DataFrame:
    """Catalogue records of the latest scrape run (the largest scraped_at)."""
    latest = app_records.select(F.max("scraped_at")).scalar()
    return app_records.where(F.col("scraped_at") == latest)


def clean_apps(app_records: DataFrame) -> DataFrame:
    """One typed row per appId of the latest scrape run, first record wins, defaults for gaps.

    appId is compared exactly (all NULL ids form one group). score and ratings
    default to 0, installs follow the strict bucket rule, the price keeps
    only digits and dots, and developer and genre default to ``Unknown``.
    """
    first = keep_first(latest_run(app_records), ["appId"], ["source_file", "record_no"])
    return first.select(
        "appId",
        "title",
        F.coalesce("developer", F.lit("Unknown")).alias("developer"),
        F.coalesce(number_or_null("score"), F.lit(0.0)).alias("score"),
        F.coalesce(number_or_null("ratings").try_cast("long"), F.lit(0).cast("long")).alias("ratings"),
        installs_strict("installs").alias("installs"),
        F.coalesce("genre", F.lit("Unknown")).alias("genre"),
        price_from_text("price").alias("price"),
    )


def typed_review_records(review_records: DataFrame) -> DataFrame:
    """The cleaner's typing of review records, before any row is dropped."""
    return review_records.select(
        "file_time",
        "source_file",
        "line_no",
        "app_id",
        "reviewId",
        F.coalesce("userName", F.lit("Anonymous")).alias("userName"),
        F.coalesce(number_or_null("score"), F.lit(0.0)).alias("score"),
        F.coalesce("content", F.lit("")).alias("content"),
        F.coalesce(number_or_null("thumbsUpCount").try_cast("long"), F.lit(0).cast("long")).alias("thumbsUpCount"),
        parse_review_time("at").alias("at"),
    )


def clean_reviews(review_records: DataFrame, apps: DataFrame) -> DataFrame:
    """One typed review per reviewId, with its app's title.

    Order of work: drop rows without a time, keep the first row per reviewId
    in file order, then keep scores 1 to 5. The first copy decides, so an
    out-of-range first copy removes its review. The title comes from the
    clean app with the same appId, ``Unknown`` if none.
    """
    typed = typed_review_records(review_records).where(F.col("at").isNotNull())
    first = keep_first(typed, ["reviewId"], ["file_time", "source_file", "line_no"])
    valid = first.where((F.col("score") >= 1) & (F.col("score") <= 5))
    titles = apps.select(F.col("appId").alias("_app"), F.col("title").alias("_title"))
    joined = valid.join(titles, valid["app_id"] == titles["_app"], "left")
    return joined.select(
        "app_id",
        F.coalesce("_title", F.lit("Unknown")).alias("app_name"),
        "reviewId", "userName", "score", "content", "thumbsUpCount", "at",
    )
