"""Staging: typed, validated and deduplicated views of the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.functions import (
    installs_digits,
    number_or_null,
    parse_review_time,
    round_int_half_even,
    trim_spaces,
)
from appmart.operators.dedup import keep_first

EARLIEST_REVIEW_TIME = "2015-01-01 00:00:00"
STG_REVIEW_COLUMNS = [
    "review_id", "app_id", "rating", "review_text", "thumbs_up_count", "reviewed_at", "user_name",
    "_loaded_at", "_source_file",
]
STG_APP_COLUMNS = [
    "app_id", "app_name", "developer_name", "catalog_rating", "ratings_count", "installs", "category_name",
    "price", "is_paid", "_loaded_at",
]


def review_rating(score_text: F.Column | str) -> F.Column:
    """The warehouse's integer rating of a score text: nearest integer, halves to even."""
    return round_int_half_even(number_or_null(score_text))


def validity_failure(review_id, app_id, rating, reviewed_at, earliest: str = EARLIEST_REVIEW_TIME) -> F.Column:
    """The first validity rule a review breaks, or NULL when it passes."""
    return (
        F.when(review_id.isNull(), F.lit("missing_review_id"))
        .when(app_id.isNull(), F.lit("missing_app_id"))
        .when(~F.coalesce(rating.isin(1, 2, 3, 4, 5), F.lit(False)), F.lit("bad_rating"))
        .when(reviewed_at.isNull(), F.lit("bad_time"))
        .when(reviewed_at < F.lit(earliest).cast("timestamp_ntz"), F.lit("too_old"))
    )


def typed_landing_reviews(landing: DataFrame, *more: str) -> DataFrame:
    """Landing review rows typed as staged reviews, keeping the landing order columns and those named in ``more``."""
    return landing.select(
        F.col("reviewId").alias("review_id"),
        "app_id",
        review_rating("score").alias("rating"),
        F.coalesce("content", F.lit("")).alias("review_text"),
        F.coalesce(round_int_half_even(number_or_null("thumbsUpCount")), F.lit(0)).alias("thumbs_up_count"),
        parse_review_time("at").alias("reviewed_at"),
        F.coalesce("userName", F.lit("Anonymous")).alias("user_name"),
        "_loaded_at",
        "_source_file",
        "_line_no",
        *more,
    )


def _is_valid() -> F.Column:
    return validity_failure(F.col("review_id"), F.col("app_id"), F.col("rating"), F.col("reviewed_at")).isNull()


def valid_reviews(typed: DataFrame) -> DataFrame:
    """Typed reviews that pass every validity rule."""
    return typed.where(_is_valid())


# Review ids, as hashes, that a join may send to every executor: some 200 MB.
BROADCAST_HASHES = 4_000_000


def first_valid_copies(landing: DataFrame, broadcast_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """Typed rows of the earliest landed valid copy of every review id, with the landing order columns.

    Most reviews are landed once. So only the copies of ids that were landed
    more often are compared, and all other reviews are neither shuffled nor
    sorted with their texts. The ids are found by hash: one that shares its
    hash with another is compared, too, which changes nothing. If more than
    ``broadcast_hashes`` ids are repeated, all reviews are compared.
    """
    order = ["_loaded_at", "_source_file", "_line_no"]
    hashed = landing.where(F.col("reviewId").isNotNull()).withColumn("_hash", F.xxhash64("reviewId"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).checkpoint()
    if repeated.count() > broadcast_hashes:
        return keep_first(valid_reviews(typed_landing_reviews(landing)), ["review_id"], order)
    single = valid_reviews(typed_landing_reviews(hashed.join(F.broadcast(repeated), "_hash", "left_anti")))
    copies = typed_landing_reviews(hashed.join(F.broadcast(repeated), "_hash"), "_copies")
    # A rule that needs the joined column is applied after the join, so only the copies' texts are parsed.
    valid = copies.where(F.when(F.col("_copies") > 1, _is_valid())).drop("_copies")
    return single.unionByName(keep_first(valid, ["review_id"], order))


def stg_reviews(landing: DataFrame) -> DataFrame:
    """The earliest landed valid copy of every review id.

    Rules are applied before the deduplication, so a later valid copy
    survives an invalid first copy, and a re-sent copy never replaces the
    first valid one. Ties on load time go to the smaller file name and line.
    """
    return first_valid_copies(landing).select(*STG_REVIEW_COLUMNS)


def _typed_apps(landing_catalog: DataFrame, *more: str) -> DataFrame:
    """Catalogue rows typed as staged apps, keeping the landing order columns and those named in ``more``."""
    price = F.coalesce(number_or_null("price"), F.lit(0.0))
    return landing_catalog.where(F.col("appId").isNotNull()).select(
        trim_spaces("appId").alias("app_id"),
        trim_spaces("title").alias("app_name"),
        F.coalesce(trim_spaces("developer"), F.lit("Unknown")).alias("developer_name"),
        number_or_null("score").alias("catalog_rating"),
        round_int_half_even(number_or_null("ratings")).alias("ratings_count"),
        installs_digits("installs").alias("installs"),
        F.coalesce(trim_spaces("genre"), F.lit("Unknown")).alias("category_name"),
        price.alias("price"),
        (price > 0).alias("is_paid"),
        "_loaded_at",
        "_source_file",
        "_seq",
        *more,
    )


def stg_apps(landing_catalog: DataFrame, *more: str) -> DataFrame:
    """One typed catalogue row per trimmed app id, from its latest load, with the columns of that record named in ``more``."""
    typed = _typed_apps(landing_catalog, *more)
    latest = keep_first(typed, ["app_id"], [F.desc("_loaded_at"), "_source_file", "_seq"])
    return latest.select(*STG_APP_COLUMNS, *more)


def stg_apps_by_run(app_records: DataFrame, *more: str) -> DataFrame:
    """Every catalogue run staged by the rules of :func:`stg_apps`: one row per run (``_loaded_at``) and app id.

    The columns named in ``more`` come from the very record that staging kept.
    """
    rows = app_records.withColumns({
        "_loaded_at": F.col("scraped_at"), "_source_file": F.col("source_file"), "_seq": F.col("record_no"),
    })
    first = keep_first(_typed_apps(rows, *more), ["_loaded_at", "app_id"], ["_source_file", "_seq"])
    return first.select(*STG_APP_COLUMNS, *more)


def filter_valid_reviews(review_records: DataFrame) -> DataFrame:
    """Review records that pass the warehouse validity rules, before any deduplication."""
    typed = review_records.select(
        "source_file", "line_no", "reviewId", "app_id",
        review_rating("score").alias("rating"),
        parse_review_time("at").alias("reviewed_at"),
    )
    failure = validity_failure(F.col("reviewId"), F.col("app_id"), F.col("rating"), F.col("reviewed_at"))
    return typed.where(failure.isNull())


def rejected_reviews(review_records: DataFrame) -> DataFrame:
    """Review records that the validity rules reject, with the first failing rule and the raw texts."""
    failure = validity_failure(
        F.col("reviewId"), F.col("app_id"), review_rating("score"), parse_review_time("at")
    )
    return review_records.select(
        "source_file", "line_no", failure.alias("reason"), F.col("score").alias("raw_score"),
        F.col("at").alias("raw_at"),
    ).where(F.col("reason").isNotNull())
