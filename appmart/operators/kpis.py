"""Serving-layer aggregates over clean reviews.

Every aggregate is one ``groupBy().agg()``: Spark combines partial results on
the map side, so a heavily reviewed app or a busy day costs one partial row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmart.functions import round2

LOW_RATING_MAX = 2


def _low_share(low: F.Column, total: F.Column) -> F.Column:
    # Share of low ratings: low / total, times 100, then rounded; NULL for no reviews.
    return F.when(total > 0, round2(low / total * F.lit(100.0)))


def low_rating_share(clean_reviews: DataFrame) -> DataFrame:
    """Per app: reviews rated two or less, reviews with an id, and their share in percent."""
    g = (
        clean_reviews.where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(
            F.count_if(F.col("score") <= LOW_RATING_MAX).alias("low_count"),
            F.count("reviewId").alias("num_reviews"),
        )
    )
    return g.select(
        "app_id",
        "low_count",
        "num_reviews",
        _low_share(F.col("low_count"), F.col("num_reviews")).alias("pct_low_ratings"),
    )


def app_kpis(clean_reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Per reviewed app: review count, mean score, low-rating share, first and last review time, title."""
    g = (
        clean_reviews.where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(
            F.count("reviewId").alias("num_reviews"),
            F.avg("score").alias("_mean"),
            F.count_if(F.col("score") <= LOW_RATING_MAX).alias("_low"),
            F.min("at").alias("first_review_date"),
            F.max("at").alias("last_review_date"),
        )
    )
    titles = apps.select(F.col("appId").alias("_app"), F.col("title"))
    joined = g.join(titles, g["app_id"] == titles["_app"], "left")
    return joined.select(
        "app_id",
        "title",
        "num_reviews",
        round2("_mean").alias("avg_rating"),
        _low_share(F.col("_low"), F.col("num_reviews")).alias("pct_low_ratings"),
        "first_review_date",
        "last_review_date",
    )


def daily_metrics(clean_reviews: DataFrame) -> DataFrame:
    """Per calendar day with reviews: count of reviews with an id and rounded mean score."""
    return (
        clean_reviews.groupBy(F.to_date("at").alias("date"))
        .agg(F.count("reviewId").alias("daily_review_count"), F.avg("score").alias("_mean"))
        .select("date", "daily_review_count", round2("_mean").alias("daily_avg_rating"))
    )


def rating_histogram(clean_reviews: DataFrame) -> DataFrame:
    """Number of reviews per observed score value."""
    return clean_reviews.groupBy("score").agg(F.count(F.lit(1)).alias("n"))


def market_overview(kpis: DataFrame) -> DataFrame:
    """One row: reviewed apps, total reviews, unweighted mean of the rounded app ratings."""
    return kpis.agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.sum("num_reviews").cast("long").alias("total_reviews"),
        F.avg("avg_rating").alias("mean_app_rating"),
    )
