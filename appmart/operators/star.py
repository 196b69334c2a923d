"""Star schema: calendar, category, developer and app dimensions and the review fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmart.functions import calendar_columns, date_key

CALENDAR_START = "2019-01-01"
CALENDAR_END = "2027-12-31"
OPEN_END = "9999-12-31 00:00:00"
FACT_COLUMNS = [
    "review_id", "app_key", "developer_key", "date_key", "rating", "thumbs_up_count", "review_text",
    "user_name", "_loaded_at", "_source_file",
]


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d")
    )
    return days.select(*calendar_columns(F.col("d")))


def dim_categories(stg_apps: DataFrame) -> DataFrame:
    """Distinct non-NULL category names keyed by the MD5 of the name."""
    names = stg_apps.where(F.col("category_name").isNotNull()).select("category_name").distinct()
    return names.select(F.md5("category_name").alias("category_key"), "category_name")


def dim_developers(history: DataFrame) -> DataFrame:
    """Every developer version with the MD5 key of the name, a closed end for open rows, and a current flag."""
    return history.select(
        F.md5("developer_name").alias("developer_key"),
        "developer_name",
        "valid_from",
        F.coalesce("valid_to", F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_apps(stg_apps: DataFrame, developers: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per staged app with its MD5 key and the keys of its current developer and its category."""
    current = developers.where(F.col("is_current")).select("developer_key", "developer_name")
    joined = (
        stg_apps.join(current, "developer_name", "left")
        .join(categories, "category_name", "left")
    )
    return joined.select(
        F.md5("app_id").alias("app_key"),
        "app_id",
        "app_name",
        "developer_key",
        "category_key",
        "price",
        "is_paid",
        "installs",
        "catalog_rating",
        "ratings_count",
        F.col("_loaded_at").alias("updated_at"),
    )


# Apps that a join may send to every executor: some 130 MB.
BROADCAST_APPS = 1_000_000


def fact_rows(staged: DataFrame, apps: DataFrame, calendar: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """Staged reviews of known apps whose day is in the calendar, with dimension keys.

    The calendar is a bounded table of days and is broadcast. So are the keys
    of up to ``BROADCAST_APPS`` apps, because a shuffle would move every review
    with its text; with more apps, adaptive execution splits skewed ones.
    """
    keyed = staged.withColumn("date_key", date_key("reviewed_at"))
    keys = apps.select("app_id", "app_key", "developer_key")
    if apps.count() <= BROADCAST_APPS:
        keys = F.broadcast(keys)
    with_app = keyed.join(keys, "app_id", "inner")
    in_calendar = with_app.join(F.broadcast(calendar.select("date_key")), "date_key", "left_semi")
    return in_calendar.select(*columns)
