"""Cleaning, serving-layer and dashboard jobs.

The cleaned tables and serving tables are computed from the raw catalogue
and review records; the dashboard datasets and report figures are computed
from the per-app KPIs and daily metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmart.functions import (
    installs_digits,
    installs_strict,
    number_or_null,
    parse_review_time,
    price_from_text,
    round_int_half_even,
)
from appmart.operators import clean as clean_ops
from appmart.operators import history as history_ops
from appmart.operators import kpis as kpi_ops
from appmart.operators import panels
from appmart.plans.common import inputs, store_table, workspace
from appmart.sources import store
from appmart.sources.csv_files import CSV_OPTIONS

SERVING = "serving"


def _clean_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    (app_records,) = inputs(spark, data_dir, "app_records")
    return clean_ops.clean_apps(app_records)


def _clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    (review_records,) = inputs(spark, data_dir, "review_records")
    return clean_ops.clean_reviews(review_records, _clean_apps(spark, data_dir))


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_ops.app_kpis(_clean_reviews(spark, data_dir), _clean_apps(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_ops.daily_metrics(_clean_reviews(spark, data_dir))


# Cleaning -----------------------------------------------------------------

def clean_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the latest catalogue scrape into one typed row per app id and store it."""
    return store_table(spark, data_dir, SERVING, "clean_apps", _clean_apps(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all scraped review records into one typed review per id and store them."""
    return store_table(spark, data_dir, SERVING, "clean_reviews", _clean_reviews(spark, data_dir))


def normalize_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install-count text of every catalogue record, parsed strictly and by digit extraction."""
    (app_records,) = inputs(spark, data_dir, "app_records")
    return app_records.select(
        "source_file",
        "record_no",
        F.col("installs").alias("installs_text"),
        installs_strict("installs").alias("installs_strict"),
        installs_digits("installs").alias("installs_digits"),
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price text of every catalogue record as a number and a paid flag."""
    (app_records,) = inputs(spark, data_dir, "app_records")
    price = price_from_text("price")
    return app_records.select(
        "source_file",
        "record_no",
        F.col("price").alias("price_text"),
        price.alias("price"),
        (price > 0).alias("is_paid"),
    )


def normalize_review_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review time text of every review record parsed into a timestamp at whole seconds."""
    (review_records,) = inputs(spark, data_dir, "review_records")
    return review_records.select(
        "source_file", "line_no", F.col("at").alias("at_text"), parse_review_time("at").alias("at_parsed")
    )


def cast_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review score text as the cleaner's number and the warehouse's integer rating."""
    (review_records,) = inputs(spark, data_dir, "review_records")
    number = number_or_null("score")
    return review_records.select(
        "source_file",
        "line_no",
        F.col("score").alias("score_text"),
        number.alias("score_number"),
        round_int_half_even(number).alias("rating"),
    )


def developer_names_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed developer names of each catalogue scrape run."""
    (app_records,) = inputs(spark, data_dir, "app_records")
    return history_ops.developer_names_by_run(app_records)


# Serving layer ------------------------------------------------------------

def app_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed app KPIs, stored as the app KPI table."""
    return store_table(spark, data_dir, SERVING, "app_kpis", _kpis(spark, data_dir))


def low_rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: reviews rated two or less, reviews with an id, and their rounded share in percent."""
    return kpi_ops.low_rating_share(_clean_reviews(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review count and mean score, stored as the daily metrics table."""
    return store_table(spark, data_dir, SERVING, "daily_metrics", _daily(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean reviews per observed score value."""
    return kpi_ops.rating_histogram(_clean_reviews(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: reviewed apps, total reviews and the unweighted mean of the rounded app ratings."""
    return kpi_ops.market_overview(_kpis(spark, data_dir))


# Dashboard datasets -------------------------------------------------------

def short_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12, 15, 20 and 30 character display labels of every reviewed app."""
    return panels.short_labels(_kpis(spark, data_dir))


def quality_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps with ten or more reviews: label, volume, rating, low share and bubble size."""
    return panels.quality_vs_popularity(_kpis(spark, data_dir))


def quadrant_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: exact median review count of credible apps and the fixed rating line."""
    return panels.quadrant_thresholds(_kpis(spark, data_dir))


def approx_quadrant_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: approximate median review count of credible apps, for very large catalogues."""
    return panels.approx_quadrant_thresholds(_kpis(spark, data_dir))


def top_apps_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-reviewed apps with a 15-character label."""
    return panels.top_apps_by_volume(_kpis(spark, data_dir))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top-ten app's share of the top ten's reviews, in percent."""
    return panels.market_share(panels.top_apps_by_volume(_kpis(spark, data_dir)))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-rated apps among those with twenty or more reviews."""
    return panels.top_performers(_kpis(spark, data_dir))


def danger_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five apps with the highest low-rating share among those with ten or more reviews."""
    return panels.danger_zone(_kpis(spark, data_dir))


def winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of apps with 20+ reviews rated 4.2 or better, and the best three."""
    return panels.winners(_kpis(spark, data_dir))


def at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of apps with 10+ reviews and over 40% low ratings, and the worst two."""
    return panels.at_risk(_kpis(spark, data_dir))


def rating_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean rating over the last 180 days that have reviews."""
    return panels.rating_evolution(_daily(spark, data_dir))


def volume_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review counts with a trailing thirty-row moving average."""
    return panels.volume_moving_average(_daily(spark, data_dir))


def review_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mean daily review count of the last 30 active days against the 30 before."""
    return panels.review_momentum(_daily(spark, data_dir))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: least-squares trend of the daily mean rating over the last 90 active days."""
    return panels.rating_trend(_daily(spark, data_dir))


def rating_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and fitted daily mean rating at each point of the rating trend."""
    return panels.rating_trend_line(_daily(spark, data_dir))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row market report; its text is written beside it."""
    # Stored once, as both the KPIs and the daily metrics read the clean reviews.
    reviews = clean_reviews(spark, data_dir)
    report = panels.dashboard_report(
        kpi_ops.app_kpis(reviews, _clean_apps(spark, data_dir)), kpi_ops.daily_metrics(reviews)
    )
    stored = store_table(spark, data_dir, SERVING, "dashboard_report", report)
    store.write_fresh(panels.report_text(stored).coalesce(1),
                      workspace(spark, data_dir, SERVING, "dashboard_report_text"), "report", fmt="text")
    return stored


# Batch jobs -------------------------------------------------------------------

def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table with its row count, counted by Spark."""
    frames = [
        frame.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, frame in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def refresh_serving_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, then compute and store the app KPI and daily metric tables from the clean tables."""
    apps = clean_apps(spark, data_dir)
    reviews = clean_reviews(spark, data_dir)
    kpis = store_table(spark, data_dir, SERVING, "app_kpis", kpi_ops.app_kpis(reviews, apps))
    daily = store_table(spark, data_dir, SERVING, "daily_metrics", kpi_ops.daily_metrics(reviews))
    for name, table in (("app_kpis", kpis), ("daily_metrics", daily)):
        store.write_fresh(table, workspace(spark, data_dir, SERVING, f"{name}_csv"), name, fmt="csv",
                          options=CSV_OPTIONS)
    return _row_counts(spark, {"clean_apps": apps, "clean_reviews": reviews, "app_kpis": kpis,
                               "daily_metrics": daily})


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, serve, and store every dashboard dataset and the report; a failing step stops the run.

    Steps run in order and each stores its table before the next starts, so
    an exception leaves the earlier tables in place and names the failed step.
    """
    from appmart.plans import ingest

    stored: dict[str, DataFrame] = {}

    def step(name: str, build) -> DataFrame:
        try:
            stored[name] = store_table(spark, data_dir, SERVING, name, build())
        except Exception as err:
            raise RuntimeError(f"batch refresh stopped at step {name}") from err
        return stored[name]

    step("found_apps", lambda: ingest.search_app_ids(spark, data_dir))
    apps = step("clean_apps", lambda: _clean_apps(spark, data_dir))
    (review_records,) = inputs(spark, data_dir, "review_records")
    reviews = step("clean_reviews", lambda: clean_ops.clean_reviews(review_records, apps))
    kpis = step("app_kpis", lambda: kpi_ops.app_kpis(reviews, apps))
    daily = step("daily_metrics", lambda: kpi_ops.daily_metrics(reviews))
    top = step("top_apps_by_volume", lambda: panels.top_apps_by_volume(kpis))
    datasets = {
        "quality_vs_popularity": lambda: panels.quality_vs_popularity(kpis),
        "quadrant_thresholds": lambda: panels.quadrant_thresholds(kpis),
        "market_share": lambda: panels.market_share(top),
        "rating_histogram": lambda: kpi_ops.rating_histogram(reviews),
        "top_performers": lambda: panels.top_performers(kpis),
        "danger_zone": lambda: panels.danger_zone(kpis),
        "rating_evolution": lambda: panels.rating_evolution(daily),
        "volume_moving_average": lambda: panels.volume_moving_average(daily),
        "review_momentum": lambda: panels.review_momentum(daily),
        "rating_trend_line": lambda: panels.rating_trend_line(daily),
        "winners": lambda: panels.winners(kpis),
        "at_risk": lambda: panels.at_risk(kpis),
        "dashboard_report": lambda: panels.dashboard_report(kpis, daily),
    }
    for name, build in datasets.items():
        step(name, build)
    store.write_fresh(panels.report_text(stored["dashboard_report"]).coalesce(1),
                      workspace(spark, data_dir, SERVING, "dashboard_report_text"), "report", fmt="text")
    return _row_counts(spark, stored)
