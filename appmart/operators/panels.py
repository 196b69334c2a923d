"""Dashboard datasets and report figures derived from the serving tables.

Inputs are per-app KPIs and per-day metrics. Rankings use ``orderBy().limit()``,
which Spark runs as a per-task top-k followed by a merge. Windows without a
partition key appear only on the daily series or on top-k rows, whose sizes
do not grow with the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmart.functions import short_label
from appmart.operators.kpis import market_overview

CREDIBLE_REVIEWS = 10
RATED_REVIEWS = 20
RATING_LINE = 4.0
WINNER_RATING = 4.2
AT_RISK_LOW_SHARE = 40.0


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first n rows by ``order`` with a 1-based rank."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def short_labels(kpis: DataFrame) -> DataFrame:
    """The 12, 15, 20 and 30 character labels of every app."""
    return kpis.select(
        "app_id",
        *[short_label("title", n).alias(f"label{n}") for n in (12, 15, 20, 30)],
    )


def quality_vs_popularity(kpis: DataFrame, min_reviews: int = CREDIBLE_REVIEWS) -> DataFrame:
    """Credible apps with volume, rating, low share, a 12-character label and bubble size."""
    return kpis.where(F.col("num_reviews") >= min_reviews).select(
        "app_id",
        short_label("title", 12).alias("label"),
        "num_reviews",
        "avg_rating",
        "pct_low_ratings",
        (F.col("num_reviews") * F.lit(1.2)).alias("bubble_size"),
    )


def quadrant_thresholds(kpis: DataFrame, min_reviews: int = CREDIBLE_REVIEWS) -> DataFrame:
    """One row: exact median review count of credible apps and the fixed rating line."""
    return kpis.where(F.col("num_reviews") >= min_reviews).agg(
        F.median(F.col("num_reviews").cast("double")).alias("median_reviews"),
        F.lit(RATING_LINE).alias("rating_threshold"),
    )


def approx_quadrant_thresholds(kpis: DataFrame, min_reviews: int = CREDIBLE_REVIEWS,
                               accuracy: int = 10000) -> DataFrame:
    """One row: approximate median review count of credible apps (rank error about 1/accuracy)."""
    return kpis.where(F.col("num_reviews") >= min_reviews).agg(
        F.percentile_approx("num_reviews", 0.5, accuracy).cast("double").alias("median_reviews"),
        F.lit(RATING_LINE).alias("rating_threshold"),
    )


def top_apps_by_volume(kpis: DataFrame, n: int = 10) -> DataFrame:
    """The n most-reviewed apps, ties by app id, with a 15-character label."""
    top = _ranked(kpis, [F.desc("num_reviews"), F.asc("app_id")], n)
    return top.select("rank", "app_id", short_label("title", 15).alias("label"), "num_reviews")


def market_share(top_apps: DataFrame) -> DataFrame:
    """Each top app's share of the top apps' reviews, in percent."""
    total = Window.partitionBy()
    return top_apps.select(
        "rank", "app_id", "label", "num_reviews",
        (F.lit(100.0) * F.col("num_reviews") / F.sum("num_reviews").over(total)).alias("share_pct"),
    )


def top_performers(kpis: DataFrame, n: int = 5, min_reviews: int = RATED_REVIEWS) -> DataFrame:
    """The n best-rated apps among those with enough reviews."""
    rated = kpis.where(F.col("num_reviews") >= min_reviews)
    top = _ranked(rated, [F.desc("avg_rating"), F.asc("app_id")], n)
    return top.select("rank", "app_id", short_label("title", 20).alias("label"), "avg_rating", "num_reviews")


def danger_zone(kpis: DataFrame, n: int = 5, min_reviews: int = CREDIBLE_REVIEWS) -> DataFrame:
    """The n apps with the highest low-rating share among credible apps."""
    credible = kpis.where(F.col("num_reviews") >= min_reviews)
    top = _ranked(credible, [F.desc("pct_low_ratings"), F.asc("app_id")], n)
    return top.select("rank", "app_id", short_label("title", 20).alias("label"), "pct_low_ratings",
                      "num_reviews")


def _qualifying_top(qualifying: DataFrame, measure: str, n: int) -> DataFrame:
    """Best n qualifying apps with the count of all qualifying apps repeated on each row."""
    count = qualifying.agg(F.count(F.lit(1)).alias("n_qualifying"))
    top = _ranked(qualifying, [F.desc(measure), F.asc("app_id")], n)
    # The count is a single row, so attaching it never multiplies rows.
    return top.crossJoin(F.broadcast(count)).select(
        "rank", "app_id", short_label("title", 30).alias("label"), measure, "n_qualifying"
    )


def winner_apps(kpis: DataFrame) -> DataFrame:
    return kpis.where((F.col("num_reviews") >= RATED_REVIEWS) & (F.col("avg_rating") >= WINNER_RATING))


def at_risk_apps(kpis: DataFrame) -> DataFrame:
    return kpis.where(
        (F.col("num_reviews") >= CREDIBLE_REVIEWS) & (F.col("pct_low_ratings") > AT_RISK_LOW_SHARE)
    )


def winners(kpis: DataFrame, n: int = 3) -> DataFrame:
    """Count of winner apps (20+ reviews, rating 4.2+) and the best n of them."""
    return _qualifying_top(winner_apps(kpis), "avg_rating", n)


def at_risk(kpis: DataFrame, n: int = 2) -> DataFrame:
    """Count of apps at risk (10+ reviews, over 40% low ratings) and the worst n of them."""
    return _qualifying_top(at_risk_apps(kpis), "pct_low_ratings", n)


def last_rows(daily: DataFrame, n: int) -> DataFrame:
    """The last n rows of a daily series by date."""
    return daily.orderBy(F.desc("date")).limit(n)


def rating_evolution(daily: DataFrame, n: int = 180) -> DataFrame:
    """Daily mean rating over the last n days that have reviews."""
    return last_rows(daily, n).select("date", "daily_avg_rating")


def volume_moving_average(daily: DataFrame, width: int = 30) -> DataFrame:
    """Daily review counts with the mean over this row and up to width-1 rows before it."""
    w = Window.orderBy("date").rowsBetween(-(width - 1), 0)
    return daily.select("date", "daily_review_count", F.avg("daily_review_count").over(w).alias("ma_30"))


def review_momentum(daily: DataFrame, period: int = 30) -> DataFrame:
    """One row: mean daily count of the last ``period`` rows against the ``period`` rows before.

    The previous period is the first ``period`` rows among the last
    ``2 * period``, so with fewer rows the two periods overlap.
    """
    recent_rows = daily.select(
        "daily_review_count",
        F.row_number().over(Window.orderBy(F.desc("date"))).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    span = F.least(F.col("_n"), F.lit(2 * period))
    figures = recent_rows.agg(
        F.avg(F.when(F.col("_pos") <= period, F.col("daily_review_count"))).alias("recent"),
        F.avg(
            F.when((F.col("_pos") > span - period) & (F.col("_pos") <= span), F.col("daily_review_count"))
        ).alias("previous"),
    )
    return figures.select(
        F.col("recent").cast("double").alias("recent"),
        F.col("previous").cast("double").alias("previous"),
        F.when(
            F.col("previous") > 0, (F.col("recent") - F.col("previous")) / F.col("previous") * F.lit(100.0)
        ).otherwise(F.lit(0.0)).alias("momentum"),
    )


def momentum_by_group(daily: DataFrame, group: str, day: str, count: str, period: int = 30) -> DataFrame:
    """Per group: mean count of its last ``period`` active days against the ``period`` before, and the change.

    The same figure as :func:`review_momentum`, computed for every group at
    once. Windows are partitioned by the group and hold one row per active
    day, so no partition grows with the number of reviews.
    """
    latest_first = Window.partitionBy(group).orderBy(F.desc(day))
    rows = daily.select(
        group,
        count,
        F.row_number().over(latest_first).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy(group)).alias("_n"),
    )
    span = F.least(F.col("_n"), F.lit(2 * period))
    figures = rows.groupBy(group).agg(
        F.avg(F.when(F.col("_pos") <= period, F.col(count))).cast("double").alias("recent"),
        F.avg(F.when((F.col("_pos") > span - period) & (F.col("_pos") <= span), F.col(count)))
        .cast("double").alias("previous"),
    )
    return figures.select(
        group, "recent", "previous",
        F.when(F.col("previous") > 0, (F.col("recent") - F.col("previous")) / F.col("previous") * F.lit(100.0))
        .otherwise(F.lit(0.0)).alias("momentum"),
    )


def trend_points(daily: DataFrame, n: int = 90) -> DataFrame:
    """Rows of the rating trend: last n days, rated days only, with a 0-based position x."""
    rated = last_rows(daily, n).where(F.col("daily_avg_rating").isNotNull())
    return rated.select(
        "date",
        (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("x"),
        F.col("daily_avg_rating").alias("actual"),
    )


def rating_trend(daily: DataFrame, n: int = 90, min_points: int = 10) -> DataFrame:
    """Least-squares line of the daily mean rating over the last n rated days; no row for few points."""
    points = trend_points(daily, n)
    fit = points.agg(
        F.regr_slope("actual", "x").alias("slope"),
        F.regr_intercept("actual", "x").alias("intercept"),
        F.regr_r2("actual", "x").alias("_r2"),
        F.min("actual").alias("_lo"),
        F.max("actual").alias("_hi"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return fit.where(F.col("n_points") > min_points).select(
        "slope",
        "intercept",
        F.when(F.col("_lo") == F.col("_hi"), F.lit(0.0)).otherwise(F.col("_r2")).alias("r2"),
        (F.col("slope") * F.lit(1000.0)).alias("slope_x1000"),
        F.when(F.col("slope") > 0, F.lit("UP")).otherwise(F.lit("DOWN")).alias("direction"),
        F.col("n_points").cast("long").alias("n_points"),
    )


def rating_trend_line(daily: DataFrame, n: int = 90, min_points: int = 10) -> DataFrame:
    """Actual and fitted daily mean rating at each point of the rating trend."""
    fit = rating_trend(daily, n, min_points).select("slope", "intercept")
    return trend_points(daily, n).crossJoin(F.broadcast(fit)).select(
        "date", "x", "actual", (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted")
    )


def dashboard_report(kpis: DataFrame, daily: DataFrame) -> DataFrame:
    """One row: overview, winner and at-risk counts, momentum and trend figures."""
    overview = market_overview(kpis)
    counts = kpis.agg(
        F.count_if((F.col("num_reviews") >= RATED_REVIEWS) & (F.col("avg_rating") >= WINNER_RATING))
        .alias("n_winners"),
        F.count_if((F.col("num_reviews") >= CREDIBLE_REVIEWS) & (F.col("pct_low_ratings") > AT_RISK_LOW_SHARE))
        .alias("n_at_risk"),
    )
    momentum = review_momentum(daily).select("momentum")
    trend = rating_trend(daily).select("direction", "slope_x1000", "r2").withColumn("_one", F.lit(1))
    base = overview.crossJoin(counts).crossJoin(momentum).withColumn("_one", F.lit(1))
    return base.join(F.broadcast(trend), "_one", "left").select(
        "n_apps", "total_reviews", "mean_app_rating",
        F.col("n_winners").cast("long").alias("n_winners"),
        F.col("n_at_risk").cast("long").alias("n_at_risk"),
        "momentum", "direction", "slope_x1000", "r2",
    )


def report_text(report: DataFrame) -> DataFrame:
    """The report row rendered as lines of text."""
    return report.select(
        F.concat_ws(
            "\n",
            F.format_string("Apps reviewed: %d", "n_apps"),
            F.format_string("Total reviews: %d", "total_reviews"),
            F.format_string("Mean app rating: %.2f", "mean_app_rating"),
            F.format_string("Winners (20+ reviews, rating 4.2+): %d", "n_winners"),
            F.format_string("At risk (10+ reviews, over 40%% low ratings): %d", "n_at_risk"),
            F.format_string("Review momentum: %+.1f%%", "momentum"),
            F.when(
                F.col("direction").isNull(), F.lit("Rating trend: not enough days")
            ).otherwise(
                F.format_string("Rating trend: %s (slope x1000 %.3f, R2 %.3f)", "direction", "slope_x1000", "r2")
            ),
        ).alias("value")
    )
