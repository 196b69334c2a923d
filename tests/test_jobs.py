"""Approximate figures within their bounds, and the batch jobs' stored tables."""

from pyspark.sql import functions as F

from appmart.plans import serving, warehouse


def test_approximate_median_is_within_rank_bound(spark, sf001):
    values = sorted(r.num_reviews for r in serving._kpis(spark, sf001).where(F.col("num_reviews") >= 10).collect())
    got = serving.approx_quadrant_thresholds(spark, sf001).first()
    n = len(values)
    ranks = [k for k, v in enumerate(values, start=1) if v == got.median_reviews]
    assert ranks and any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)
    assert got.rating_threshold == 4.0


def test_approximate_distinct_counts_within_two_percent(spark, sf001):
    got = warehouse.approx_review_id_counts(spark, sf001).first()
    fact = warehouse.fact_reviews_incremental(spark, sf001).select(F.count_distinct("review_id")).first()[0]
    staged = warehouse.stg_reviews(spark, sf001).select(F.count_distinct("review_id")).first()[0]
    assert abs(got.fact_estimate - fact) <= 0.02 * fact
    assert abs(got.staging_estimate - staged) <= 0.02 * staged


def test_batch_jobs_store_their_tables(spark, small):
    serving_tables = {r.table_name: r.n_rows for r in serving.refresh_serving_layer(spark, small).collect()}
    assert set(serving_tables) == {"clean_apps", "clean_reviews", "app_kpis", "daily_metrics"}
    refreshed = {r.table_name: r.n_rows for r in serving.batch_refresh(spark, small).collect()}
    assert refreshed["app_kpis"] == serving_tables["app_kpis"] and refreshed["dashboard_report"] == 1
    assert len(refreshed) == 19
    built = {r.table_name: r.n_rows for r in warehouse.warehouse_build(spark, small).collect()}
    assert built["quality_report"] == 37 and built["dim_apps"] > 0 and built["fact_reviews"] > 0
    assert spark.table("fact_reviews").count() == built["fact_reviews"]
