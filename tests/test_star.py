"""The review fact built from staged reviews and the dimensions."""

from appmart.operators import star


def test_reviews_are_not_shuffled_to_find_their_app(spark, capsys):
    staged = spark.range(3).selectExpr(
        "cast(id as string) as review_id", "concat('app', id) as app_id", "timestamp_ntz'2025-01-01 00:00:00' as reviewed_at"
    )
    apps = spark.range(2).selectExpr("concat('app', id) as app_id", "concat('k', id) as app_key", "'d' as developer_key")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    # As if the table of apps were larger than Spark broadcasts by itself.
    spark.conf.set(limit, "-1")
    try:
        fact = star.fact_rows(staged, apps, star.dim_date(spark), ["review_id", "app_key", "date_key"])
        fact.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert sorted(map(tuple, fact.collect())) == [("0", "k0", 20250101), ("1", "k1", 20250101)]
    finally:
        spark.conf.set(limit, before)
