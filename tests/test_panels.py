"""Dashboard figures on hand-made KPI and daily tables."""

import datetime as dt

from appmart.operators import kpis, panels

DAY0 = dt.date(2024, 1, 1)


def _daily(spark, counts, ratings=None):
    ratings = ratings or [3.0] * len(counts)
    rows = [(DAY0 + dt.timedelta(days=2 * i), c, r) for i, (c, r) in enumerate(zip(counts, ratings))]
    return spark.createDataFrame(rows, "date date, daily_review_count bigint, daily_avg_rating double")


def test_app_kpis_example(spark):
    reviews = spark.createDataFrame(
        [("a", f"r{i}", float(s), dt.datetime(2024, 1, i + 1)) for i, s in enumerate([5, 4, 1])],
        "app_id string, reviewId string, score double, at timestamp_ntz",
    )
    apps = spark.createDataFrame([("a", "A: x")], "appId string, title string")
    row = kpis.app_kpis(reviews, apps).first()
    assert (row.num_reviews, row.avg_rating, row.pct_low_ratings, row.title) == (3, 3.33, 33.33, "A: x")


def test_review_momentum_cases(spark):
    assert panels.review_momentum(_daily(spark, [2] * 30 + [3] * 30)).first().momentum == 50.0
    m = panels.review_momentum(_daily(spark, [1] * 10 + [4] * 30)).first().momentum
    assert abs(m - 100 / 3) < 1e-9
    assert panels.review_momentum(_daily(spark, [1, 5, 9] * 10)).first().momentum == 0.0
    empty = panels.review_momentum(_daily(spark, [1]).limit(0)).first()
    assert (empty.recent, empty.previous, empty.momentum) == (None, None, 0.0)


def test_rating_trend_cases(spark):
    line = panels.rating_trend(_daily(spark, [1] * 11, [1 + 0.25 * x for x in range(11)])).first()
    assert abs(line.slope - 0.25) < 1e-12 and abs(line.intercept - 1) < 1e-12
    assert abs(line.r2 - 1) < 1e-12 and line.direction == "UP" and line.n_points == 11
    flat = panels.rating_trend(_daily(spark, [1] * 12, [4.0] * 12)).first()
    assert (flat.slope, flat.r2, flat.direction) == (0.0, 0.0, "DOWN")
    assert panels.rating_trend(_daily(spark, [1] * 10)).count() == 0
    fitted = panels.rating_trend_line(_daily(spark, [1] * 11, [1 + 0.25 * x for x in range(11)])).collect()
    assert len(fitted) == 11 and all(abs(r.actual - r.fitted) < 1e-9 for r in fitted)


def test_moving_average_example(spark):
    out = [r.ma_30 for r in panels.volume_moving_average(_daily(spark, [2, 4, 9])).orderBy("date").collect()]
    assert out == [2.0, 3.0, 5.0]


def test_winner_and_at_risk_thresholds(spark):
    rows = [
        ("a", "A: one", 20, 4.2, 10.0),
        ("b", "B", 19, 4.9, 10.0),
        ("c", "C", 10, 3.0, 40.0),
        ("d", "D", 10, 3.0, 40.01),
        ("e", None, 30, 4.5, 50.0),
    ]
    k = spark.createDataFrame(rows, "app_id string, title string, num_reviews bigint, avg_rating double, "
                                    "pct_low_ratings double")
    w = panels.winners(k).collect()
    assert [(r.rank, r.app_id, r.n_qualifying) for r in w] == [(1, "e", 2), (2, "a", 2)]
    assert w[0].label is None and w[1].label == "A"
    r = panels.at_risk(k).collect()
    assert [(x.rank, x.app_id, x.n_qualifying) for x in r] == [(1, "e", 2), (2, "d", 2)]
    q = panels.quadrant_thresholds(k).first()
    assert (q.median_reviews, q.rating_threshold) == (19.0, 4.0)
    shares = panels.market_share(panels.top_apps_by_volume(k)).collect()
    assert abs(sum(s.share_pct for s in shares) - 100.0) < 1e-9


def test_momentum_by_group_matches_single_series(spark):
    rows = [("a", i, c) for i, c in enumerate([2] * 30 + [3] * 30)]
    rows += [("b", i, c) for i, c in enumerate([1] * 10 + [4] * 30)]
    rows += [("c", 0, 5)]
    daily = spark.createDataFrame(rows, "g string, day int, n bigint")
    out = {r.g: r for r in panels.momentum_by_group(daily, "g", "day", "n").collect()}
    assert out["a"].momentum == 50.0
    assert abs(out["b"].momentum - 100 / 3) < 1e-9
    assert (out["c"].recent, out["c"].previous, out["c"].momentum) == (5.0, 5.0, 0.0)
