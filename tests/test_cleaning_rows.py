"""Row cases of the cleaner, staging and fact on small tables built here (ids are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from appmart.operators import clean, staging, star

RECORD_SCHEMA = (
    "source_file string, line_no bigint, file_time timestamp_ntz, app_id string, reviewId string, "
    "userName string, content string, score string, thumbsUpCount string, at string"
)
T0 = dt.datetime(2025, 1, 1)
GOOD = "2024-05-01T10:00:00"


def _records(spark, rows):
    full = [("f1.jsonl", i + 1, T0, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RECORD_SCHEMA)


def _apps(spark):
    return spark.createDataFrame([("app.a", "App A: notes"), (None, "no id")], "appId string, title string")


CASES = [
    ("app.a", "r1", "u", "t", "5", "1", GOOD),
    ("app.a", "r1", "u", "t", "1", "1", GOOD),
    ("app.a", "r2", "u", "t", "9", "1", GOOD),
    ("app.a", "r2", "u", "t", "4", "1", GOOD),
    ("app.a", "r3", "u", "t", "4", "1", "bad date"),
    ("app.a", "r3", "u", "t", "3", "1", GOOD),
    ("app.a", None, "u", "t", "2", "1", GOOD),
    ("app.a", None, "u", "t", "5", "1", GOOD),
    ("app.a", "r4", None, None, "5", None, GOOD),
    ("app.x", "r5", "u", "t", "5", "1", GOOD),
    ("app.a", "r6", "u", "t", "5", "1", "2014-12-31T00:00:00"),
    ("app.a", "r7", "u", "t", "5", "1", "2018-12-31T00:00:00"),
    ("app.a", "r8", "u", "t", "5", "1", "2028-01-01T00:00:00"),
    (" app.a", "r9", "u", "t", "5", "1", GOOD),
    ("app.a", "r10", "u", "t", "3.6", "12.0", GOOD),
]


def test_cleaner_row_cases(spark):
    out = {r.reviewId: r for r in clean.clean_reviews(_records(spark, CASES), _apps(spark)).collect()}
    assert out["r1"].score == 5.0
    assert "r2" not in out  # the first copy (score 9) decides
    assert out["r3"].score == 3.0
    assert out[None].score == 2.0  # null ids form one group, its first row is kept
    assert (out["r4"].userName, out["r4"].content, out["r4"].thumbsUpCount) == ("Anonymous", "", 0)
    assert out["r5"].app_name == "Unknown"
    assert {"r6", "r7", "r8"} <= set(out)
    assert out["r9"].app_name == "Unknown"
    assert (out["r10"].score, out["r10"].thumbsUpCount) == (3.6, 12)


def _landing(spark, rows):
    recs = _records(spark, rows)
    return recs.select(
        "app_id", "reviewId", "userName", "score", "content", "thumbsUpCount", "at",
        F.col("file_time").alias("_loaded_at"), F.col("source_file").alias("_source_file"),
        F.col("line_no").alias("_line_no"),
    )


def test_staging_and_fact_row_cases(spark):
    staged = staging.stg_reviews(_landing(spark, CASES))
    out = {r.review_id: r for r in staged.collect()}
    assert out["r1"].rating == 5
    assert out["r2"].rating == 4  # validation comes before the dedup
    assert out["r3"].rating == 3
    assert None not in out
    assert (out["r4"].user_name, out["r4"].review_text, out["r4"].thumbs_up_count) == ("Anonymous", "", 0)
    assert "r5" in out and "r6" not in out and "r7" in out and "r8" in out and "r9" in out
    assert out["r10"].rating == 4
    apps = spark.createDataFrame(
        [("k1", "app.a", "d1")], "app_key string, app_id string, developer_key string"
    )
    fact = {r.review_id for r in star.fact_rows(staged, apps, star.dim_date(spark)).collect()}
    assert fact == {"r1", "r2", "r3", "r4", "r10"}


def test_rejected_plus_valid_is_the_input(spark):
    recs = _records(spark, CASES)
    valid = staging.filter_valid_reviews(recs).count()
    rejected = staging.rejected_reviews(recs)
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert valid + len(reasons) == len(CASES)
    assert reasons[3] == "bad_rating" and reasons[5] == "bad_time" and reasons[7] == "missing_review_id"
    assert reasons[11] == "too_old"


def test_clean_apps_first_record_of_latest_run(spark):
    schema = (
        "source_file string, record_no bigint, scraped_at timestamp_ntz, appId string, title string, "
        "developer string, score string, ratings string, installs string, genre string, price string"
    )
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)
    rows = [
        ("a.json", 1, t1, "app.a", "Old", "Dev", "4.0", "10", "1,000+", "Tools", "0"),
        ("b.json", 1, t2, "app.a", "New", None, "NaN", "1.2e3", "10M+", None, "$4.99"),
        ("b.json", 2, t2, "app.a", "Dup", "Dev", "4.0", "10", "1,000+", "Tools", "0"),
        ("b.json", 3, t2, None, "No id 1", "Dev", "", "123.0", "-5", "Tools", "Free"),
        ("b.json", 4, t2, None, "No id 2", "Dev", "", "", "", "Tools", "Free"),
    ]
    app_records = spark.createDataFrame(rows, schema)
    out = {r.appId: r for r in clean.clean_apps(app_records).collect()}
    assert len(out) == 2
    a = out["app.a"]
    assert (a.title, a.developer, a.score, a.ratings, a.installs, a.genre, a.price) == (
        "New", "Unknown", 0.0, 1200, 0, "Unknown", 4.99)
    assert (out[None].title, out[None].ratings, out[None].installs) == ("No id 1", 123, -5)


def test_staging_compares_only_reviews_landed_more_than_once(spark):
    landing = _landing(spark, CASES)
    staged = staging.first_valid_copies(landing)
    compared_all = staging.first_valid_copies(landing, broadcast_hashes=0)
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, compared_all.collect()))
    plan = staged._jdf.queryExecution().optimizedPlan()
    once, repeated = (plan.children().apply(i).toString() for i in range(2))
    assert "Window" not in once and "Window" in repeated
