"""Batch line parsing, file-once landing, and the incremental fact laws."""

import datetime as dt

from pyspark.sql import functions as F

from appmart.plans import warehouse
from appmart.sources.review_lines import malformed_lines, parse_review_lines, resolve_batch_aliases

LINE_SCHEMA = "source_file string, file_time timestamp_ntz, line_no bigint, line string"
T1 = dt.datetime(2025, 2, 1)


def _lines(spark, texts, name="b1.jsonl", t=T1):
    return spark.createDataFrame([(name, t, i + 1, x) for i, x in enumerate(texts)], LINE_SCHEMA)


def test_alias_resolution_prefers_canonical_then_first_alias(spark):
    # Made-up batch lines with drifting field names.
    texts = [
        '{"id": "r1", "rating": 4, "stars": 2, "body": "ok", "created_at": "2025-01-15T10:30:00", '
        '"author": "x", "application_id": "app.a", "extra": 1}',
        '{"id": "r2", "rating": "five", "text": "bad \\"q\\"", "date": {"$date": 1736937000000}}',
        "   ",
        '{"id": "r3", "rating": 4.5',
        "[1, 2]",
    ]
    out = {r.reviewId: r for r in parse_review_lines(_lines(spark, texts)).collect()}
    assert set(out) == {"r1", "r2"}
    assert (out["r1"].score, out["r1"].content, out["r1"].app_id, out["r1"].userName) == ("4", None, "app.a", "x")
    assert out["r2"].score == "five" and out["r2"].content == 'bad "q"'
    assert out["r2"].at is None  # "created_at" precedes "date", and r2 has no created_at
    assert out["r1"].at == "2025-01-15T10:30:00"
    assert sorted(r.line_no for r in malformed_lines(_lines(spark, texts)).collect()) == [4, 5]
    aliases = {r.canonical: r for r in resolve_batch_aliases(_lines(spark, texts)).collect()}
    assert aliases["score"].source_field == "rating" and aliases["score"].renamed
    assert aliases["content"].source_field == "text"
    assert aliases["at"].source_field == "created_at"
    assert aliases["thumbsUpCount"].source_field is None and aliases["thumbsUpCount"].renamed is False
    # Unused fields: stars, body, date, extra.
    assert aliases["score"].n_extra == 4


def test_landing_is_idempotent_and_incremental_equals_full(spark, small):
    first = warehouse.land_review_batches(spark, small)
    rows = sorted((tuple(r) for r in first.collect()), key=repr)
    again = sorted((tuple(r) for r in warehouse.land_review_batches(spark, small).collect()), key=repr)
    assert rows == again
    keys = first.groupBy("_source_file", "_line_no").count().where(F.col("count") > 1)
    assert keys.count() == 0
    incremental = warehouse.fact_reviews_incremental(spark, small)
    full = warehouse.fact_reviews_full(spark, small)
    assert sorted(map(tuple, incremental.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    staged_ids = {r.review_id for r in warehouse.stg_reviews(spark, small).collect()}
    latest_ids = {r.review_id for r in warehouse.upsert_latest_review_versions(spark, small).collect()}
    assert staged_ids == latest_ids


def test_quality_report_has_all_tests(spark, small):
    report = warehouse.quality_report(spark, small).collect()
    assert len(report) == 37
    assert {r.check_name for r in report} == {
        "not_null", "unique", "accepted_values", "relationships", "no_orphan_reviews",
        "rating_distribution_sane", "no_data_loss",
    }


def test_incremental_fact_resumes_after_a_stop(spark, small):
    import uuid

    old_tag = spark.conf.get("spark.appmart.run.tag")
    spark.conf.set("spark.appmart.run.tag", f"resume-{uuid.uuid4().hex}")
    try:
        landing = warehouse._review_landing(spark, small).table()
        loads = warehouse._loads(landing)
        middle = loads[len(loads) // 2]
        # A run that stopped after the middle load: only those loads had been landed.
        first = warehouse._fact_incremental(spark, small, landing.where(F.col("_loaded_at") <= F.lit(str(middle))
                                                                          .cast("timestamp_ntz")))
        assert first.where(F.col("_loaded_at") > F.lit(str(middle)).cast("timestamp_ntz")).count() == 0
        # The resumed run also compacts the table into one folder.
        resumed = warehouse._fact_incremental(spark, small, landing, compact_after=2)
        full = warehouse.fact_reviews_full(spark, small)
        assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
        from appmart.session import workspace
        from appmart.sources import store

        assert len(store.current_parts(spark, workspace(spark, small, "warehouse", "fact_reviews"))) == 1
    finally:
        spark.conf.set("spark.appmart.run.tag", old_tag)


def test_incremental_fact_upserts_colliding_review_ids(spark, small):
    import uuid

    from appmart.operators import incremental as inc
    from appmart.operators import staging as stg
    from appmart.operators import star

    old_tag = spark.conf.get("spark.appmart.run.tag")
    spark.conf.set("spark.appmart.run.tag", f"collide-{uuid.uuid4().hex}")
    try:
        landing = warehouse._review_landing(spark, small).table()
        loads = warehouse._loads(landing)
        middle = F.lit(str(loads[len(loads) // 2])).cast("timestamp_ntz")
        first = warehouse._fact_incremental(spark, small, landing.where(F.col("_loaded_at") <= middle))
        first_rows = first.collect()
        mark = max(r._loaded_at for r in first_rows)
        # The earliest file disappears from the landing table, so re-sent copies become first copies.
        shrunk = landing.where(F.col("_loaded_at") != F.lit(str(loads[0])).cast("timestamp_ntz"))
        dims = warehouse._dimensions(spark, small)
        delta = star.fact_rows(stg.stg_reviews(shrunk).where(F.col("_loaded_at") > F.lit(str(mark))
                                                              .cast("timestamp_ntz")),
                               dims["dim_apps"], dims["dim_date"])
        first_frame = spark.createDataFrame(first_rows, first.schema)
        assert delta.join(first_frame, "review_id", "left_semi").count() > 0
        expected = inc.upsert_by_key(first_frame, delta, "review_id")
        resumed = warehouse._fact_incremental(spark, small, shrunk)
        assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    finally:
        spark.conf.set("spark.appmart.run.tag", old_tag)


def test_latest_versions_compaction_keeps_the_result(spark, small):
    import uuid

    from appmart.session import workspace
    from appmart.sources import store

    old_tag = spark.conf.get("spark.appmart.run.tag")
    spark.conf.set("spark.appmart.run.tag", f"compact-{uuid.uuid4().hex}")
    try:
        landing = warehouse._review_landing(spark, small).table()
        loads = warehouse._loads(landing)
        middle = F.lit(str(loads[len(loads) // 2])).cast("timestamp_ntz")
        warehouse._latest_versions(spark, small, landing.where(F.col("_loaded_at") <= middle), compact_after=2)
        compacted = warehouse._latest_versions(spark, small, landing, compact_after=2)
        table_dir = workspace(spark, small, "warehouse", "latest_review_versions")
        assert len(store.current_parts(spark, table_dir)) == 1
        again = warehouse._latest_versions(spark, small, landing, compact_after=2)
        want = warehouse.stg_reviews(spark, small).select("review_id").distinct().count()
        rows = sorted(map(tuple, compacted.collect()), key=repr)
        assert rows == sorted(map(tuple, again.collect()), key=repr) and len(rows) == want
    finally:
        spark.conf.set("spark.appmart.run.tag", old_tag)
