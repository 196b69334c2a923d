"""Data-quality checks seen passing and failing on hand-made tables."""

from appmart.operators import quality as q


def _fact(spark, rows):
    return spark.createDataFrame(rows, "review_id string, app_key string, rating int")


def test_relationship_passes_null_but_orphan_check_fails_it(spark):
    fact = _fact(spark, [("r1", None, 5), ("r2", "k1", 4), ("r3", "k9", 4)])
    apps = spark.createDataFrame([("k1",)], "app_key string")
    orphans = {r.review_id for r in q.check_no_orphans(fact, apps).collect()}
    assert orphans == {"r1", "r3"}


def test_dominant_rating(spark):
    passing = _fact(spark, [(f"r{i}", "k", 5) for i in range(19)] + [("x", "k", 1)])
    assert q.check_dominant_rating(passing).count() == 0
    failing = _fact(spark, [(f"r{i}", "k", 5) for i in range(20)] + [("x", "k", 1)])
    row = failing.transform(q.check_dominant_rating).first()
    assert (row.rating, row.n, row.pct) == (5, 20, 95.2)


def test_ghost_rows(spark):
    three = _fact(spark, [("a", "k", 1), ("b", "k", 1), ("c", "k", 1)])
    two = _fact(spark, [("a", "k", 1), ("b", "k", 1), (None, "k", 1)])
    assert [tuple(r) for r in q.check_no_ghost_rows(three, two).collect()] == [(3, 2)]
    assert q.check_no_ghost_rows(two, three).count() == 0


def _warehouse(spark, corrupt):
    # Made-up warehouse tables; ``corrupt`` injects one violation of every declared kind.
    apps = [("k1", "app.a", "d1", "c1", True), ("k2", "app.b", "d1", "c1", False)]
    if corrupt:
        apps += [("k2", None, "d9", None, None)]
    tables = {
        "raw_apps_catalog": spark.createDataFrame(
            [("app.a", "A"), ("app.b", "B")] + ([("app.a", None)] if corrupt else []), "appId string, title string"),
        "raw_apps_reviews": spark.createDataFrame([("r1", "5"), ("r2", None if corrupt else "4")],
                                                  "reviewId string, score string"),
        "dim_apps": spark.createDataFrame(
            apps, "app_key string, app_id string, developer_key string, category_key string, is_paid boolean"),
        "dim_developers": spark.createDataFrame([("d1", "Dev", True)],
                                                "developer_key string, developer_name string, is_current boolean"),
        "dim_categories": spark.createDataFrame([("c1", "Tools")], "category_key string, category_name string"),
        "dim_date": spark.createDataFrame([(20240101,), (20240102,)], "date_key int"),
        "fact_reviews": spark.createDataFrame(
            [("r1", "k1", "d1", 20240101, 5), ("r2", "k2", "d1", 20240102, 4)]
            + ([("r2", "k7", "d1", 20990101, None)] if corrupt else []),
            "review_id string, app_key string, developer_key string, date_key int, rating int"),
    }
    staged = spark.createDataFrame([("r1",), ("r2",)] if corrupt else [("r1",), ("r2",), ("r3",)], "review_id string")
    return tables, staged


def test_the_report_counts_missing_and_unknown_app_keys_as_orphans(spark):
    tables, staged = _warehouse(spark, corrupt=True)
    missing = spark.createDataFrame([("r8", None, "d1", 20240101, 3), ("r9", None, "d1", 20240101, 3)],
                                    tables["fact_reviews"].schema)
    tables["fact_reviews"] = tables["fact_reviews"].unionByName(missing)
    (row,) = q.quality_report(tables, staged).where("check_name = 'no_orphan_reviews'").collect()
    assert row.failures == q.check_no_orphans(tables["fact_reviews"], tables["dim_apps"]).count() == 3
    assert row.column_name is None and not row.passed


def test_every_check_passes_on_clean_tables(spark):
    tables, staged = _warehouse(spark, corrupt=False)
    report = q.quality_report(tables, staged).collect()
    assert len(report) == 37 and all(r.passed for r in report)


def test_every_kind_of_check_fails_on_corrupted_tables(spark):
    tables, staged = _warehouse(spark, corrupt=True)
    nulls = {(r.table_name, r.column_name): r.failures for r in q.check_not_null(tables).collect()}
    assert nulls[("raw_apps_catalog", "title")] == 1 and nulls[("raw_apps_reviews", "score")] == 1
    assert nulls[("dim_apps", "app_id")] == 1 and nulls[("fact_reviews", "rating")] == 1
    unique = {(r.table_name, r.column_name, r.value): r.n for r in q.check_unique(tables).collect()}
    assert unique == {("raw_apps_catalog", "appId", "app.a"): 2, ("dim_apps", "app_key", "k2"): 2,
                      ("fact_reviews", "review_id", "r2"): 2}
    orphans = {(r.table_name, r.column_name, r.value): r.n for r in q.check_relationships(tables).collect()}
    assert orphans == {("dim_apps", "developer_key", "d9"): 1, ("fact_reviews", "app_key", "k7"): 1,
                       ("fact_reviews", "date_key", "20990101"): 1}
    assert q.check_no_ghost_rows(tables["fact_reviews"], staged).count() == 0  # 2 distinct ids each
    report = {(r.table_name, r.check_name, r.column_name): r for r in q.quality_report(tables, staged).collect()}
    assert len(report) == 37
    assert report[("fact_reviews", "unique", "review_id")].failures == 1
    assert report[("fact_reviews", "relationships", "app_key")].failures == 1
    assert report[("fact_reviews", "no_orphan_reviews", None)].failures == 1
    assert report[("dim_apps", "accepted_values", "is_paid")].passed
    assert sum(not r.passed for r in report.values()) >= 8


def test_ids_of_the_fact_are_shuffled_once_for_both_tests(spark, tmp_path):
    spark.range(100).selectExpr("string(id % 90) review_id", "string(id) app_key").write.parquet(f"{tmp_path}/fact")
    fact = spark.read.parquet(f"{tmp_path}/fact")
    tables = dict.fromkeys(["raw_apps_catalog", "dim_apps", "dim_categories", "dim_date"], spark.range(1).selectExpr(
        "id appId", "id app_key", "id app_id", "id category_key", "id category_name", "id date_key"))
    repeated = q.check_unique({**tables, "fact_reviews": fact}).where("table_name = 'fact_reviews'")
    both = repeated.selectExpr("count(*)").union(q.check_no_ghost_rows(fact, fact.limit(80)).selectExpr("count(*)"))
    assert [r[0] for r in both.collect()] == [10, 1]
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()
