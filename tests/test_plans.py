"""Physical plans: no Python evaluation, pruned scans, map-side limits and partial aggregation."""

from appmart.plans import ingest, serving, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation_in_batch_jobs(spark, small):
    jobs = [serving.clean_reviews, serving.app_kpis, serving.dashboard_report, ingest.newest_reviews_per_app,
            warehouse.parse_review_lines, warehouse.stg_reviews, warehouse.quality_report]
    for job in jobs:
        plan = _formatted(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_dedup_limits_rows_before_the_shuffle(spark, small):
    plan = _formatted(serving._clean_reviews(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_are_partial_before_exchange(spark, small):
    plan = _formatted(serving._kpis(spark, small))
    assert "HashAggregate" in plan and "partial_" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _formatted(serving.normalize_installs(spark, small))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "installs" in read_schema and "description" not in read_schema and "title" not in read_schema


def test_filter_reaches_the_scan(spark, small):
    plan = _formatted(ingest.search_app_ids(spark, small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "hit_rank" in pushed


def test_partitioned_writes_do_not_sort_rows_by_folder(spark, tmp_path):
    spark.sql(f"CREATE TABLE by_load (text STRING, load STRING) USING parquet PARTITIONED BY (load) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_load SELECT string(id), string(id % 3) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE by_load")
    assert "WriteFiles" in plan and "Sort" not in plan
