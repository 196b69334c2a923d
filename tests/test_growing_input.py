"""Stored tables carry on when new deliveries arrive in the same folder."""

from pyspark.sql import functions as F

from appmart.plans import warehouse
from appmart.session import workspace
from appmart.sources import store


def _write(spark, source, target, files, batches, runs):
    """Copy the tables up to a number of review files, batch times and catalogue runs."""
    for name, column, n in (("review_records", "file_time", files), ("review_lines", "file_time", batches),
                            ("app_records", "scraped_at", runs)):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        times = [r[0] for r in table.select(column).distinct().orderBy(column).limit(n).collect()]
        table.where(F.col(column) <= F.lit(str(times[-1])).cast("timestamp_ntz")).write.mode("overwrite").parquet(
            f"{target}/{name}.parquet"
        )


def test_new_deliveries_are_added_and_a_new_catalogue_is_taken(spark, small, tmp_path):
    folder = str(tmp_path / "data")
    _write(spark, small, folder, files=16, batches=1, runs=3)
    before = warehouse.fact_reviews_incremental(spark, folder).count()
    place = workspace(spark, folder, "warehouse", "fact_reviews")
    parts = store.current_parts(spark, place)
    oldest = warehouse.dim_apps(spark, folder).agg(F.max("updated_at")).first()[0]

    _write(spark, small, folder, files=18, batches=1, runs=3)
    fact = warehouse.fact_reviews_incremental(spark, folder)
    assert workspace(spark, folder, "warehouse", "fact_reviews") == place
    assert set(parts) < set(store.current_parts(spark, place))
    assert fact.count() > before
    assert fact.count() == fact.select("review_id").distinct().count()
    full = warehouse.fact_reviews_full(spark, folder)
    assert fact.select(full.columns).exceptAll(full).isEmpty() and full.exceptAll(fact.select(full.columns)).isEmpty()
    assert warehouse.check_no_ghost_rows(spark, folder).isEmpty()

    _write(spark, small, folder, files=18, batches=1, runs=5)
    assert warehouse.dim_apps(spark, folder).agg(F.max("updated_at")).first()[0] > oldest
    assert warehouse._dimensions(spark, folder)["dim_apps"].agg(F.max("updated_at")).first()[0] > oldest


def test_late_files_enter_the_latest_versions(spark, small, tmp_path):
    folder, fresh = str(tmp_path / "data"), str(tmp_path / "fresh")
    _write(spark, small, folder, files=1000, batches=1, runs=1)
    before = warehouse.upsert_latest_review_versions(spark, folder).count()

    # Older batches arrive, and a made-up second file of the last load, which replaces that load's reviews.
    _write(spark, small, folder, files=1000, batches=1000, runs=1)
    records = spark.read.parquet(f"{small}/review_records.parquet")
    last = records.agg(F.max("file_time")).first()[0]
    records.where(F.col("file_time") == F.lit(str(last)).cast("timestamp_ntz")).withColumn(
        "source_file", F.lit("zz_second.json")
    ).write.mode("append").parquet(f"{folder}/review_records.parquet")
    latest = warehouse.upsert_latest_review_versions(spark, folder)
    assert latest.count() > before
    assert latest.where("_source_file = 'zz_second.json'").count() > 0
    staged = warehouse.stg_reviews(spark, folder)
    assert {r[0] for r in latest.select("review_id").collect()} == {r[0] for r in staged.select("review_id").collect()}

    for name in ("review_records", "review_lines"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{fresh}/{name}.parquet")
    at_once = warehouse.upsert_latest_review_versions(spark, fresh)
    assert sorted(map(str, latest.collect())) == sorted(map(str, at_once.collect()))
    assert warehouse.upsert_latest_review_versions(spark, folder).count() == latest.count()


def test_a_part_with_a_new_column_gives_it_to_the_whole_table(spark, tmp_path):
    place = str(tmp_path / "table")
    store.write_version(spark.sql("select 1 as id"), place, "first")
    table = store.append_part(spark.sql("select 2 as id, 'x' as added"), place, "second")
    assert sorted(map(tuple, table.collect())) == [(1, None), (2, "x")]
