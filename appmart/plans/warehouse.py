"""Landing, staging, star-schema, incremental and data-quality jobs.

Stored state lives in the workspace of the input folder:

* ``landing/apps_catalog``  the landing catalogue (replaced by every load)
* ``landing/reviews``       review files, then batches (each file name once)
* ``landing/review_files``  review files only
* ``warehouse/*``           developer history, dimensions, facts and reports

Jobs that maintain state resume from it: a rerun with no new input changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmart.functions import ntz_literal, round2
from appmart.operators import history as history_ops
from appmart.operators.dedup import keep_first
from appmart.operators import incremental as inc
from appmart.operators import quality as q
from appmart.operators import staging as stg
from appmart.operators import star
from appmart.operators.ingest import METADATA_FIELDS
from appmart.operators.landing import ReviewLanding, catalog_run_rows, stamp_lineage as stamp
from appmart.plans.common import inputs, store_table, stored_table
from appmart.session import workspace
from appmart.sources import store
from appmart.sources.review_lines import malformed_lines
from appmart.sources.review_lines import parse_review_lines as parse_lines
from appmart.sources.review_lines import resolve_batch_aliases as resolve_aliases

LANDING = "landing"
WAREHOUSE = "warehouse"
CATALOG_SCHEMA = (
    ", ".join(f"{c} STRING" for c in METADATA_FIELDS) + ", _loaded_at TIMESTAMP_NTZ, _source_file STRING, _seq BIGINT"
)


# Landing -------------------------------------------------------------------

def stamp_lineage(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Review records stamped with one load time (default: the latest file time) and their file's base name."""
    (records,) = inputs(spark, data_dir, "review_records")
    if loaded_at is None:
        loaded_at = records.agg(F.max("file_time")).first()[0]
    return stamp(records, loaded_at)


def land_app_catalog(spark: SparkSession, data_dir: str, run=None) -> DataFrame:
    """Replace the landing catalogue with one scrape run (default the latest); a missing run changes nothing."""
    (app_records,) = inputs(spark, data_dir, "app_records")
    if run is None:
        run = app_records.agg(F.max("scraped_at")).first()[0]
    rows = catalog_run_rows(app_records, run)
    if run is None or rows.isEmpty():
        current = stored_table(spark, data_dir, LANDING, "apps_catalog")
        return current if current is not None else spark.createDataFrame([], CATALOG_SCHEMA)
    return store_table(spark, data_dir, LANDING, "apps_catalog", rows)


def landing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing catalogue of the latest run, loading it when none or an older run is stored."""
    current = stored_table(spark, data_dir, LANDING, "apps_catalog")
    if current is not None:
        (app_records,) = inputs(spark, data_dir, "app_records")
        newest = app_records.agg(F.max("scraped_at")).first()[0]
        if newest is None or current.agg(F.max("_loaded_at")).first()[0] == newest:
            return current
    return land_app_catalog(spark, data_dir)


def land_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every scraped review file once; returns the landing table after all files."""
    (records,) = inputs(spark, data_dir, "review_records")
    landing = ReviewLanding(spark, workspace(spark, data_dir, LANDING, "review_files"))
    landing.land_review_files(records)
    return landing.table()


def _review_landing(spark: SparkSession, data_dir: str) -> ReviewLanding:
    """The landing review table with the review files and then the batch deliveries landed."""
    records, lines = inputs(spark, data_dir, "review_records", "review_lines")
    landing = ReviewLanding(spark, workspace(spark, data_dir, LANDING, "reviews"))
    landing.land_review_files(records)
    landing.land_review_batches(lines)
    return landing


def land_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the review files, then the batch deliveries with resolved field names; returns the whole table."""
    return _review_landing(spark, data_dir).table()


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical review fields of every batch line; malformed lines go to the quarantine table."""
    (lines,) = inputs(spark, data_dir, "review_lines")
    store.write_fresh(malformed_lines(lines), workspace(spark, data_dir, LANDING, "review_lines_quarantine"),
                      "quarantine")
    return parse_lines(lines)


def resolve_batch_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch delivery and canonical review field: which source field feeds it."""
    (lines,) = inputs(spark, data_dir, "review_lines")
    return resolve_aliases(lines)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both landing tables and of landed reviews per source file."""
    catalog = landing_catalog(spark, data_dir)
    reviews = _review_landing(spark, data_dir).table()
    null_file = F.lit(None).cast("string").alias("source_file")
    return (
        catalog.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("apps_catalog").alias("table_name"), null_file, "n_rows")
        .unionByName(reviews.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit("apps_reviews").alias("table_name"), null_file, "n_rows"))
        .unionByName(reviews.groupBy(F.col("_source_file").alias("source_file")).agg(
            F.count(F.lit(1)).alias("n_rows")).select(F.lit("apps_reviews").alias("table_name"),
                                                      "source_file", "n_rows"))
    )


# Validation and staging ------------------------------------------------------

def filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records passing the validity rules, before any deduplication."""
    (records,) = inputs(spark, data_dir, "review_records")
    return stg.filter_valid_reviews(records)


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records that fail validation, written to the quarantine table."""
    (records,) = inputs(spark, data_dir, "review_records")
    return store_table(spark, data_dir, WAREHOUSE, "rejected_reviews", stg.rejected_reviews(records))


def stg_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged catalogue of the landing table: one typed row per trimmed app id."""
    return stg.stg_apps(landing_catalog(spark, data_dir))


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews of the landing table: the earliest landed valid copy per review id."""
    return stg.stg_reviews(_review_landing(spark, data_dir).table())


# Dimensions ------------------------------------------------------------------

def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension keyed by the MD5 of the name."""
    return star.dim_categories(stg_apps(spark, data_dir))


def snapshot_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every catalogue run to the developer history in time order, storing it after each run."""
    (app_records,) = inputs(spark, data_dir, "app_records")
    return apply_developer_runs(spark, app_records, workspace(spark, data_dir, WAREHOUSE, "developer_history"))


def apply_developer_runs(spark: SparkSession, app_records: DataFrame, table_dir: str) -> DataFrame:
    """Apply the catalogue runs in ``app_records`` that the history in ``table_dir`` hasn't seen, one at a time."""
    names = history_ops.developer_names_by_run(app_records).cache()
    runs = [r[0] for r in app_records.select("scraped_at").distinct().orderBy("scraped_at").collect()]
    progress_file = f"{table_dir}/_APPLIED"
    applied = store.read_text_file(spark, progress_file)
    history = store.read_current(spark, table_dir)
    if history is None:
        history = spark.createDataFrame([], history_ops.HISTORY_SCHEMA)
    for i, run in enumerate(runs):
        if applied is not None and run.isoformat() <= applied:
            continue
        run_names = names.where(F.col("scraped_at") == ntz_literal(run))
        history = store.write_version(history_ops.apply_snapshot(history, run_names, run), table_dir,
                                      f"run{i:04d}")
        store.write_text_file(spark, progress_file, run.isoformat())
    names.unpersist()
    return history


def developer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 developer history after every catalogue run."""
    return snapshot_developers(spark, data_dir)


def dim_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every developer version with its hashed key and current flag."""
    return star.dim_developers(developer_history(spark, data_dir))


def dim_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App dimension with hashed keys and keys of the current developer and the category."""
    apps = stg_apps(spark, data_dir)
    return star.dim_apps(apps, dim_developers(spark, data_dir), star.dim_categories(apps))


def _dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four dimensions, built and stored once for each catalogue run and reused until the next."""
    names = ("dim_developers", "dim_categories", "dim_apps")
    stored = {name: stored_table(spark, data_dir, WAREHOUSE, name) for name in names}
    built_from = None if stored["dim_apps"] is None else stored["dim_apps"].agg(F.max("updated_at")).first()[0]
    newest = landing_catalog(spark, data_dir).agg(F.max("_loaded_at")).first()[0]
    if any(frame is None for frame in stored.values()) or built_from != newest:
        apps = stg_apps(spark, data_dir)
        developers = store_table(spark, data_dir, WAREHOUSE, "dim_developers", dim_developers(spark, data_dir))
        categories = store_table(spark, data_dir, WAREHOUSE, "dim_categories", star.dim_categories(apps))
        app_dim = store_table(spark, data_dir, WAREHOUSE, "dim_apps",
                              star.dim_apps(apps, developers, categories))
        stored = {"dim_developers": developers, "dim_categories": categories, "dim_apps": app_dim}
    return {**stored, "dim_date": star.dim_date(spark)}


def _upsert_stored(table: DataFrame | None, table_dir: str, delta: DataFrame, key: str, label: str,
                   mark_column: str = "_loaded_at"):
    """Upsert ``delta`` into a stored table, writing only the delta when no key collides.

    The delta is written first as a folder of the table, then checked against
    the table's keys; its largest ``mark_column`` is returned. With
    all keys new and equal columns the folder becomes one more part of the
    table; otherwise the table is rewritten with the delta's rows replacing
    those of equal key. Returns the table and the delta's largest mark.
    """
    spark = delta.sparkSession
    if table is None:
        table = store.write_version(delta, table_dir, label)
        return table, table.agg(F.max(mark_column)).first()[0]
    part_dir = store.new_part_path(table_dir, label)
    delta.write.mode("errorifexists").parquet(part_dir)
    part = spark.read.parquet(part_dir)
    same_columns = [(f.name, f.dataType) for f in part.schema.fields] == [
        (f.name, f.dataType) for f in table.schema.fields
    ]
    mark = part.agg(F.max(mark_column)).first()[0]
    # The table's keys are probed against the delta's keys, so only the small delta is hashed.
    collides = not table.select(key).join(part.select(key), key, "left_semi").isEmpty()
    if same_columns and not collides:
        store.adopt_part(spark, table_dir, part_dir)
        return store.read_current(spark, table_dir), mark
    return store.write_version(inc.upsert_by_key(table, part, key), table_dir, label), mark


# Facts -------------------------------------------------------------------------

def fact_reviews_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the review fact, stored as a table."""
    landing = _review_landing(spark, data_dir).table()
    apps = stg_apps(spark, data_dir)
    developers = dim_developers(spark, data_dir)
    app_dim = star.dim_apps(apps, developers, star.dim_categories(apps))
    fact = star.fact_rows(stg.stg_reviews(landing), app_dim, star.dim_date(spark))
    return store_table(spark, data_dir, WAREHOUSE, "fact_reviews_full", fact)


def _loads(landing: DataFrame) -> list:
    return [r[0] for r in landing.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]


def _load_label(load) -> str:
    return load.strftime("%Y%m%dT%H%M%S%f")


def _write_by_load(rows: DataFrame, folder: str) -> None:
    """Write rows into one sub-folder per load time (``_load=<label>``); the files keep every column."""
    label = F.date_format("_loaded_at", "yyyyMMdd'T'HHmmssSSSSSS")
    rows.withColumn("_load", label).write.mode("errorifexists").partitionBy("_load").parquet(folder)


def fact_reviews_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed loads in time order with a high-water mark and an upsert by review id.

    Staged reviews are computed once over everything landed: the earliest valid
    copy of a review never changes when later loads arrive, so the staging seen
    after load k is exactly the staged rows loaded at or before load k. With
    the dimensions fixed during a run, the delta of each pending load is then
    the staged rows of that load, so all pending deltas are computed in one
    job, written one folder per load, and added to the table load by load:
    the stored fact after every load is a list of folders, and a rerun resumes
    after the last load recorded. If a delta would replace stored review ids,
    the loads are applied one at a time with the upsert instead.
    """
    landing = _review_landing(spark, data_dir)
    return _fact_incremental(spark, data_dir, landing.table(), files=landing.landed_files())


def _fact_incremental(spark: SparkSession, data_dir: str, landing: DataFrame,
                      compact_after: int = 32, files: DataFrame | None = None) -> DataFrame:
    """The incremental fact over ``landing``, the landing review table after all loads.

    ``files`` is the list of landed files, which otherwise is taken from the
    rows of ``landing``.

    After a run that leaves more than ``compact_after`` folders in the table,
    the fact is rewritten as one folder, so reads do not list ever more parts.
    """
    dims = _dimensions(spark, data_dir)
    table_dir = workspace(spark, data_dir, WAREHOUSE, "fact_reviews")
    progress_file = f"{table_dir}/_APPLIED"
    applied = store.read_text_file(spark, progress_file)
    fact = store.read_current(spark, table_dir)
    loads = [load for load in _loads(landing if files is None else files)
             if applied is None or load.isoformat() > applied]
    if not loads and fact is not None:
        return fact
    staged = _staged_reviews(spark, data_dir, landing, files)
    mark = None if fact is None else fact.agg(F.max("_loaded_at")).first()[0]
    if loads:
        pending = inc.high_water_delta(staged, mark).where(
            F.col("_loaded_at") <= ntz_literal(loads[-1])
        )
        delta = star.fact_rows(pending, dims["dim_apps"], dims["dim_date"])
        collides = mark is not None and not (
            fact.select("review_id").join(delta.select("review_id"), "review_id", "left_semi").isEmpty()
        )
        if collides:
            return _fact_load_by_load(spark, staged, dims, fact, mark, loads, table_dir, progress_file)
        batch_dir = store.new_part_path(table_dir, f"loads-{_load_label(loads[0])}-{_load_label(loads[-1])}")
        _write_by_load(delta, batch_dir)
        replace = mark is None
        for load in loads:
            part = f"{batch_dir}/_load={_load_label(load)}"
            if store.exists(spark, part):
                store.adopt_part(spark, table_dir, part, replace=replace)
                replace = False
            store.write_text_file(spark, progress_file, load.isoformat())
        fact = store.read_current(spark, table_dir)
        if fact is not None and len(store.current_parts(spark, table_dir)) > compact_after:
            fact = store.write_version(fact, table_dir, "compacted")
    if fact is None:
        fact = store.write_version(
            star.fact_rows(staged.limit(0), dims["dim_apps"], dims["dim_date"]), table_dir, "empty"
        )
    return fact


STAGED_FILES_SCHEMA = "_source_file STRING, _loaded_at TIMESTAMP_NTZ"


# Review ids that a join may send to every executor: some 50 MB.
BROADCAST_IDS = 1_000_000


def _staged_reviews(spark: SparkSession, data_dir: str, landing: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Staged reviews of ``landing``, maintained file by file instead of recomputed over all history.

    The stored staging table lists the landed files it has seen. When files
    were only added, and all of them were loaded after every staged file, the
    new files' valid rows are reduced to their first copy per review id, ids
    staged before are dropped, and the rest is appended. The few new ids are
    sent to the staged history to find those, so it isn't shuffled. If a staged file left the landing
    table, or a new file is older than staged ones, staging is recomputed in
    full. Either way the result equals staging over everything landed.
    """
    table_dir = workspace(spark, data_dir, WAREHOUSE, "staged_reviews")
    files_dir = f"{table_dir}/_files"
    landed_files = (landing if files is None else files).select("_source_file", "_loaded_at").distinct().cache()
    staged = store.read_current(spark, table_dir)
    staged_files = store.read_current(spark, files_dir)
    if staged is not None and staged_files is not None:
        removed = staged_files.join(landed_files, ["_source_file", "_loaded_at"], "left_anti")
        new_files = landed_files.join(staged_files, ["_source_file", "_loaded_at"], "left_anti").cache()
        newest_staged = staged_files.agg(F.max("_loaded_at")).first()[0]
        oldest_new = new_files.agg(F.min("_loaded_at")).first()[0]
        if removed.isEmpty() and (oldest_new is None or newest_staged is None or oldest_new > newest_staged):
            if oldest_new is not None:
                rows = landing.join(new_files.select("_source_file", "_loaded_at"), ["_source_file", "_loaded_at"],
                                    "left_semi")
                label = f"files-{_load_label(oldest_new)}"
                first_copies = stg.stg_reviews(rows).cache()
                ids = first_copies.select("review_id")
                if ids.count() <= BROADCAST_IDS:
                    ids = F.broadcast(ids)
                known = staged.select("review_id").join(ids, "review_id", "left_semi")
                staged = store.append_part(first_copies.join(known, "review_id", "left_anti"), table_dir, label)
                store.append_part(new_files, files_dir, label)
                first_copies.unpersist()
            new_files.unpersist()
            landed_files.unpersist()
            return staged
        new_files.unpersist()
    staged = store.write_version(stg.stg_reviews(landing), table_dir, "full")
    store.write_version(landed_files, files_dir, "full")
    landed_files.unpersist()
    return staged


def _fact_load_by_load(spark, staged, dims, fact, mark, loads, table_dir, progress_file) -> DataFrame:
    """Apply pending loads one at a time: delta above the mark, joined, then upserted by review id."""
    for load in loads:
        seen = staged.where(F.col("_loaded_at") <= ntz_literal(load))
        delta = star.fact_rows(inc.high_water_delta(seen, mark), dims["dim_apps"], dims["dim_date"])
        fact, delta_mark = _upsert_stored(fact if mark is not None else None, table_dir, delta, "review_id",
                                          f"load-{_load_label(load)}")
        if delta_mark is not None and (mark is None or delta_mark > mark):
            mark = delta_mark
        store.write_text_file(spark, progress_file, load.isoformat())
    return fact


def upsert_latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest valid version of each review, letting later loads replace earlier copies.

    Every load's winners (per review id, the valid row with the largest file
    name and line) are stored as one folder of an append-only log, and the
    folder joins the table's list after the load; rows are never deleted. The
    table is read by merging the log: per review id, the winner of the latest
    load. Files are applied whenever they arrive, also ones of an earlier load
    or of one applied before. Pending loads are computed in one job. When the
    log holds more than ``COMPACT_AFTER_PARTS`` folders, the merged table is
    written as one new version, so reads stay one pass over about one copy of
    the data.
    """
    landing = _review_landing(spark, data_dir)
    return _latest_versions(spark, data_dir, landing.table(), files=landing.landed_files())


COMPACT_AFTER_PARTS = 32


def _latest_versions(spark: SparkSession, data_dir: str, landing: DataFrame,
                     compact_after: int = COMPACT_AFTER_PARTS, files: DataFrame | None = None) -> DataFrame:
    """The latest-version table over ``landing``, the landing review table after all loads, and the list of its files."""
    table_dir = workspace(spark, data_dir, WAREHOUSE, "latest_review_versions")
    files_dir = f"{table_dir}/_files"
    file_columns = ["_source_file", "_loaded_at"]
    new_files = (landing if files is None else files).select(*file_columns).distinct()
    applied = store.read_current(spark, files_dir)
    if applied is not None:
        new_files = new_files.join(applied, file_columns, "left_anti")
    new_files = new_files.cache()
    loads = _loads(new_files)
    if loads:
        valid = stg.valid_reviews(stg.typed_landing_reviews(landing.join(new_files, file_columns, "left_semi")))
        winners = keep_first(
            valid, ["review_id", "_loaded_at"], [F.desc("_source_file"), F.desc("_line_no")]
        ).select(*stg.STG_REVIEW_COLUMNS)
        label = f"loads-{_load_label(loads[0])}-{_load_label(loads[-1])}"
        batch_dir = store.new_part_path(table_dir, label)
        _write_by_load(winners, batch_dir)
        for load in loads:
            part = f"{batch_dir}/_load={_load_label(load)}"
            if store.exists(spark, part):
                store.adopt_part(spark, table_dir, part)
        # A run stopped before this applies its files again, which changes no row of the merged table.
        store.append_part(new_files, files_dir, label)
    new_files.unpersist()
    log = store.read_current(spark, table_dir)
    if log is None:
        return spark.createDataFrame([], stg.stg_reviews(landing).schema)
    # Files of one load may have been applied in different runs: the largest name wins, as within a run.
    merged = inc.latest_version_per_key(log, "review_id", ["_loaded_at", "_source_file"]).select(*stg.STG_REVIEW_COLUMNS)
    if len(store.current_parts(spark, table_dir)) > compact_after:
        return store.write_version(merged, table_dir, "compacted")
    return merged


# Data quality --------------------------------------------------------------------

def _quality_inputs(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    landed = _review_landing(spark, data_dir)
    landing, files = landed.table(), landed.landed_files()
    fact = _fact_incremental(spark, data_dir, landing, files=files)
    tables = {
        "raw_apps_catalog": landing_catalog(spark, data_dir),
        "raw_apps_reviews": landing,
        "fact_reviews": fact,
        **{name: stored_table(spark, data_dir, WAREHOUSE, name)
           for name in ("dim_apps", "dim_developers", "dim_categories")},
        "dim_date": star.dim_date(spark),
    }
    return tables, _staged_reviews(spark, data_dir, landing, files)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column declared to be filled (20 rows)."""
    return q.check_not_null(_quality_inputs(spark, data_dir)[0])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in columns declared unique."""
    return q.check_unique(_quality_inputs(spark, data_dir)[0])


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values outside true and false."""
    dims = _dimensions(spark, data_dir)
    return q.check_accepted_values(dims)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values of the star schema without a parent row."""
    return q.check_relationships(_quality_inputs(spark, data_dir)[0])


def check_no_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose app key is NULL or names no app."""
    tables, _ = _quality_inputs(spark, data_dir)
    return q.check_no_orphans(tables["fact_reviews"], tables["dim_apps"])


def check_dominant_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rating held by more than 95% of the facts."""
    tables, _ = _quality_inputs(spark, data_dir)
    return q.check_dominant_rating(tables["fact_reviews"])


def check_no_ghost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row when the fact holds more distinct review ids than staging."""
    tables, staged = _quality_inputs(spark, data_dir)
    return q.check_no_ghost_rows(tables["fact_reviews"], staged)


def approx_review_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct review ids in the fact and in staging (within 2%)."""
    tables, staged = _quality_inputs(spark, data_dir)
    return q.approx_review_id_counts(tables["fact_reviews"], staged)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 37 data tests in one table, stored as the report table."""
    tables, staged = _quality_inputs(spark, data_dir)
    return store_table(spark, data_dir, WAREHOUSE, "quality_report", q.quality_report(tables, staged))


# Star-schema queries ----------------------------------------------------------------

def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _quality_inputs(spark, data_dir)[0]


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume and mean rating per app category, from the fact table."""
    t = _star(spark, data_dir)
    facts = t["fact_reviews"].join(t["dim_apps"].select("app_key", "category_key"), "app_key") \
        .join(t["dim_categories"], "category_key")
    return facts.groupBy("category_name").agg(
        F.count_distinct("app_key").alias("n_apps"),
        F.count(F.lit(1)).alias("n_reviews"),
        round2(F.avg("rating")).alias("avg_rating"),
        round2(F.lit(100.0) * (F.count_if(F.col("rating") <= 2) / F.count(F.lit(1)))).alias("pct_low"),
    )


def monthly_reviews_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per category and calendar month."""
    t = _star(spark, data_dir)
    facts = (
        t["fact_reviews"].join(t["dim_apps"].select("app_key", "category_key"), "app_key")
        .join(t["dim_categories"], "category_key")
        .join(F.broadcast(t["dim_date"].select("date_key", "year_month")), "date_key")
    )
    return facts.groupBy("category_name", "year_month").agg(
        F.count(F.lit(1)).alias("n_reviews"), round2(F.avg("rating")).alias("avg_rating")
    )


def developer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current developer: apps, reviews and the rounded mean rating of those reviews."""
    t = _star(spark, data_dir)
    current = t["dim_developers"].where(F.col("is_current")).select("developer_key", "developer_name")
    apps = t["dim_apps"].groupBy("developer_key").agg(F.count(F.lit(1)).alias("n_apps"))
    reviews = t["fact_reviews"].groupBy("developer_key").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("_mean")
    )
    return current.join(apps, "developer_key", "left").join(reviews, "developer_key", "left").select(
        "developer_key",
        "developer_name",
        F.coalesce("n_apps", F.lit(0).cast("long")).alias("n_apps"),
        F.coalesce("n_reviews", F.lit(0).cast("long")).alias("n_reviews"),
        round2("_mean").alias("avg_rating"),
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole warehouse, publish staging and all tables under their names, and report their row counts."""
    tables, staged = _quality_inputs(spark, data_dir)
    report = quality_report(spark, data_dir)
    published = {**tables, "stg_apps": stg_apps(spark, data_dir), "stg_reviews": staged, "quality_report": report}
    for name, frame in published.items():
        frame.createOrReplaceTempView(name)
    counts = [
        frame.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, frame in published.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Further warehouse queries -------------------------------------------------------------

def review_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month: staged reviews and how late they arrived after being written.

    The lag is whole days from the review time to the load time. The result
    sizes the late-data handling of the streams: how many reviews arrive more
    than 30 and more than 90 days after they were written, and the largest lag.
    """
    staged = stg.stg_reviews(_review_landing(spark, data_dir).table())
    lag = F.datediff(F.to_date("_loaded_at"), F.to_date("reviewed_at"))
    return staged.groupBy(F.date_format("_loaded_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(lag > 30).alias("n_later_than_30_days"),
        F.count_if(lag > 90).alias("n_later_than_90_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.percentile_approx(lag, 0.5, 10000).cast("int").alias("median_lag_days"),
    )


def app_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged app with staged reviews: store rating against the mean review rating.

    ``drift`` is the mean staged review rating minus the catalogue rating, both
    rounded to 2 decimals first; apps whose catalogue rating is missing get a
    NULL drift. A large drift flags an app whose store score and recent
    reviews disagree.
    """
    apps = stg_apps(spark, data_dir).select("app_id", "app_name", "catalog_rating")
    reviews = stg.stg_reviews(_review_landing(spark, data_dir).table()).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), round2(F.avg("rating")).alias("review_rating")
    )
    joined = apps.join(reviews, "app_id", "inner")
    catalog = round2("catalog_rating")
    return joined.select(
        "app_id", "app_name", "n_reviews", catalog.alias("catalog_rating"), "review_rating",
        round2(F.col("review_rating") - catalog).alias("drift"),
    )


def category_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app category: mean daily fact count of its last 30 active days against the 30 before, in percent."""
    from appmart.operators.panels import momentum_by_group

    t = _star(spark, data_dir)
    facts = t["fact_reviews"].join(t["dim_apps"].select("app_key", "category_key"), "app_key") \
        .join(t["dim_categories"], "category_key")
    daily = facts.groupBy("category_name", "date_key").agg(F.count(F.lit(1)).alias("n_reviews"))
    return momentum_by_group(daily, "category_name", "date_key", "n_reviews")
