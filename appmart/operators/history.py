"""What changes across catalogue scrape runs: type-2 history of developer names, presence and values of apps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appmart.functions import ntz_literal, trim_spaces

HISTORY_SCHEMA = "developer_name STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


def developer_names_by_run(app_records: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty developer names of every scrape run."""
    names = app_records.select("scraped_at", trim_spaces("developer").alias("developer_name"))
    return names.where(F.col("developer_name").isNotNull() & (F.col("developer_name") != "")).distinct()


def apply_snapshot(history: DataFrame, run_names: DataFrame, run_time) -> DataFrame:
    """History after one run whose distinct names are ``run_names``.

    A name without an open row opens one at ``run_time``; an open row whose
    name is absent is closed at ``run_time``; everything else is unchanged.
    Applying the same run twice changes nothing. Callers that apply many runs
    should store the result after each run, which also cuts the lineage.
    """
    t = ntz_literal(run_time)
    names = run_names.select("developer_name").distinct().withColumn("_present", F.lit(True))
    marked = history.join(names, "developer_name", "left")
    closing = F.col("valid_to").isNull() & F.col("_present").isNull()
    updated = marked.select(
        "developer_name", "valid_from", F.when(closing, t).otherwise(F.col("valid_to")).alias("valid_to")
    )
    open_names = history.where(F.col("valid_to").isNull()).select("developer_name")
    opened = names.join(open_names, "developer_name", "left_anti").select(
        "developer_name", t.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )
    return updated.unionByName(opened)


def history_from_runs(names_by_run: DataFrame) -> DataFrame:
    """The same history computed in one pass: each unbroken streak of runs of a name is one row.

    Runs are numbered in time order; a streak ends at the next run (its
    ``valid_to``) or stays open when it reaches the latest run. Used to check
    the run-by-run application.
    """
    runs = names_by_run.select("scraped_at").distinct()
    numbered = runs.select(
        "scraped_at", F.row_number().over(Window.orderBy("scraped_at")).alias("run_no")
    )
    present = names_by_run.join(numbered, "scraped_at")
    streaks = present.withColumn(
        "_streak", F.col("run_no") - F.row_number().over(Window.partitionBy("developer_name").orderBy("run_no"))
    ).groupBy("developer_name", "_streak").agg(
        F.min("scraped_at").alias("valid_from"), F.max("run_no").alias("_last")
    )
    nxt = numbered.select(F.col("run_no").alias("_next_no"), F.col("scraped_at").alias("valid_to"))
    return streaks.join(nxt, streaks["_last"] + 1 == nxt["_next_no"], "left").select(
        "developer_name", "valid_from", "valid_to"
    )


def presence_changes(rows: DataFrame, key: str, run: str) -> DataFrame:
    """When keys appear in, leave and return to a series of complete runs.

    Returns ``run``, ``key``, ``old_value`` (NULL for a new key) and
    ``new_value``, which are ``listed`` or ``gone``. The first run is the
    baseline and gives no rows. Only the runs in which a key is listed are
    compared, so no row is made for a key and a run without it.
    """
    # One row per run: few enough for one task and for every executor.
    in_time = Window.orderBy(run)
    runs = rows.select(run).distinct().select(
        run, F.lag(run).over(in_time).alias("_run_before"), F.lead(run).over(in_time).alias("_run_after")
    )
    of_key = Window.partitionBy(key).orderBy(run)
    listed = rows.select(key, run).distinct().join(F.broadcast(runs), run).withColumns(
        {"_listed_before": F.lag(run).over(of_key), "_listed_after": F.lead(run).over(of_key)}
    )
    came = F.when(
        F.col("_run_before").isNotNull() & ~F.col("_listed_before").eqNullSafe(F.col("_run_before")),
        F.struct(F.col(run).alias("at"), F.when(F.col("_listed_before").isNotNull(), "gone").alias("old"), F.lit("listed").alias("new")),
    )
    left = F.when(
        F.col("_run_after").isNotNull() & ~F.col("_listed_after").eqNullSafe(F.col("_run_after")),
        F.struct(F.col("_run_after").alias("at"), F.lit("listed").alias("old"), F.lit("gone").alias("new")),
    )
    return listed.select(key, F.explode(F.array_compact(F.array(came, left))).alias("change")).select(
        F.col("change.at").alias(run), key, F.col("change.old").alias("old_value"), F.col("change.new").alias("new_value")
    )


def value_changes(rows: DataFrame, key: str, run: str, values: dict[str, Column]) -> DataFrame:
    """When the text values of a key differ from the last ones known.

    ``values`` gives each field's text; a NULL is not known, is no change and
    doesn't hide the value before it. Returns ``run``, ``key``, ``field``,
    ``old_value`` and ``new_value``.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("new_value")) for name, value in values.items()])
    in_time = Window.partitionBy(key, "field").orderBy(run)
    return (
        rows.select(run, key, F.inline(fields)).where("new_value is not null")
        .withColumn("old_value", F.lag("new_value").over(in_time)).where("old_value <> new_value")
        .select(run, key, "field", "old_value", "new_value")
    )
