"""Developer history: the four-run scenario and agreement with the one-pass computation."""

import datetime as dt

from pyspark.sql import functions as F

from appmart.functions import ntz_literal
from appmart.operators import history as h
from appmart.operators import star
from appmart.sources.tables import read_table

T = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4)]
RUNS = [
    ["A", " A", "B", None, "   "],
    ["A", "C"],
    ["A", "B", "C"],
    ["A", "B", "C"],
]


def _records(spark, runs):
    rows = [(T[i], name) for i, names in enumerate(runs) for name in names]
    return spark.createDataFrame(rows, "scraped_at timestamp_ntz, developer string")


def _apply_all(spark, runs):
    names = h.developer_names_by_run(_records(spark, runs))
    history = spark.createDataFrame([], h.HISTORY_SCHEMA)
    for t in T[: len(runs)]:
        history = h.apply_snapshot(history, names.where(F.col("scraped_at") == ntz_literal(t)), t)
        history = history.checkpoint()
    return sorted((r.developer_name, r.valid_from, r.valid_to) for r in history.collect()), history


def test_four_runs(spark):
    rows, history = _apply_all(spark, RUNS)
    assert rows == [
        ("A", T[0], None),
        ("B", T[0], T[1]),
        ("B", T[2], None),
        ("C", T[1], None),
    ]
    dims = {(r.developer_name, r.valid_from): r for r in star.dim_developers(history).collect()}
    assert dims[("B", T[0])].developer_key == dims[("B", T[2])].developer_key
    assert dims[("B", T[0])].is_current is False and dims[("B", T[2])].is_current is True
    assert dims[("A", T[0])].valid_to == dt.datetime(9999, 12, 31)


def test_reapplying_last_run_changes_nothing(spark):
    rows, history = _apply_all(spark, RUNS)
    names = h.developer_names_by_run(_records(spark, RUNS)).where(F.col("scraped_at") == ntz_literal(T[3]))
    again = sorted((r.developer_name, r.valid_from, r.valid_to)
                   for r in h.apply_snapshot(history, names, T[3]).collect())
    assert again == rows


def test_run_by_run_equals_one_pass(spark, sf001):
    names = h.developer_names_by_run(read_table(spark, sf001, "app_records")).cache()
    runs = [r[0] for r in names.select("scraped_at").distinct().orderBy("scraped_at").collect()]
    history = spark.createDataFrame([], h.HISTORY_SCHEMA)
    for t in runs:
        history = h.apply_snapshot(history, names.where(F.col("scraped_at") == ntz_literal(t)), t).checkpoint()
    stepwise = sorted(tuple(r) for r in history.collect())
    one_pass = sorted(tuple(r) for r in h.history_from_runs(names).collect())
    assert stepwise == one_pass
    assert len(stepwise) > 0


def test_snapshot_job_rerun_changes_nothing(spark, small):
    from appmart.plans import warehouse

    first = sorted(map(tuple, warehouse.snapshot_developers(spark, small).collect()), key=repr)
    again = sorted(map(tuple, warehouse.snapshot_developers(spark, small).collect()), key=repr)
    assert first == again and len(first) > 0


def test_presence_and_values_across_runs(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (2, "a", None), (2, "c", "y"), (3, "a", "x"), (3, "b", "z"), (4, "a", "w"), (4, "a", "w")]
    runs = spark.createDataFrame(rows, "run int, app string, name string")
    assert sorted(map(tuple, h.presence_changes(runs, "app", "run").collect()), key=str) == [
        (2, "b", "listed", "gone"),
        (2, "c", None, "listed"),
        (3, "b", "gone", "listed"),
        (3, "c", "listed", "gone"),
        (4, "b", "listed", "gone"),
    ]
    # A missing name is no change, and a name is compared across absences.
    changed = h.value_changes(runs, "app", "run", {"name": F.col("name")}).collect()
    assert sorted(map(tuple, changed)) == [(3, "b", "name", "x", "z"), (4, "a", "name", "x", "w")]
    none = runs.limit(0)
    assert h.presence_changes(none, "app", "run").isEmpty()
