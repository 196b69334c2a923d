"""Data-quality checks of the warehouse.

Each check returns its violations as a DataFrame; an empty result passes.
The declared rules mirror the warehouse's table declarations: 20 not-null,
7 unique, 2 accepted-values and 5 relationship rules, plus three
table-level tests of the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# (table, column) pairs that must be filled.
NOT_NULL_RULES = [
    ("raw_apps_catalog", "appId"), ("raw_apps_catalog", "title"),
    ("raw_apps_reviews", "reviewId"), ("raw_apps_reviews", "score"),
    ("dim_apps", "app_key"), ("dim_apps", "app_id"), ("dim_apps", "developer_key"),
    ("dim_apps", "category_key"), ("dim_apps", "is_paid"),
    ("dim_developers", "developer_key"), ("dim_developers", "developer_name"),
    ("dim_developers", "is_current"),
    ("dim_categories", "category_key"), ("dim_categories", "category_name"),
    ("dim_date", "date_key"),
    ("fact_reviews", "review_id"), ("fact_reviews", "app_key"), ("fact_reviews", "developer_key"),
    ("fact_reviews", "date_key"), ("fact_reviews", "rating"),
]
# (table, column) pairs whose non-NULL values must be unique.
UNIQUE_RULES = [
    ("raw_apps_catalog", "appId"),
    ("dim_apps", "app_key"), ("dim_apps", "app_id"),
    ("dim_categories", "category_key"), ("dim_categories", "category_name"),
    ("dim_date", "date_key"),
    ("fact_reviews", "review_id"),
]
# (table, column, accepted values as lower-case text).
ACCEPTED_VALUE_RULES = [
    ("dim_apps", "is_paid", ["true", "false"]),
    ("dim_developers", "is_current", ["true", "false"]),
]
# (child table, child column, parent table, parent column).
RELATIONSHIP_RULES = [
    ("dim_apps", "developer_key", "dim_developers", "developer_key"),
    ("dim_apps", "category_key", "dim_categories", "category_key"),
    ("fact_reviews", "app_key", "dim_apps", "app_key"),
    ("fact_reviews", "developer_key", "dim_developers", "developer_key"),
    ("fact_reviews", "date_key", "dim_date", "date_key"),
]
DOMINANT_SHARE = 95.0

VALUE_SCHEMA = "table_name STRING, column_name STRING, value STRING, n BIGINT"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _text(c: F.Column) -> F.Column:
    return F.lower(c.cast("string"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every declared pair; one scan per table."""
    per_table = {}
    for table, column in NOT_NULL_RULES:
        per_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in per_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
        frames.append(counts.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    return _union(frames).select("table_name", "column_name", F.col("failures").cast("long").alias("failures"))


def _rows_per_value(table: DataFrame, column: str) -> DataFrame:
    """The number of rows ``n`` of every non-NULL value, as text."""
    return (
        table.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL values seen on more than one row, per declared pair."""
    frames = []
    for table, column in UNIQUE_RULES:
        repeated = _rows_per_value(tables[table], column).where(F.col("n") > 1)
        frames.append(repeated.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                      "value", "n"))
    return _union(frames)


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values outside the accepted set, as lower-case text, with row counts."""
    frames = []
    for table, column, accepted in ACCEPTED_VALUE_RULES:
        value = _text(F.col(column))
        bad = (
            tables[table].where(F.col(column).isNotNull() & ~value.isin(accepted))
            .groupBy(value.alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        frames.append(bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 "value", "n"))
    return _union(frames)


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with the number of child rows holding them."""
    frames = []
    for child, column, parent, field in RELATIONSHIP_RULES:
        child_values = (
            tables[child].where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_v"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parents = tables[parent].select(F.col(field).alias("_v"))
        orphans = child_values.join(parents, "_v", "left_anti")
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                     F.col("_v").cast("string").alias("value"), "n"))
    return _union(frames)


def check_no_orphans(fact: DataFrame, apps: DataFrame) -> DataFrame:
    """Fact rows whose app key is NULL or has no app."""
    return fact.join(apps.select("app_key"), "app_key", "left_anti").select("review_id", "app_key")


def check_dominant_rating(fact: DataFrame, threshold: float = DOMINANT_SHARE) -> DataFrame:
    """A rating (NULL included) held by more than ``threshold`` percent of the fact's rows."""
    counts = fact.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # One row per rating is left, so the total over all of them needs no partition.
    shares = counts.withColumn("_share", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()))
    return shares.where(F.col("_share") > threshold).select(
        "rating", "n", F.round("_share", 1).alias("pct")
    )


def check_no_ghost_rows(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """One row when the fact holds more distinct review ids than staging.

    The fact's ids are counted from the same groups as in :func:`check_unique`,
    so a report with both tests shuffles them once.
    """
    fact_count = _rows_per_value(fact, "review_id").agg(F.count_if(F.col("n") > 0).alias("fact_count"))
    staging_count = staged.agg(F.count_distinct("review_id").alias("staging_count"))
    return fact_count.crossJoin(staging_count).where(F.col("fact_count") > F.col("staging_count"))


def approx_review_id_counts(fact: DataFrame, staged: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct review ids in the fact and in staging (HyperLogLog++, relative error ``rsd``)."""
    fact_estimate = fact.agg(F.approx_count_distinct("review_id", rsd).alias("fact_estimate"))
    staging_estimate = staged.agg(F.approx_count_distinct("review_id", rsd).alias("staging_estimate"))
    return fact_estimate.crossJoin(staging_estimate).select(
        F.col("fact_estimate").cast("long"), F.col("staging_estimate").cast("long")
    )


def quality_report(tables: dict[str, DataFrame], staged: DataFrame) -> DataFrame:
    """All 37 declared tests as one table: failures per test and whether it passed.

    The orphans of :func:`check_no_orphans` are the fact's missing app keys and
    those without an app. Both are counted by other tests, so the report adds
    them up instead of joining the fact with the apps once more.
    """
    not_null = check_not_null(tables).select(
        "table_name", F.lit("not_null").alias("check_name"), "column_name", "failures"
    )

    def counted(frame: DataFrame, rules, check: str, measure) -> DataFrame:
        declared = frame.sparkSession.createDataFrame(
            [(r[0], r[1]) for r in rules], "table_name STRING, column_name STRING"
        )
        found = frame.groupBy("table_name", "column_name").agg(measure.alias("failures"))
        return declared.join(found, ["table_name", "column_name"], "left").select(
            "table_name", F.lit(check).alias("check_name"), "column_name",
            F.coalesce(F.col("failures").cast("long"), F.lit(0).cast("long")).alias("failures"),
        )

    unique = counted(check_unique(tables), UNIQUE_RULES, "unique", F.count(F.lit(1)))
    accepted = counted(check_accepted_values(tables), ACCEPTED_VALUE_RULES, "accepted_values", F.count(F.lit(1)))
    relationships = counted(check_relationships(tables), RELATIONSHIP_RULES, "relationships", F.sum("n"))
    fact = tables["fact_reviews"]

    def table_test(frame: DataFrame, name: str) -> DataFrame:
        return frame.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("fact_reviews").alias("table_name"), F.lit(name).alias("check_name"),
            F.lit(None).cast("string").alias("column_name"), F.col("failures").cast("long"),
        )

    tests = [
        table_test(check_dominant_rating(fact), "rating_distribution_sane"),
        table_test(check_no_ghost_rows(fact, staged), "no_data_loss"),
    ]
    report = _union([not_null, unique, accepted, relationships, *tests])
    test = F.struct("check_name", "column_name")
    orphans = F.struct(F.lit("no_orphan_reviews").alias("check_name"), F.lit(None).cast("string").alias("column_name"))
    counts_orphans = (
        (F.col("table_name") == "fact_reviews") & (F.col("column_name") == "app_key")
        & F.col("check_name").isin("not_null", "relationships")
    )
    return (
        report.select("table_name", "failures",
                      F.explode(F.when(counts_orphans, F.array(test, orphans)).otherwise(F.array(test))).alias("_test"))
        .groupBy("table_name", "_test.check_name", "_test.column_name").agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )
