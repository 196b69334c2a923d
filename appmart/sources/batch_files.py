"""Review batch files whose columns are not known in advance.

A file whose name ends in ``.jsonl`` is read as raw lines and parsed with the
per-delivery alias resolution of :mod:`appmart.sources.review_lines`; any
other file is read as headed CSV with text columns, whose header names are
resolved with the same alias order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmart.functions.time import ntz_literal
from appmart.sources.csv_files import read_csv
from appmart.sources.review_lines import FIELD_ALIASES

REVIEW_FIELDS = ["app_id", "reviewId", "userName", "score", "content", "thumbsUpCount", "at"]


def resolve_column_aliases(df: DataFrame) -> DataFrame:
    """Rename, for each canonical review field the columns lack, the first alias present (case-sensitive)."""
    columns = list(df.columns)
    renames = {}
    for canonical, aliases in FIELD_ALIASES.items():
        if canonical in columns:
            continue
        for alias in aliases:
            if alias in columns and alias not in renames:
                renames[alias] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def conform_to_schema(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order as text; a missing column is NULL and extra columns are dropped."""
    present = set(df.columns)
    return df.select(
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def read_batch_lines(spark: SparkSession, path: str, loaded_at) -> DataFrame:
    """A JSON Lines batch file as review lines: file name, load time, an increasing position, the line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        ntz_literal(loaded_at).alias("file_time"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_batch_csv(spark: SparkSession, path: str, loaded_at) -> DataFrame:
    """A CSV batch file as landing rows: canonical review fields, load time, file name and position."""
    raw = resolve_column_aliases(read_csv(spark, path))
    return conform_to_schema(raw, REVIEW_FIELDS).select(
        *REVIEW_FIELDS,
        ntz_literal(loaded_at).alias("_loaded_at"),
        F.lit(path.rstrip("/").rsplit("/", 1)[-1]).alias("_source_file"),
        F.monotonically_increasing_id().alias("_line_no"),
    )
